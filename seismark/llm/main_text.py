"""Main text extraction for web pages, based on line-level text density.

Stripping the markup yields one line per text block, with blank lines for layout changes and menus.
Text density is the sum of line lengths over a sliding window: it reaches the ``surge`` threshold
where body text begins and drops to zero where it ends. The region up to that drop is kept. Regions
in the same layout group are treated as continuations of the article and are kept too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seismark.llm.batches import select_with_id, map_slices, utf8
from seismark.llm.markup import DENSITY_THRESHOLD_CHARS, Line, strip_markup

WINDOW_LINES = 3
# Minimum length, relative to the main region, for another region to be kept based on its size.
MIN_LENGTH_RATIO = 1 / 3


class TextRegion(NamedTuple):
    """The lines between two zero-density gaps and their total text length.

    ``surged`` is true if the region reaches the density threshold.
    """

    lines: slice
    length: int
    surged: bool


def extract_main_text(
    pages_df: DataFrame,
    window: int = WINDOW_LINES,
    surge: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``declared`` language, without a shuffle.

    Blocks are separated by blank lines. Null or boilerplate-only pages yield empty text, malformed
    markup is parsed on a best-effort basis, and duplicate rows are preserved.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        parsed_pages = [
            strip_markup(html.decode()) for html in batch["text"].to_pylist()
        ]
        texts = [select_main_text(page.lines, window, surge) for page in parsed_pages]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": pa.array(texts, pa.string()),
            "declared": pa.array([page.language for page in parsed_pages], pa.string()),
        }

    html_df = select_with_id(
        pages_df, "page_id", url=col("url").cast("string"), text=utf8(col("html"))
    )
    return map_slices(
        html_df, extract_batch, "page_id long, url string, text string, declared string"
    )


def select_main_text(
    lines: list[Line], window: int = WINDOW_LINES, surge: int = DENSITY_THRESHOLD_CHARS
) -> str:
    """Return the text of the longest dense region and its related regions.

    Related regions share its dominant layout group (``Line.setting``). If none of these contains
    the page title, an immediately preceding title region and any other sufficiently long dense
    region are also included.
    """
    regions = list(
        split_into_regions([len(line.text) for line in lines], window, surge)
    )
    if not regions:
        return ""
    main_region = max(regions, key=lambda region: (region.surged, region.length))
    length_by_group = Counter()
    for line in lines[main_region.lines]:
        length_by_group[line.setting] += len(line.text)
    [(main_group, _)] = length_by_group.most_common(1)

    has_title = [
        any(line.is_title for line in lines[region.lines]) for region in regions
    ]
    is_selected = [
        any(line.text and line.setting == main_group for line in lines[r.lines])
        for r in regions
    ]
    if not any(compress(has_title, is_selected)):
        preceding_index = is_selected.index(True) - 1
        for index, region in enumerate(regions):
            is_substantial = (
                region.surged and region.length >= MIN_LENGTH_RATIO * main_region.length
            )
            is_selected[index] |= is_substantial or (
                index == preceding_index and has_title[index]
            )
    selected_texts = (
        line.text
        for region in compress(regions, is_selected)
        for line in lines[region.lines]
    )
    return "\n\n".join(filter(None, selected_texts))


def split_into_regions(
    lengths: list[int], window: int, surge: int
) -> Iterator[TextRegion]:
    """Split lines into regions wherever the sliding-window sum of their lengths drops to zero.

    A region is dense if the sum reaches ``surge``, or the page's maximum if that is lower. Regions
    start where the sum first becomes nonzero, so a short heading stays with its article.
    """
    prefix_sums = list(accumulate([0] * window + lengths + [0] * window))
    window_sums = [
        upper - lower for lower, upper in zip(prefix_sums, prefix_sums[window:])
    ]
    threshold, start = min(surge, max(window_sums)), 0
    for gap_index in (index for index, total in enumerate(window_sums) if not total):
        if gap_index > start:
            line_slice = slice(start, gap_index - window + 1)
            yield TextRegion(
                line_slice,
                sum(lengths[line_slice]),
                max(window_sums[start:gap_index]) >= threshold,
            )
        start = gap_index + 1
