"""Token counts per section or field, attributed using token offsets.

Encoding sections separately gives incorrect counts, because tokens can cross section boundaries.
Instead, each document is encoded once in full and its token spans are interval-joined to its
section spans. A token that overlaps several sections is assigned to one by an attribution rule, so
the section counts sum to the document total. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    transform,
)

from seismark.llm.batches import (
    SLICE_BYTES,
    TextBuffer,
    sizes_to_offsets,
    split_by_size,
    select_with_id,
    concat_ranges,
    utf8,
)
from seismark.llm.tokenizer import Encoder, byte_to_char_offsets, broadcast_encoder

ATTRIBUTION_RULES = ("first", "last", "largest")

_COUNTS_SCHEMA = (
    "doc_id long, section long, start long, end long, tokens long, crossing_tokens long, "
    "doc_tokens long"
)


def lines(text: str = "text") -> Column:
    """Split a text column into an array of lines, keeping the line breaks."""
    return regexp_extract_all(text, lit(r"[^\n]++\n?|\n"), 0)


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "largest",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count the tokens in each section of each document.

    Args:
        docs: Rows with a ``doc_id``. Duplicate rows are counted separately.
        sections: An array of strings that concatenate to the document. Null strings are treated as
            empty. A null or empty array becomes one empty section, so every document has a row.
        rule: Which section a token is assigned to when it overlaps several: the ``first``, the
            ``last``, or the one with the ``largest`` overlap (ties go to the first).
        tokenizer_path: See :func:`seismark.llm.tokenizer.broadcast_encoder`.

    Returns:
        One row per ``doc_id`` and zero-based ``section``, with ``start`` and ``end`` in code
        points, the number of ``tokens``, how many of those are ``crossing_tokens`` assigned by the
        rule, and the document total ``doc_tokens``. An empty section has no tokens.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            section_texts, doc_offsets = _flatten_sections(batch)
            for row_slice in split_by_size(
                np.diff(section_texts.bounds[doc_offsets]), SLICE_BYTES
            ):
                yield _count_batch_tokens(batch[row_slice], get_encoder(), rule)

    return (
        select_with_id(docs, "doc_id", sections=transform(sections, utf8))
        .selectExpr(
            "doc_id", "IF(size(sections) > 0, sections, array(binary(''))) AS sections"
        )
        .mapInArrow(count_tokens, _COUNTS_SCHEMA)
    )


def count_field_tokens(
    docs: DataFrame,
    fields: Sequence[str],
    separator: str = "\n\n",
    rule: str = "largest",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count tokens per field in documents formed by joining ``fields`` with ``separator``.

    Returns the output of :func:`count_section_tokens` plus a ``field`` name column. Each separator
    is counted as part of the preceding field.
    """
    texts = [col(field).cast("string") for field in fields]
    sections = [concat_ws("", text, lit(separator)) for text in texts[:-1]] + texts[-1:]
    counts = count_section_tokens(docs, array(*sections), rule, tokenizer_path)
    return counts.withColumn(
        "field", get(lit(list(fields)), col("section").cast("int"))
    )


def _flatten_sections(batch: pa.RecordBatch) -> tuple[TextBuffer, np.ndarray]:
    sections = batch["sections"]
    return TextBuffer.of(sections.flatten()), sizes_to_offsets(
        sections.value_lengths().to_numpy()
    )


def _count_batch_tokens(
    batch: pa.RecordBatch, encoder: Encoder, rule: str
) -> pa.RecordBatch:
    section_texts, doc_offsets = _flatten_sections(batch)
    tokens = encoder.spans(
        TextBuffer(section_texts.data, section_texts.bounds[doc_offsets])
    )
    boundaries = byte_to_char_offsets(section_texts.data)[section_texts.bounds]

    # Sections are contiguous, so a token overlaps those from its first to its last character.
    char_to_section = np.repeat(np.arange(doc_offsets[-1]), np.diff(boundaries))
    assigned = char_to_section.take(tokens.starts, mode="clip")
    last_section = char_to_section.take(
        np.maximum(tokens.ends - 1, tokens.starts), mode="clip"
    )
    crossing = np.flatnonzero(assigned != last_section)

    num_candidates = last_section[crossing] - assigned[crossing] + 1
    token = np.repeat(crossing, num_candidates)
    section = concat_ranges(assigned[crossing], num_candidates)
    overlap_end = np.minimum(tokens.ends[token], boundaries[section + 1])
    overlap = overlap_end - np.maximum(tokens.starts[token], boundaries[section])
    sort_key = {"first": section, "last": -section, "largest": -overlap}[rule]
    assigned[crossing] = section[
        np.lexsort((section, sort_key, token))[sizes_to_offsets(num_candidates)[:-1]]
    ]

    doc_index = np.repeat(np.arange(len(batch)), np.diff(doc_offsets))
    first_section = doc_offsets[doc_index]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_index),
            "section": np.arange(len(doc_index)) - first_section,
            "start": boundaries[:-1] - boundaries[first_section],
            "end": boundaries[1:] - boundaries[first_section],
            "tokens": np.bincount(assigned, minlength=len(doc_index)),
            "crossing_tokens": np.bincount(
                assigned[crossing], minlength=len(doc_index)
            ),
            "doc_tokens": np.diff(tokens.bounds)[doc_index],
        }
    )
