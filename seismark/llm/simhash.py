"""SimHash near-duplicate removal using a similarity join on segment popcounts.

Each fingerprint is split into segments, whose popcounts form a point on an integer grid. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints. A range join on the grid therefore has no false
negatives, and its candidate pairs are verified against the full fingerprints.
"""

from __future__ import annotations

from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_if,
    every,
    expr,
    lit,
    min_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from seismark.llm.batches import (
    IS_WHITESPACE,
    TextBuffer,
    sizes_to_offsets,
    select_document_texts,
    in_small_batches,
    map_slices,
    concat_ranges,
    segment_sum,
)
from seismark.llm.selection import (
    ID_ROW_BYTES,
    prepare_id_join,
    with_component_ids,
    filter_by_ids,
    exclude_ids,
)
from seismark.operators.materialize import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

SHINGLE_WORDS = 3
SHINGLE_SEED = 42
MAX_DISTANCE = 2
SEGMENT_BITS = 4


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and the 64-bit SimHash ``fingerprint`` of its ``text``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace, ASCII-lowercased
    and joined with spaces; a shorter text is a single shingle. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, counting duplicates. The fingerprint is a signed
    long, and is zero for a text with no words.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        hashes, offsets = _hash_shingles(TextBuffer.of(batch["text"]), shingle_words)
        fingerprints = np.zeros(len(batch), np.uint64)
        for bit in np.arange(64, dtype=np.uint64):
            set_counts = segment_sum(hashes >> bit & np.uint64(1), offsets, np.uint64)
            fingerprints |= (2 * set_counts > np.diff(offsets)).astype(np.uint64) << bit
        return {"doc_id": batch["doc_id"], "fingerprint": fingerprints.view(np.int64)}

    return map_slices(
        select_document_texts(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )


@in_small_batches
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Empty texts are linked like any
    others. Fingerprints are deduplicated before the join, so exact copies generate no candidate
    pairs. Duplicate input rows are preserved.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("rows")
        )
    )
    duplicate_points = prepare_id_join(points.filter("rows > 1").drop("rows"))
    members = fingerprints.join(duplicate_points, "fingerprint", "left").select(
        "doc_id", "fingerprint", coalesce("node", "doc_id").alias("node")
    )
    return with_component_ids(
        members, find_close_pairs(points, max_distance, segment_bits), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one unchanged row, with the smallest id, from each of :func:`near_duplicate_groups`."""
    groups = near_duplicate_groups(docs, **options)
    is_first = every(col("doc_id") == col("component_id"))
    duplicate_ids, metrics = materialize_with_metrics(
        groups.groupBy("doc_id")
        .agg(is_first.alias("is_first"), F.count("*").alias("rows"))
        .filter("NOT is_first OR rows > 1"),
        repeated=count_if("is_first"),
    )
    unique_docs = exclude_ids(docs, duplicate_ids)
    if not metrics["repeated"]:
        return unique_docs
    # Shuffle only the rows that share a doc_id, to pick one row per id.
    row = struct("*")
    selected_row = min_by(row, xxhash64(to_json(row))).alias("row")
    repeated_id_docs = filter_by_ids(docs, duplicate_ids.filter("is_first"))
    return unique_docs.union(
        repeated_id_docs.groupBy("doc_id").agg(selected_row).select("row.*")
    )


def find_close_pairs(
    points: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return all node pairs ``a < b`` whose fingerprints differ in at most ``max_distance`` bits.

    ``points`` must have one ``node`` per ``fingerprint``. Each point is replicated to the grid
    cells within half the distance, so any two points in range share a cell. Points in an oversized
    cell are not paired but passed to a finer grid with half the segment width. On the final,
    single-bit grid, no cell can be oversized. Above a few hundred million points, start with
    ``segment_bits=2``.
    """
    if segment_bits not in (1, 2, 4, 8, 16) or max_distance < 0:
        raise ValueError(
            "segment_bits must be 1, 2, 4, 8 or 16, and max_distance not negative"
        )
    radius = (max_distance + 1) // 2
    max_cell_size = sum(comb(64, flips) for flips in range(radius + 1))

    pair_dfs = []
    while True:
        entries = _explode_neighbour_cells(
            points.select("node", "fingerprint"), segment_bits, radius
        )
        cells, metrics = materialize_with_metrics(
            entries.groupBy("cell").count().filter("count > 1"),
            shared=F.count("*"),
            crowded=count_if(col("count") > max_cell_size),
        )
        cells = broadcast_if_small(cells, metrics["shared"] * ID_ROW_BYTES)
        members = materialize(entries.join(cells, "cell"))
        is_oversized = (col("count") > max_cell_size) & lit(segment_bits > 1)
        pair_dfs.append(_verified_pairs(members.filter(~is_oversized), max_distance))
        if segment_bits == 1 or not metrics["crowded"]:
            return reduce(DataFrame.union, pair_dfs).distinct()
        points = materialize(
            members.filter(is_oversized).select("node", "fingerprint").distinct()
        )
        segment_bits //= 2


def segment_popcounts(fingerprint: Column, segment_bits: int) -> Column:
    """Pack each segment's popcount into that segment's bits of a single long."""
    mask = (1 << segment_bits) - 1

    def popcount_at(shift: int) -> Column:
        count = bit_count(shiftrightunsigned(fingerprint, shift).bitwiseAND(mask))
        return shiftleft(count.cast("long"), shift)

    return reduce(
        lambda a, b: a.bitwiseOR(b), map(popcount_at, range(0, 64, segment_bits))
    )


def _explode_neighbour_cells(
    points: DataFrame, segment_bits: int, radius: int
) -> DataFrame:
    """Explode each point into one row per ``cell`` within Manhattan distance ``radius``."""
    entries = points.withColumn(
        "cell", segment_popcounts(col("fingerprint"), segment_bits)
    )
    steps = [(0, 0)] + [
        (shift, sign) for shift in range(0, 64, segment_bits) for sign in (-1, 1)
    ]
    count_sql = f"(shiftrightunsigned(cell, shift) & {(1 << segment_bits) - 1})"
    for hop in range(radius):
        entries = (
            entries.selectExpr(
                "*", f"inline(array({', '.join(map(str, steps))})) AS (shift, sign)"
            )
            .filter(f"{count_sql} + sign BETWEEN 0 AND {segment_bits}")
            .withColumn(
                "cell",
                expr(f"cell ^ shiftleft({count_sql} ^ ({count_sql} + sign), shift)"),
            )
            .drop("shift", "sign")
        )
        entries = entries.distinct() if hop else entries
    return entries


def _verified_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    left = members.selectExpr("cell", "node AS a", "fingerprint AS print_a")
    right = members.selectExpr("cell", "node AS b", "fingerprint AS print_b").hint(
        "merge"
    )
    within_distance = f"a < b AND bit_count(print_a ^ print_b) <= {max_distance}"
    return left.join(right, "cell").filter(within_distance).select("a", "b")


def _hash_shingles(
    texts: TextBuffer, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and each text's offsets into them."""
    words, text_offsets = texts.lower().words(~IS_WHITESPACE)
    word_counts = np.diff(text_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    start_word = concat_ranges(text_offsets[:-1], shingle_counts)
    end_word = np.minimum(
        start_word + shingle_words, np.repeat(text_offsets[1:], shingle_counts)
    )

    joined = np.insert(words.data, words.bounds[1:], ord(" ")).tobytes()
    word_offsets = words.bounds + np.arange(len(words.bounds))
    spans = zip(word_offsets[start_word].data, (word_offsets[end_word] - 1).data)
    hashes = (xxh64_intdigest(joined[start:end], SHINGLE_SEED) for start, end in spans)
    return np.fromiter(hashes, np.uint64, len(start_word)), sizes_to_offsets(
        shingle_counts
    )
