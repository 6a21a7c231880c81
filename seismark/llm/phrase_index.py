"""A persistent positional inverted index with phrase and proximity search.

The index is partitioned by document. A *segment* is a few megabytes of consecutive documents, with
its own posting list for each term. This keeps rows small even for very frequent words and spreads
search work evenly across segments. The segments in one file form a *shard*, which a task searches
segment by segment using a single copy of the query phrases.

A word is a run of digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    shiftright,
    size,
    translate,
)

from seismark.llm.batches import (
    BATCH_BYTES,
    TextBuffer,
    sizes_to_offsets,
    split_by_size,
    select_document_texts,
    in_small_batches,
    map_slices,
    concat_ranges,
    runs,
)
from seismark.operators.materialize import (
    broadcast_if_small,
    prepare_join_side,
    materialize_with_metrics,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Query items are searched in blocks of about this many words to bound memory per task.
BLOCK_WORDS = 500_000
CANDIDATE_BATCH_SIZE = 1 << 20

# Each term row stores the term's positions in the segment as 32-bit deltas. One row per segment has
# a null term and lists the segment's document IDs and word counts.
POSTINGS_SCHEMA = (
    "segment long, term string, gaps binary, doc_ids array<long>, doc_words array<long>"
)

# A segment's ID is the ID of its first row; the bits above these identify the task that wrote it.
_ROW_BITS = 33
# Sentinel segment ID for a block's query items, so that they sort before every real segment.
_ITEMS = -1

_IS_WORD_BYTE = np.array([value > 127 or chr(value).isalnum() for value in range(256)])
_MATCHES_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "item", "item_start", "start", "end"), pa.int64())
)


def words(text_col: str) -> Column:
    """Split a text column into words using the index's tokenization rules."""
    lowered = translate(col(text_col), string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(coalesce(lowered, lit("")), lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index of a corpus, built once and reusable for any number of test sets."""

    postings: DataFrame

    @staticmethod
    @in_small_batches
    def build(
        docs: DataFrame, path: str, segment_bytes: int = BATCH_BYTES
    ) -> PhraseIndex:
        """Index every word of every ``text`` into the new directory ``path``, without a shuffle.

        Each segment is a slice of one Arrow batch, so ``segment_bytes`` can only reduce its size.
        """
        rows = select_document_texts(docs).withColumn(
            "row", monotonically_increasing_id()
        )
        postings = map_slices(rows, _build_postings, POSTINGS_SCHEMA, segment_bytes)
        options = {
            "parquet.enable.dictionary": "false",
            "parquet.compression.codec.zstd.level": "1",
        }
        postings.write.options(**options).parquet(path, compression="zstd")
        return PhraseIndex.open(docs.sparkSession, path)

    @staticmethod
    def open(spark: SparkSession, path: str) -> PhraseIndex:
        """Load the index stored at ``path``."""
        return PhraseIndex(spark.read.schema(POSTINGS_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for each indexed row, including rows without words."""
        exploded_docs = inline(arrays_zip("doc_ids", "doc_words"))
        return self.postings.select(exploded_docs.alias("doc_id", "n_words"))

    def search(
        self,
        items: DataFrame,
        window_words: int | None = None,
        slop: int = 0,
        block_words: int = BLOCK_WORDS,
    ) -> DataFrame:
        """Find every occurrence of the query items' phrases.

        Args:
            items: Rows of ``item_id`` and ``text``. An item without words matches nothing.
            window_words: Size of the sliding window that splits an item into phrases. A shorter
                item is a single phrase, as is every item by default.
            slop: Maximum total number of extra words between the words of a phrase. The words must
                appear in order, and the shortest match from each start position is returned.
            block_words: Approximate number of item words per task. Does not affect the results.

        Returns:
            ``doc_id``, ``item_id``, ``item_start`` (the phrase's first occurrence in the item), and
            the match's ``start`` and ``end`` (exclusive) in the document. Positions are zero-based
            word offsets. Duplicate documents or items produce duplicate matches.
        """
        if slop < 0 or (window_words is not None and window_words < 1):
            raise ValueError(
                "slop must not be negative, and window_words must be positive"
            )
        items, metrics = materialize_with_metrics(
            items.filter(col("item_id").isNotNull()).select(
                monotonically_increasing_id().alias("item"),
                "item_id",
                words("text").alias("words"),
            ),
            words=F.sum(size("words")),
            word_bytes=expr(
                "sum(64 + 16L * size(words) + octet_length(array_join(words, '')))"
            ),
            id_bytes=expr("sum(64 + octet_length(string(item_id)))"),
        )
        num_blocks = (metrics["words"] or 0) // block_words + 1
        num_shards = max(len(self.postings.inputFiles()), 1)
        item_blocks = items.selectExpr(
            f"int(pmod(xxhash64(item), {num_blocks})) AS block", "item", "words"
        )

        # Words are never empty, so the empty term can be the join key for a segment's document list.
        terms = item_blocks.selectExpr(
            "block", "explode(array_append(words, '')) AS term"
        ).distinct()
        matched_postings = (
            self.postings.fillna("", "term")
            .join(prepare_join_side(terms, octet_length("term") + 64), "term")
            .withColumn(
                "shard", (shiftright("segment", _ROW_BITS) % num_shards).cast("int")
            )
        )
        shard_queries = (
            items.sparkSession.range(num_shards)
            .selectExpr(
                "int(id) AS shard", f"explode(sequence(0, {num_blocks - 1})) AS block"
            )
            .join(broadcast_if_small(item_blocks, metrics["word_bytes"] or 0), "block")
            .withColumn("segment", lit(_ITEMS))
        )

        def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (*_, segment), rows in runs(batches, "shard", "block", "segment"):
                if segment == _ITEMS:
                    phrases = _PhraseBlock(rows, window_words)
                else:
                    yield from _search_segment(rows, phrases, slop)

        matches = (
            matched_postings.unionByName(shard_queries, allowMissingColumns=True)
            .repartitionById(num_shards, "shard")
            .sortWithinPartitions("shard", "block", "segment")
            .mapInArrow(
                search_shard,
                ", ".join(f"{name} long" for name in _MATCHES_SCHEMA.names),
            )
        )
        item_id_lookup = broadcast_if_small(
            items.select("item", "item_id"), metrics["id_bytes"] or 0
        )
        return matches.join(item_id_lookup, "item").select(
            "doc_id", "item_id", "item_start", "start", "end"
        )


def _build_postings(batch: pa.RecordBatch) -> dict:
    """Build the posting list rows and the document list row for one segment."""
    tokens, doc_offsets = TextBuffer.of(batch["text"]).lower().words(_IS_WORD_BYTE)
    encoded = tokens.to_arrow().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    term_offsets = sizes_to_offsets(np.bincount(term_ids))
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[term_offsets[:-1]] = positions[term_offsets[:-1]]

    def append_null(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([values, pa.nulls(1, values.type)])

    def place_in_last_row(values: np.ndarray) -> pa.Array:
        list_type = pa.list_(pa.int64())
        return pa.concat_arrays(
            [pa.nulls(len(term_offsets) - 1, list_type), pa.array([values], list_type)]
        )

    return {
        "segment": np.full(len(term_offsets), batch["row"][0].as_py()),
        "term": append_null(encoded.dictionary.cast(pa.string())),
        "gaps": append_null(
            TextBuffer(gaps.view(np.uint8), 4 * term_offsets).to_arrow()
        ),
        "doc_ids": place_in_last_row(batch["doc_id"].to_numpy()),
        "doc_words": place_in_last_row(np.diff(doc_offsets)),
    }


class _PostingLists:
    """A subset of a segment's posting lists, as one sorted array of ``term << 32 | position``."""

    def __init__(self, gaps: pa.Array):
        packed = TextBuffer.of(gaps)
        self.bounds = packed.bounds // 4
        self.sizes = np.diff(self.bounds)
        prefix_sums = sizes_to_offsets(packed.data.view("<u4"))
        base = (np.arange(len(self.sizes)) << 32) - prefix_sums[self.bounds[:-1]]
        self.keys = np.append(
            prefix_sums[1:] + np.repeat(base, self.sizes), len(self.sizes) << 32
        )

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of ``terms``."""
        return (
            self.keys[concat_ranges(self.bounds[terms], self.sizes[terms])] & 0xFFFFFFFF
        )

    def seek(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or >= 2 ** 32 if none."""
        base = terms << 32
        return self.keys[np.searchsorted(self.keys, base + positions)] - base


class _PhraseBlock:
    """The phrases of a block of query items, dictionary-encoded against ``vocabulary``.

    ``by_length`` has one entry per phrase length, holding each phrase's item, the offset of its
    first occurrence in that item, and its word IDs.
    """

    def __init__(self, items: pa.Table, window_words: int | None):
        word_lists = items["words"].combine_chunks()
        encoded = word_lists.flatten().dictionary_encode()
        word_counts = word_lists.value_lengths().to_numpy()
        phrase_lengths = (
            np.minimum(word_counts, window_words) if window_words else word_counts
        )
        item_keys = items["item"].to_numpy()
        offsets = sizes_to_offsets(word_counts)

        self.vocabulary = encoded.dictionary
        self.by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for length in np.unique(phrase_lengths[phrase_lengths > 0]):
            selected = np.flatnonzero(phrase_lengths == length).astype(np.int32)
            phrase_counts = word_counts[selected] - length + 1
            item_idx = np.repeat(selected, phrase_counts)
            starts = concat_ranges(offsets[selected], phrase_counts)
            windows = sliding_window_view(encoded.indices.to_numpy(), length)
            phrases = np.column_stack([item_idx, windows[starts]])
            _, unique_idx = np.unique(
                phrases.view(f"V{phrases[0].nbytes}").ravel(), return_index=True
            )
            item_idx = item_idx[unique_idx]
            starts = starts[unique_idx]
            self.by_length.append(
                (item_keys[item_idx], starts - offsets[item_idx], windows[starts])
            )


def _search_segment(
    segment: pa.Table, phrases: _PhraseBlock, slop: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matches for one block of query items in one segment."""
    postings = segment.filter(segment["gaps"].is_valid())
    if not len(postings):
        return
    posting_lists = _PostingLists(postings["gaps"].combine_chunks())
    doc_ids = pc.list_flatten(segment["doc_ids"]).to_numpy()
    doc_offsets = sizes_to_offsets(pc.list_flatten(segment["doc_words"]).to_numpy())
    word_to_term = (
        pc.index_in(phrases.vocabulary, postings["term"]).fill_null(-1).to_numpy()
    )

    for item, item_start, word_ids in phrases.by_length:
        matchable = np.flatnonzero((word_to_term >= 0)[word_ids].all(axis=1))
        item = item[matchable]
        item_start = item_start[matchable]
        terms = word_to_term[word_ids[matchable]]
        candidate_counts = posting_lists.sizes[terms].min(axis=1) * (slop + 1)
        for chunk in split_by_size(candidate_counts, CANDIDATE_BATCH_SIZE):
            phrase_idx, start, end = _intersect_postings(
                posting_lists, terms[chunk].astype(np.int64), slop
            )
            doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
            span = start - doc_offsets[doc_idx], end - doc_offsets[doc_idx]
            columns = [
                doc_ids[doc_idx],
                item[chunk][phrase_idx],
                item_start[chunk][phrase_idx],
                *span,
            ]
            yield pa.record_batch(columns, _MATCHES_SCHEMA).filter(
                end <= doc_offsets[doc_idx + 1]
            )


def _intersect_postings(
    posting_lists: _PostingLists, terms: np.ndarray, slop: int
) -> tuple[np.ndarray, ...]:
    """Return the phrase index (a row of ``terms``), start and end of each match."""
    by_rarity = np.argsort(posting_lists.sizes[terms], axis=1, kind="stable")

    # Generate candidate starts from the rarest term's positions, minus its offset in the phrase.
    rarest = terms[np.arange(len(terms)), by_rarity[:, 0]]
    phrase_idx = np.repeat(np.arange(len(terms)), posting_lists.sizes[rarest])
    starts = (posting_lists.positions(rarest) - by_rarity[phrase_idx, 0])[
        :, None
    ] - np.arange(slop + 1)
    candidates = np.sort((phrase_idx[:, None] << 32 | starts)[starts >= 0])
    phrase_idx, start = np.divmod(
        candidates[np.diff(candidates, prepend=-1) > 0], 1 << 32
    )

    for offsets in by_rarity.T[1:]:
        expected = start + offsets[phrase_idx]
        within_slop = (
            posting_lists.seek(terms[phrase_idx, offsets[phrase_idx]], expected)
            <= expected + slop
        )
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
    if not slop:
        return phrase_idx, start, start + terms.shape[1]

    # Every word is within slop of its expected position. Scan forward to verify the word order.
    end = start
    for offset in range(terms.shape[1]):
        end = posting_lists.seek(terms[phrase_idx, offset], end) + 1
        within_slop = end <= start + offset + 1 + (slop if offset else 0)
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
        end = end[within_slop]
    return phrase_idx, start, end
