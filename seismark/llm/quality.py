"""Quality selection by importance resampling (Xie et al., 2023).

Two generative models over hashed n-grams are fitted, one to text of the target quality and one to
the raw corpus. A document's importance weight is its likelihood ratio. Adding Gumbel noise to the
log weights and keeping the top k samples k documents by weight, without replacement.

The features are unigrams and bigrams of tokens and of token shapes (case, character class, length
and whether the token repeats the previous one). Shapes generalize to words neither model has seen.

A cluster of exact or near duplicates counts as one text in each model. Otherwise a heavily
duplicated text would dominate the raw model, and its weight would fall with its duplicate count
regardless of its quality.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from seismark.llm.batches import (
    IS_WHITESPACE,
    TextBuffer,
    select_document_texts,
    hash_pairs,
    select_with_id,
    in_small_batches,
    map_slices,
    slice_batches,
    segment_sum,
)
from seismark.llm.minhash import duplicates
from seismark.llm.selection import prepare_id_join, filter_by_ids, exclude_ids
from seismark.operators.materialize import materialize_with_metrics

BUCKET_BITS = 16
# Pseudocount added to each bucket's observed and expected counts, shrinking their ratio toward 1.
PRIOR_PER_BUCKET = 20.0
# Minimum per-token weight (geometric mean) for a document to count as similar to the target.
MIN_TOKEN_WEIGHT = 0.75
# The search range for the k-th largest key is narrowed until a top-k of at most this size finds it.
SORTED_AT_MOST = 10_000

_IS_CAPITAL = np.array([bytes([value]).isupper() for value in range(256)])
# Character class of each byte: 0 whitespace, 1 letters and non-ASCII, 2 digits, 3 symbols.
_KINDS = np.select(
    [
        IS_WHITESPACE,
        [value > 127 or chr(value).isalpha() for value in range(256)],
        [chr(value).isdigit() for value in range(256)],
    ],
    [0, 1, 2],
    3,
).astype(np.uint8)


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target probability to raw probability for each n-gram hash bucket."""

    log_ratios: np.ndarray

    @staticmethod
    @in_small_batches
    def fit(
        target: DataFrame,
        raw: DataFrame,
        bucket_bits: int = BUCKET_BITS,
        copies: DataFrame | None = None,
    ) -> ImportanceModel:
        """Fit the model to the n-gram counts of both tables. With no target text, all ratios are 1.

        ``copies`` is the output of :func:`~seismark.llm.minhash.duplicates` for the documents. If
        given, each row's n-grams are weighted by the inverse of its cluster's size in that table.
        """
        target_counts, raw_counts = (
            _count_ngram_buckets(_with_group_sizes(docs, copies), bucket_bits)
            for docs in (target, raw)
        )
        raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
        expected_counts = target_counts.sum() * raw_probs
        target_probs = (
            raw_probs
            * (target_counts + PRIOR_PER_BUCKET)
            / (expected_counts + PRIOR_PER_BUCKET)
        )
        return ImportanceModel(np.log(target_probs / target_probs.sum() / raw_probs))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens`` and ``log_weight`` (0 if it has no tokens)."""
        log_ratios = self.log_ratios
        bucket_bits = len(self.log_ratios).bit_length() - 1

        def score_batch(batch: pa.RecordBatch) -> dict:
            buckets, offsets = hash_ngrams(TextBuffer.of(batch["text"]), bucket_bits)
            log_weights = segment_sum(
                log_ratios.take(buckets).sum(axis=0), offsets, np.float64
            )
            return {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "log_weight": log_weights,
            }

        schema = "doc_id long, n_tokens long, log_weight double"
        return map_slices(select_document_texts(docs), score_batch, schema)


@in_small_batches
def gumbel_top_k(
    weights: DataFrame, share: float | None = None, seed: int = 0
) -> DataFrame:
    """Sample the fraction ``share`` of the weighted documents, rounded up, without replacement.

    By default k is the number of documents similar to the target, so the sample is just large
    enough to hold all high-quality text.

    Adds each document's ``key`` (log weight plus Gumbel noise) and a ``selected`` flag. The noise
    comes from a hash of the seed and the ID, so ties are broken randomly and task retries are
    deterministic. A document without tokens has a null key and is neither counted nor selected.
    Rows with the same ID are deduplicated, keeping the highest weight.
    """
    if share is not None and not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    key = when(col("n_tokens") > 0, col("log_weight") - log(-log(uniform)))
    keyed, metrics = materialize_with_metrics(
        weights.groupBy("doc_id")
        .agg(
            F.max("n_tokens").alias("n_tokens"), F.max("log_weight").alias("log_weight")
        )
        .withColumn("key", key),
        size=count("key"),
        alike=count_if(
            try_divide("log_weight", "n_tokens") >= math.log(MIN_TOKEN_WEIGHT)
        ),
    )
    k = (
        metrics["alike"]
        if share is None
        else math.ceil(round(share * metrics["size"], 6))
    )
    threshold = (
        _kth_largest(keyed.select("key").dropna(), k, metrics["size"])
        if k
        else math.inf
    )
    return keyed.withColumn("selected", coalesce(col("key") >= threshold, lit(False)))


def resample_by_quality(
    docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 0
) -> DataFrame:
    """Sample ``docs`` with :func:`gumbel_top_k`, using those with ``quality`` label 1 as the target.

    Null labels and labels for documents not in ``docs`` are ignored. With no target documents, all
    weights are 1 and by default every document with tokens is selected. Duplicates count once when
    fitting the models, but each is scored and sampled independently.
    """
    target = filter_by_ids(docs, labels.filter(col("quality") == 1))
    model = ImportanceModel.fit(target, docs, copies=duplicates(docs))
    return gumbel_top_k(model.weigh(docs), share, seed)


def filter_by_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` selected by :func:`resample_by_quality`, unchanged."""
    return exclude_ids(
        docs, resample_by_quality(docs, labels, **options).filter("NOT selected")
    )


def hash_ngrams(texts: TextBuffer, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the four n-grams ending at each token, and per-text token offsets.

    A token is a run of letters, a run of digits or a run of symbols.
    """
    tokens, offsets = texts.words(_KINDS)
    text_starts = offsets[:-1][np.diff(offsets) > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 0
        return shifted

    token_hashes = tokens.hashes()
    first_byte = tokens.data[tokens.bounds[:-1]]
    last_byte = tokens.data[tokens.bounds[1:] - 1]
    shape = np.minimum(np.diff(tokens.bounds), 8) << 5 | _KINDS[first_byte] << 3
    shape |= (
        _IS_CAPITAL[first_byte] << 2
        | _IS_CAPITAL[last_byte] << 1
        | (token_hashes == lag(token_hashes))
    )
    shape = hash_pairs(shape.view(np.uint64), np.uint64(1))

    ngrams = [
        token_hashes,
        shape,
        *(hash_pairs(lag(unigrams), unigrams) for unigrams in (token_hashes, shape)),
    ]
    return (np.stack(ngrams) >> np.uint64(64 - bucket_bits)).view(np.int64), offsets


def _with_group_sizes(docs: DataFrame, copies: DataFrame | None) -> DataFrame:
    """Return each row's ``text`` and ``group_size``, the row count of its cluster in ``docs``."""
    texts = select_document_texts(docs)
    if copies is None:
        return texts.select("text", lit(1).alias("group_size"))
    members = select_with_id(docs, "doc_id").join(copies, "doc_id", "left")
    members = members.withColumn("class_id", coalesce("class_id", "doc_id"))
    cluster_sizes = prepare_id_join(
        members.groupBy("class_id").count().filter("count > 1")
    )
    sizes_by_doc = prepare_id_join(
        members.join(cluster_sizes, "class_id").select("doc_id", "count").distinct()
    )
    return texts.join(sizes_by_doc, "doc_id", "left").selectExpr(
        "text", "nvl(count, 1) AS group_size"
    )


def _count_ngram_buckets(texts: DataFrame, bucket_bits: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bucket_bits)
        for batch in slice_batches(batches):
            buckets, offsets = hash_ngrams(TextBuffer.of(batch["text"]), bucket_bits)
            token_weights = np.repeat(
                1 / batch["group_size"].to_numpy(), np.diff(offsets)
            )
            for feature_buckets in buckets:
                counts += np.bincount(feature_buckets, token_weights, len(counts))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "grams": counts[counts > 0]}
        )

    partial_counts = texts.mapInArrow(count_partition, "bucket long, grams double")
    bucket_ids, totals = partial_counts.groupBy("bucket").sum("grams").toArrow().columns
    return np.bincount(
        bucket_ids.to_numpy(), totals.to_numpy(), minlength=1 << bucket_bits
    )


def _kth_largest(keys: DataFrame, k: int, size: int) -> float:
    """Return the exact k-th largest of ``size`` keys, without a full sort or collecting k rows."""
    key, remaining = col("key"), keys
    while k > SORTED_AT_MOST:
        # Bracket the key with approximate quantiles on either side; the next pass uses only that range.
        quantile, relative_error = 1 - k / size, 1e-4
        probs = [
            max(quantile - 3 * relative_error - 2 / size, 0.0),
            min(quantile + 3 * relative_error + 2 / size, 1.0),
        ]
        low, high = remaining.approxQuantile("key", probs, relative_error)
        in_range = (key >= low) & (key < high)
        num_above, size = remaining.agg(
            count_if(key >= high), count_if(in_range)
        ).first()
        if num_above >= k:
            return high
        remaining = remaining.filter(in_range)
        k = k - num_above
    return remaining.orderBy(key.desc()).limit(k).agg(F.min(key)).first()[0]
