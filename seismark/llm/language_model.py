"""Per-language text likelihoods, using naive Bayes over hashed byte trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, regexp_extract, when

from seismark.llm.batches import (
    TextBuffer,
    in_small_batches,
    map_slices,
    slice_batches,
    segment_sum,
    utf8,
)

UNDETERMINED = "und"
BUCKET_BITS = 16
# Fit this many languages per pass to cap each task's count array at 128 MiB.
LANGUAGES_PER_BLOCK = 255
# Probability mass spread uniformly over all buckets, so unseen trigrams have nonzero probability.
SMOOTHING_WEIGHT = 0.02

# Lowercase ASCII letters, preserve non-ASCII bytes, and map everything else to a space.
_CASE_FOLD_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()


def language_code(tag: Column) -> Column:
    """Extract the lowercase language code from a tag such as ``en-GB``, or null if it has none."""
    code = regexp_extract(lower(tag.cast("string")), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return when(~code.isin("", UNDETERMINED), code)


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with one row of trigram log probabilities per language.

    The last language is ``und``, which has a uniform trigram distribution. It scores highest when
    a text resembles none of the trained languages.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @staticmethod
    @in_small_batches
    def fit(docs_df: DataFrame) -> LanguageModel:
        """Fit the model on ``text`` trigram counts per ``lang``, ignoring unlabelled rows.

        Every language is included, however rare, and adds 256 KiB to the model.
        """
        training_df = docs_df.select(
            language_code(col("lang")).alias("lang"), utf8(col("text")).alias("text")
        )
        languages = sorted(
            row.lang for row in training_df.select("lang").dropna().distinct().collect()
        )
        blocks = [
            _fit_language_block(training_df, block)
            for block in batched(languages, LANGUAGES_PER_BLOCK)
        ]
        uniform = np.full((1, 1 << BUCKET_BITS), -np.log(1 << BUCKET_BITS), np.float32)
        return LanguageModel(
            (*languages, UNDETERMINED), np.concatenate([*blocks, uniform])
        )

    def likelihoods(self, df: DataFrame) -> DataFrame:
        """Replace the binary ``text`` column with its ``letters`` count and ``log_likelihoods``."""
        broadcast_log_probs = df.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )
        passthrough_schema = df.drop("text").schema

        def score_batch(batch: pa.RecordBatch) -> dict:
            buckets, offsets = _hash_trigrams(TextBuffer.of(batch["text"]))
            sums = [
                segment_sum(row.take(buckets), offsets, np.float64)
                for row in broadcast_log_probs.value
            ]
            return {
                **{name: batch[name] for name in passthrough_schema.names},
                "letters": np.diff(offsets),
                # Each letter appears in three trigrams, so divide by 3 to count it only once.
                "log_likelihoods": list(np.column_stack(sums) / 3),
            }

        schema = (
            f"{passthrough_schema.toDDL()}, letters long, log_likelihoods array<double>"
        )
        return map_slices(df, score_batch, schema)


def _fit_language_block(df: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Compute one row of trigram log probabilities per language. ``languages`` must be sorted."""
    num_cells = len(languages) << BUCKET_BITS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in slice_batches(batches):
            buckets, offsets = _hash_trigrams(TextBuffer.of(batch["text"]))
            lang_indices = np.searchsorted(languages, batch["lang"].to_pylist())
            np.add.at(
                counts,
                np.repeat(lang_indices << BUCKET_BITS, np.diff(offsets)) + buckets,
                1,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "grams": counts[counts > 0]}
        )

    partial_counts_df = df.filter(col("lang").isin(*languages)).mapInArrow(
        count_trigrams, "cell long, grams long"
    )
    cell_indices, cell_counts = (
        partial_counts_df.groupBy("cell").sum("grams").toArrow().columns
    )
    counts = np.bincount(
        cell_indices.to_numpy(), cell_counts.to_numpy(), num_cells
    ).reshape(-1, 1 << BUCKET_BITS)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.log(
        (1 - SMOOTHING_WEIGHT) * frequencies + SMOOTHING_WEIGHT / frequencies.shape[1]
    ).astype(np.float32)


def _hash_trigrams(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and the per-text offsets."""
    case_folded = np.frombuffer(
        texts.data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
    )
    padded = np.insert(case_folded, texts.bounds, ord(" ")).astype(np.uint32)
    letter_positions = np.flatnonzero(padded[1:-1] != ord(" "))
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]).take(
        letter_positions
    )
    # Knuth's multiplicative hash.
    buckets = trigrams * np.uint32(2654435761) >> (32 - BUCKET_BITS)
    starts = texts.bounds + np.arange(len(texts.bounds))
    return buckets.astype(np.int64), np.searchsorted(letter_positions, starts)
