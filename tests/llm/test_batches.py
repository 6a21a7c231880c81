"""Tests for splitting text into size-bounded batches, slices and words."""

from __future__ import annotations

from itertools import groupby, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seismark.llm.batches import (
    BATCH_BYTES,
    IS_WHITESPACE,
    TextBuffer,
    in_small_batches,
    runs,
    slice_batches,
)


@settings(deadline=None)
@given(st.lists(st.text(" \n\taé")), st.integers(1, 20))
def test_slicing_preserves_rows_and_word_boundaries(texts, max_bytes):
    actual = []
    for batch in slice_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], max_bytes
    ):
        assert (
            sum(len(text.encode()) for text in batch["text"].to_pylist()[:-1])
            < max_bytes
        )
        words, row_offsets = TextBuffer.of(batch["text"]).words(~IS_WHITESPACE)
        actual += [
            words.to_arrow()[start:end].to_pylist()
            for start, end in pairwise(row_offsets)
        ]
    assert actual == [text.encode().split() for text in texts]


@settings(deadline=None)
@given(st.lists(st.lists(st.tuples(st.integers(-1, 0), st.integers(0, 1)))))
def test_runs_are_independent_of_batch_boundaries(chunks):
    schema = pa.schema({"a": pa.int32(), "b": pa.int64()})
    batches = [
        pa.record_batch([[a for a, _ in c], [b for _, b in c]], schema) for c in chunks
    ]
    expected = [(list(key), len(list(run))) for key, run in groupby(sum(chunks, []))]
    assert [(key, len(rows)) for key, rows in runs(batches, "a", "b")] == expected


def test_in_small_batches_limits_batch_size_and_restores_session_conf(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    @in_small_batches
    def get_max_batch_size(df):
        return max(
            row.size for row in df.mapInArrow(get_batch_sizes, "size long").collect()
        )

    original_conf = spark.conf.getAll
    texts_df = spark.range(3000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )
    assert get_max_batch_size(df=texts_df) < 1.1 * BATCH_BYTES
    assert spark.conf.getAll == original_conf
