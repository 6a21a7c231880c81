"""Pack documents into training sequences by power-of-two decomposition.

A document of 2,600 tokens becomes sequences of 2,048, 512, 32 and 8 tokens. Sequences never span
documents or need padding, and each batch is drawn from a single length bucket
(Pouransari et al., 2024).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from seismark.llm.batches import (
    TextBuffer,
    sizes_to_offsets,
    select_document_texts,
    in_small_batches,
    map_slices,
)
from seismark.llm.tokenizer import broadcast_encoder
from seismark.operators.materialize import materialize

MAX_LENGTH = 2048
BATCH_TOKENS = 1 << 19
MAX_SHARD_BITS = 16

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_sequences(
    docs: DataFrame,
    end_id: int,
    max_length: int = MAX_LENGTH,
    batch_tokens: int = BATCH_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Build numbered sequences with :func:`decompose_documents`, then :func:`bucket_by_length`."""
    return bucket_by_length(
        decompose_documents(docs, end_id, max_length, tokenizer_path), batch_tokens
    )


def decompose_documents(
    docs: DataFrame,
    end_id: int,
    max_length: int = MAX_LENGTH,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the tokens into chunks, longest first.

    Each chunk has ``doc_id``, its ``start`` offset in the document, its ``length`` (a power of two
    up to ``max_length``), ``doc_tokens``, and the token ``ids`` as little-endian 32-bit integers.
    An empty document yields only ``end_id``. Duplicate rows produce duplicate chunks.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    chunk_sizes = max_length >> np.arange(max_length.bit_length())

    def decompose_batch(batch: pa.RecordBatch) -> dict:
        token_ids, doc_offsets = get_encoder().ids(TextBuffer.of(batch["text"]))
        token_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        doc_tokens = np.diff(doc_offsets) + 1

        chunk_counts = doc_tokens[:, None] // chunk_sizes
        chunk_counts[:, 1:] %= 2
        doc_idx = np.repeat(np.arange(len(batch)), chunk_counts.sum(axis=1))
        lengths = np.repeat(np.tile(chunk_sizes, len(batch)), chunk_counts.ravel())
        chunk_offsets = sizes_to_offsets(lengths)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": chunk_offsets[:-1] - sizes_to_offsets(doc_tokens)[doc_idx],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": TextBuffer(token_ids.view(np.uint8), 4 * chunk_offsets).to_arrow(),
        }

    return map_slices(select_document_texts(docs), decompose_batch, _PIECES_SCHEMA)


@in_small_batches
def bucket_by_length(
    chunks: DataFrame, batch_tokens: int = BATCH_TOKENS, seed: int = 0
) -> DataFrame:
    """Treat each chunk as one sequence and group sequences of equal length into batches.

    Adds ``sequence_id``, contiguous from 0 and ordered by ascending length, then by a shuffled
    order that depends only on the seed; ``bucket``, the base-2 logarithm of the length; and
    ``batch``, the index of the group of ``batch_tokens`` tokens within the bucket.

    To assign IDs, each bucket's shuffled order is split into shards, a few per shuffle partition.
    Only the shard sizes, at most ``2 ** MAX_SHARD_BITS`` per bucket, are prefix-summed and broadcast.
    """
    columns = chunks.columns
    num_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = xxhash64(lit(seed), "doc_id", "start")
    shard = shiftright(
        sort_key, 64 - min((2 * num_partitions).bit_length(), MAX_SHARD_BITS)
    )
    chunks = materialize(chunks).withColumn("_shard", shard)

    preceding_count = F.sum("count").over(Window.orderBy("length", "_shard")) - col(
        "count"
    )
    shard_offsets = (
        chunks.groupBy("length", "_shard")
        .count()
        .select("length", "_shard", preceding_count.alias("_first"))
        .withColumn("_bucket_first", F.min("_first").over(Window.partitionBy("length")))
    )
    shard_window = Window.partitionBy("length", "_shard").orderBy(
        sort_key, "doc_id", "start"
    )
    return (
        chunks.withColumn("_rank", row_number().over(shard_window) - 1)
        .join(broadcast(shard_offsets), ["length", "_shard"])
        .select(
            *columns,
            expr("_first + _rank AS sequence_id"),
            expr("bit_count(length - 1) AS bucket"),
            expr(
                f"(_first + _rank - _bucket_first) * length DIV {int(batch_tokens)} AS batch"
            ),
        )
    )
