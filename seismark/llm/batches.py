"""Helpers for processing Arrow batches of text with NumPy in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import wraps
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from seismark.session import borrowed_setting

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def utf8(text: Column) -> Column:
    """Encode text as UTF-8, treating null as empty and replacing invalid sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text.cast("string")), lit("")).cast("binary")


def select_with_id(df: DataFrame, id_col: str, **columns: Column) -> DataFrame:
    """Select ``id_col`` as a long plus the given columns, dropping rows with a null id."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.filter(col(id_col).isNotNull()).select(
        col(id_col).cast("long").alias(id_col), *aliased_cols
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 encoded ``text``."""
    return select_with_id(docs, "doc_id", text=utf8(col("text")))


def in_small_batches[**P, T](func: Callable[P, T]) -> Callable[P, T]:
    """Limit Arrow batches to ``BATCH_BYTES`` for the jobs that the decorated function runs.

    Spark's default batches hold tens of megabytes of text, and an executor keeps several copies
    of each in off-heap memory.
    """

    @wraps(func)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
        with borrowed_setting(df.sparkSession, conf_key, BATCH_BYTES):
            return func(*args, **kwargs)

    return wrapper


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices that total less than ``limit``, excluding their last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    split_points = [
        *np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(),
        len(sizes),
    ]
    return (slice(start, end) for start, end in pairwise(split_points))


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system.

    Python workers are reused across tasks and would otherwise retain their peak memory usage in
    every later stage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``limit`` bytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from (batch[row_slice] for row_slice in split_by_size(sizes, limit))
    release_memory()


def runs(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[list[int], pa.Table]]:
    """Group consecutive rows by the integer ``key_cols``, yielding each key with its rows."""

    def split_by_key() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in key_cols])
            split_points = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
                yield keys[start].tolist(), batch[start:end]

    for key, group in groupby(split_by_key(), itemgetter(0)):
        yield key, pa.Table.from_batches([batch_slice for _, batch_slice in group])
    release_memory()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: StructType | str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to each batch slice of ``df``."""
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch)) for batch in slice_batches(batches, limit)
        ),
        schema,
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def translate_bytes(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute ``table[data]`` for a 256-byte lookup table, without upcasting data to 64 bits."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into one 64-bit hash."""
    # Odd multipliers from the SplitMix64 generator.
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


@dataclass(frozen=True)
class TextBuffer:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(column: pa.Array) -> TextBuffer:
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        return TextBuffer(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def to_arrow(self) -> pa.Array:
        """Return the strings as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the strings, returning distinct ``bytes`` and each string's index."""
        encoded = self.to_arrow().dictionary_encode()
        return (
            encoded.dictionary.to_numpy(zero_copy_only=False),
            encoded.indices.to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each string."""
        strings, indices = self.distinct()
        return np.fromiter(
            map(xxh3_64_intdigest, strings), np.uint64, len(strings)
        ).take(indices)

    def lower(self) -> TextBuffer:
        """Return the strings with ASCII letters lowercased."""
        return TextBuffer(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def words(self, class_table: np.ndarray) -> tuple[TextBuffer, np.ndarray]:
        """Tokenize the strings, returning all words and each string's offsets into them.

        ``class_table`` maps each byte value to a character class. A word is a run of bytes in the
        same non-zero class.
        """
        byte_classes = translate_bytes(class_table, self.data)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        in_word = byte_classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        words = TextBuffer(self.data[in_word], sizes_to_offsets(ends - starts))
        return words, np.searchsorted(starts, self.bounds)
