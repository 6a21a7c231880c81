"""Near-duplicate detection and clustering with MinHash and locality-sensitive hashing (LSH).

Each of many universal hash functions permutes the shingles, and the signature stores the minimum
under each. The fraction of positions at which two signatures match estimates the Jaccard similarity
of the shingle sets. Documents that match on an entire band are candidates, and a candidate pair
becomes an edge in the duplicate graph if its exact Jaccard similarity is at least the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
)
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from seismark.llm.batches import (
    IS_WHITESPACE,
    TextBuffer,
    sizes_to_offsets,
    select_document_texts,
    hash_pairs,
    select_with_id,
    in_small_batches,
    map_slices,
    concat_ranges,
    slice_batches,
    utf8,
)
from seismark.llm.selection import prepare_id_join, with_component_ids
from seismark.operators.materialize import materialize, temporary_checkpoints

THRESHOLD = 0.8
# Approximate document and byte limits for each side of a tile; whichever is reached first applies.
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 4 << 20

_COLUMNS_AT_ONCE = 4096


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash signatures and LSH bucket keys.

    With the defaults, a pair with similarity 0.8 shares a band with probability 0.998.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace, with A-Z
    lowercased. A shorter text forms a single shingle, so texts without words match each other and
    nothing else.
    """

    shingle_words: int = 5
    bands: int = 20
    band_rows: int = 6
    seed: int = 0

    def shingles(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of every shingle and the offsets of each text's shingles."""
        words, text_offsets = texts.lower().words(~IS_WHITESPACE)
        word_counts = np.diff(text_offsets)
        padding = np.maximum(self.shingle_words - word_counts, 0)
        padded = np.insert(words.hashes(), np.repeat(text_offsets[1:], padding), 0)
        hashes = np.ones(len(padded) - self.shingle_words + 1, np.uint64)
        for offset in range(self.shingle_words):
            hashes = hash_pairs(hashes, padded[offset : offset + len(hashes)])
        counts = word_counts + padding - self.shingle_words + 1
        return hashes[
            concat_ranges(sizes_to_offsets(word_counts + padding)[:-1], counts)
        ], sizes_to_offsets(counts)

    def sign(self, texts: TextBuffer) -> np.ndarray:
        """Return one row of 32-bit MinHash values per text, using multiply-add-shift hashing."""
        shingles, offsets = self.shingles(texts)
        hash_params = np.random.PCG64(self.seed).random_raw(
            (self.bands * self.band_rows, 2)
        )
        signatures = np.empty((len(offsets) - 1, len(hash_params)), ">u4")
        permuted = np.empty_like(shingles)
        for i, (multiplier, addend) in enumerate(hash_params):
            np.multiply(shingles, multiplier | np.uint64(1), out=permuted)
            permuted += addend
            signatures[:, i] = np.minimum.reduceat(permuted, offsets[:-1]) >> np.uint64(
                32
            )
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per band of each signature."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = hash_pairs(
                keys, signatures[:, row :: self.band_rows].astype(np.uint64)
            )
        return keys.view(np.int64)

    def jaccard(self, texts: TextBuffer, probes: np.ndarray) -> np.ndarray:
        """Return exact Jaccard similarities of the texts at ``probes`` (rows) to all texts (columns)."""
        shingles, offsets = self.shingles(texts)
        num_texts = len(offsets) - 1
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        text_idx = np.repeat(np.arange(num_texts), np.diff(offsets))[order]
        is_new = np.append(True, shingles[1:] != shingles[:-1])
        is_distinct = is_new | (np.diff(text_idx, prepend=-1) != 0)
        text_idx = text_idx[is_distinct]
        is_new = is_new[is_distinct]
        set_sizes = np.bincount(text_idx, minlength=num_texts)

        # Intersection sizes are dot products of incidence rows, over shingles found in multiple texts.
        is_shared = ~(is_new & np.append(is_new[1:], True))
        text_idx = text_idx[is_shared]
        col_idx = np.cumsum(is_new[is_shared]) - 1
        intersections = np.zeros((len(probes), num_texts))
        splits = np.flatnonzero(np.diff(col_idx // _COLUMNS_AT_ONCE)) + 1
        for rows, columns in zip(
            np.split(text_idx, splits), np.split(col_idx % _COLUMNS_AT_ONCE, splits)
        ):
            incidence = np.zeros((num_texts, columns.max(initial=0) + 1), np.float32)
            incidence[rows, columns] = 1
            intersections += incidence[probes] @ incidence.T
        intersections[np.arange(len(probes)), probes] = set_sizes[probes]
        return intersections / (set_sizes[probes, None] + set_sizes - intersections)


def compute_fingerprints(docs: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """Return each row's ``doc_id``, ``signature``, LSH ``buckets``, ``content`` hash and ``n_bytes``."""

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        texts = TextBuffer.of(batch["text"])
        signatures = hasher.sign(texts)
        return {
            "doc_id": batch["doc_id"],
            "signature": _serialize_signatures(signatures),
            "buckets": list(hasher.buckets(signatures)),
            "content": texts.hashes().view(np.int64),
            "n_bytes": np.diff(texts.bounds),
        }

    schema = (
        "doc_id long, signature binary, buckets array<long>, content long, n_bytes long"
    )
    return map_slices(select_document_texts(docs), fingerprint_batch, schema)


def compare_texts(
    rows: DataFrame, other_cols: Sequence[str], hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Estimate the similarity between each row's ``text`` and its values in ``other_cols``.

    Each of these columns, including ``text``, is replaced by ``<name>_signature``.
    ``<other>_likeness`` is the fraction of positions at which that column's signature matches the
    signature of ``text``, which estimates their Jaccard similarity.
    """
    text_cols = ["text", *other_cols]
    added_fields = {f"{name}_signature": BinaryType() for name in text_cols}
    added_fields |= {f"{name}_likeness": DoubleType() for name in other_cols}
    passthrough_schema = rows.drop(*text_cols, *added_fields).schema

    def compare_batch(batch: pa.RecordBatch) -> dict:
        texts = pa.concat_arrays(
            [batch[name] for name in text_cols]
        ).dictionary_encode()
        all_sigs = hasher.sign(TextBuffer.of(texts.dictionary))[
            texts.indices.to_numpy()
        ]
        text_sigs, *other_sigs = signatures = np.split(all_sigs, len(text_cols))
        results = [
            *map(_serialize_signatures, signatures),
            *((text_sigs == sigs).mean(axis=1) for sigs in other_sigs),
        ]
        return {name: batch[name] for name in passthrough_schema.names} | dict(
            zip(added_fields, results)
        )

    schema = StructType(
        [*passthrough_schema, *(StructField(*field) for field in added_fields.items())]
    )
    return map_slices(
        rows.withColumns({n: utf8(col(n)) for n in text_cols}), compare_batch, schema
    )


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Return every ``doc_id`` with its cluster ID as ``class_id``; see :func:`duplicates`."""
    clusters = select_with_id(docs, "doc_id").join(
        duplicates(docs, threshold, hasher), "doc_id", "left"
    )
    return clusters.withColumn("class_id", coalesce("class_id", "doc_id"))


@in_small_batches
def duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Return each ``doc_id`` connected to a smaller ID, with its cluster's minimum as ``class_id``.

    The clusters are the same as if every candidate pair were verified, but the pairs are never
    enumerated. Exact duplicates are collapsed first. Each document is then compared with the
    lowest-ID document that shares any of its buckets, which resolves a group of near duplicates in
    linear time. Finally, in buckets that still span multiple clusters, members outside the largest
    cluster are compared with all other members.

    Rows with the same ID are treated as one document; if their texts differ, one of them is used.
    """
    with temporary_checkpoints(docs.sparkSession) as retain:
        duplicate_ids = retain(
            _assign_clusters(docs, threshold, hasher).filter("class_id < doc_id")
        )
    return prepare_id_join(duplicate_ids)


def _serialize_signatures(signatures: np.ndarray) -> pa.Array:
    return pa.array([signature.tobytes() for signature in signatures], pa.binary())


def _assign_clusters(docs: DataFrame, threshold: float, hasher: MinHasher) -> DataFrame:
    fingerprints = materialize(compute_fingerprints(docs, hasher).drop("signature"))
    exact_duplicates = _find_exact_duplicates(fingerprints)
    bucket_entries = fingerprints.join(
        exact_duplicates, "doc_id", "left_anti"
    ).selectExpr("doc_id", "n_bytes", "explode(buckets) AS group")
    shared_buckets = prepare_id_join(
        bucket_entries.groupBy("group").count().filter("count > 1").drop("count")
    )
    members = materialize(bucket_entries.join(shared_buckets, "group").distinct())

    edges = _verify_candidates(
        docs, _group_by_first_neighbour(members), threshold, hasher
    )
    clustered = with_component_ids(
        members.withColumn("node", col("doc_id")), edges, "class_id"
    )
    edges = edges.union(
        _verify_candidates(
            docs, _find_multi_cluster_buckets(clustered), threshold, hasher
        )
    )

    connected_ids = edges.selectExpr("explode(array(a, b)) AS doc_id").distinct()
    nodes = connected_ids.withColumn("node", col("doc_id")).unionByName(
        exact_duplicates
    )
    return with_component_ids(nodes, edges, "class_id")


def _find_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the same text as a smaller ID, with the smallest as ``node``."""
    # Extend the content hash with the first bucket key so that collisions don't merge different texts.
    content_keys = fingerprints.groupBy("doc_id").agg(
        expr("max((content, buckets[0])) AS content")
    )
    canonical = content_keys.groupBy("content").agg(
        F.min("doc_id").alias("node"), expr("count(*) n")
    )
    exact_duplicates = content_keys.join(
        prepare_id_join(canonical.filter("n > 1")), "content"
    ).filter("doc_id != node")
    return prepare_id_join(exact_duplicates.select("doc_id", "node"))


def _group_by_first_neighbour(members: DataFrame) -> DataFrame:
    """Group documents by the smallest ID in any of their buckets, using that ID as the probe."""
    bucket_min_ids = prepare_id_join(
        members.groupBy("group").agg(F.min("doc_id").alias("leader"))
    )
    candidates = (
        members.join(bucket_min_ids, "group")
        .filter("doc_id != leader")
        .groupBy("doc_id", "n_bytes")
        .agg(F.min("leader").alias("group"), lit(False).alias("is_probe"))
    )
    probes = candidates.groupBy("group").agg(F.max("n_bytes").alias("n_bytes"))
    return candidates.unionByName(
        probes.selectExpr("*", "group AS doc_id", "true AS is_probe")
    )


def _find_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, marking those outside the largest cluster as probes."""
    multi_cluster_buckets = (
        members.groupBy("group", "class_id")
        .count()
        .groupBy("group")
        .agg(
            expr("max((count, class_id)).class_id AS largest"),
            count("*").alias("classes"),
        )
        .filter("classes > 1")
    )
    return members.join(prepare_id_join(multi_cluster_buckets), "group").selectExpr(
        "group", "doc_id", "n_bytes", "class_id != largest AS is_probe"
    )


def _verify_candidates(
    docs: DataFrame, members: DataFrame, threshold: float, hasher: MinHasher
) -> DataFrame:
    """Return edges ``(a, b)`` connecting each probe to the group members that meet the threshold.

    Each group's probe-by-member comparison matrix is split into tiles to bound the work per task.
    """

    def count_blocks(condition: Column) -> Column:
        weight = greatest(col("n_bytes") / BLOCK_BYTES, lit(1 / BLOCK_DOCUMENTS))
        return ceil(F.sum(when(condition, least(weight, lit(1)))))

    members = materialize(members)
    grid_shapes = members.groupBy("group").agg(
        count_blocks(col("is_probe")).alias("height"),
        count_blocks(lit(True)).alias("width"),
    )
    tile_expr = """explode(array_union(
        transform(sequence(0, height - 1), y -> y * width + pmod(xxhash64(doc_id), width)),
        transform(IF(is_probe, sequence(0, width - 1), array()),
            x -> pmod(xxhash64(doc_id), height) * width + x))) AS tile"""
    members_with_shape = members.join(prepare_id_join(grid_shapes), "group")
    tile_assignments = members_with_shape.selectExpr(
        "doc_id", "is_probe", "group", tile_expr
    )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        by_tile = groupby(rows, itemgetter("group", "tile"))
        edges = (
            edge
            for _, tile in by_tile
            for edge in _link_similar_pairs(tile, threshold, hasher)
        )
        for edge_batch in batched(edges, 10_000):
            yield pa.record_batch(dict(zip("ab", zip(*edge_batch))))

    return materialize(
        select_document_texts(docs)
        .join(prepare_id_join(tile_assignments), "doc_id")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "doc_id", "text")
        .mapInArrow(verify_tiles, "a long, b long")
    )


def _link_similar_pairs(
    tile: Iterable[dict], threshold: float, hasher: MinHasher
) -> list[tuple[int, int]]:
    """Return edges that transitively connect a tile's similar pairs, at most one per document."""
    rows = list({row["doc_id"]: row for row in tile}.values())
    probes = np.flatnonzero([row["is_probe"] for row in rows])
    texts = TextBuffer.of(pa.array([row["text"] for row in rows]))
    probe_idx, right = np.nonzero(hasher.jaccard(texts, probes) >= threshold)
    left, root = probes[probe_idx], np.arange(len(rows))
    while (root[left] != root[right]).any():
        min_root = np.minimum(root[left], root[right])
        np.minimum.at(root, np.concatenate([left, right]), np.tile(min_root, 2))
        root = root[root]
    return [
        (row["doc_id"], rows[r]["doc_id"])
        for row, r in zip(rows, root)
        if rows[r] is not row
    ]
