"""Tests for SimHash and MinHash deduplication, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from seismark.llm import minhash, simhash
from seismark.llm.batches import TextBuffer
from seismark.operators.materialize import BROADCAST_BYTES_CONF
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_df,
    random_text,
    brute_force_connected_components,
    collect_sorted_rows,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return [
        b" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    ]


def simhash_of(text):
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles(text, 3) if shingle]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in bits))


def signed(bits):
    return bits - (bits >> 63 << 64)


def brute_force_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def jaccard(left, right):
    left = set(shingles(left, 5))
    right = set(shingles(right, 5))
    return len(left & right) / len(left | right)


@pytest.fixture(scope="module")
def texts():
    """Return edge-case texts, a large group of exact duplicates and chains of successive edits."""
    rng = random.Random(6)
    texts = [*EDGE_CASE_TEXTS, "ONE", *[random_text(rng, 50)] * 40]
    for _ in range(6):
        texts.append(random_text(rng, 400))
        texts += (
            replace_random_words(rng, texts[-1], rng.choice([1, 1, 2, 6, 14]))
            for _ in range(12)
        )
    rng.shuffle(texts)
    return texts


def test_simhash_groups_match_brute_force_connected_components(spark, texts):
    fingerprints = list(map(simhash_of, texts))
    component_by_id = brute_force_connected_components(
        range(len(texts)), brute_force_near_duplicate_pairs(fingerprints, 2)
    )
    assert any(
        fingerprints[i] != fingerprints[root_id]
        for i, root_id in component_by_id.items()
    )

    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, "no id")])
    expected = [(i, fingerprints[i], component_by_id[i]) for i in [0, *component_by_id]]
    assert collect_sorted_rows(simhash.near_duplicate_groups(docs)) == expected

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (i, texts[i]) for i in sorted({*component_by_id.values()})
    ]


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(1, 8), (2, 4), (2, 2), (2, 1), (3, 8)]
)
def test_grid_blocking_finds_all_close_pairs(spark, distance, segment_bits):
    rng = random.Random(7)
    fingerprints = {0, 2**64 - 1, 2**63, 2**63 - 1, rng.getrandbits(64)}
    while len(fingerprints) < 200:
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ 1 << rng.randrange(64))
    fingerprints = list(map(signed, fingerprints))
    fingerprints_df = make_df(
        spark, enumerate(fingerprints), "node long, fingerprint long"
    )
    pairs_df = simhash.find_close_pairs(fingerprints_df, distance, segment_bits)
    assert collect_sorted_rows(pairs_df) == brute_force_near_duplicate_pairs(
        fingerprints, distance
    )


def test_skewed_grid_cell_is_subdivided_before_pairing(spark, monkeypatch, set_conf):
    # Each 2-bit segment has exactly one bit set, so all fingerprints map to the same point on
    # every grid except the finest.
    fingerprints = [
        signed(sum((1 + (n >> i & 1)) << 2 * i for i in range(32))) for n in range(512)
    ]
    cell_sizes = []
    original_verified_pairs = simhash._verified_pairs

    def spy_verified_pairs(members, distance):
        cell_sizes.extend(row["count"] for row in members.collect())
        return original_verified_pairs(members, distance)

    monkeypatch.setattr(simhash, "_verified_pairs", spy_verified_pairs)
    set_conf(BROADCAST_BYTES_CONF, 0)
    pairs_df = simhash.find_close_pairs(
        make_df(spark, enumerate(fingerprints), "node long, fingerprint long")
    )
    assert collect_sorted_rows(pairs_df) == brute_force_near_duplicate_pairs(
        fingerprints, 2
    )
    assert max(cell_sizes) <= 65


def test_minhash_signatures_estimate_jaccard_similarity(spark):
    rng = random.Random(8)
    base_text = random_text(rng, 500)
    other_texts = [
        base_text.upper(),
        random_text(rng, 500),
        *(replace_random_words(rng, base_text, n) for n in range(1, 200, 4)),
    ]
    pairs_df = make_df(
        spark, enumerate(other_texts), "pair long, other string"
    ).withColumn("text", lit(base_text))
    estimates = np.array(
        collect_sorted_rows(
            minhash.compare_texts(pairs_df, ["other"]), "pair", "other_likeness"
        )
    )[:, 1]
    errors = estimates - [jaccard(base_text, other) for other in other_texts]
    assert estimates[:2].tolist() == [1, 0]
    assert abs(errors.mean()) < 0.02 and np.abs(errors).max() < 0.15


def test_minhash_signature_is_independent_of_other_rows(spark, texts):
    actual = collect_sorted_rows(
        minhash.compute_fingerprints(documents(spark, enumerate(texts))),
        "doc_id",
        "signature",
    )
    expected_signatures = (
        minhash.MinHasher().sign(TextBuffer.of(pa.array([text or ""])))
        for text in texts
    )
    assert actual == [
        (i, signature.tobytes()) for i, signature in enumerate(expected_signatures)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**27])
def test_minhash_clusters_match_brute_force_connected_components(
    spark, texts, set_conf, monkeypatch, broadcast_bytes
):
    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if jaccard(texts[a], texts[b]) >= 0.8]
    expected = brute_force_connected_components(range(len(texts)), edges)
    assert any(
        jaccard(texts[i], texts[root_id]) < 0.8 for i, root_id in expected.items()
    )

    set_conf(BROADCAST_BYTES_CONF, broadcast_bytes)
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 512 if broadcast_bytes else 2)
    docs = documents(
        spark, [*enumerate(texts), *enumerate(texts[:20]), (None, "no id")]
    )
    assert collect_sorted_rows(minhash.cluster_near_duplicates(docs)) == sorted(
        (i, expected[i]) for i in [*expected, *range(20)]
    )


def test_verification_computes_exact_jaccard_similarity(texts):
    sample_texts = [
        text or ""
        for text in [*EDGE_CASE_TEXTS, "a b " * 9, "a b " * 3, *texts[:40] * 2]
    ]
    actual = minhash.MinHasher().jaccard(
        TextBuffer.of(pa.array(sample_texts)), np.arange(0, len(sample_texts), 3)
    )
    assert actual.tolist() == [
        [jaccard(probe, text) for text in sample_texts] for probe in sample_texts[::3]
    ]


def test_empty_table_has_no_duplicates(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
    assert minhash.cluster_near_duplicates(documents(spark, [])).collect() == []
