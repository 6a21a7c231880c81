"""Tests for importance resampling: held-out accuracy, sampling distribution and edge cases."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from seismark.llm import quality, simhash
from seismark.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_df,
    collect_sorted_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_separates_high_and_low_quality_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    sample_df = quality.resample_by_quality(docs, labels.filter("doc_id % 2 = 0"))
    held_out_df = sample_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    selection_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] > 0.98 and selection_rates[0] < 0.15


@pytest.mark.parametrize("edits", [0, 2])
def test_keeps_high_quality_text_duplicated_in_a_third_of_rows(
    spark, sample_dir, edits
):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    high_quality_df = docs.join(labels.filter("quality = 1"), "doc_id", "left_semi")
    original = (
        high_quality_df.filter("length(text) BETWEEN 1500 AND 2500")
        .sort("doc_id")
        .first()
    )
    docs = docs.filter(col("text") != original.text).select("doc_id", "text")
    # The copies and their replacement words are synthetic. All copies are unlabeled.
    rng = random.Random(13)
    first_copy_id = 10**12
    num_copies = docs.count() // 2
    copies = [
        (first_copy_id + i, replace_random_words(rng, original.text, edits))
        for i in range(num_copies)
    ]
    docs = docs.union(make_df(spark, copies, "doc_id long, text string"))

    filtered_df = quality.filter_by_quality(docs, labels)
    is_copy = col("doc_id") >= first_copy_id
    assert filtered_df.filter(is_copy).count() > 0.95 * num_copies
    if not edits:
        assert collect_sorted_rows(
            simhash.drop_near_duplicates(filtered_df).filter(is_copy), "doc_id"
        ) == [(first_copy_id,)]


def test_duplicate_texts_and_rows_do_not_affect_weights(spark):
    rows = list(enumerate(["a good text", "more good words", "!!! $$$"]))
    unique_docs = documents(spark, rows)
    baseline_df = quality.ImportanceModel.fit(
        unique_docs.filter("doc_id < 2"), unique_docs
    ).weigh(unique_docs)
    expected = [
        (i, pytest.approx(weight))
        for i, weight in collect_sorted_rows(baseline_df, "doc_id", "log_weight")
    ]

    docs = documents(
        spark, [*rows, *[rows[2]] * 9, *((i, rows[0][1]) for i in range(10, 50))]
    )
    labels = make_df(spark, [(i, 1) for i in (0, 1, 10, 11)], LABELS_SCHEMA)
    sample_df = quality.resample_by_quality(docs, labels).filter("doc_id < 3")
    assert collect_sorted_rows(sample_df, "doc_id", "log_weight") == expected


def test_documents_are_sampled_in_proportion_to_weight(spark):
    weights_df = spark.range(200_000).selectExpr(
        "id AS doc_id", "1 AS n_tokens", "ln(IF(id % 2 = 0, 1, 3)) AS log_weight"
    )
    sampled_ids = [
        row.doc_id
        for row in quality.gumbel_top_k(weights_df, 0.01).filter("selected").collect()
    ]
    assert len(sampled_ids) == 2000
    assert np.mean(np.array(sampled_ids) % 2) == pytest.approx(0.75, abs=0.03)

    def sample_doc_ids(df, seed):
        return {
            row.doc_id
            for row in quality.gumbel_top_k(df, 0.01, seed).filter("selected").collect()
        }

    assert (
        sample_doc_ids(weights_df.repartition(3), 0)
        == set(sampled_ids)
        != sample_doc_ids(weights_df, 1)
    )


@pytest.mark.parametrize("share", [0, 0.0004, 0.37, 1])
def test_selects_exactly_top_k_keys(spark, monkeypatch, share):
    monkeypatch.setattr(quality, "SORTED_AT_MOST", 10)
    # A third of the documents are duplicates that share the same weight.
    weights_df = spark.range(50_000).selectExpr(
        "id AS doc_id", "1 AS n_tokens", "IF(id % 3 = 0, 600D, id / 50) AS log_weight"
    )
    selected_flags = [
        row.selected
        for row in quality.gumbel_top_k(weights_df, share).sort("key").collect()
    ]
    k = round(50_000 * share)
    assert selected_flags == [False] * (50_000 - k) + [True] * k


def test_weight_is_target_to_raw_likelihood_ratio(spark, monkeypatch):
    monkeypatch.setattr(quality, "PRIOR_PER_BUCKET", 1e-12)
    raw_df = documents(spark, enumerate(["good", "good", "!!!"]))
    model = quality.ImportanceModel.fit(raw_df.filter("doc_id = 0"), raw_df)
    log_weights = dict(collect_sorted_rows(model.weigh(raw_df), "doc_id", "log_weight"))
    # Before smoothing, each of the four n-grams of "good" has frequency 1/4 in the target corpus
    # and 2/12 in the raw corpus.
    assert (
        log_weights[0]
        == log_weights[1]
        == pytest.approx(4 * math.log(0.25 / (3 / (12 + 2**16))))
    )
    assert log_weights[2] < 0


def test_handles_edge_case_documents_and_labels(spark):
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    )
    ids_with_tokens = [(i,) for i in range(3, len(EDGE_CASE_TEXTS))]
    for label_rows in ([], [(3, 1), (3, 1), (4, None), (None, 0), (99, 0)]):
        sample_df = quality.resample_by_quality(
            docs, make_df(spark, label_rows, LABELS_SCHEMA)
        )
        assert sample_df.count() == len(EDGE_CASE_TEXTS)
        assert (
            collect_sorted_rows(sample_df.filter("selected"), "doc_id")
            == ids_with_tokens
        )
    filtered_df = quality.filter_by_quality(docs, make_df(spark, [], LABELS_SCHEMA))
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(3,), *ids_with_tokens]


def test_empty_table_returns_empty_sample(spark):
    labels = make_df(spark, [(1, 1)], LABELS_SCHEMA)
    assert quality.resample_by_quality(documents(spark, []), labels).collect() == []
