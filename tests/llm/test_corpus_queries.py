"""Tests for the corpus queries and pipeline, using sample tables and synthetic edge cases."""

from __future__ import annotations

import hashlib
import html
import random
import re
import zlib

import duckdb
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from seismark.llm import queries
from seismark.llm.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_df, collect_sorted_rows, with_clashing_columns

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id string, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def test_contamination_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)


def test_page_texts_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(markup):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = collect_sorted_rows(read_table(spark, sample_dir, "pages"))
    expected = [
        (i, url, extract_article(markup), len(extract_article(markup)))
        for i, url, markup in pages
    ]
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == expected


def test_license_scan_flags_exactly_the_sample_documents_with_notices(
    spark, sample_dir
):
    docs = read_table(spark, sample_dir, "documents")
    expected_ids = collect_sorted_rows(
        docs.filter(col("text").rlike("(?i)sed under|rights reserved")), "doc_id"
    )
    assert (
        expected_ids
        and collect_sorted_rows(
            queries.license_scan(spark, sample_dir).dropna(), "doc_id"
        )
        == expected_ids
    )


def write_tables(spark, data_dir, **tables):
    for name, rows in tables.items():
        df = with_clashing_columns(make_df(spark, rows, TABLES[name]))
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_pipeline_stage_drops_expected_rows(spark, tmp_path):
    rng = random.Random(11)
    vocabulary = [
        a + b for a in ("ka", "lo", "mi", "nu", "pe") for b in ("ra", "sen", "to", "vi")
    ]

    def make_clean_text(num_words=150):
        return " ".join(rng.choices(vocabulary, k=num_words))

    texts, question = {i: make_clean_text() for i in range(60)}, make_clean_text(20)
    texts |= {
        100: None,
        101: "",
        102: "12 34",
        200: "KARA!! $$$ " * 90,
        500: make_clean_text(30_000),
    }
    texts |= {
        300: texts[5],
        301: texts[6].capitalize() + "\n",
        400: f"{make_clean_text()} {question}",
    }
    rows = [(i, text, "xx" if i else None, None, None) for i, text in texts.items()]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[*rows, rows[7], (None, make_clean_text(), "xx", "feed", 1)],
        labels=[*((i, 1, None) for i in range(30)), (200, 0, 0), (31, None, None)],
        benchmark=[("q1", question), ("q2", None)],
    )

    docs, dropped_ids = read_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_df, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        assert docs.columns == input_df.columns
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(input_df.exceptAll(docs), "doc_id")
            ]
        )
    assert dropped_ids == [[None, 100, 101, 102], [200], [7, 300, 301], [400]]

    sequences = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id for row in sequences} == {*range(60), 500}
    assert all(
        row.ids_crc32 == zlib.crc32(row.ids) and row.offset == 0 for row in sequences
    )


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, queries.corpus_languages, queries.archive_revisits]
)
def test_empty_tables_return_empty_result(spark, tmp_path, job):
    assert (
        job(spark, write_tables(spark, tmp_path, **dict.fromkeys(TABLES, []))).collect()
        == []
    )


def test_id_only_tables_return_one_row_per_id(spark, tmp_path):
    id_only_tables = dict.fromkeys(("documents", "pages", "labels"), [(1,), (2,)])
    data_dir = write_tables(spark, tmp_path, **id_only_tables, benchmark=[("q1",)])
    expected = {
        queries.line_token_counts: (2, 0, 0, 0, 0, 0, 0),
        queries.benchmark_contamination: (
            2,
            0,
            0,
            0,
            hashlib.sha256().hexdigest(),
            False,
        ),
        queries.simhash_groups: (2, "0" * 16, 1),
        queries.quality_sample: (2, 0, 0.0, None, False),
        queries.license_scan: (2, None, None, "", None),
        queries.archive_revisits: (
            2,
            0,
            "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
            "revisit",
            1,
        ),
        queries.page_texts: (2, None, "", 0),
    }
    for query, second_row in expected.items():
        assert collect_sorted_rows(query(spark, data_dir))[1:] == [second_row]
    assert collect_sorted_rows(
        queries.packed_sequences(spark, data_dir), "doc_id", "length"
    ) == [(1, 1), (2, 1)]
    assert (
        collect_sorted_rows(queries.corpus_languages(spark, data_dir), "accepted")
        == [(False,)] * 4
    )
