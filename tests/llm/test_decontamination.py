"""Tests for the phrase index and decontamination, checked against a brute-force scan."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col

from seismark.llm.decontamination import contamination_report, decontaminate
from seismark.llm.phrase_index import WORD_PATTERN, PhraseIndex
from seismark.operators.materialize import BROADCAST_BYTES_CONF
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_text,
    collect_sorted_rows,
    with_clashing_columns,
)


def items(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "item_id long, text string"))


def words(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def find_match_end(doc_words, start, phrase, slop):
    if doc_words[start] != phrase[0]:
        return None
    num_matched = 0
    for position in range(start, min(start + len(phrase) + slop, len(doc_words))):
        num_matched += doc_words[position] == phrase[num_matched]
        if num_matched == len(phrase):
            return position + 1
    return None


def brute_force_matches(doc_rows, item_rows, window, slop):
    for item_id, item_words in (
        (i, words(text)) for i, text in item_rows if words(text)
    ):
        phrase_length = min(window or len(item_words), len(item_words))
        first_offsets = {}
        for offset in range(len(item_words) - phrase_length + 1):
            first_offsets.setdefault(
                tuple(item_words[offset : offset + phrase_length]), offset
            )
        for doc_id, doc_words in ((i, words(text)) for i, text in doc_rows):
            for phrase, offset in first_offsets.items():
                for start in range(len(doc_words)):
                    if end := find_match_end(doc_words, start, phrase, slop):
                        yield doc_id, item_id, offset, start, end


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "w0 " * 30,
        *(random_text(rng, rng.randrange(40), 4) for _ in range(60)),
    ]
    rows = [*enumerate(texts), (4, texts[4])]
    path = str(tmp_path_factory.mktemp("index") / "postings")
    PhraseIndex.build(
        documents(spark, [*rows, (None, "w0 w1")]), path, segment_bytes=200
    )
    return rows, PhraseIndex.open(spark, path)


@pytest.mark.parametrize(("window", "slop"), [(None, 0), (3, 0), (4, 1), (None, 3)])
def test_phrase_and_proximity_search_match_brute_force(spark, indexed, window, slop):
    rows, index = indexed
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO, words!",
        "w0 " * 9,
        *(random_text(rng, n, 5) for n in range(1, 14)),
    ]
    expected = sorted(brute_force_matches(rows, list(enumerate(texts)), window, slop))
    assert len(expected) > 100
    assert (
        collect_sorted_rows(index.search(items(spark, enumerate(texts)), window, slop))
        == expected
    )


def test_benchmark_too_large_to_broadcast_is_searched_in_blocks(
    spark, indexed, set_conf
):
    rows, index = indexed
    rng = random.Random(5)
    item_rows = [(i % 25, random_text(rng, 6, 4)) for i in range(30)]
    set_conf(BROADCAST_BYTES_CONF, 0)
    matches_df = index.search(items(spark, item_rows), 4, block_words=40)
    assert collect_sorted_rows(matches_df) == sorted(
        brute_force_matches(rows, item_rows, 4, 0)
    )


def test_search_handles_index_built_with_empty_partitions(spark, tmp_path):
    rows = [(7 * i + 2, f"w{i % 2} w2 w3") for i in range(4)]
    docs = documents(spark, rows).repartitionById(30, col("doc_id").cast("int"))
    index = PhraseIndex.build(docs, str(tmp_path / "postings"))
    item_rows = [(1, "w1 w2"), (2, "w2 w3")]
    matches_df = index.search(items(spark, item_rows))
    assert collect_sorted_rows(matches_df) == sorted(
        brute_force_matches(rows, item_rows, None, 0)
    )


def test_index_stores_word_count_per_document(indexed):
    rows, index = indexed
    assert collect_sorted_rows(index.documents()) == sorted(
        (i, len(words(text))) for i, text in rows
    )


def test_document_is_contaminated_at_five_percent_overlap(spark):
    question = " ".join(f"q{i}" for i in range(15))
    excerpt = question.removesuffix(" q13 q14")
    benchmark = [
        (10, question),
        (9, "q12 Q13"),
        (9, "q12 Q13"),
        (8, None),
        (None, "pad"),
    ]
    rows = [
        (1, excerpt + " pad" * 247),
        (2, excerpt + " pad" * 248),
        (3, f"{question.upper()}! {excerpt}"),
        (4, excerpt.removesuffix(" q12")),
        (5, "q12 pad"),
        (6, None),
    ]
    docs = documents(spark, [*rows, rows[0], rows[1]])
    assert collect_sorted_rows(contamination_report(docs, items(spark, benchmark))) == [
        (1, 260, 13, 1, ["10"], True),
        (2, 261, 13, 1, ["10"], False),
        (3, 28, 28, 2, ["10", "9"], True),
        (4, 12, 0, 0, [], False),
        (5, 2, 0, 0, [], False),
        (6, 0, 0, 0, [], False),
    ]
    decontaminated_df = decontaminate(docs, items(spark, benchmark))
    assert decontaminated_df.columns == docs.columns
    assert collect_sorted_rows(decontaminated_df, "doc_id") == [
        (2,),
        (2,),
        (4,),
        (5,),
        (6,),
    ]


def test_empty_tables_report_no_contamination(spark):
    assert (
        contamination_report(documents(spark, []), items(spark, [(1, "a")])).collect()
        == []
    )
    report_df = contamination_report(documents(spark, [(1, "a")]), items(spark, []))
    assert collect_sorted_rows(report_df) == [(1, 1, 0, 0, [], False)]
