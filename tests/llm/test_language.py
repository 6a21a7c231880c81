"""Tests for language identification: held-out accuracy and the effect of each signal."""

from __future__ import annotations

import random
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import avg, col

from seismark.llm import language
from seismark.llm.language_model import LanguageModel
from seismark.llm.tables import read_table
from seismark.operators.materialize import BROADCAST_BYTES_CONF
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, pages, collect_sorted_rows

# Two synthetic languages with equally sized vocabularies and one shared word.
GERMAN = "der die das und"
FRENCH = "les des une qui"
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, f"{GERMAN} {EITHER}", "de-AT"),
        (2, f"{FRENCH} {EITHER}", "FR"),
        (3, "other", None),
    ]
    return LanguageModel.fit(documents(spark, rows))


def make_html_page(text, declared_lang=None):
    return f"<html lang='{declared_lang or ''}'><nav>{FRENCH}</nav><p>{text}"


def test_detects_language_of_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    held_out_df = docs.filter("doc_id % 2 = 1")
    detected_df = language.detect_document_languages(
        held_out_df, LanguageModel.fit(docs.filter("doc_id % 2 = 0"))
    )
    accuracy = avg(
        (language.is_accepted_language() & (col("language") == col("lang"))).cast("int")
    )
    assert detected_df.join(held_out_df, "doc_id").agg(accuracy).first()[0] > 0.99


@pytest.mark.parametrize("broadcast_bytes", [0, 2**27])
def test_url_and_declared_language_resolve_ambiguous_text(
    spark, model, set_conf, broadcast_bytes
):
    set_conf(BROADCAST_BYTES_CONF, broadcast_bytes)
    crawl = [
        *[("https://a.one.com/x", make_html_page(GERMAN, "de"))] * 40,
        *[("https://b.one.com/x", make_html_page(FRENCH, "fr"))] * 10,
        *[("https://two.org/x", make_html_page(FRENCH, "fr"))] * 30,
    ]
    cases = {
        ("https://user@B.one.com:8080/host", make_html_page(EITHER)): "fr",
        ("https://new.one.com/domain", make_html_page(EITHER)): "de",
        ("https://new.org/learnt-suffix", make_html_page(EITHER)): "fr",
        ("https://new.at/country-suffix", make_html_page(EITHER)): "de",
        ("https://new.fr/country-suffix", make_html_page(EITHER)): "fr",
        (None, make_html_page(EITHER, "de-CH")): "de",
        (None, make_html_page(EITHER, "fr")): "fr",
        (None, make_html_page("", "fr")): "fr",
        ("https://two.org/the-text-prevails", make_html_page(GERMAN, "fr")): "de",
        ("https://two.org/unknown", make_html_page("совсем другой язык", "ru")): "und",
    }
    rows = [(i, *row) for i, row in enumerate([*cases, *crawl])]
    actual = collect_sorted_rows(
        language.detect_page_languages(pages(spark, rows), model), "page_id", "language"
    )
    assert actual[: len(cases)] == list(enumerate(cases.values()))


def test_unreliable_language_declaration_is_downweighted(spark, model):
    def get_confidence(french_declared_lang):
        texts = [
            make_html_page(EITHER, "de"),
            *[
                make_html_page(GERMAN, "de"),
                make_html_page(FRENCH, french_declared_lang),
            ]
            * 100,
        ]
        detected_df = language.detect_page_languages(
            pages(spark, ((i, None, t) for i, t in enumerate(texts))), model
        )
        return detected_df.filter("page_id = 0").first().confidence

    assert get_confidence("fr") > 0.95 and get_confidence("de") < 0.55


def test_host_prior_is_smoothed_leave_one_out_estimate(spark, model):
    rows = [(0, "", None, "feed"), *((i, GERMAN, None, "feed") for i in (1, 2, 3))]
    detected_df = language.detect_document_languages(
        documents(spark, rows), model
    ).filter("doc_id = 0")
    assert collect_sorted_rows(detected_df) == [
        (0, "de", pytest.approx((3 + 5 / 3) / (3 + 5)), None)
    ]


def test_filter_keeps_only_confident_matches_in_requested_languages(spark, model):
    texts = [GERMAN, FRENCH, EITHER, "12 + 34", *EDGE_CASE_TEXTS]
    docs = documents(spark, [*enumerate(texts), *enumerate(texts[:2]), (None, GERMAN)])
    detected_df = language.detect_document_languages(docs, model)
    assert detected_df.count() == len(texts) + 2
    tied_df = language.detect_document_languages(docs.filter("doc_id = 2"), model)
    assert collect_sorted_rows(tied_df) == [
        (2, "de", pytest.approx(0.5, abs=0.01), "de")
    ]

    filtered_df = language.filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(0,), (0,), (1,), (1,)]
    assert collect_sorted_rows(
        language.filter_by_language(docs, model, wanted=["fr"]), "doc_id"
    ) == [(1,), (1,)]


def test_model_learns_rarest_of_hundreds_of_languages(spark):
    # The language codes and their texts are synthetic.
    rng = random.Random(14)
    codes = [a + b for a, b in product(ascii_lowercase, "abcdefghij")]
    rows = [
        (i, "".join(rng.choices(ascii_lowercase, k=60)), code)
        for i, code in enumerate(codes)
    ]
    docs = documents(spark, [*rows, *rows[:255]])
    detected_df = language.detect_document_languages(docs, LanguageModel.fit(docs))
    assert dict(collect_sorted_rows(detected_df, "doc_id", "language")) == dict(
        enumerate(codes)
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert (
        language.detect_document_languages(documents(spark, []), model).collect() == []
    )
    detected_df = language.detect_document_languages(
        documents(spark, [(1, GERMAN, None, "feed")]), model
    )
    assert collect_sorted_rows(detected_df) == [(1, "und", 1.0, "und")]


def test_filter_on_unlabeled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(spark, enumerate([GERMAN, FRENCH, "12 + 34", None]))
    model = LanguageModel.fit(docs)
    assert collect_sorted_rows(language.filter_by_language(docs, model), "doc_id") == [
        (0,),
        (1,),
    ]
    assert language.filter_by_language(docs, model, wanted=["fr"]).collect() == []
