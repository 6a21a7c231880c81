"""Licence detection in pure Spark SQL, using word-bigram Dice similarity against templates.

A licence is usually a small part of a document, so every sentence, line and paragraph is a
candidate passage, as is the whole text. Paragraphs that use the template vocabulary are also
concatenated into one candidate, which covers licence headers in source files. Exact occurrences of
a template are candidates too, so a verbatim notice is found even inside a long sentence.

For texts with n and m bigrams (including duplicates) and an overlap of o, Dice is 2o / (n + m).
Since o <= min(n, m), a threshold t can only be reached if the two sizes are within a factor of
(2 - t) / t, so a passage is only compared with templates in that size range.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    inline,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
)

from seismark.llm.batches import select_with_id
from seismark.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from seismark.operators.materialize import broadcast_if_small, materialize_with_metrics

DICE_THRESHOLD = 0.8

# Captures a run of letters or digits, excluding the trailing ".0" of a version number.
_WORD_PATTERN = r"(\p{L}++|\d++)(?:\.0(?!\d))?"
# Captures a word, or an empty string at a sentence boundary.
_WORD_OR_SENTENCE_END_PATTERN = rf"{_WORD_PATTERN}|(?<=[.!?])\s"
_LINE_PATTERN = r"[^\n]++"
_SENTENCE_PATTERN = r"(?:[^.!?]++|[.!?]++(?!\s))++"
_PARAGRAPH_PATTERN = r"(?:[^\n]++|\n(?![^\p{L}\d\n]*+\n))++"
_EPSILON = 1e-9


def find_license_matches(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = DICE_THRESHOLD,
) -> DataFrame:
    """Find the best-matching template for each passage that reaches the similarity threshold.

    Returns ``doc_id``, the normalised ``passage``, ``license``, ``category`` and ``dice``. Matching
    ignores case, punctuation, comment markers and the "licence"/"license" spelling. Ties go to the
    most restrictive category, then to the licence name that sorts last.

    Passages are deduplicated per document. A passage is dropped if it is contained in another that
    scores at least as high, or if its template is contained in another template that the document
    matches. For example, the "All rights reserved" that opens a BSD licence is not reported
    separately.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_size_ratio = threshold / (2 - threshold) - _EPSILON
    templates_df = _tokenize_templates(docs_df.sparkSession, templates)
    templates_df, search_terms = materialize_with_metrics(
        templates_df.filter("size(words) > 1"),
        spellings=collect_set("spelling"),
        keywords=expr(
            "collect_set(array_max(transform(words, w -> (length(w), w AS w))).w)"
        ),
    )
    bigrams_df = _explode_bigrams(templates_df.drop("spelling"), "template_size")
    bigram_counts_df, stats = materialize_with_metrics(
        bigrams_df.groupBy(bigrams_df.columns).count(),
        total_bytes=F.sum(octet_length("first") + octet_length("second") + 160),
        smallest=F.min("template_size"),
        largest=F.max("template_size"),
        vocabulary=collect_set("first"),
    )
    min_size = max(min_size_ratio * (stats["smallest"] or 0), 1)
    max_size = (stats["largest"] or 0) / min_size_ratio

    def may_match(words: Column) -> Column:
        # Shared bigrams start with an in-vocabulary word, so that word count bounds the overlap.
        size = F.size(words) - 1
        in_vocab_count = F.size(
            F.filter(words, lambda word: word.isin(sorted(stats["vocabulary"])))
        )
        return size.between(min_size, max_size) & (
            in_vocab_count >= min_size_ratio * size
        )

    text = col("text").cast("string")
    candidates = concat(
        _extract_candidate_passages(col("outline"), may_match), "quoted"
    )
    passages_df = (
        select_with_id(
            docs_df,
            "doc_id",
            outline=_outline(text),
            quoted=_find_verbatim_templates(text, **search_terms),
        )
        .select("doc_id", explode(candidates).alias("words"))
        .select("doc_id", array_join("words", " ").alias("passage"))
        .distinct()
        .withColumn("words", split("passage", " "))
    )
    size_filter = (col("size") >= min_size_ratio * col("template_size")) & (
        col("template_size") >= min_size_ratio * col("size")
    )
    group_cols = [
        "doc_id",
        "passage",
        "size",
        "template",
        "template_size",
        "license",
        "category",
    ]
    matches_df = (
        _explode_bigrams(passages_df, "size")
        .join(
            broadcast_if_small(bigram_counts_df, stats["total_bytes"] or 0),
            ["first", "second"],
        )
        .filter(size_filter)
        .groupBy(*group_cols, "first", "second")
        .agg(least(count("*"), F.max("count")).alias("shared"))
        .groupBy(*group_cols)
        .agg(expr("2 * sum(shared) / (size + template_size) AS dice"))
        .filter(col("dice") >= threshold - _EPSILON)
        .groupBy("doc_id", "passage")
        .agg(_best_match("template").alias("best"))
        .select(
            "doc_id",
            "passage",
            "best.license",
            "best.category",
            "best.dice",
            "best.template",
        )
    )
    template_texts_df = templates_df.select(
        "template", array_join("words", " ").alias("wording")
    )
    template_bytes = sum(len(template.text.encode()) + 64 for template in templates)
    return _drop_nested_matches(
        matches_df.join(
            broadcast_if_small(template_texts_df, template_bytes), "template"
        )
    )


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = DICE_THRESHOLD,
) -> DataFrame:
    """Aggregate the results of :func:`find_license_matches` into one row per ``doc_id``.

    ``license`` and ``dice`` come from the best match, ``licenses`` lists every matched licence, and
    ``category`` is the most restrictive among them. Documents without a match, including empty
    ones, get an empty list and nulls in the other result columns.
    """
    summary_df = (
        find_license_matches(docs_df, templates, threshold)
        .groupBy("doc_id")
        .agg(
            _best_match().alias("best"),
            sort_array(collect_set("license")).alias("licenses"),
            F.max(struct(_strictness_rank(), "category"))["category"].alias("category"),
        )
    )
    licenses = coalesce("licenses", array()).alias("licenses")
    scanned_df = (
        select_with_id(docs_df, "doc_id").distinct().join(summary_df, "doc_id", "left")
    )
    return scanned_df.select(
        "doc_id", "best.license", "best.dice", licenses, "category"
    )


def _strictness_rank() -> Column:
    return array_position(lit(list(CATEGORIES)), col("category"))


def _best_match(*extra_cols: str) -> Column:
    return F.max(struct("dice", _strictness_rank(), "license", "category", *extra_cols))


def _drop_nested_matches(matches_df: DataFrame) -> DataFrame:
    """Drop matches that are subsumed by a larger match in the same document."""

    def exclude_contained(field: str, condition: str = "true") -> Column:
        is_contained = (
            f"contains(other.{field}, one.{field}) AND other.{field} != one.{field}"
        )
        is_subsumed = f"exists(found, other -> {is_contained} AND {condition})"
        return expr(f"filter(found, one -> NOT {is_subsumed})")

    return (
        matches_df.groupBy("doc_id")
        .agg(expr("collect_list((passage, license, category, dice, wording)) AS found"))
        .withColumn("found", exclude_contained("passage", "other.dice >= one.dice"))
        .select("doc_id", inline(exclude_contained("wording")))
        .drop("wording")
    )


def _normalise_text(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _extract_all(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def _outline(text: Column) -> Column:
    """Tokenize text into nested arrays: paragraphs, then lines, sentences and words."""

    def tokenize_line(line: Column) -> Column:
        return transform(
            _extract_all(line, _SENTENCE_PATTERN),
            lambda sentence: _extract_all(sentence, _WORD_PATTERN, 1),
        )

    paragraphs = _extract_all(_normalise_text(text), _PARAGRAPH_PATTERN)
    return transform(
        paragraphs,
        lambda paragraph: transform(
            _extract_all(paragraph, _LINE_PATTERN), tokenize_line
        ),
    )


def _extract_candidate_passages(
    paragraphs: Column, may_match: Callable[[Column], Column]
) -> Column:
    """Return the word array of each passage that passes the ``may_match`` prefilter.

    The passages are every sentence; each line, paragraph and the full text if it has multiple
    parts; and the concatenation of all paragraphs that pass the prefilter.
    """

    def flatten_segments(segments: Column, depth: int, min_parts: int = 2) -> Column:
        def flatten_to_words(segment: Column) -> Column:
            for _ in range(depth):
                segment = flatten(segment)
            return segment

        return transform(
            F.filter(segments, lambda parts: F.size(parts) >= min_parts),
            flatten_to_words,
        )

    lines = flatten(paragraphs)
    multipart_passages = (
        flatten_segments(lines, 1),
        flatten_segments(paragraphs, 2),
        flatten_segments(array(paragraphs), 3),
    )
    merged_paragraphs = flatten(
        F.filter(flatten_segments(paragraphs, 2, min_parts=1), may_match)
    )
    return F.filter(
        concat(flatten(lines), *multipart_passages, array(merged_paragraphs)), may_match
    )


def _canonical_text(text: Column) -> Column:
    """Join words with spaces, using two at sentence boundaries, and pad both ends with a space."""
    words = trim(array_join(_extract_all(text, _WORD_OR_SENTENCE_END_PATTERN, 1), " "))
    return concat(lit(" "), words, lit(" "))


def _find_verbatim_templates(
    text: Column, spellings: list[str], keywords: list[str]
) -> Column:
    """Return the word array of each template that occurs verbatim anywhere in a paragraph.

    A match must lie within one sentence or have the same sentence boundaries as the template. Every
    template contains one of the ``keywords``, so paragraphs without any are skipped.
    """
    spellings = {
        *spellings,
        *(f" {' '.join(spelling.split())} " for spelling in spellings),
    }
    spelling_array, keyword_array = (
        from_json(lit(json.dumps(sorted(values))), "array<string>")
        for values in (spellings, keywords)
    )
    paragraphs = F.filter(
        _extract_all(_normalise_text(text), _PARAGRAPH_PATTERN),
        lambda paragraph: exists(keyword_array, lambda word: paragraph.contains(word)),
    )
    matches = transform(
        transform(paragraphs, _canonical_text),
        lambda paragraph: F.filter(
            spelling_array, lambda template: paragraph.contains(template)
        ),
    )
    return transform(flatten(matches), lambda template: split(trim(template), " +"))


def _explode_bigrams(df: DataFrame, size_col: str) -> DataFrame:
    """Explode ``words`` into (``first``, ``second``) bigrams, with their count in ``size_col``."""
    bigrams_sql = (
        "arrays_zip(slice(words, 1, size(words) - 1), slice(words, 2, size(words)))"
    )
    return (
        df.filter("size(words) > 1")
        .selectExpr(
            "*",
            f"size(words) - 1 AS {size_col}",
            f"inline({bigrams_sql}) AS (first, second)",
        )
        .drop("words")
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = [
        {"template": index, **template._asdict()}
        for index, template in enumerate(templates)
    ]
    schema = (
        "array<struct<template: int, license: string, category: string, text: string>>"
    )
    template_array = from_json(lit(json.dumps(rows)), schema)
    templates_df = spark.range(1, numPartitions=1).select(inline(template_array))
    text = _normalise_text(col("text"))
    columns = {
        "words": _extract_all(text, _WORD_PATTERN, 1),
        "spelling": _canonical_text(text),
    }
    return templates_df.withColumns(columns).drop("text")
