"""Benchmark decontamination: detect training documents that overlap with test items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, greatest, lit, size

from seismark.llm.phrase_index import PhraseIndex
from seismark.llm.selection import exclude_ids
from seismark.operators.materialize import materialize
from seismark.session import ensure_checkpoint_dir
from seismark.sources.files import temporary_folder

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def score_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's overlap with the ``benchmark`` (item_id, text).

    A word counts as a hit if it falls inside a match for any n-gram window of an item; see
    :meth:`PhraseIndex.search`.

    Returns:
        One row per ``doc_id`` with ``n_words``, ``n_hit``, ``n_items``, the matched ``item_ids`` as
        sorted strings, and ``contaminated``, which is true if hits make up at least
        ``min_hit_percent`` of the words. Empty documents are never contaminated. Rows that share a
        ``doc_id`` count as one document with their maximum word count and the union of their hits.
        Rows that share an ``item_id`` likewise count as one item.
    """
    matches = index.search(benchmark, window_words, slop)
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    hits = (
        matches.withColumn(
            "new", greatest(col("end") - greatest("start", prev_max_end), lit(0))
        )
        .groupBy("doc_id")
        .agg(
            F.sum("new").alias("n_hit"),
            expr("sort_array(collect_set(string(item_id))) AS item_ids"),
        )
    )
    word_counts = (
        index.documents().groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
    )
    n_hit = coalesce("n_hit", lit(0))
    item_ids = coalesce("item_ids", array())
    return word_counts.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Run :func:`score_contamination` on documents using a temporary phrase index."""
    spark = docs.sparkSession
    with temporary_folder(spark, ensure_checkpoint_dir(spark)) as temp_dir:
        index = PhraseIndex.build(docs, f"{temp_dir}/postings")
        return materialize(score_contamination(index, benchmark, **options))


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop contaminated documents from ``docs``, leaving the remaining rows unchanged."""
    return exclude_ids(
        docs, contamination_report(docs, benchmark, **options).filter("contaminated")
    )
