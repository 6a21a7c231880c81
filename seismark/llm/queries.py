"""Queries that run each operator on a full table in ``data_dir``; see :mod:`seismark.llm.tables`."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, crc32, length, lit, lower, lpad, sha2

from seismark.llm import (
    decontamination,
    language,
    licenses,
    main_text,
    packing,
    quality,
    simhash,
    token_counts,
    warc,
)
from seismark.llm.language_model import LanguageModel
from seismark.llm.tables import read_table
from seismark.session import ensure_checkpoint_dir
from seismark.sources.files import temporary_folder

END_OF_DOCUMENT_ID = 1


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each line of each document, tokenizing the whole document once."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_section_tokens(docs, token_counts.lines("text"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and flag contaminated documents."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS n FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)])
            AS phrase
    FROM texts, lengths WHERE NOT is_item OR n = least(len(words), 13)
), hit_words AS (
    SELECT d.id, w.id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS place
    FROM windows d JOIN windows w USING (phrase) WHERE w.is_item AND NOT d.is_item
), hits AS (
    SELECT t.id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
        count(DISTINCT item) AS n_items, string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM texts t LEFT JOIN hit_words USING (id) WHERE NOT is_item GROUP BY t.id
)
SELECT id AS doc_id, n_words, n_hit, n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM hits
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the high-quality target and its selection flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.resample_by_quality(docs, labels)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn("licenses", array_join("licenses", ","))


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as deduplicated WARC archives, read them back and resolve revisit records."""
    captures = warc.pages_to_captures(
        read_table(spark, data_dir, "pages"), datetime.now(timezone.utc)
    )
    with temporary_folder(spark, ensure_checkpoint_dir(spark)) as temp_dir:
        warc.write_archives(captures, f"{temp_dir}/archives")
        resolved = warc.resolve_revisits(
            warc.read_archives(spark, f"{temp_dir}/archives")
        )
    return resolved.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's training sequence assignment and checksum."""
    chunks = packing.decompose_documents(
        read_table(spark, data_dir, "documents"), END_OF_DOCUMENT_ID
    )
    return packing.bucket_by_length(with_checksum(chunks).drop("ids"))


def with_checksum(chunks: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` and ``offset``, which is always 0 because each chunk is its own sequence."""
    return chunks.withColumns(
        {"ids_crc32": crc32("ids"), "offset": lit(0).cast("long")}
    )


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of every document and web page with a model trained on the documents."""
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    model = LanguageModel.fit(docs)
    detections = language.detect_document_languages(docs, model).unionByName(
        language.detect_page_languages(pages, model), allowMissingColumns=True
    )
    accepted = language.is_accepted_language().alias("accepted")
    return detections.select(
        "doc_id", "page_id", "language", "confidence", "text_language", accepted
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
