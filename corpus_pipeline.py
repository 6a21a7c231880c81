"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last filter ``docs`` without
modifying its rows. Rows with a null id and texts without letters are dropped, and duplicate rows
are removed. Empty input produces an empty result.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from seismark.llm import decontamination, language, packing, quality, simhash
from seismark.llm.language_model import LanguageModel
from seismark.llm.queries import END_OF_DOCUMENT_ID, with_checksum
from seismark.llm.tables import read_table
from seismark.session import build_session, ensure_checkpoint_dir
from seismark.sources.files import temporary_folder, generate_unique_name


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently classified as one of the corpus languages."""
    return language.filter_by_language(docs, LanguageModel.fit(docs))


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents in favour of high quality, as defined by the labels table."""
    return quality.filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into token id sequences, bucketed by power-of-two length."""
    return with_checksum(packing.pack_sequences(docs, END_OF_DOCUMENT_ID))


STAGES = [
    ("language_id", identify_language),
    ("quality_classifier", select_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages in order, each reading the Parquet output of the previous one.

    The sequences are written to the new directory ``output``, by default under
    ``spark.checkpoint.dir``. Intermediate tables are deleted at the end.
    """
    output = (
        output or f"{ensure_checkpoint_dir(spark)}/sequences-{generate_unique_name()}"
    )
    docs = read_table(spark, sf_dir, "documents")
    with temporary_folder(spark, ensure_checkpoint_dir(spark)) as temp_dir:
        paths = [f"{temp_dir}/{name}" for name, _ in STAGES[:-1]] + [output]
        for (_, stage), path in zip(STAGES, paths):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
            docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output)
