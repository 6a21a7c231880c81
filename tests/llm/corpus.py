"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "One",
    "two Words",
    "tabs\tand\r\nbreaks \n\n\n  between,words.\n",
    "Ünïcödé ÉÈ 日本語のテキスト 🙂🙂 non\u00a0breaking\u2003 \u3000spaces",
    "it's <|endoftext|> we'll\x00 see. 1,234.5",
    "long " * 3 + "x" * 70_000,
]

# Column names that operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    """a b bucket cell component_id count declared digest fingerprint host ids item
    key language length license listed n_words node original outline payload row rows sections
    segment selected start votes words _shard odd.name""".split()
)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples and add the clashing columns."""
    schema = "doc_id long, text string, lang string, source string"
    return with_clashing_columns(make_df(spark, rows, schema))


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (page_id, url, html) tuples and add the clashing columns."""
    return with_clashing_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    )


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def brute_force_connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
