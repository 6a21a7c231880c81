"""Deterministic, equal-probability stratified sampling within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64, zeroifnull

from seismark.operators.materialize import prepare_join_side
from seismark.operators.ranking import top_n_per_key

# Number of hash shards per stratum. Only rows in shards with a non-zero quota are shuffled.
_NUM_SHARDS = 16


def stratified_sample(
    df: DataFrame,
    group_columns: Sequence[str],
    stratum: Column,
    size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, or all rows of a smaller group.

    Uses systematic sampling: conceptually, each group is ordered by the integer ``stratum``, half
    ascending and then half descending, and rows are selected at a fixed interval from a random
    offset. Every row, including duplicates, has the same inclusion probability, but means of values
    correlated with the strata have much lower variance than under simple random sampling.
    ``weight`` is the number of input rows that each sampled row represents.

    Randomness is derived from hashes of the row values, so the same input yields the same sample
    regardless of partitioning or task retries.
    """
    columns = df.columns
    shard = pmod(xxhash64(*columns, lit(seed)), lit(_NUM_SHARDS))
    df = df.withColumn(
        "_stratum", zeroifnull(stratum).cast("bigint") * _NUM_SHARDS + shard
    )
    stratum_keys = [*group_columns, "_stratum"]
    quotas = prepare_join_side(
        _allocate_stratum_quotas(df, group_columns, size, seed), row_bytes=lit(96)
    )
    candidates = (
        df.join(quotas, stratum_keys)
        .groupBy(*columns, "_stratum", "_quota", "weight")
        .agg(expr("count(*) AS _copies"))
    )
    # Each duplicate gets an exponential random sort key, and only a row's smallest keys can be
    # selected. Gaps between these order statistics are also exponential, so at most `_quota` keys
    # are generated per distinct row, however many duplicates it has.
    uniform_sql = _uniform_hash_sql(f"{seed}, {', '.join(columns)}, n")
    sort_key_sql = f"aggregate(sequence(0, _copy), 0d, (total, n) -> total - ln({uniform_sql}) / (_copies - n))"
    keyed_df = candidates.selectExpr(
        "*", "explode(sequence(0, int(least(_copies, _quota)) - 1)) AS _copy"
    ).selectExpr("*", f"{sort_key_sql} AS _ticket")
    sampled_df = top_n_per_key(keyed_df, stratum_keys, ["_ticket"], size).filter(
        "rank <= _quota"
    )
    return sampled_df.select(*columns, "weight")


def _allocate_stratum_quotas(
    df: DataFrame, group_columns: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Compute how many rows to sample from each stratum of each group using systematic sampling."""
    group_keys = ", ".join(group_columns)
    serpentine_order = (
        "pmod(_stratum, 2), IF(pmod(_stratum, 2) = 0, _stratum, -_stratum)"
    )
    return (
        df.groupBy(*group_columns, "_stratum")
        .agg(expr("count(*) AS members"))
        .selectExpr(
            "*",
            f"sum(members) OVER (PARTITION BY {group_keys}) AS total",
            f"sum(members) OVER (PARTITION BY {group_keys} ORDER BY {serpentine_order}) AS through",
        )
        .selectExpr(
            "*",
            f"least(total, {size}) AS draws",
            f"pmod(xxhash64({seed}, {group_keys}), total) AS start",
        )
        .selectExpr(
            *group_columns,
            "_stratum",
            "(through * draws + start) div total "
            "- ((through - members) * draws + start) div total AS _quota",
            "total / draws AS weight",
        )
        .filter("_quota > 0")
    )


def _uniform_hash_sql(values_sql: str) -> str:
    """Return SQL that hashes the values to a uniform number in the open interval (0, 1)."""
    return f"(shiftrightunsigned(xxhash64({values_sql}), 12) + 0.5d) / {2.0**52!r}d"
