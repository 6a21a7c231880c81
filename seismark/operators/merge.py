"""Insert-only merge of event batches into the fact table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx, struct, xxhash64

from seismark.operators.materialize import (
    broadcast_if_small,
    materialize_with_metrics,
    prefilter_by_keys,
)
from seismark.schemas import EVENT_KEY, FACT_COLUMNS, VALUE_COLUMNS
from seismark.sources.fact_table import FactTable


@dataclass(frozen=True)
class InsertResult:
    """The rows inserted by a merge, their count, and whether all new rows were written."""

    rows: DataFrame
    count: int
    is_complete: bool = True


def insert_if_absent(
    table: FactTable,
    rows: DataFrame,
    max_row_count: int,
    days: Iterable[object],
    batch_column: str,
    batch_order_sql: str | None = None,
    share: float = 1.0,
) -> InsertResult:
    """Insert each row whose key (id and time) was not in the table before the row's batch.

    This is equivalent to merging the batches sequentially, but takes a single pass: each key is
    assigned to the batch that stored it, or else to the first batch that contains it, and all of
    that batch's rows with the key are inserted. Stored rows never change, so replays are idempotent.

    Only the key columns of the given day partitions are read. If a writer was killed after storing
    some of a key's duplicate rows, the rest are inserted, but only from a batch that contains
    exactly the same duplicates, as verified by the stored digest.

    Args:
        rows: Valid fact rows. They are read several times, so they should be staged.
        max_row_count: An upper bound on the number of rows.
        days: The UTC days that the rows fall on.
        batch_column: The table's lineage column that identifies each row's batch.
        batch_order_sql: SQL sort key for batches, with ``batch_column`` as the tiebreaker.
        share: Approximate fraction of the new keys to write. The rest are left for a later call.
    """
    table.recover()
    stored = prefilter_by_keys(
        table.read_partitions(days), rows, EVENT_KEY, max_row_count
    )
    sample_hash = xxhash64(*EVENT_KEY) % 2**40
    missing_count = expr("sum(offered - stored)")
    pending_keys, metrics = materialize_with_metrics(
        _find_pending_keys(rows, stored, batch_column, batch_order_sql or batch_column),
        missing=missing_count,
        half_stored=expr("count_if(stored > 0)"),
        total_bytes=expr("sum(octet_length(earthquake_id) + 72)"),
    )
    count = metrics["missing"]
    if not count:
        return InsertResult(rows.limit(0), 0)
    if share < 1:
        pending_keys = pending_keys.filter(
            sample_hash
            <= pending_keys.agg(percentile_approx(sample_hash, share)).first()[0]
        )
        count = pending_keys.agg(missing_count).first()[0]

    def join_pending_keys(
        df: DataFrame, condition: str, *extra_join_keys: str
    ) -> DataFrame:
        keys = pending_keys.filter(condition).drop("offered", "stored")
        return df.join(
            broadcast_if_small(keys, metrics["total_bytes"]),
            [*EVENT_KEY, *extra_join_keys],
        )

    incoming = rows.drop("repeat_digest")
    new_rows = join_pending_keys(incoming, "stored = 0", batch_column)
    if metrics["half_stored"]:
        existing = join_pending_keys(stored.select(*FACT_COLUMNS), "stored > 0")
        new_rows = new_rows.unionByName(
            _subtract_existing_rows(
                join_pending_keys(incoming, "stored > 0", batch_column), existing
            )
        )
    table.append(new_rows.select(*FACT_COLUMNS, batch_column, "repeat_digest"), count)
    return InsertResult(new_rows, count, is_complete=count == metrics["missing"])


def _find_pending_keys(
    rows: DataFrame, stored: DataFrame, batch_column: str, batch_order_sql: str
) -> DataFrame:
    """Return each missing or partially written key with the first batch that contains it."""
    row_hash = (
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in VALUE_COLUMNS)})"
    )
    digest = f"xxhash64(count(*), bit_xor({row_hash}), sum(shiftright({row_hash}, 40)))"
    incoming_keys = (
        rows.groupBy(*EVENT_KEY, batch_column)
        .agg(
            expr(f"min({batch_order_sql}) AS turn"),
            expr("count(*) AS offered"),
            expr(f"IF(count(*) > 1, {digest}, NULL) AS repeat_digest"),
        )
        .selectExpr(
            *EVENT_KEY, f"struct(turn, {batch_column}, offered, repeat_digest) AS offer"
        )
    )
    return (
        incoming_keys.unionByName(
            stored.select(*EVENT_KEY, "repeat_digest"), allowMissingColumns=True
        )
        .groupBy(*EVENT_KEY)
        .agg(
            expr("min(offer) AS offer"),
            expr("count_if(offer IS NULL) AS stored"),
            expr("min(repeat_digest) AS stored_digest"),
        )
        .filter(
            "offer.offered > stored AND (stored = 0 OR offer.repeat_digest = stored_digest)"
        )
        .select(
            *EVENT_KEY,
            f"offer.{batch_column}",
            "offer.repeat_digest",
            "offer.offered",
            "stored",
        )
    )


def _subtract_existing_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the multiset difference of ``rows`` and ``existing``, compared on the fact columns."""
    facts = struct(*FACT_COLUMNS).alias("facts")
    missing = rows.select(facts).exceptAll(existing.select(facts))
    return missing.join(
        rows.select("*", facts).dropDuplicates(["facts"]), "facts"
    ).drop("facts")
