"""The jobs as commands, for a shell, ``spark-submit`` or any scheduler."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from seismark.functions.utc import start_of_day
from seismark.plans import (
    boundaries,
    dashboard,
    extract,
    geocoding,
    ingest,
    maintenance,
    summaries,
)
from seismark.plans.ingest import OnInvalid
from seismark.plans.revisions import apply_revisions
from seismark.plans.rollback import roll_back
from seismark.plans.staging import merge_batches, merge_tolerantly
from seismark.queries import catalog
from seismark.session import build_session
from seismark.sources import geojson
from seismark.sources.inputs import INPUT_SCHEMAS
from seismark.sources.services import HttpService
from seismark.sources.warehouse import Warehouse
from seismark.streaming.documents import DocumentIngest


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A job that fails raises, which gives a non-zero exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("seismark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"seismark {options.command}"
    )
    root = options.warehouse
    options.run(Warehouse(spark, root) if root else Warehouse.scratch(spark), options)


def _load_boundaries(warehouse: Warehouse, options: Namespace) -> None:
    """Store country outlines, from GeoJSON or Parquet, unless some are stored already."""
    if options.path.rstrip("/").endswith(".parquet"):
        boundaries.ensure_boundaries(
            warehouse, _read(warehouse, options.path, "boundaries")
        )
    else:
        features = geojson.read_outline_features(warehouse.spark, options.path)
        boundaries.load_boundary_release(warehouse, features)


def _import_history(warehouse: Warehouse, options: Namespace) -> None:
    """Replace the fact table by the events of a Parquet table."""
    warehouse.facts.load(_read(warehouse, options.path, "earthquake"))


def _fetch(warehouse: Warehouse, options: Namespace) -> None:
    """Fetch a range of days from an event service into the landing folder, without loading."""
    service = HttpService(options.url)
    extract.extract_days(
        warehouse, service, options.first_day, options.last_day, options.feed_id
    )


def _ingest(warehouse: Warehouse, options: Namespace) -> None:
    """The daily job: fetch, land and load yesterday, or the given days."""
    days = (options.first_day, options.last_day)
    ingest.ingest_from_service(
        warehouse,
        HttpService(options.url),
        *days,
        options.feed_id,
        on_invalid=options.on_invalid,
    )


def _ingest_landed(warehouse: Warehouse, options: Namespace) -> None:
    """Load the days that are in the landing folder, or some of them."""
    ingest.ingest_landed(
        warehouse, options.first_day, options.last_day, options.on_invalid
    )


def _ingest_files(warehouse: Warehouse, options: Namespace) -> None:
    """Load the GeoJSON files that have arrived in a folder since the last run."""
    documents = geojson.read_documents(warehouse.spark, options.path, as_stream=True)
    DocumentIngest(warehouse).start(documents, options.every).awaitTermination()


def _merge(warehouse: Warehouse, options: Namespace) -> None:
    """Validate and merge a Parquet table of staged batches."""
    merge = merge_tolerantly if options.tolerant else merge_batches
    result = merge(warehouse, _read(warehouse, options.path, "earthquake_staging"))
    print(f"Inserted {result.inserted} rows")


def _revise(warehouse: Warehouse, options: Namespace) -> None:
    """Apply the revised and withdrawn events of a Parquet delivery log."""
    index = geocoding.ingest_index(boundaries.ensure_boundaries(warehouse))
    days = apply_revisions(
        warehouse.facts, _read(warehouse, options.path, "feed_features"), index
    )
    print(f"Rewrote {len(days)} days")


def _summarise(warehouse: Warehouse, options: Namespace) -> None:
    """The weekly job: update the daily country summary and rebuild the class counts."""
    summaries.refresh_summaries(
        warehouse,
        lookback_days=options.lookback_days,
        full_refresh=options.full_refresh,
    )


def _repair(warehouse: Warehouse, options: Namespace) -> None:
    """Recompute the summary's days that got rows since a day, however old they are."""
    facts = warehouse.facts.read()
    since = start_of_day(options.loaded_since)
    summaries.repair_daily_summary(warehouse.daily_summary, facts, since)


def _dashboard(warehouse: Warehouse, options: Namespace) -> None:
    """Publish the chart datasets from the stored summaries."""
    dashboard.publish_charts(warehouse, warehouse.facts.read())


def _regeocode(warehouse: Warehouse, options: Namespace) -> None:
    """Re-tag the fact table from a GeoJSON file of outlines; later loads keep the stored ones."""
    outlines = geojson.parse_outlines(
        geojson.read_outline_features(warehouse.spark, options.path)
    )
    geocoding.retag_history(warehouse, geocoding.ingest_index(outlines, detailed=True))


def _compact(warehouse: Warehouse, options: Namespace) -> None:
    """Rewrite the days that late or frequent loads have fragmented."""
    maintenance.compact(warehouse.facts, options.first_day, options.max_small_files)


def _roll_back(warehouse: Warehouse, options: Namespace) -> None:
    """Undo the loads after an ISO-8601 instant, in UTC unless it has an offset."""
    instant = datetime.fromisoformat(options.restore_point)
    days = roll_back(
        warehouse, instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)
    )
    print(f"Rewrote {len(days)} days")


def _deduplicate(warehouse: Warehouse, options: Namespace) -> None:
    """Reduce the fact table to one row per event."""
    maintenance.deduplicate(warehouse.facts)


def _sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run SQL over earthquake, earthquake_between(start, end) and the two summaries."""
    warehouse.register_tables()
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _query(warehouse: Warehouse, options: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    _write_or_show(catalog()[options.name](warehouse.spark, options.data_dir), options)


def _read(warehouse: Warehouse, path: str, like: str) -> DataFrame:
    return warehouse.spark.read.schema(INPUT_SCHEMAS[like]).parquet(path)


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="seismark", description="Jobs for seismic event feeds."
    )
    commands = parser.add_subparsers(dest="command", metavar="command", required=True)

    def command(run: Callable, *positionals: str) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run, warehouse=None)
        for positional in positionals:
            added.add_argument(positional)
        return added

    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    command(_load_boundaries, "warehouse", "path")
    command(_import_history, "warehouse", "path")
    fetch = command(_fetch, "warehouse", "url")
    daily = command(_ingest, "warehouse", "url")
    landed = command(_ingest_landed, "warehouse")
    for ranged in (fetch, daily, landed):
        ranged.add_argument("--first-day", required=ranged is fetch, **day)
        ranged.add_argument("--last-day", required=ranged is fetch, **day)
    for fetching in (fetch, daily):
        fetching.add_argument("--feed-id", type=int, default=0)
    for loading, default in (
        (daily, OnInvalid.FAIL_RUN),
        (landed, OnInvalid.SKIP_DOCUMENT),
    ):
        choices = "|".join(choice.value for choice in OnInvalid)
        loading.add_argument(
            "--on-invalid", type=OnInvalid, default=default, metavar=choices
        )
    command(_ingest_files, "warehouse", "path").add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command(_merge, "warehouse", "path").add_argument(
        "--tolerant",
        action="store_true",
        help="quarantine bad rows and drop repeated keys",
    )
    command(_revise, "warehouse", "path")
    command(_regeocode, "warehouse", "path")
    summarise = command(_summarise, "warehouse")
    summarise.add_argument("--lookback-days", type=int, default=0)
    summarise.add_argument("--full-refresh", action="store_true")
    command(_repair, "warehouse").add_argument("--loaded-since", required=True, **day)
    command(_dashboard, "warehouse")
    compact = command(_compact, "warehouse")
    compact.add_argument("--first-day", default=date.min, **day)
    compact.add_argument(
        "--max-small-files", type=int, default=8, help="that a day may keep"
    )
    command(_roll_back, "warehouse", "restore_point")
    command(_deduplicate, "warehouse")
    query = command(_query)
    query.add_argument("name", choices=sorted(catalog()), metavar="name")
    query.add_argument("data_dir")
    for reading in (command(_sql, "warehouse", "statement"), query):
        reading.add_argument(
            "--output", help="write all rows here as Parquet, not the first few"
        )
    return parser
