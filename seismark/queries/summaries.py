"""Queries that build the two summary tables and the dashboard charts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seismark.functions.utc import start_of_day
from seismark.plans import dashboard, summaries
from seismark.queries.shared_sql import DAILY_MEASURES, MAGNITUDE_CLASS_EXPR, QUAKES_CTE
from seismark.sources.inputs import read_input
from seismark.sources.warehouse import Warehouse

# Run dates of the weekly job before its latest run.
EARLIER_RUN_DATES = (date(2024, 4, 14), date(2024, 4, 21))

_DAILY_SELECT = (
    f"SELECT country, continent, event_date::TIMESTAMP AS day_ts, {DAILY_MEASURES}"
)

_CLASS_COUNTS_SELECT = f"""
SELECT country, continent, {MAGNITUDE_CLASS_EXPR} AS magnitude_category, count(*) AS earthquake_count
FROM named WHERE magnitude >= 3 GROUP BY ALL"""


def country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the daily country summary table."""
    summary_table = Warehouse.scratch(spark).daily_summary
    summaries.refresh_daily_summary(
        summary_table, _read_events(spark, data_dir), full_refresh=True
    )
    return summary_table.read().drop("event_date")


COUNTRY_DAILY_SQL = f"WITH {QUAKES_CTE} {_DAILY_SELECT} FROM named GROUP BY ALL"


def magnitude_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the event counts per country and magnitude class."""
    table = Warehouse.scratch(spark).class_counts
    table.replace(summaries.class_counts(_read_events(spark, data_dir)))
    return table.read()


MAGNITUDE_SUMMARY_SQL = f"WITH {QUAKES_CTE} {_CLASS_COUNTS_SELECT}"


def summary_refresh(
    spark: SparkSession,
    data_dir: str,
    earlier_run_dates: Sequence[date] = EARLIER_RUN_DATES,
) -> DataFrame:
    """Replay the weekly runs with an exclusive high-water mark, and return both summaries."""
    warehouse = Warehouse.scratch(spark)
    for events in _iter_history_snapshots(
        _read_events(spark, data_dir), earlier_run_dates
    ):
        summaries.refresh_summaries(warehouse, events, strict=True)
    daily_summary = warehouse.daily_summary.read().selectExpr(
        "'country_earthquakes' AS summary", "*"
    )
    class_counts = warehouse.class_counts.read().selectExpr(
        "'magnitude_summary' AS summary", "*"
    )
    return daily_summary.unionByName(class_counts, allowMissingColumns=True).select(
        "summary",
        *summaries.DAILY_GROUP_COLUMNS,
        "magnitude_category",
        "earthquakes_count",
        "avg_magnitude",
        "avg_depth",
        "avg_significance",
        "earthquake_count",
    )


def _incremental_runs_cte(incremental_filter: str) -> str:
    """Return CTEs ending in ``run3``, the daily summary after three incremental runs.

    ``incremental_filter`` selects the rows to process relative to ``mark``, the high-water mark.
    """
    ctes = [
        f"run1 AS ({_DAILY_SELECT} FROM named WHERE loaded_at < '2024-04-14' GROUP BY ALL)"
    ]
    for run, snapshot_filter in ((2, "loaded_at < '2024-04-21'"), (3, "true")):
        ctes.append(f"""delta{run} AS (
    {_DAILY_SELECT} FROM (SELECT *, (SELECT max(day_ts) FROM run{run - 1}) AS mark FROM named)
    WHERE {snapshot_filter} AND (mark IS NULL OR {incremental_filter}) GROUP BY ALL
), run{run} AS (
    FROM run{run - 1} ANTI JOIN delta{run} USING (day_ts, country) UNION ALL FROM delta{run}
)""")
    return ", ".join(ctes)


SUMMARY_REFRESH_SQL = f"""
WITH {QUAKES_CTE}, {_incremental_runs_cte("time > mark")}
SELECT 'country_earthquakes' AS summary, country, continent, day_ts, NULL AS magnitude_category,
       earthquakes_count, avg_magnitude, avg_depth, avg_significance, NULL AS earthquake_count
FROM run3
UNION ALL BY NAME
SELECT 'magnitude_summary' AS summary, * FROM ({_CLASS_COUNTS_SELECT})"""


def country_daily_lookback(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = 7,
    earlier_run_dates: Sequence[date] = EARLIER_RUN_DATES,
) -> DataFrame:
    """Incrementally refresh the daily summary, with a lookback window for late-arriving rows."""
    summary_table = Warehouse.scratch(spark).daily_summary
    for events in _iter_history_snapshots(
        _read_events(spark, data_dir), earlier_run_dates
    ):
        summaries.refresh_daily_summary(summary_table, events, lookback_days)
    return summary_table.read().drop("event_date")


COUNTRY_DAILY_LOOKBACK_SQL = f"""
WITH {QUAKES_CTE}, {_incremental_runs_cte("time >= mark - INTERVAL 7 DAY")} SELECT * FROM run3"""


def country_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups missing late-arriving rows after incremental refreshes with no lookback."""
    stored_summary = country_daily_lookback(spark, data_dir, lookback_days=0)
    return summaries.detect_summary_drift(stored_summary, _read_events(spark, data_dir))


COUNTRY_DAILY_DRIFT_SQL = f"""
WITH {QUAKES_CTE}, {_incremental_runs_cte("time >= mark")}
SELECT a.country, a.continent, a.day_ts, coalesce(s.earthquakes_count, 0) AS stored_count,
       a.earthquakes_count AS actual_count
FROM ({_DAILY_SELECT} FROM named GROUP BY ALL) a LEFT JOIN run3 s
    ON s.country = a.country AND s.continent IS NOT DISTINCT FROM a.continent
    AND s.day_ts = a.day_ts
WHERE stored_count != actual_count"""


def country_daily_late_repair(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2024, 4, 21)
) -> DataFrame:
    """Build the daily summary as of a date, then recompute and return groups with later loads."""
    summary_table = Warehouse.scratch(spark).daily_summary
    snapshot_events, current_events = _iter_history_snapshots(
        _read_events(spark, data_dir), [as_of_date]
    )
    summaries.refresh_daily_summary(summary_table, snapshot_events)
    return summaries.repair_daily_summary(
        summary_table, current_events, start_of_day(as_of_date)
    )


COUNTRY_DAILY_LATE_REPAIR_SQL = f"""
WITH {QUAKES_CTE}
{_DAILY_SELECT}, count(*) FILTER (loaded_at < '2024-04-21') AS count_before
FROM named GROUP BY ALL HAVING count_before < earthquakes_count"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard datasets and return the chart values."""
    charts = dashboard.refresh_dashboard(
        Warehouse.scratch(spark), _read_events(spark, data_dir)
    )
    return dashboard.union_chart_values(charts)


DASHBOARD_REFRESH_SQL = f"""
WITH {QUAKES_CTE}, slices AS (
    SELECT unnest(['class_pie', 'country_pie', 'continent_pie']) AS chart,
           unnest([{MAGNITUDE_CLASS_EXPR}, country, continent]) AS label
    FROM named WHERE magnitude >= 3
)
SELECT chart, label, NULL::TIMESTAMP AS day_ts, count(*) AS earthquake_count,
       count(*) / sum(count(*)) OVER (PARTITION BY chart) AS value
FROM slices GROUP BY chart, label
UNION ALL
SELECT 'continent_series', continent, event_date, count(*), avg(magnitude) FROM named GROUP BY 2, 3
UNION ALL
SELECT 'country_bar', country, NULL, count(*), avg(magnitude) FROM named GROUP BY 2"""


def share_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart data for the share of events by magnitude class."""
    return dashboard.build_pie_chart(
        summaries.class_counts(_read_events(spark, data_dir)), "magnitude_category"
    )


SHARE_BY_CLASS_SQL = f"""
WITH {QUAKES_CTE}
SELECT {MAGNITUDE_CLASS_EXPR} AS magnitude_category, count(*) AS earthquake_count,
       count(*) / sum(count(*)) OVER () AS share
FROM named WHERE magnitude >= 3 GROUP BY 1"""

_SHARE_MEASURES = """count(*) FILTER (magnitude >= 3) AS earthquake_count,
       earthquake_count / nullif(sum(earthquake_count) OVER (), 0) AS share,
       count(*) AS all_count, count(*) / sum(count(*)) OVER () AS all_share"""


def share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart data for each country's share of M3+ events and of all events."""
    return dashboard.build_pie_chart_with_all_magnitudes(
        _read_events(spark, data_dir), "country"
    )


SHARE_BY_COUNTRY_SQL = (
    f"WITH {QUAKES_CTE} SELECT country, {_SHARE_MEASURES} FROM named GROUP BY 1"
)


def share_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pie chart data for each continent's share of M3+ events and of all events."""
    return dashboard.build_pie_chart_with_all_magnitudes(
        _read_events(spark, data_dir), "continent"
    )


SHARE_BY_CONTINENT_SQL = (
    f"WITH {QUAKES_CTE} SELECT continent, {_SHARE_MEASURES} FROM named GROUP BY 1"
)


def continent_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each continent's mean magnitude by day, week and month from the daily summary."""
    daily_summary = summaries.daily_summary(_read_events(spark, data_dir))
    return dashboard.continent_series(daily_summary, dashboard.GRAINS)


CONTINENT_TIME_SERIES_SQL = f"""
WITH {QUAKES_CTE}
SELECT grain, continent, date_trunc(grain, time)::TIMESTAMP AS period,
       count(*) AS earthquakes_count, avg(magnitude) AS avg_magnitude
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM named) GROUP BY ALL"""


def country_mean_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's mean magnitude from the daily summary."""
    return dashboard.build_country_bar_chart(
        summaries.daily_summary(_read_events(spark, data_dir))
    )


COUNTRY_MEAN_MAGNITUDE_SQL = f"""
WITH {QUAKES_CTE}
SELECT country, count(*) AS earthquakes_count, avg(magnitude) AS avg_magnitude
FROM named GROUP BY ALL"""


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "earthquake")


def _iter_history_snapshots(
    events: DataFrame, as_of_dates: Sequence[date]
) -> Iterator[DataFrame]:
    """Yield a snapshot of the events loaded before each date, followed by the full history."""
    for as_of_date in as_of_dates:
        yield events.filter(col("loaded_at") < start_of_day(as_of_date))
    yield events
