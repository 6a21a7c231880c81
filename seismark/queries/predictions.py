"""Queries that train models on historical data and generate predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seismark.functions.utc import start_of_day
from seismark.models import alerts, forecast, significance
from seismark.models.aftershock_rates import estimate_aftershock_rates
from seismark.sources.inputs import read_input
from seismark.sources.warehouse import Warehouse


def significance_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 5, 11)
) -> DataFrame:
    """Predict significance for deliveries that are unlabeled or arrived on or after ``cutoff``."""
    deliveries = read_input(spark, data_dir, "feed_features")
    return significance.train_and_evaluate(
        Warehouse.scratch(spark), deliveries, start_of_day(cutoff)
    )


def alert_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 1)
) -> DataFrame:
    """Predict alert levels for events that are unlabeled or occurred on or after ``cutoff``."""
    events = read_input(spark, data_dir, "earthquake")
    return alerts.train_and_evaluate(
        Warehouse.scratch(spark), events, start_of_day(cutoff)
    )


def daily_count_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 4, 17)
) -> DataFrame:
    """Backtest a two-week forecast of daily event counts per country against actual counts."""
    events = read_input(spark, data_dir, "earthquake")
    return forecast.backtest(Warehouse.scratch(spark), events, first_day)


def aftershock_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each region's events into background and triggered, and forecast its aftershocks."""
    return estimate_aftershock_rates(read_input(spark, data_dir, "earthquake"))
