"""Test queries that have no exact SQL equivalent against exact results and held-out data."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from seismark.models import alerts, forecast, markers, significance
from seismark.models.aftershock_rates import estimate_aftershock_rates
from seismark.plans.boundaries import ensure_boundaries
from seismark.plans.ingest import OnInvalid, ingest_from_service
from seismark.queries import loads, maps, places, predictions, statistics
from seismark.queries import shared_sql as sql
from seismark.sources.inputs import read_input
from seismark.sources.services import ArchiveService
from tests.builders import at, make_delivery, make_event, make_df, rows
from tests.comparison import assert_same_rows, run_sql


def run_exact_query(data_dir: str, statement: str) -> pd.DataFrame:
    return run_sql(
        data_dir, f"WITH {sql.QUAKES_CTE}, {sql.DELIVERIES_CTE} {statement}"
    ).to_pandas()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    by_country = run_exact_query(data_dir, "FROM named").groupby("country")
    estimates = statistics.approx_country_quantiles(spark, data_dir).collect()
    assert {row.country: row.earthquakes_count for row in estimates} == dict(
        by_country.size()
    )
    for row in estimates:
        for name in row.__fields__[2:]:
            column, percentile = name.split("_p")
            values = by_country.get_group(row.country)[column]
            assert (values == row[name]).any()
            assert (values < row[name]).mean() - 0.01 <= int(percentile) / 100
            assert (values <= row[name]).mean() + 0.01 >= int(percentile) / 100


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT continent, grain, period_start, count(*) AS row_count,
               count(DISTINCT earthquake_id) AS events
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain,
                  unnest([event_date, date_trunc('month', time)::DATE, NULL]) AS period_start
              FROM named) GROUP BY ALL""",
    )
    estimates = statistics.approx_distinct_events(spark, data_dir).toArrow().to_pandas()
    joined = expected.merge(estimates)
    assert len(joined) == len(expected) == len(estimates)
    assert (
        abs(joined.approx_event_count - joined.events)
        <= np.maximum(0.05 * joined.events, 2)
    ).all()


def test_approx_busiest_cells_match_exact_counts(spark, data_dir):
    statement = f"""WITH {sql.QUAKES_CTE}
        SELECT (floor(lon / 5) * 5)::INT AS cell_lon, (floor(lat / 5) * 5)::INT AS cell_lat,
               count(*) AS approx_count
        FROM placed GROUP BY 1, 2 QUALIFY count(*) * 200 >= sum(count(*)) OVER ()"""
    assert_same_rows(
        maps.approx_busiest_cells(spark, data_dir), run_sql(data_dir, statement)
    )


def test_map_sample_is_stratified_and_weighted_by_cell(spark, data_dir):
    cell_cols = ["cell_lon", "cell_lat"]
    event_cols = ["earthquake_id", "lon", "lat", "magnitude"]
    population = run_exact_query(
        data_dir,
        "SELECT *, floor(lon / 5) * 5 AS cell_lon, floor(lat / 5) * 5 AS cell_lat FROM placed",
    )
    sample = maps.map_sample(spark, data_dir).toArrow().to_pandas()
    weak_events = population[population.magnitude < 6]
    weak_sample = sample[sample.magnitude < 6]

    assert len(sample) - len(weak_sample) == len(population) - len(weak_events)
    assert list(weak_sample.groupby(cell_cols).size()) == list(
        weak_events.groupby(cell_cols).size().clip(upper=20)
    )
    assert np.allclose(
        sample.groupby(cell_cols).weight.sum(), population.groupby(cell_cols).size()
    )
    assert (
        population.value_counts(event_cols)
        .sub(sample.value_counts(event_cols), fill_value=0)
        .min()
        >= 0
    )
    weighted_mean = np.average(sample.magnitude, weights=sample.weight)
    assert weighted_mean == pytest.approx(population.magnitude.mean(), abs=0.05)


def test_approx_reverse_geocode_is_within_distance_tolerance(spark, data_dir):
    distances = run_exact_query(
        data_dir,
        f""", {sql.RELEASE_CTE}, {sql.nearest_outline_cte("deliveries", "release", 350_000)}
        SELECT delivery_id, zone_id, coalesce(distance, 1e9) AS distance
        FROM deliveries LEFT JOIN distances USING (lon, lat) WHERE isfinite(lon + lat)""",
    )
    min_distance = distances.groupby("delivery_id").distance.min()
    distance_to_zone = distances.set_index(
        ["delivery_id", "zone_id"]
    ).distance.to_dict()

    geocoded = rows(
        places.approx_reverse_geocode(spark, data_dir), "delivery_id", "zone_id"
    )
    assert [delivery_id for delivery_id, _ in geocoded] == list(min_distance.index)
    for delivery_id, zone_id in geocoded:
        if zone_id is None:
            assert min_distance[delivery_id] >= 275_000
        else:
            assert min_distance[delivery_id] <= 325_000
            assert (
                distance_to_zone[delivery_id, zone_id]
                <= min_distance[delivery_id] + 25_000
            )


def test_compaction_preserves_rows_and_reduces_file_count(spark, data_dir):
    layout = loads.fact_compaction(spark, data_dir).toArrow()
    statement = f"""WITH {sql.QUAKES_CTE}
        SELECT event_date, count(*) AS row_count, sum(significance)::BIGINT AS significance_sum,
               count(DISTINCT loaded_at::DATE) AS load_count, load_count > 1 AS compacted,
               load_count AS files_before, 1::BIGINT AS files_after
        FROM quakes GROUP BY event_date"""
    assert_same_rows(layout, run_sql(data_dir, statement))


def test_backfill_inserts_all_new_valid_deliveries(spark, sample_dir):
    expected = run_exact_query(
        sample_dir,
        """FROM deliveries ANTI JOIN quakes USING (earthquake_id, time)
        WHERE complete AND significance IS NOT NULL
            AND time BETWEEN '2024-05-01' AND '2024-05-15'""",
    )
    warehouse = loads.create_warehouse_with_history(spark, sample_dir)
    ensure_boundaries(warehouse, read_input(spark, sample_dir, "boundaries"))
    service = ArchiveService(read_input(spark, sample_dir, "feed_features"))
    date_range = date(2024, 5, 1), date(2024, 5, 14)
    result = ingest_from_service(
        warehouse, service, *date_range, on_invalid=OnInvalid.SKIP_FEATURE
    )
    totals = (
        len(warehouse.landing.partitions()),
        result.failed_documents.size,
        result.inserted,
    )
    assert totals == (14, 0, len(expected))


def test_markers_are_close_to_their_assigned_events(spark, data_dir):
    def to_unit_vectors(df):
        lon, lat = np.radians(df.lon), np.radians(df.lat)
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    clusters = (
        maps.map_marker_clusters(spark, data_dir).toPandas().sort_values("marker_id")
    )
    points = to_unit_vectors(run_exact_query(data_dir, "FROM placed"))
    squared_distances = ((points[:, None] - to_unit_vectors(clusters)) ** 2).sum(axis=2)

    assert (
        list(clusters.marker_id) == list(range(len(clusters))) and len(clusters) <= 50
    )
    assert list(clusters.earthquake_count) == list(
        np.bincount(squared_distances.argmin(axis=1))
    )
    assert squared_distances.min(axis=1).mean() <= 0.035 * points.var(axis=0).sum()


def test_marker_resolution_adapts_to_regional_catalogue(spark):
    events = make_df(
        spark, "earthquake", [make_event(lon=30 + n % 4 / 10, lat=5) for n in range(40)]
    )
    summary = markers.summarise_by_marker(events, markers.fit_markers(events))
    assert rows(summary, "round(lon, 6)", "earthquake_count") == [
        (30 + n / 10, 10) for n in range(4)
    ]


def test_few_dense_clusters_still_produce_full_marker_count(spark):
    cluster_origins = (10, 10), (-120, 45), (100, -60)
    coordinates = [
        (lon + n % 10 / 11, lat + n // 10 / 11)
        for lon, lat in cluster_origins
        for n in range(100)
    ]
    events = make_df(
        spark, "earthquake", (make_event(lon=lon, lat=lat) for lon, lat in coordinates)
    )
    summary = markers.summarise_by_marker(events, markers.fit_markers(events))
    assert rows(summary, "count(*)", "sum(earthquake_count)") == [(50, 300)]


def test_single_location_produces_one_marker(spark):
    events = make_df(spark, "earthquake", [make_event(lon=30, lat=-20)] * 3)
    [marker] = rows(markers.summarise_by_marker(events, markers.fit_markers(events)))
    assert marker == pytest.approx((0, 30, -20, 3, 4.0))


def test_significance_model_beats_mean_baseline_and_matches_after_reload(
    spark, warehouse, sample_dir
):
    deliveries = read_input(spark, sample_dir, "feed_features")
    estimates = significance.train_and_evaluate(warehouse, deliveries, at("2024-05-11"))
    held_out = estimates.toPandas()
    usable = run_exact_query(sample_dir, "FROM deliveries WHERE isfinite(magnitude)")
    training = usable[(usable.received_at < "2024-05-11") & usable.significance.notna()]

    def rmse(predicted):
        return np.sqrt(((held_out.significance - predicted) ** 2).mean())

    errors = rmse(held_out.predicted_significance), rmse(training.significance.mean())
    assert len(held_out) == len(usable) - len(training)
    assert errors[0] <= 0.5 * errors[1] and held_out.predicted_significance.min() >= 0
    [reported_errors] = rows(
        warehouse.last_report("significance_error"), "rmse", "rmse_of_mean"
    )
    assert reported_errors == pytest.approx(errors)

    unlabelled = significance.extract_model_inputs(deliveries).drop("significance")
    model = significance.load(warehouse)
    reloaded_estimates = significance.predict(model, unlabelled)
    columns = ("delivery_id", "predicted_significance")
    assert set(rows(estimates, *columns)) <= set(rows(reloaded_estimates, *columns))

    records_with_nulls = [
        make_delivery(1, sig=7),
        make_delivery(2, sig=None),
        make_delivery(3, sig=None, mag=None),
    ]
    imputed = significance.impute_significance(
        model, make_df(spark, "feed_features", records_with_nulls)
    )
    assert rows(imputed, "properties.sig") == [
        (7,),
        (pytest.approx(240, abs=15),),
        (None,),
    ]


def test_alert_model_beats_majority_baseline_without_label_leakage(
    spark, warehouse, sample_dir
):
    predicted = predictions.alert_model(spark, sample_dir)
    labelled = predicted.where("alert IS NOT NULL").toPandas()
    assert len(labelled) >= 500
    error_rate = (labelled.alert != labelled.predicted_alert).mean()
    assert error_rate <= 0.7 * (labelled.alert != "green").mean()

    cutoff = at("2024-04-01")
    corrupted_labels = when(col("time") >= cutoff, "red").otherwise(col("alert"))
    events = read_input(spark, sample_dir, "earthquake").withColumn(
        "alert", corrupted_labels
    )
    predicted_after_retraining = alerts.train_and_evaluate(warehouse, events, cutoff)
    assert rows(predicted_after_retraining.drop("alert")) == rows(
        predicted.drop("alert")
    )


@pytest.mark.parametrize(
    ("levels", "proposed"),
    [
        ([], ["green", "green"]),
        (["green", "green"], ["green", "green"]),
        (["red"], ["red", "red"]),
        (["green", "yellow"], ["green", "yellow"]),
    ],
)
def test_alert_model_handles_few_or_no_training_classes(
    spark, warehouse, levels, proposed
):
    labelled = [
        make_event(magnitude=m, alert=level) for m, level in zip((4.0, 7.0), levels)
    ]
    events = make_df(
        spark,
        "earthquake",
        [*labelled, make_event(magnitude=4.1), make_event(magnitude=6.9)],
    )
    predicted = alerts.train_and_evaluate(warehouse, events, at("2024-04-01"))
    assert [
        level for _, level in rows(predicted, "magnitude", "predicted_alert")
    ] == proposed


@pytest.mark.parametrize(("known", "estimate"), [([], 0), ([50], 50), ([40, 60], 50)])
def test_significance_model_handles_few_or_no_training_rows(
    spark, warehouse, known, estimate
):
    deliveries = make_df(
        spark,
        "feed_features",
        (make_delivery(n, sig=s) for n, s in enumerate([*known, None])),
    )
    estimates = significance.train_and_evaluate(warehouse, deliveries, at("2024-05-11"))
    assert rows(estimates, "predicted_significance") == [(estimate,)]


def test_forecast_beats_mean_baseline(spark, sample_dir):
    result = predictions.daily_count_forecast(spark, sample_dir).toPandas()
    events = run_exact_query(sample_dir, "FROM named")
    history = events[events.time < "2024-04-17"]
    daily_means = (
        history.groupby("country").size()
        / (date(2024, 4, 17) - history.event_date.min()).days
    )

    assert len(result) == 14 * len(daily_means)
    assert result.actual_count.sum() == events.country.isin(
        daily_means.index
    ).sum() - len(history)
    mae = abs(result.actual_count - result.predicted_count).mean()
    assert mae <= abs(result.actual_count - result.country.map(daily_means)).mean()


def test_forecast_ignores_outliers_and_data_after_cutoff(spark):
    counts = {
        "2024-01-01": 2,
        "2024-01-02": 50,
        "2024-01-04": 2,
        "2024-01-05": 2,
        "2024-01-06": 30,
    }
    records = [
        make_event(time=day) for day, count in counts.items() for _ in range(count)
    ]
    events = make_df(
        spark,
        "earthquake",
        [*records, make_event(time="2024-01-06", country="Newcomer")],
    )
    result = forecast.forecast_counts(events, date(2024, 1, 6), days=2)
    assert rows(
        result, "day(event_date)", "actual_count", "predicted_count", "mean_count"
    ) == [
        (6, 30, 2.0, 11.2),
        (7, 0, 2.0, 11.2),
    ]


@pytest.mark.parametrize(
    ("delays", "next_week"),
    [
        (lambda rng: 1 + rng.exponential(20, 40), 40),
        # A rate of 1/t from 36 seconds to 300 hours; 56% falls between half an hour and a week.
        (lambda rng: 0.01 * 30_000 ** rng.uniform(size=40), 22.6),
    ],
    ids=["exponential", "inverse-time"],
)
def test_aftershock_model_recovers_rates_of_synthetic_catalogue(
    spark, delays, next_week
):
    # Two regions share the same background rate. In the second, each mainshock triggers 40
    # aftershocks at a rate that decays over days; the last occurs just before the catalogue ends.
    rng = np.random.default_rng(2)
    duration_hours = 3000
    quakes = [
        (
            rng.uniform(0, duration_hours),
            lon_offset + rng.uniform(2, 6),
            rng.uniform(2, 6),
            3.0,
        )
        for lon_offset in (0, 20)
        for _ in range(1200)
    ]
    for mainshock_hour in [
        *rng.uniform(0, duration_hours - 300, 29),
        duration_hours - 0.5,
    ]:
        lon, lat = rng.uniform(22, 26), rng.uniform(2, 6)
        quakes.append((mainshock_hour, lon, lat, 6.5))
        quakes += [
            (mainshock_hour + delay, *rng.normal((lon, lat), 0.1), 3.0)
            for delay in delays(rng)
        ]
    records = (
        make_event(
            time=at("2024-01-01") + timedelta(hours=hour),
            lon=lon,
            lat=lat,
            magnitude=magnitude,
        )
        for hour, lon, lat, magnitude in quakes
        if hour < duration_hours
    )
    control_region, active_region = sorted(
        estimate_aftershock_rates(make_df(spark, "earthquake", records)).collect()
    )

    assert (
        control_region.triggered_share < 0.15
        and control_region.aftershocks_next_day < 2
    )
    assert active_region.triggered_count == pytest.approx(29 * 40, rel=0.15)
    assert active_region.background_per_day == pytest.approx(
        1230 * 24 / duration_hours, rel=0.15
    )
    assert active_region.aftershocks_next_week == pytest.approx(next_week, rel=0.25)
    assert control_region.converged and active_region.converged


def test_aftershock_model_attributes_late_and_distant_aftershocks_to_large_mainshock(
    spark,
):
    # Synthetic two-year catalogue: one magnitude 8 mainshock, followed by a year of aftershocks
    # within one degree of it.
    rng = np.random.default_rng(3)
    duration_hours = 17_000
    quakes = [
        (rng.uniform(0, duration_hours), *rng.uniform(1, 9, 2), 3.0)
        for _ in range(1500)
    ]
    quakes += [(3000, 5.0, 5.0, 8.0)]
    quakes += [
        (3000 + 9000 ** rng.uniform(), *rng.uniform(4, 6, 2), 3.0) for _ in range(900)
    ]
    records = (
        make_event(
            time=at("2022-01-01") + timedelta(hours=hour),
            lon=lon,
            lat=lat,
            magnitude=magnitude,
        )
        for hour, lon, lat, magnitude in quakes
    )
    [region] = estimate_aftershock_rates(
        make_df(spark, "earthquake", records)
    ).collect()
    assert region.earthquake_count == 2401
    assert region.triggered_count == pytest.approx(900, rel=0.15)


def test_aftershock_model_counts_every_event(spark, data_dir):
    regions = predictions.aftershock_rate_model(spark, data_dir).toPandas()
    assert regions.earthquake_count.sum() == len(
        run_exact_query(data_dir, "FROM placed")
    )
    assert regions.triggered_share.between(0, 1).all()
    assert (regions.aftershocks_next_week >= regions.aftershocks_next_day).all()
