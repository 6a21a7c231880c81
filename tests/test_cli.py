"""End-to-end tests of the CLI commands, in the order a new deployment would run them."""

from __future__ import annotations

import json

from seismark.cli import main
from seismark.plans.summaries import detect_summary_drift
from tests.builders import box, make_delivery, make_document, feature, make_df, rows

MIDLAND_FEATURE = {
    "properties": {"NAME": "Midland", "CONTINENT": "East"},
    "geometry": {"type": "Polygon", "coordinates": [box(0, -5, 15, 5)]},
}


def test_pipeline_from_file_ingestion_to_dashboard(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    input_dir = tmp_path / "inbox"
    boundaries_path = tmp_path / "world.json"
    boundaries_path.write_text(json.dumps({"features": [MIDLAND_FEATURE]}))
    input_dir.mkdir()
    features = [feature("a", mag=6.1), feature("b", (-100, 40, 1))]
    (input_dir / "day.json").write_text(json.dumps({"features": features}, indent=2))

    main(["load-boundaries", root, str(boundaries_path)])
    main(["ingest-files", root, str(input_dir)])
    main(["compact", root])
    main(["summarise", root, "--lookback-days", "7"])
    main(["dashboard", root])
    main(
        [
            "sql",
            root,
            "SELECT concat(country, ':', magnitude_category) FROM magnitude_summary",
        ]
    )

    stdout = capsys.readouterr().out
    assert "Midland:Strong" in stdout and "Unknown:Light" in stdout
    pie_chart = spark.read.parquet(f"{root}/charts/continent_pie")
    assert rows(pie_chart) == [("East", 1, 0.5), (None, 1, 0.5)]


def test_query_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    main(["query", "share_by_class", awkward_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6


def test_maintenance_and_rollback_after_history_import(spark, warehouse, awkward_dir):
    warehouse.landing.land(
        make_df(spark, "feed_documents", [make_document(1, [feature("landed")])])
    )
    for command, *arguments in (
        ("load-boundaries", f"{awkward_dir}/boundaries.parquet"),
        ("import-history", f"{awkward_dir}/earthquake.parquet"),
        ("summarise",),
        ("ingest-landed", "--first-day", "2024-01-01"),
        ("merge", f"{awkward_dir}/earthquake_staging.parquet", "--tolerant"),
        ("repair", "--loaded-since", "2025-01-01"),
    ):
        main([command, warehouse.root, *arguments])

    facts = warehouse.facts.read()
    assert {("landed",), ("new1",)} <= set(rows(facts, "earthquake_id"))
    assert detect_summary_drift(warehouse.daily_summary.read(), facts).isEmpty()

    main(["roll-back", warehouse.root, "2025-01-01"])
    facts = warehouse.facts.read()
    assert (
        facts.count() == spark.read.parquet(f"{awkward_dir}/earthquake.parquet").count()
    )
    assert detect_summary_drift(warehouse.daily_summary.read(), facts).isEmpty()


def test_backfill_from_mirror_then_revise_deduplicate_and_regeocode(
    spark, warehouse, awkward_dir, tmp_path
):
    request = "query?starttime=2024-01-01T00:00:00Z&endtime=2024-01-02T00:00:00Z&format=geojson"
    features = [feature("twice"), feature("twice"), feature("withdrawn")]
    (tmp_path / request).write_text(json.dumps({"features": features}))
    (tmp_path / "world.json").write_text(json.dumps({"features": [MIDLAND_FEATURE]}))
    revisions = make_df(
        spark,
        "feed_features",
        [make_delivery(1, "2024-01-03", "withdrawn", status="deleted")],
    )
    revisions.write.parquet(str(tmp_path / "log"))

    for command, *arguments in (
        ("load-boundaries", f"{awkward_dir}/boundaries.parquet"),
        ("ingest", f"file://{tmp_path}/query", "--first-day", "2024-01-01"),
        ("revise", str(tmp_path / "log")),
        ("deduplicate",),
        ("regeocode", str(tmp_path / "world.json")),
    ):
        main([command, warehouse.root, *arguments])

    assert rows(warehouse.facts.read(), "earthquake_id", "country") == [
        ("twice", "Midland")
    ]
    country_changes = warehouse.last_report("country_moves")
    assert rows(country_changes) == [("B", "East", "Midland", "East", 1, True)]
