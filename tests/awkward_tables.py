"""Small synthetic versions of the six input tables, covering the edge cases their schemas allow.

Values are sampled from short lists, so ties, duplicates and hot keys are common. Malformed payloads
and features are intentional.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    WORLD_ZONES,
    make_arrow_table,
    at,
    box,
    make_delivery,
    make_document,
    make_event,
    feature,
    zone,
)

NAN, INFINITY = float("nan"), float("inf")

COORDINATES = [
    *[
        (0, 0),
        (10, 0),
        (10.05, 0.02),
        (10.1, 0.04),
        (10.3, 0.1),
        (20, 0),
        (22.69, 0),
        (22.7, 0),
    ],
    *[
        (-11, 0),
        (-15, 0),
        (66, 6),
        (45, 61),
        (120, 0.0005),
        (-0.0003, -0.5),
        (25, 15),
        (-100, 30),
    ],
    *[
        (180, 0),
        (-180, 0),
        (179.97, 0),
        (-179.97, 0.01),
        (0, 90),
        (140, 89.97),
        (15, -90),
    ],
]
DAYS = [
    "2024-02-25",
    "2024-02-26",
    "2024-03-03",
    "2024-03-04",
    "2024-04-01",
    "2024-04-06",
]
DAYS += ["2024-04-12", "2024-04-13", "2024-04-19", "2024-04-20", "2024-04-30"]
SECOND_OFFSETS = [0, 0, 5, 10, 10.001, 1800, 3600, 7200.001, 50_000, 86_395]
COUNTRY_CONTINENT_PAIRS = [
    ("B", "East"),
    ("B", "West"),
    ("b", "East"),
    ("Ẽ'ő, Isle", None),
    ("Unknown", None),
]
COUNTRY_CONTINENT_PAIRS += [(None, None), (None, "East"), ("", "West"), ("B", "East")]
MAGNITUDES = [-0.05, 0.0, 2.3, 2.99, 3.0, 3.99, 4.0, 5.0, 5.5, 6.0, 6.0, 7.0, 8.0, 9.5]
EARTHQUAKE_IDS = [
    "",
    "ab",
    "abc",
    "ABC1",
    "é𝔘x1",
    "é\uffffx1",
    *(f"n{n % 4}x{n}" for n in range(90)),
]

ZONES = [
    *WORLD_ZONES,
    zone(5, None, "East", [box(20, 10, 30, 20)[::-1]]),
    zone(6, "", None, [box(-180, -90, 180, -80)]),
    zone(7, "Enclave", "West", [box(-12, -1, -10, 1)]),
    zone(
        0, "B", "West", [[[20, -10], [21, -10], [21, -10], [21, 0], [20, 0], [20, -10]]]
    ),
    zone(8, "Twin of D", "East", *WORLD_ZONES[3]["geometry"]),
    zone(9, "No polygons", "East"),
    {**zone(10, "No geometry", "East"), "geometry": None},
]


def write(output_dir: Path, seed: int = 1) -> str:
    """Write the tables to ``output_dir`` as Parquet and return the directory path."""
    rng = random.Random(seed)
    history = _generate_history(rng)
    tables = {
        "earthquake": history,
        "earthquake_staging": _generate_staging(rng, history),
        "feed_documents": _generate_documents(rng, history),
        "feed_features": _generate_deliveries(rng, history),
        "boundaries": ZONES,
        "boundary_features": _build_boundary_release(),
    }
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_earthquake_id(rng: random.Random) -> str:
    return "hot1" if rng.random() < 1 / 3 else rng.choice(EARTHQUAKE_IDS)


def _generate_history(rng: random.Random) -> list[dict]:
    records = []
    for _ in range(600):
        event_time = at(rng.choice(DAYS)) + timedelta(
            seconds=rng.choice(SECOND_OFFSETS)
        )
        (lon, lat), (country, continent) = rng.choice(COORDINATES), rng.choice(
            COUNTRY_CONTINENT_PAIRS
        )
        records.append(
            make_event(
                _random_earthquake_id(rng),
                event_time,
                lon=lon,
                lat=lat,
                depth=rng.choice([-3.0, 0.0, 10.0]),
                magnitude=rng.choice(MAGNITUDES),
                alert=rng.choice([None, None, "green", "red", "RED"]),
                significance=rng.randrange(3),
                country=country,
                continent=continent,
                loaded_at=event_time + timedelta(rng.choice([-1, 0, 1, 1, 1, 9, 60])),
            )
        )
    return [*records, *records[:40], {**records[0], "position": "nowhere"}]


def _generate_staging(rng: random.Random, history: list[dict]) -> list[dict]:
    overrides = [
        {},
        {"magnitude": 4.4},
        {"time": at("2024-05-01")},
        {"earthquake_id": "new1"},
    ]
    records = [
        {
            **rng.choice(history[:60]),
            **rng.choice(overrides),
            "run_date": date(2024, 5, run_day),
        }
        for run_day in range(1, 12)
        for _ in range(25)
    ]
    invalid_overrides = [
        {"earthquake_id": None},
        {"time": None},
        {"significance": None},
        {"position": None},
    ]
    invalid_overrides += [
        {"position": "POINT(181 0)"},
        {"position": "point(1 2)"},
        {"depth": None},
    ]
    for run_day, override in zip((1, 2, 4, 5, 7, 8, 10), invalid_overrides):
        records.append({**history[0], **override, "run_date": date(2024, 5, run_day)})
    return records


def _random_feature(
    rng: random.Random, history: list[dict], missing_values: list
) -> dict:
    base_event = rng.choice(history[:30])
    event_time = rng.choice(
        [base_event["time"], at("2024-05-01"), at("2024-05-02 07:08:09.120")]
    )
    coordinates = (*rng.choice(COORDINATES), 10)
    fields = {
        "earthquake_id": base_event["earthquake_id"],
        "coordinates": coordinates,
        "mag": rng.choice([base_event["magnitude"], *MAGNITUDES]),
        "time": int(event_time.timestamp() * 1000),
        "alert": rng.choice([None, "green", " Yellow ", "orange", "RED", "purple"]),
    }
    invalid_overrides = [
        {"earthquake_id": None},
        {"time": None},
        {"coordinates": None},
        {"coordinates": ()},
    ]
    invalid_overrides += [
        {"coordinates": coordinates[:2]},
        {"coordinates": (*coordinates, 1)},
    ]
    invalid_overrides += [{"mag": value} for value in missing_values]
    invalid_overrides += [
        {"coordinates": (coordinates[0], value, 1)} for value in missing_values
    ]
    return feature(
        **{**fields, **(rng.choice(invalid_overrides) if rng.random() < 0.15 else {})}
    )


def _generate_documents(rng: random.Random, history: list[dict]) -> list[dict]:
    records = []
    for document_id in range(1, 41):
        features = [
            _random_feature(rng, history, [None]) for _ in range(rng.randrange(12))
        ]
        features += features[:1]
        if document_id % 9 == 0:
            features.append(feature("no-sig", sig=None))
        json_options = {
            "indent": document_id % 3 or None,
            "ensure_ascii": document_id % 2 == 0,
        }
        payload = json.dumps({"features": features}, **json_options)
        day = rng.choice(["2024-05-01", "2024-05-02", "2024-05-06"])
        fetched_at = at("2024-05-08") + timedelta(hours=rng.randrange(8))
        records.append(
            make_document(
                document_id,
                payload,
                day,
                feed_id=document_id % 4,
                fetched_at=fetched_at,
            )
        )
    valid_json = json.dumps({"features": [feature("only-in-broken")]})
    malformed = [
        None,
        "",
        "null",
        "<html>",
        "{}",
        '{"features": null}',
        '{"features": {}}',
    ]
    malformed += [
        valid_json[:-1],
        valid_json[:-30],
        valid_json + "x",
        valid_json + valid_json,
        f"[{valid_json}]",
    ]
    malformed += [valid_json.replace('"', "'"), '{"features": [null, {}]}']
    records += [
        make_document(100 + n, payload, "2024-05-04", feed_id=n)
        for n, payload in enumerate(malformed)
    ]
    for document_id, status in ((200, 500), (201, None)):
        records.append(
            make_document(document_id, valid_json, "2024-05-06", http_status=status)
        )
    return records


def _generate_deliveries(rng: random.Random, history: list[dict]) -> list[dict]:
    records = []
    for i in range(500):
        offset_seconds = rng.choice(
            [0, 0, 0.5, 59, 60, 3600, 86_400, 86_400.5, 172_800, 200_000]
        )
        record = make_delivery(
            i * 7 % 500, at("2024-05-02") + timedelta(seconds=offset_seconds)
        )
        record.update(_random_feature(rng, history, [None, NAN, INFINITY]))
        record["properties"].update(
            updated=rng.choice([None, 1, 2, 3_600_000, 3_600_001, 9_000_000]),
            status=rng.choice(["automatic", "AUTOMATIC", "reviewed", "Deleted", None]),
            sig=rng.choice([None, 1, 2, 3]),
            ids=rng.choice([None, "", ",,", f", x{i} ,x{i + 1},"]),
        )
        records.append(record)
    alias_chain = [
        make_delivery(600 + n, "2024-05-03", None, ids=f",c{n},c{n + 1},")
        for n in range(40)
    ]
    return [
        *records,
        *alias_chain,
        {**make_delivery(700, "2024-05-03"), "properties": None},
    ]


def _build_boundary_release() -> list[dict]:
    def to_geojson(record: dict, geometry: dict | None) -> str:
        properties = {
            "name": "ignored",
            "NAME": record["country"],
            "CONTINENT": record["continent"],
        }
        return json.dumps({"geometry": geometry, "properties": properties})

    features = [
        (
            to_geojson(z, {"coordinates": z["geometry"][0], "type": "Polygon"})
            if len(z["geometry"] or []) == 1
            else to_geojson(z, {"type": "MultiPolygon", "coordinates": z["geometry"]})
        )
        for z in ZONES
    ]
    line_geometry = {"type": "MultiLineString", "coordinates": [box(0, 0, 1, 1)]}
    features += [
        None,
        features[0][:-1],
        to_geojson(ZONES[0], None),
        to_geojson(ZONES[0], line_geometry),
    ]
    return [{"zone_id": 50 - i, "feature": value} for i, value in enumerate(features)]
