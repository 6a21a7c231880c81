"""DuckDB SQL fragments shared by the ``*_SQL`` statements of several queries.

They are brute-force reference implementations, independent of the Spark code. Timestamps are
returned as timezone-naive UTC values.
"""

FACT_SELECT_LIST = """earthquake_id, position, depth, magnitude, time, alert, significance, country,
    continent"""

TIE_BREAK_ORDER = """position, depth, magnitude, alert NULLS FIRST, significance,
    country NULLS FIRST, continent NULLS FIRST"""

MAGNITUDE_CLASS_EXPR = """['Minor', 'Light', 'Moderate', 'Strong', 'Major', 'Great']
    [least(floor(magnitude), 8)::INT - 2]"""

DAILY_MEASURES = """count(*) AS earthquakes_count, avg(magnitude) AS avg_magnitude,
    avg(depth) AS avg_depth, avg(significance) AS avg_significance"""

_WKT_POINT_PATTERN = r"'^POINT\(([-+.0-9eE]+) ([-+.0-9eE]+)\)$'"

_LON_LAT_EXPRS = f"""try_cast(regexp_extract(position, {_WKT_POINT_PATTERN}, 1) AS DOUBLE) AS lon,
    try_cast(regexp_extract(position, {_WKT_POINT_PATTERN}, 2) AS DOUBLE) AS lat"""

# The event history; `named` filters to non-null countries and `placed` to valid coordinates.
QUAKES_CTE = f"""quakes AS (
    SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time,
                      make_timestamp(epoch_us(loaded_at)) AS loaded_at),
           make_timestamp(epoch_us(time))::DATE AS event_date, {_LON_LAT_EXPRS}
    FROM earthquake
), named AS (
    SELECT * FROM quakes WHERE country IS NOT NULL
), placed AS (
    SELECT * FROM quakes WHERE abs(lon) <= 180 AND abs(lat) <= 90
)"""

STAGED_CTE = f"""staged AS (
    SELECT *, coalesce(earthquake_id IS NOT NULL AND depth IS NOT NULL AND magnitude IS NOT NULL
        AND time IS NOT NULL AND significance IS NOT NULL
        AND abs(lon) <= 180 AND abs(lat) <= 90, false) AS valid
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(time)) AS time), {_LON_LAT_EXPRS}
          FROM earthquake_staging)
)"""

_IS_COMPLETE_EXPR = """coalesce(earthquake_id IS NOT NULL AND time IS NOT NULL AND coordinate_count = 3
    AND isfinite(lon + lat + depth + magnitude), false) AS complete"""

DELIVERIES_CTE = f"""deliveries AS (
    SELECT *, {_IS_COMPLETE_EXPR} FROM (
        SELECT delivery_id, make_timestamp(epoch_us(received_at)) AS received_at,
               id AS earthquake_id, geometry.coordinates[1] AS lon, geometry.coordinates[2] AS lat,
               geometry.coordinates[3] AS depth, len(geometry.coordinates) AS coordinate_count,
               properties.mag AS magnitude, epoch_ms(properties.time) AS time,
               properties.alert AS alert, properties.sig AS significance,
               properties.updated AS updated, lower(properties.status) AS status
        FROM feed_features)
)"""

# Longitude and latitude are quoted before parsing to preserve their original number formatting.
DOCUMENTS_CTE = rf"""documents AS (
    SELECT * REPLACE (make_timestamp(epoch_us(interval_start)) AS interval_start),
           coalesce(http_status = 200 AND
               json_type(if(json_valid(payload), payload, NULL), '$.features') = 'ARRAY', false)
               AS readable
    FROM feed_documents
), elements AS (
    SELECT document_id, fetched_at, unnest(items) AS item,
           (generate_subscripts(items, 1) - 1)::INT AS feature_index
    FROM (SELECT *, json_extract(regexp_replace(if(readable, payload, NULL),
              '("coordinates"\s*:\s*\[\s*)([-+.0-9eE]+)\s*,\s*([-+.0-9eE]+)', '\1"\2","\3"', 'g'),
              '$.features[*]') AS items
          FROM documents)
), features AS (
    SELECT *, {_IS_COMPLETE_EXPR} FROM (
        SELECT document_id, fetched_at, feature_index, item ->> '$.id' AS earthquake_id,
               'POINT(' || (item ->> '$.geometry.coordinates[0]') || ' '
                   || (item ->> '$.geometry.coordinates[1]') || ')' AS position,
               (item ->> '$.geometry.coordinates[0]')::DOUBLE AS lon,
               (item ->> '$.geometry.coordinates[1]')::DOUBLE AS lat,
               (item ->> '$.geometry.coordinates[2]')::DOUBLE AS depth,
               json_array_length(item, '$.geometry.coordinates') AS coordinate_count,
               (item ->> '$.properties.mag')::DOUBLE AS magnitude,
               epoch_ms((item ->> '$.properties.time')::BIGINT) AS time,
               item ->> '$.properties.alert' AS alert,
               (item ->> '$.properties.sig')::BIGINT AS significance
        FROM elements)
)"""

# The features inserted when the documents are loaded into an empty table. Requires DOCUMENTS_CTE.
FIRST_LOADED_CTE = """loading AS (
    SELECT * FROM features WHERE complete
    QUALIFY bool_and(significance IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90)
        OVER (PARTITION BY document_id)
), first_loaded AS (
    SELECT * FROM loading
    QUALIFY rank() OVER (PARTITION BY earthquake_id, time ORDER BY fetched_at, document_id) = 1
)"""

RELEASE_CTE = """release AS (
    SELECT * FROM (
        SELECT zone_id, item ->> '$.properties.NAME' AS country,
               item ->> '$.properties.CONTINENT' AS continent,
               CASE item ->> '$.geometry.type'
                   WHEN 'Polygon' THEN [try_cast(item -> '$.geometry.coordinates' AS DOUBLE[][][])]
                   WHEN 'MultiPolygon'
                       THEN try_cast(item -> '$.geometry.coordinates' AS DOUBLE[][][][])
               END AS geometry
        FROM (SELECT zone_id, if(json_valid(feature), feature, NULL) AS item
              FROM boundary_features))
    WHERE len(flatten(flatten(geometry))) > 0
)"""

COUNTRY_CONTINENT_EXPRS = (
    """coalesce(nullif(nearest.country, ''), 'Unknown') AS country, nearest.continent"""
)


def mercator_x(lon: str) -> str:
    """Return SQL for the Web Mercator x coordinate of a longitude."""
    return f"6378137 * radians({lon})"


def mercator_y(lat: str) -> str:
    """Return SQL for the Web Mercator y coordinate of a latitude."""
    return (
        f"6378137 * asinh(tan(radians(least(greatest({lat}, -89.999999), 89.999999))))"
    )


def haversine_distance(a: str, b: str) -> str:
    """Return SQL for the haversine distance between two points, in metres.

    ``a`` and ``b`` are the prefixes of each point's ``lon`` and ``lat`` columns.
    """
    return f"""2 * 6371000 * asin(least(1, sqrt(pow(sin(radians({b}lat - {a}lat) / 2), 2)
        + cos(radians({a}lat)) * cos(radians({b}lat))
            * pow(sin(radians({b}lon - {a}lon) / 2), 2))))"""


def _bearing(a: str, b: str) -> str:
    return f"""atan2(sin(radians({b}lon - {a}lon)) * cos(radians({b}lat)),
        cos(radians({a}lat)) * sin(radians({b}lat))
            - sin(radians({a}lat)) * cos(radians({b}lat)) * cos(radians({b}lon - {a}lon)))"""


_SEGMENT_FRACTION_EXPR = """least(greatest(coalesce(((x - ax) * (bx - ax) + (y - ay) * (by_ - ay))
    / nullif(pow(bx - ax, 2) + pow(by_ - ay, 2), 0), 0), 0), 1)"""

_SEGMENT_DISTANCE_EXPR = f"""sqrt(pow(x - ax - {_SEGMENT_FRACTION_EXPR} * (bx - ax), 2)
    + pow(y - ay - {_SEGMENT_FRACTION_EXPR} * (by_ - ay), 2))"""

# The cross-track distance applies if the angles at both ends of the arc are acute.
_ARC_DISTANCE_EXPR = f"""CASE
    WHEN {haversine_distance("a_", "b_")} > 0.001
        AND cos({_bearing("a_", "")} - {_bearing("a_", "b_")}) > 0
        AND cos({_bearing("b_", "")} - {_bearing("b_", "a_")}) > 0
    THEN 6371000 * abs(asin(sin({haversine_distance("a_", "")} / 6371000)
        * sin({_bearing("a_", "")} - {_bearing("a_", "b_")})))
    ELSE least({haversine_distance("a_", "")}, {haversine_distance("b_", "")}) END"""


def nearest_outline_cte(
    points_table: str, outlines_table: str, max_distance: float, on_ground: bool = False
) -> str:
    """Return CTEs that match each distinct ``lon, lat`` to its nearest outline.

    ``distances`` lists every outline within ``max_distance`` metres and ``nearest`` keeps the
    closest. Distances are great-circle if ``on_ground`` is set, otherwise Web Mercator.
    """
    bbox_condition = f"""x BETWEEN west - {max_distance} AND east + {max_distance}
        AND y BETWEEN south - {max_distance} AND north + {max_distance}"""
    return f"""edges AS (
    SELECT zone_id, a[1] AS a_lon, a[2] AS a_lat, b[1] AS b_lon, b[2] AS b_lat,
           {mercator_x("a[1]")} AS ax, {mercator_y("a[2]")} AS ay,
           {mercator_x("b[1]")} AS bx, {mercator_y("b[2]")} AS by_
    FROM (SELECT zone_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
          FROM (SELECT zone_id, unnest(flatten(geometry)) AS ring FROM {outlines_table}))
), boxes AS (
    SELECT zone_id, min(ax) AS west, max(ax) AS east, min(ay) AS south, max(ay) AS north
    FROM edges GROUP BY zone_id
), places AS (
    SELECT DISTINCT lon, lat, {mercator_x("lon")} AS x, {mercator_y("lat")} AS y
    FROM {points_table} WHERE isfinite(lon + lat)
), distances AS (
    SELECT lon, lat, zone_id,
           if(count(*) FILTER ((ay > y) != (by_ > y)
                  AND x < ax + (y - ay) / (by_ - ay) * (bx - ax)) % 2 = 1
                  OR min({_SEGMENT_DISTANCE_EXPR}) < 1e-6,
              0, min({_ARC_DISTANCE_EXPR if on_ground else _SEGMENT_DISTANCE_EXPR})) AS distance
    FROM places JOIN boxes ON {"true" if on_ground else bbox_condition} JOIN edges USING (zone_id)
    GROUP BY lon, lat, zone_id HAVING distance <= {max_distance}
), nearest AS (
    SELECT lon, lat, zone_id, country, continent, shortest AS distance
    FROM (SELECT *, min(distance) OVER (PARTITION BY lon, lat) AS shortest FROM distances) d
    JOIN {outlines_table} USING (zone_id)
    WHERE d.distance <= shortest + 0.001
    QUALIFY row_number() OVER (PARTITION BY lon, lat ORDER BY zone_id) = 1
)"""
