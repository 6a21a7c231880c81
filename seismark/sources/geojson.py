"""Strict GeoJSON parsing with explicit schemas, for event collections and country outlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    from_json,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    xxhash64,
)

from seismark import schemas
from seismark.functions.features import flatten_features
from seismark.functions.geo import wkt_point
from seismark.sources.inputs import BATCH_BYTES

HTTP_OK = 200

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_FEATURE_COLLECTION_SCHEMA = """features: array<struct<
    id: string,
    geometry: struct<coordinates: array<double>, _spelled: string>,
    properties: struct<mag: double, time: bigint, alert: string, sig: bigint>>>"""

# A Polygon nests one level less than a MultiPolygon, so coordinates are first read as a string.
_OUTLINE_JSON_SCHEMA = """
    properties: struct<NAME: string, CONTINENT: string>,
    geometry: struct<type: string, coordinates: string>"""

# The JSON parser normalizes numbers (0.0005 to 5.0E-4, -0 to 0). To preserve their original
# formatting, longitude and latitude are copied into a string field before parsing.
_LON_LAT_PATTERN = r'"coordinates"\s*:\s*\[\s*([-+.\deE]+)\s*,\s*([-+.\deE]+)'
_RAW_WKT_REPLACEMENT = '"_spelled":"POINT($1 $2)",$0'


def read_documents(
    spark: SparkSession, directory: str, feed_id: int = 0, as_stream: bool = False
) -> DataFrame:
    """Read a directory of GeoJSON files, which may be multiline, as one document per file."""
    reader = (
        spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
        if as_stream
        else spark.read
    )
    return reader.text(directory, wholetext=True, recursiveFileLookup=True).select(
        xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
            "document_id"
        ),
        lit(feed_id).cast("bigint").alias("feed_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(HTTP_OK).alias("http_status"),
        col("value").alias("payload"),
        col("_metadata.file_path").alias("path"),
    )


def parse_documents(documents: DataFrame, keep_spelling: bool = False) -> DataFrame:
    """Replace ``payload`` with the parsed ``features`` and a ``failure`` reason.

    ``failure`` is ``http_error`` if the status is not 200, ``malformed`` if the payload is not a
    well-formed object with a features array, and null otherwise. A failed document has null
    features, even if it could be partially parsed.
    """
    json_text = expr(f"IF(http_status = {HTTP_OK}, payload, NULL)")
    if keep_spelling:
        json_text = regexp_replace(json_text, _LON_LAT_PATTERN, _RAW_WKT_REPLACEMENT)
    parsed = _parse_json_object(
        documents, json_text, _FEATURE_COLLECTION_SCHEMA
    ).selectExpr(
        "*",
        "_parsed.features AS features",
        f"CASE WHEN http_status IS DISTINCT FROM {HTTP_OK} THEN 'http_error' "
        "WHEN _parsed.features IS NULL THEN 'malformed' END AS failure",
    )
    return parsed.drop("payload", "_parsed")


def explode_features(
    parsed: DataFrame, *keep_columns: str, keep_empty: bool = False
) -> DataFrame:
    """Return one flattened row per feature, with ``feature_index`` and a WKT ``position``.

    With ``keep_empty``, a document without features yields one row with a null ``feature_index``.
    """
    exploded = parsed.select(
        *keep_columns, posexplode_outer("features").alias("feature_index", "feature")
    )
    if not keep_empty:
        exploded = exploded.filter("feature_index IS NOT NULL")
    features = exploded.select(*keep_columns, "feature_index", "feature.*")
    flattened = flatten_features(
        features, *keep_columns, "feature_index", "geometry._spelled"
    )
    position = coalesce("_spelled", wkt_point("lon", "lat"))
    return flattened.withColumn("position", position).drop("_spelled")


def read_outline_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a downloaded FeatureCollection of outlines as ``zone_id`` and ``feature`` rows.

    ``zone_id`` is the feature's zero-based index in the file.
    """
    reader = spark.read.schema("features array<string>").options(
        multiLine=True, mode="FAILFAST"
    )
    features = reader.json(path).select(
        posexplode("features").alias("place", "feature")
    )
    return features.selectExpr("bigint(place) AS zone_id", "feature")


def parse_outlines(features: DataFrame) -> DataFrame:
    """Parse GeoJSON features into outline rows, with a ``failure`` reason for invalid ones.

    A valid feature is a well-formed Polygon or MultiPolygon with at least one vertex. Invalid
    features get a null ``geometry``, which matches no point.
    """
    coordinates = expr("""CASE _parsed.geometry.type
        WHEN 'Polygon' THEN concat('[', _parsed.geometry.coordinates, ']')
        WHEN 'MultiPolygon' THEN _parsed.geometry.coordinates END""")
    shapes = _parse_json_object(features, col("feature"), _OUTLINE_JSON_SCHEMA).select(
        "zone_id",
        "_parsed",
        _evaluate_once(
            from_json(coordinates, schemas.MULTIPOLYGON_TYPE, _STRICT_JSON_OPTIONS)
        ).alias("shape"),
    )
    failure_expr = """CASE
        WHEN _parsed IS NULL THEN 'malformed'
        WHEN shape IS NULL THEN 'not_a_polygon'
        WHEN array_size(flatten(flatten(shape))) = 0 THEN 'no_vertices'
        WHEN forall(flatten(flatten(shape)), v -> get(v, 0) + get(v, 1) IS NOT NULL) THEN NULL
        ELSE 'malformed' END"""
    return shapes.selectExpr("*", f"{failure_expr} AS failure").selectExpr(
        "zone_id",
        "_parsed.properties.NAME AS country",
        "_parsed.properties.CONTINENT AS continent",
        "IF(failure IS NULL, shape, NULL) AS geometry",
        "failure",
    )


def _parse_json_object(df: DataFrame, json_text: Column, fields: str) -> DataFrame:
    """Add ``_parsed``, which is null unless the entire text is one well-formed JSON object.

    ``from_json`` ignores trailing content after the first value. Wrapping the text in an envelope
    exposes that content as a syntax error or a second array element.
    """
    schema = f"items array<struct<{fields}>>, closed boolean, corrupt string"
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"}
    envelope = concat(lit('{"items":['), json_text, lit('],"closed":true}'))
    is_valid = "_envelope.corrupt IS NULL AND _envelope.closed AND array_size(_envelope.items) = 1"
    return (
        df.select(
            "*", _evaluate_once(from_json(envelope, schema, options)).alias("_envelope")
        )
        .selectExpr("*", f"IF({is_valid}, get(_envelope.items, 0), NULL) AS _parsed")
        .drop("_envelope")
    )


def _evaluate_once(column: Column) -> Column:
    """Wrap a column in a generator expression so that downstream filters do not re-evaluate it."""
    return explode_outer(array(column))
