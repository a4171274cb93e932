"""GeoJSON boundary features, one Feature object per row.

Features are parsed with a declared schema. The geometry's coordinates are
first kept as JSON text because a Polygon and a MultiPolygon nest to
different depths; a Polygon is wrapped in one more array so that both come
out as parts of rings of [longitude, latitude] pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COORDINATES = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

FEATURE_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
    T.StructField("_corrupt", T.StringType()),
])

# Property keys of the three boundary layers: (layer, code key, name key).
LAYER_KEYS = [("lsoa", "LSOA11CD", "LSOA11NM"), ("la", "LAD21CD", "LAD21NM"), ("ics", "STP21CD", "STP21NM")]

SCAN_COLUMNS = ["source_file", "feature_no", "layer", "code", "name", "geom_type", "coordinates"]


def _parsed(features: DataFrame) -> DataFrame:
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    return features.withColumn("_f", F.from_json(F.col("feature"), FEATURE_SCHEMA, opts))


def _is_feature():
    return F.col("_f._corrupt").isNull() & (F.col("_f.type") == "Feature")


def _layer_columns():
    props = F.col("_f.properties")
    layer = F.lit(None).cast("string")
    code = F.lit(None).cast("string")
    name = F.lit(None).cast("string")
    for tag, code_key, name_key in reversed(LAYER_KEYS):
        has = F.coalesce(F.map_contains_key(props, F.lit(code_key)), F.lit(False))
        layer = F.when(has, F.lit(tag)).otherwise(layer)
        code = F.when(has, F.try_element_at(props, F.lit(code_key))).otherwise(code)
        name = F.when(has, F.try_element_at(props, F.lit(name_key))).otherwise(name)
    return layer, code, name


def _coordinates():
    gtype = F.col("_f.geometry.type")
    text = F.col("_f.geometry.coordinates")
    wrapped = F.when(gtype == "Polygon", F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    return F.when(gtype.isin("Polygon", "MultiPolygon"), F.from_json(wrapped, COORDINATES))


def geojson_feature_scan(features: DataFrame) -> DataFrame:
    """Layer, area code, area name and coordinates of every valid Feature row.

    ``features`` has source_file, feature_no and the feature text in
    ``feature``. Rows that are not a JSON Feature object are left out; see
    ``boundary_quarantine``.
    """
    parsed = _parsed(features).where(_is_feature())
    layer, code, name = _layer_columns()
    gtype = F.col("_f.geometry.type")
    good_type = gtype.isin("Polygon", "MultiPolygon")
    return parsed.select(
        "source_file", "feature_no", layer.alias("layer"), code.alias("code"), name.alias("name"),
        F.when(good_type, gtype).alias("geom_type"),
        _coordinates().alias("coordinates"))


def boundary_quarantine(features: DataFrame) -> DataFrame:
    """Features a map layer cannot use, with the first reason that applies."""
    parsed = _parsed(features)
    props = F.col("_f.properties")
    any_code = F.lit(False)
    for _, code_key, _ in LAYER_KEYS:
        any_code = any_code | F.coalesce(F.try_element_at(props, F.lit(code_key)).isNotNull(), F.lit(False))
    gtype = F.col("_f.geometry.type")
    reason = (F.when(~F.coalesce(_is_feature(), F.lit(False)), F.lit("invalid_json"))
              .when(~any_code, F.lit("no_code"))
              .when(F.col("_f.geometry").isNull() | ~F.coalesce(gtype.isin("Polygon", "MultiPolygon"), F.lit(False)),
                    F.lit("no_geometry")))
    return (parsed.select("source_file", "feature_no", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def scan_geojson_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read GeoJSON files into (source_file, feature_no, file_modified, feature).

    Each file is read whole by one task. A FeatureCollection's features are
    numbered in order; any other file is taken as one Feature per line.
    Parallelism comes from the number of files (for example one per tile).
    """
    raw = (spark.read.text(paths, wholetext=True)
           .select(F.col("_metadata.file_path").alias("source_file"),
                   F.col("_metadata.file_modification_time").alias("file_modified"),
                   F.col("value")))
    collection = F.from_json(F.col("value"), "type string, features array<string>")
    feats = raw.select("source_file", "file_modified", collection.alias("_c"), "value")
    as_collection = feats.where(F.col("_c.type") == "FeatureCollection").select(
        "source_file", "file_modified",
        F.posexplode("_c.features").alias("feature_no", "feature"))
    lines = feats.where(F.coalesce(F.col("_c.type"), F.lit("")) != "FeatureCollection").select(
        "source_file", "file_modified",
        F.posexplode(F.filter(F.split(F.col("value"), "\n"), lambda s: F.trim(s) != "")).alias("feature_no", "feature"))
    return as_collection.unionByName(lines).select(
        "source_file", F.col("feature_no").cast("long"), "file_modified", "feature")


# ---------------------------------------------------------- reference SQL

def _layer_case(kind: str) -> str:
    keys = {"layer": None, "code": 1, "name": 2}[kind]
    parts = []
    for tag, code_key, name_key in LAYER_KEYS:
        cond = f"json_exists(feature, '$.properties.{code_key}')"
        if keys is None:
            value = f"'{tag}'"
        else:
            key = code_key if keys == 1 else name_key
            value = f"json_extract_string(feature, '$.properties.{key}')"
        parts.append(f"WHEN {cond} THEN {value}")
    return "CASE " + " ".join(parts) + " END"


FEATURE_SCAN_CTE = f"""valid_features AS (
  SELECT * FROM boundaries
  WHERE json_valid(feature) AND json_type(feature) = 'OBJECT'
    AND coalesce(json_extract_string(feature, '$.type') = 'Feature', false)),
features AS (
  SELECT source_file, feature_no, {_layer_case('layer')} AS layer, {_layer_case('code')} AS code,
         {_layer_case('name')} AS name,
         CASE WHEN json_extract_string(feature, '$.geometry.type') IN ('Polygon', 'MultiPolygon')
              THEN json_extract_string(feature, '$.geometry.type') END AS geom_type,
         CASE json_extract_string(feature, '$.geometry.type')
              WHEN 'Polygon' THEN [CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][])]
              WHEN 'MultiPolygon' THEN CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][][])
         END AS coordinates
  FROM valid_features)"""

GEOJSON_FEATURE_SCAN_SQL = f"WITH {FEATURE_SCAN_CTE}\nSELECT * FROM features"

BOUNDARY_QUARANTINE_SQL = """WITH guarded AS (
  SELECT source_file, feature_no,
         CASE WHEN json_valid(feature) THEN feature ELSE '"not json"' END AS feature
  FROM boundaries),
checked AS (
  SELECT source_file, feature_no,
         CASE WHEN NOT (json_valid(feature) AND json_type(feature) = 'OBJECT')
                   OR NOT coalesce(json_extract_string(feature, '$.type') = 'Feature', false) THEN 'invalid_json'
              WHEN json_extract_string(feature, '$.properties.LSOA11CD') IS NULL
                   AND json_extract_string(feature, '$.properties.LAD21CD') IS NULL
                   AND json_extract_string(feature, '$.properties.STP21CD') IS NULL THEN 'no_code'
              WHEN coalesce(json_extract_string(feature, '$.geometry.type') NOT IN ('Polygon', 'MultiPolygon'), true)
                   THEN 'no_geometry' END AS reason
  FROM guarded)
SELECT * FROM checked WHERE reason IS NOT NULL"""
