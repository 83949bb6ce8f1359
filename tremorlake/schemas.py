"""Fixed schemas: the feed document, the delivered-feature table and the output layouts.

JSON is never inferred.  Every scalar of a feed document is read as text, so that a
number sent as ``"2.31"``, ``12.0`` or ``3`` always loads, and the lenient casts in
``tremorlake.functions.numeric`` decide what counts as a number.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 properties of a feed feature, in feed order.
PROPERTY_NAMES = [
    "mag", "place", "time", "updated", "tz", "url", "detail", "felt", "cdi", "mmi",
    "alert", "status", "tsunami", "sig", "net", "code", "ids", "sources", "types",
    "nst", "dmin", "rms", "gap", "magType", "type", "title",
]

# Measures read as doubles.
FLOAT_PROPERTIES = ["mag", "cdi", "mmi", "dmin", "rms", "gap"]

# Count-like properties read as integers, truncated toward zero.
INT_PROPERTIES = ["tz", "felt", "tsunami", "sig", "nst"]

# Epoch-millisecond properties.
EPOCH_PROPERTIES = ["time", "updated"]

# One feed feature: its id, the properties as text, the coordinates as text.
FEATURE_STRUCT = (
    "STRUCT<id: STRING, properties: STRUCT<"
    + ", ".join(f"`{p}`: STRING" for p in PROPERTY_NAMES)
    + ">, geometry: STRUCT<coordinates: ARRAY<STRING>>>"
)

# A feed document as landed.  `_corrupt_record` receives the raw text of a body the
# parser could not map onto this shape.
DOCUMENT_DDL = f"features ARRAY<{FEATURE_STRUCT}>, _corrupt_record STRING"

FEED_SOURCES = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("day_url", T.StringType()),
    T.StructField("month_url", T.StringType()),
    T.StructField("run_hour_utc", T.IntegerType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

FEED_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Typed feature columns shared by the delivered-feature table and parsed documents.
FEATURE_COLUMNS = ["id"] + PROPERTY_NAMES + ["coordinates"]

QUAKE_FEATURES_DDL = (
    "id STRING, mag DOUBLE, place STRING, time BIGINT, updated BIGINT, tz BIGINT, url STRING, "
    "detail STRING, felt BIGINT, cdi DOUBLE, mmi DOUBLE, alert STRING, status STRING, "
    "tsunami BIGINT, sig BIGINT, net STRING, code STRING, ids STRING, sources STRING, "
    "types STRING, nst BIGINT, dmin DOUBLE, rms DOUBLE, gap DOUBLE, magType STRING, "
    "type STRING, title STRING, coordinates ARRAY<DOUBLE>, feed STRING, run_date DATE, "
    "received_at TIMESTAMP"
)


def quake_features_schema() -> T.StructType:
    return T.StructType.fromDDL(QUAKE_FEATURES_DDL)


GEOMETRY_DOUBLE = "STRUCT<longitude: DOUBLE, latitude: DOUBLE, depth: DOUBLE>"
GEOMETRY_FLOAT = "STRUCT<longitude: FLOAT, latitude: FLOAT, depth: FLOAT>"

# The canonical table every analysis reads (31 columns).
CANONICAL_DDL = (
    "id STRING, mag DOUBLE, place STRING, time TIMESTAMP, updated TIMESTAMP, tz BIGINT, "
    "url STRING, detail STRING, felt BIGINT, cdi DOUBLE, mmi DOUBLE, alert STRING, "
    "status STRING, tsunami BIGINT, sig BIGINT, net STRING, code STRING, ids STRING, "
    "sources STRING, types STRING, nst BIGINT, dmin DOUBLE, rms DOUBLE, gap DOUBLE, "
    f"magType STRING, type STRING, title STRING, geometry {GEOMETRY_DOUBLE}, area STRING, "
    "insert_date TIMESTAMP, date DATE"
)

# Layout A: flat silver and gold (29 columns, single-precision measures, text times).
LAYOUT_A_DDL = (
    "mag FLOAT, place STRING, time STRING, updated STRING, tz STRING, url STRING, "
    "detail STRING, felt INT, cdi FLOAT, mmi FLOAT, alert STRING, status STRING, "
    "tsunami INT, sig INT, net STRING, code STRING, ids STRING, sources STRING, "
    "types STRING, nst INT, dmin FLOAT, rms FLOAT, gap FLOAT, magType STRING, "
    f"type STRING, title STRING, geometry {GEOMETRY_FLOAT}, area STRING, "
    "insert_date TIMESTAMP"
)

# Layout B: the staged load's projected silver (27 columns).
LAYOUT_B_DDL = (
    "mag FLOAT, place STRING, time STRING, updated_time STRING, tz BIGINT, url STRING, "
    "detail STRING, felt BIGINT, cdi FLOAT, mmi FLOAT, alert STRING, status STRING, "
    "tsunami BIGINT, sig BIGINT, net STRING, code STRING, ids STRING, sources STRING, "
    "types STRING, nst BIGINT, dmin FLOAT, rms FLOAT, gap FLOAT, magType STRING, "
    f"type STRING, geometry {GEOMETRY_FLOAT}, area STRING"
)

# Layout C: the staged load's place-first gold (29 columns).
LAYOUT_C_DDL = (
    "place STRING, mag DOUBLE, time STRING, updated_time STRING, tz BIGINT, url STRING, "
    "detail STRING, felt BIGINT, cdi DOUBLE, mmi DOUBLE, alert STRING, status STRING, "
    "tsunami BIGINT, sig BIGINT, net STRING, code STRING, ids STRING, sources STRING, "
    "types STRING, nst BIGINT, dmin DOUBLE, rms DOUBLE, gap DOUBLE, magType STRING, "
    f"type STRING, title STRING, geometry {GEOMETRY_DOUBLE}, area STRING, "
    "insert_date STRING"
)


def column_names(ddl: str) -> list[str]:
    """Top-level column names of a ``name TYPE, ...`` schema string (no session needed)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0].strip("`"))
            start = i + 1
    return names
