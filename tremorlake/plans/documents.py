"""Jobs over landed feed documents (``feed_snapshots``), taking ``(spark, data_dir)``.

A good document has HTTP status 200 and a body that is a JSON object; it yields one
row per element of its ``features`` array (none when absent).  Landings listed twice
under one ``snapshot_id`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import job_folder
from tremorlake.functions.numeric import DECIMAL_NUMBER, lenient_double, lenient_long
from tremorlake.functions.times import run_partition as partition_key
from tremorlake.operators import features as feat
from tremorlake.operators.landings import (
    distinct_landings,
    explode_features as explode,
    latest_landings,
    parse_landings,
)
from tremorlake.schemas import EPOCH_PROPERTIES, FEATURE_STRUCT, FLOAT_PROPERTIES, INT_PROPERTIES, PROPERTY_NAMES
from tremorlake.sources import bronze
from tremorlake.sources.storage import written
from tremorlake.sources.tables import read_snapshots


# Distinct landings with the reason a landing is rejected (null when accepted).
LANDING_REASONS_SQL = r"""
WITH landing AS (
  SELECT snapshot_id, any_value(http_status) AS http_status, any_value(body) AS body
  FROM feed_snapshots GROUP BY snapshot_id),
judged AS (
  SELECT snapshot_id, body, CASE
    WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
    WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'empty_body'
    WHEN NOT json_valid(body) THEN 'malformed_json'
    WHEN json_type(body) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM landing)
"""

QUARANTINE_SQL = LANDING_REASONS_SQL + """
SELECT snapshot_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN CAST(coalesce(json_array_length(body, '$.features'), 0) AS BIGINT)
       END AS n_features
FROM judged
"""

EXPLODE_FEATURES_SQL = LANDING_REASONS_SQL + """
SELECT snapshot_id, CAST(pos - 1 AS INTEGER) AS pos, feature ->> 'id' AS id
FROM (SELECT snapshot_id,
             unnest(CAST(json_extract(body, '$.features') AS JSON[])) AS feature,
             generate_subscripts(CAST(json_extract(body, '$.features') AS JSON[]), 1) AS pos
      FROM judged
      WHERE reason IS NULL AND json_type(body, '$.features') = 'ARRAY')
"""


_FEATURES_SQL = LANDING_REASONS_SQL + """
, features AS (
  SELECT snapshot_id, CAST(pos - 1 AS INTEGER) AS pos, feature -> 'properties' AS props
  FROM (SELECT snapshot_id,
               unnest(CAST(json_extract(body, '$.features') AS JSON[])) AS feature,
               generate_subscripts(CAST(json_extract(body, '$.features') AS JSON[]), 1) AS pos
        FROM judged
        WHERE reason IS NULL AND json_type(body, '$.features') = 'ARRAY'))
"""
_NUMBER_SQL = r"regexp_matches(props ->> '{p}', '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')"
_DOUBLE_SQL = "CASE WHEN " + _NUMBER_SQL + " THEN TRY_CAST(trim(props ->> '{p}') AS DOUBLE) END"
_LONG_SQL = ("CASE WHEN " + _NUMBER_SQL + " THEN coalesce(TRY_CAST(trim(props ->> '{p}') AS BIGINT), "
             "TRY_CAST(trunc(TRY_CAST(trim(props ->> '{p}') AS DOUBLE)) AS BIGINT)) END")

CAST_FLOATS_SQL = _FEATURES_SQL + "SELECT snapshot_id, pos, " + ", ".join(
    _DOUBLE_SQL.format(p=p) + f" AS {p}" for p in FLOAT_PROPERTIES) + " FROM features"

CAST_INTS_SQL = _FEATURES_SQL + "SELECT snapshot_id, pos, " + ", ".join(
    _LONG_SQL.format(p=p) + f" AS {p}" for p in INT_PROPERTIES) + " FROM features"


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed, accepted documents, one row per distinct landing."""
    parsed = parse_landings(distinct_landings(read_snapshots(spark, data_dir)))
    return parsed.where(F.col("accepted"))


def write_landing_outcomes(parsed: DataFrame, folder: str) -> None:
    """Record every landing's outcome; rejected ones keep their raw body and reason.

    Written once, partitioned by ``outcome``: ``<folder>/outcome=rejected`` is the
    reject table, ``<folder>/outcome=accepted`` lists accepted landings and their
    feature counts.
    """
    outcomes = parsed.select(
        "snapshot_id", "source_id", "feed", "run_date", "fetched_at", "url", "http_status",
        "accepted", "reason", "n_features",
        F.when(~F.col("accepted"), F.col("body")).alias("body"), "features",
        F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    # All outcomes are replaced, also where a rerun leaves no rejected landing.
    outcomes.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(folder)


def quarantine(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every distinct landing accepted or rejected, with the reason of a rejection.

    The outcomes are written to ``<folder>/landings`` (rejected ones with raw body and
    reason) and read back, so each body is parsed once; the accepted documents' features
    go to ``<folder>/features``.
    """
    folder = folder or job_folder(spark, "quarantine")
    parsed = parse_landings(distinct_landings(read_snapshots(spark, data_dir)))
    write_landing_outcomes(parsed, f"{folder}/landings")
    outcomes = spark.read.schema(parsed.schema).parquet(f"{folder}/landings")
    rows = feat.typed_features(explode(outcomes.where(F.col("accepted"))), ("snapshot_id", "pos"))
    rows.write.mode("overwrite").parquet(f"{folder}/features")
    return outcomes.select("snapshot_id", "accepted", "reason", "n_features")


def explode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feature of every good document: snapshot_id, pos, id."""
    exploded = explode(good_documents(spark, data_dir))
    return exploded.select("snapshot_id", F.col("pos").cast("int").alias("pos"),
                           F.col("feature.id").alias("id"))


def project_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26 properties of every feature as columns, unparsed (times as epoch ms).

    Documents are written as lines and read by the JSON source, which keeps every number as
    it is spelled; parsing a column would turn 2.310 into 2.31.  A feature that is not an
    object gives a row without values.  Next to one, the source reads no feature of the
    array, so the features of such mixed documents are written and read as lines of their own.
    """
    folder, found = job_folder(spark, "properties"), Observation()
    unread = F.from_json("body", "features ARRAY<STRUCT<id: STRING>>, unread STRING", {"columnNameOfCorruptRecord": "unread"})["unread"]
    documents = good_documents(spark, data_dir).select("snapshot_id", "body", unread.isNotNull().alias("mixed"))
    documents.observe(found, F.count_if("mixed").alias("mixed")).select(F.concat(
        F.lit('{"snapshot_id":'), F.col("snapshot_id").cast("string"), F.when(F.col("mixed"), ',"mixed":').otherwise(',"document":'),
        bronze.one_line(F.col("body")), F.lit("}"))).write.text(f"{folder}/documents")
    lines = spark.read.schema(f"snapshot_id BIGINT, document STRUCT<features: ARRAY<{FEATURE_STRUCT}>>, "
                              "mixed STRUCT<features: ARRAY<STRING>>").json(f"{folder}/documents")
    features = explode(lines.select("snapshot_id", "document.features"))
    if found.get["mixed"]:
        exploded = explode(lines.select("snapshot_id", "mixed.features"))
        feature = F.when(F.col("feature").startswith("{"), F.col("feature")).otherwise("null")
        exploded.select(F.concat(F.lit('{"snapshot_id":'), F.col("snapshot_id").cast("string"), F.lit(',"pos":'), F.col("pos").cast("string"),
                                 F.lit(',"feature":'), feature, F.lit("}"))).write.text(f"{folder}/features")
        features = features.unionByName(
            spark.read.schema(f"snapshot_id BIGINT, pos INT, feature {FEATURE_STRUCT}").json(f"{folder}/features"))
    return feat.property_text(features)


def _props(names):
    return [F.col(f"feature.properties.`{n}`") for n in names]


def cast_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six measures of every feature as doubles; non-numeric values give null."""
    exploded = explode(good_documents(spark, data_dir))
    return exploded.select("snapshot_id", F.col("pos").cast("int").alias("pos"),
                           *[lenient_double(c).alias(n) for c, n in zip(_props(FLOAT_PROPERTIES), FLOAT_PROPERTIES)])


def cast_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five count-like properties of every feature as integers, truncated toward zero."""
    exploded = explode(good_documents(spark, data_dir))
    return exploded.select("snapshot_id", F.col("pos").cast("int").alias("pos"),
                           *[lenient_long(c).alias(n) for c, n in zip(_props(INT_PROPERTIES), INT_PROPERTIES)])


def json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each good document serialised to one line of JSON text, with its feature count.

    The body is parsed into a VARIANT, which keeps every JSON type (a number stays a
    number, a numeric string stays a string), and written back as compact JSON, so
    parsing the text gives every feature's id, properties and coordinates unchanged.
    A document that repeats a key has no such form and keeps its own text, on one line.
    """
    docs = good_documents(spark, data_dir)
    return docs.select("snapshot_id", "n_features", F.coalesce(
        F.to_json(F.try_parse_json("body")), bronze.one_line(F.col("body"))).alias("text"))


def property_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each run date's feature properties depart from the fixed schema.

    One row per run date and property, the known ones and any other that was delivered:
    features without it, with null, with a value, and with a value that should be a number
    but cannot be read as one.  A repeated name counts by its last value.
    """
    features = good_documents(spark, data_dir).select("run_date", F.explode(
        F.from_json("body", "features ARRAY<STRING>")["features"]).alias("feature"))
    delivered = F.map_entries(F.from_json("feature", "properties MAP<STRING, STRING>")["properties"])
    names = F.transform("delivered", lambda e: e["key"])
    last = F.filter("delivered", lambda e, at: ~F.array_contains(F.slice(names, at + 2, F.size(names)), e["key"]))
    # An entry without a name stands for the feature itself.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    entries = features.select("run_date", delivered.alias("delivered")).select(
        "run_date", F.inline(F.concat(itself, F.coalesce(last, F.array().cast("array<struct<key:string,value:string>>")))))
    numeric = F.col("key").isin(*FLOAT_PROPERTIES, *INT_PROPERTIES, *EPOCH_PROPERTIES)
    counts = written(entries.groupBy("run_date", F.col("key").alias("property")).agg(
        F.count("*").alias("n"), F.count("value").alias("n_value"),
        F.count_if(numeric & F.col("value").isNotNull() & ~F.col("value").rlike(DECIMAL_NUMBER)).alias("n_unreadable")),
        "property-drift")

    totals = counts.filter("property is null").select("run_date", F.col("n").alias("n_features"))
    known = totals.select("run_date", F.explode(F.array(*map(F.lit, PROPERTY_NAMES))).alias("property"))
    found = counts.filter("property is not null")
    filled = known.join(found, ["run_date", "property"], "full").fillna(0, ["n", "n_value", "n_unreadable"])
    return filled.join(totals, "run_date").select(
        "run_date", "property", F.col("property").isin(*PROPERTY_NAMES).alias("known"), (F.col("n_features") - F.col("n")).alias("n_missing"),
        (F.col("n") - F.col("n_value")).alias("n_null"), "n_value", "n_unreadable")


RUN_PARTITION_SQL = """
SELECT DISTINCT snapshot_id, feed, run_date,
       CASE WHEN feed = 'day' THEN 'daily' ELSE '' END || strftime(run_date, '%Y%m%d') AS partition
FROM feed_snapshots
"""


def run_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct landing's partition key: ``yyyyMMdd`` of its run date, ``daily`` for day feeds."""
    landings = read_snapshots(spark, data_dir).select("snapshot_id", "feed", "run_date").distinct()
    return landings.select("snapshot_id", "feed", "run_date",
                           partition_key("feed", "run_date").alias("partition"))


# --- bronze -------------------------------------------------------------------------

# Per (source, feed, run date): the latest fetch with status 200 and a body.
LANDED_SQL = r"""
WITH landed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_id, feed, run_date
                                 ORDER BY fetched_at DESC, snapshot_id DESC) AS rk
    FROM (SELECT DISTINCT * FROM feed_snapshots)
    WHERE http_status = 200 AND body IS NOT NULL)
  WHERE rk = 1)
"""

BRONZE_WRITE_SQL = LANDED_SQL + r"""
SELECT source_id, feed, run_date, snapshot_id, regexp_replace(body, '
|
|
', ' ', 'g') AS body
FROM landed
"""

BRONZE_READ_LINES_SQL = LANDED_SQL + """
SELECT source_id, feed, run_date, CAST(coalesce(json_array_length(body, '$.features'), 0) AS BIGINT) AS n_features
FROM landed WHERE json_valid(body) AND json_type(body) = 'OBJECT'
"""


def landable(snapshots: DataFrame) -> DataFrame:
    """Per (source, feed, run date), the latest fetch with status 200 and a body."""
    ok = snapshots.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    return latest_landings(ok)


def bronze_write(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the latest good fetch of every (source, feed, run date) and read the area back.

    Landing again replaces the same folders, so a rerun gives the same area.
    """
    root = root or job_folder(spark, "bronze")
    bronze.write_bronze(landable(read_snapshots(spark, data_dir)), root)
    landed = bronze.read_bronze(spark, root)
    return landed.select("source_id", "feed", "run_date", "snapshot_id", "body")


def bronze_read_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Features per landed line; lines that are not JSON objects are reported as rejected.

    Lands the area first (as ``bronze_write`` leaves it), then reads every line with
    the fixed document schema.  Every line's outcome is written under ``<root>/lines``,
    rejected ones with their reason and text.
    """
    root = root or job_folder(spark, "bronze")
    bronze.write_bronze(landable(read_snapshots(spark, data_dir)), root)
    lines = bronze.read_bronze_lines(spark, root).withColumn("http_status", F.lit(200))
    parsed = parse_landings(lines).select("source_id", "feed", "run_date", "accepted", "reason", "n_features",
                                          F.when(~F.col("accepted"), F.col("body")).alias("body"))
    parsed.write.mode("overwrite").parquet(f"{root}/lines")
    outcomes = spark.read.schema(parsed.schema).parquet(f"{root}/lines")
    return outcomes.where(F.col("accepted")).select("source_id", "feed", "run_date", "n_features")


def bronze_read_document(spark: SparkSession, data_dir: str, snapshot_id: int | None = None,
                         folder: str | None = None) -> DataFrame:
    """Features of one landing's body read as a whole-file JSON document: pos, id."""
    parsed = parse_landings(distinct_landings(read_snapshots(spark, data_dir)))
    if snapshot_id is None:
        first = parsed.where(F.col("accepted")).agg(F.min("snapshot_id")).first()[0]
        if first is None:
            raise ValueError("no good document to read")
        snapshot_id = first
    chosen = parsed.where(F.col("snapshot_id") == F.lit(snapshot_id))
    status = chosen.select("accepted", "reason").first()
    if status is None:
        raise ValueError(f"no landing with snapshot_id {snapshot_id}")
    if not status.accepted:
        raise ValueError(f"landing {snapshot_id} is not a JSON object document: {status.reason}")
    folder = folder or job_folder(spark, "document")
    chosen.select("body").coalesce(1).write.mode("overwrite").text(folder)
    document = parse_landings(bronze.read_document(spark, folder).withColumn("http_status", F.lit(200)))
    return explode(document, keep=()).select(F.col("pos").cast("int").alias("pos"), F.col("feature.id").alias("id"))
