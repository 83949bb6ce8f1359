"""The bronze landing area: raw feed documents as text, one document per line.

Layout under a root folder::

    <root>/documents/source_id=<s>/feed=<f>/run_date=<d>/part-*.txt   raw bodies
    <root>/manifest/source_id=<s>/feed=<f>/run_date=<d>/part-*.parquet  snapshot id, fetch time, url, status

Both are written with dynamic partition overwrite, so landing a run date again
replaces exactly that run date's folder and leaves every other one untouched.  Line
breaks inside a body are replaced by spaces: a JSON document cannot hold a raw line
break inside a string, so its meaning is unchanged and each document is one line.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITIONS = ("source_id", "feed", "run_date")
_LINE_BREAK = r"\r\n|\r|\n"


def one_line(body) -> "F.Column":
    return F.regexp_replace(body, _LINE_BREAK, " ")


def write_bronze(landings: DataFrame, root: str) -> None:
    """Land one document per (source, feed, run date) folder, replacing those folders.

    The landings feed two writes (text and manifest), so they are kept for the second
    one instead of being chosen again.
    """
    kept = landings.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        docs = kept.select(*PARTITIONS, one_line(F.col("body")).alias("value"))
        (docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITIONS).text(f"{root}/documents"))
        manifest = kept.select(*PARTITIONS, "snapshot_id", "fetched_at", "url", "http_status")
        (manifest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITIONS).parquet(f"{root}/manifest"))
    finally:
        kept.unpersist()


def _typed_partitions(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "source_id": F.col("source_id").cast("bigint"),
        "feed": F.col("feed").cast("string"),
        "run_date": F.col("run_date").cast("date"),
    })


_LINES_SCHEMA = "value STRING, source_id BIGINT, feed STRING, run_date DATE"
_MANIFEST_SCHEMA = (
    "snapshot_id BIGINT, fetched_at TIMESTAMP, url STRING, http_status INT, "
    "source_id BIGINT, feed STRING, run_date DATE"
)


def _read_or_empty(spark: SparkSession, read, schema: str) -> DataFrame:
    try:
        return read()
    except AnalysisException:  # nothing landed yet under this root
        return spark.createDataFrame([], schema)


def read_bronze_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line with its folder's source, feed and run date: ``body`` is the line."""
    folder = f"{root}/documents"
    lines = _read_or_empty(
        spark, lambda: spark.read.schema(_LINES_SCHEMA).option("basePath", folder).text(folder),
        _LINES_SCHEMA)
    return _typed_partitions(lines).withColumnRenamed("value", "body")


def read_bronze_manifest(spark: SparkSession, root: str) -> DataFrame:
    folder = f"{root}/manifest"
    manifest = _read_or_empty(
        spark, lambda: spark.read.schema(_MANIFEST_SCHEMA).option("basePath", folder).parquet(folder),
        _MANIFEST_SCHEMA)
    return _typed_partitions(manifest)


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents with their manifest: one row per (source, feed, run date)."""
    return read_bronze_lines(spark, root).join(read_bronze_manifest(spark, root), list(PARTITIONS))


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """The whole text of one landed file as ``body``; the document may span lines."""
    return spark.read.text(path, wholetext=True).withColumnRenamed("value", "body")
