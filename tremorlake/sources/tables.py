"""Readers of the three service tables stored as Parquet in one folder.

``feed_sources`` (one row per regional feed shard), ``feed_snapshots`` (the bronze
landing: one row per fetched document) and ``quake_features`` (one row per feature
per delivery).  Reads are lazy, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_SOURCES = "feed_sources"
FEED_SNAPSHOTS = "feed_snapshots"
QUAKE_FEATURES = "quake_features"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_SOURCES)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_SNAPSHOTS)


def read_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUAKE_FEATURES)
