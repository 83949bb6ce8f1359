"""Silver and gold sinks and scans.

Silver is Parquet partitioned by run date (and feed, for the loads); writing a run
date replaces only its partition (dynamic partition overwrite).  Gold is a catalog
table over Parquet at a given path, optionally partitioned by event ``date``.  A
failed write raises; nothing is only logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorlake.config import job_folder


def write_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it holds rows for."""
    (_rebalanced(df, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def write_partition(df: DataFrame, path: str, values: dict[str, object]) -> None:
    """Replace one partition by ``df``, which may be empty; others stay as they are."""
    folder = "/".join(f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}" for name, value in values.items())
    df.drop(*values).write.mode("overwrite").parquet(f"{path}/{folder}")


def write_silver(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("run_date",)) -> None:
    """Silver Parquet; rewriting a run date replaces that partition and no other."""
    write_partitions(df, path, partition_by)


def read_silver(spark: SparkSession, path: str, schema: StructType | None = None,
                **partition_values) -> DataFrame:
    """Silver rows of the given partition values; other partitions are never listed or read.

    With a ``schema`` (data and partition columns), a silver folder that holds no
    rows yet reads as an empty frame instead of failing.
    """
    try:
        reader = spark.read.option("basePath", path)
        df = (reader.schema(schema) if schema is not None else reader).parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        df = spark.createDataFrame([], schema)
    for name, value in partition_values.items():
        df = df.where(F.col(name) == F.lit(value))
    return df


def write_exact(df: DataFrame, path: str) -> None:
    """Parquet with exactly the frame's schema (no partition columns added or dropped)."""
    df.write.mode("overwrite").parquet(path)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    This ends the lineage there: what follows survives lost executors and never
    computes ``df`` again.
    """
    folder = job_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _rebalanced(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    # Each task writes few partition folders.  Adaptive execution joins small partitions and
    # splits a hot one over several tasks by measured sizes; nothing is computed twice to sample it.
    return df.hint("rebalance", *map(F.col, partition_by)) if partition_by else df


def write_gold(df: DataFrame, table: str, path: str, mode: str,
               partition_by: tuple[str, ...] = (),
               observation: Observation | None = None, format: str = "parquet",
               options: dict[str, str] | None = None) -> None:
    """Create the gold table if it is absent, then ``overwrite`` or ``append`` its rows.

    ``overwrite`` replaces every row (static partition overwrite); ``append`` keeps
    earlier rows and duplicates.  An ``observation`` receives the written row count
    as ``n``.  ``options`` go to the storage ``format``.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"gold write mode must be 'overwrite' or 'append', not {mode!r}")
    rows = _rebalanced(df, partition_by)
    if observation is not None:
        rows = rows.observe(observation, F.count(F.lit(1)).alias("n"))
    writer = rows.write.format(format).options(**options or {}).mode(mode).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static")
    writer.saveAsTable(table)


def scan_gold(spark: SparkSession, table: str) -> DataFrame:
    """The whole gold table."""
    return spark.table(table)


def gold_projection(spark: SparkSession, gold: DataFrame) -> DataFrame:
    """Region, time and magnitude of gold as a SQL source for the questions."""
    return spark.sql("SELECT area, time, mag FROM {gold}", gold=gold)
