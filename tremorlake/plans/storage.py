"""Silver and gold sink and scan jobs over the delivered-feature table, taking ``(spark, data_dir)``.

Each job really writes to a fresh folder under the shared root (or to a given one)
and answers by reading what it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import job_folder, to_date
from tremorlake.functions.region import area_suffix
from tremorlake.functions.times import epoch_ms_to_timestamp, utc_date_of_epoch_ms
from tremorlake.operators.layouts import conform_layout_b
from tremorlake.plans.transforms import CONFORM_LAYOUT_B_SQL
from tremorlake.sources import storage
from tremorlake.sources.tables import QUAKE_FEATURES, read_quakes, table_path


def _latest_run_date(quakes: DataFrame):
    return quakes.agg(F.max("run_date")).first()[0]


LATEST_RUN_DATE_ROWS_SQL = """
SELECT * FROM quake_features WHERE run_date = (SELECT max(run_date) FROM quake_features)
"""
SILVER_WRITE_SQL = LATEST_RUN_DATE_ROWS_SQL
SILVER_READ_SQL = LATEST_RUN_DATE_ROWS_SQL


def silver_write(spark: SparkSession, data_dir: str, run_date=None, path: str | None = None) -> DataFrame:
    """Write one run date (default the latest) to silver, replacing only its partition, and read it back."""
    quakes = read_quakes(spark, data_dir)
    day = to_date(run_date) or _latest_run_date(quakes)
    path = path or job_folder(spark, "silver")
    if day is None:
        return quakes
    storage.write_partition(quakes.where(F.col("run_date") == F.lit(day)), path, {"run_date": day})
    return storage.read_silver(spark, path, run_date=day).select(*quakes.columns)


def silver_read(spark: SparkSession, data_dir: str, run_date=None, path: str | None = None) -> DataFrame:
    """Scan one run date's silver partition (default the latest); no other partition is read."""
    quakes = read_quakes(spark, data_dir)
    day = to_date(run_date) or _latest_run_date(quakes)
    if path is None:
        path = job_folder(spark, "silver")
        storage.write_silver(quakes, path)
    return storage.read_silver(spark, path, run_date=day).select(*quakes.columns)


# Projected silver holds exactly the second layout of every delivered row.
SILVER_WRITE_PROJECTED_SQL = CONFORM_LAYOUT_B_SQL


def silver_write_projected(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write silver in the explicit 27-column second layout and read the files back."""
    path = path or job_folder(spark, "silver_projected")
    storage.write_exact(conform_layout_b(read_quakes(spark, data_dir)), path)
    return spark.read.parquet(path)


def _table(job: str) -> str:
    return f"{job}_{uuid.uuid4().hex[:12]}"


GOLD_OVERWRITE_SQL = "SELECT * FROM quake_features"
GOLD_SCAN_SQL = "SELECT * FROM quake_features"
GOLD_APPEND_SQL = "SELECT * FROM quake_features UNION ALL SELECT * FROM quake_features"


def gold_overwrite(spark: SparkSession, data_dir: str, table: str | None = None,
                   path: str | None = None) -> DataFrame:
    """Create the gold table if needed and replace its rows with all delivered rows."""
    table, path = table or _table("gold"), path or job_folder(spark, "gold")
    storage.write_gold(read_quakes(spark, data_dir), table, path, "overwrite")
    return storage.scan_gold(spark, table)


def gold_append(spark: SparkSession, data_dir: str, table: str | None = None,
                path: str | None = None) -> DataFrame:
    """Gold holding the delivered rows once, then the same rows appended: every row twice."""
    table, path = table or _table("gold"), path or job_folder(spark, "gold")
    quakes = read_quakes(spark, data_dir)
    storage.write_gold(quakes, table, path, "overwrite")
    storage.write_gold(quakes, table, path, "append")
    return storage.scan_gold(spark, table)


def _register_gold(spark: SparkSession, data_dir: str) -> str:
    """Register the delivered-feature table as the gold table the scans read."""
    name = _table("gold")
    spark.catalog.createTable(name, path=table_path(data_dir, QUAKE_FEATURES), source="parquet")
    return name


def gold_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole gold table (here: the delivered-feature table registered in the catalog)."""
    return storage.scan_gold(spark, _register_gold(spark, data_dir))


GOLD_SQL_SQL = """
SELECT substr(place, instr(place, 'of') + 3) AS area, make_timestamp(time * 1000) AS time, mag
FROM quake_features
"""


def gold_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region, time and magnitude of gold through SQL, as an analysis source."""
    quakes = read_quakes(spark, data_dir)
    canonical = quakes.select(area_suffix("place").alias("area"),
                              epoch_ms_to_timestamp("time").alias("time"), "mag")
    return storage.gold_projection(spark, canonical)


GOLD_WRITE_PARTITIONED_SQL = """
SELECT CAST(make_timestamp(time * 1000) AS DATE) AS date, count(*) AS n FROM quake_features GROUP BY 1
"""


def gold_write_partitioned(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Gold partitioned by event date; rewriting one date leaves the others unchanged.

    All rows are written, then the rows of one date are written again with dynamic
    partition overwrite; the answer counts rows per date partition read back.
    """
    path = path or job_folder(spark, "gold_by_date")
    rows = read_quakes(spark, data_dir).withColumn("date", utc_date_of_epoch_ms("time"))
    storage.write_partitions(rows, path, ("date",))
    one_day = rows.agg(F.max("date")).first()[0]
    if one_day is not None:
        storage.write_partitions(rows.where(F.col("date") == F.lit(one_day)), path, ("date",))
    return spark.read.parquet(path).groupBy("date").agg(F.count(F.lit(1)).alias("n"))


GOLD_WRITE_FORMAT_SQL = "SELECT * FROM quake_features"


def gold_write_format(spark: SparkSession, data_dir: str, format: str = "orc", options: dict[str, str] | None = None,
                      mode: str = "replace", table: str | None = None, path: str | None = None) -> DataFrame:
    """Gold written in a chosen storage format, replacing or appending, and read back unchanged.

    JSON leaves out null fields and truncates timestamps unless told otherwise, so it gets
    options that keep both; the caller's ``options`` come on top.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    faithful = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"} if format == "json" else {}
    table, path = table or _table("gold"), path or job_folder(spark, "gold_format")
    storage.write_gold(read_quakes(spark, data_dir), table, path, "overwrite" if mode == "replace" else "append",
                       format=format, options=faithful | (options or {}))
    return storage.scan_gold(spark, table)
