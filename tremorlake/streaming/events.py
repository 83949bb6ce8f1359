"""Streaming jobs over delivered features: running counts, latest revisions, strong-event alerts.

Deliveries arrive as Parquet files of delivered-feature rows, roughly but not
strictly in ``received_at`` order, and some arrive days late.

- ``stream_count_by_day_area``: a stateful aggregation in update mode.  No watermark
  is set, so no late row is ever dropped; each micro-batch emits the new running
  counts of the (date, region) cells it touched, and the sink keeps, per cell, the
  value of the latest epoch.
- ``stream_latest_revision``: each micro-batch is reduced to one latest row per id
  and written as a delta, so a batch writes in proportion to its own size; reads take
  each id's latest row over the deltas, and ``compact_latest`` folds them into a base.
- ``stream_strong_events``: a stateful aggregation per id keeps the earliest arrival
  above the threshold and the largest magnitude; an alert is emitted the first time
  an id has such an arrival, and the alert log is checked so a replayed or restarted
  batch never emits it twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tremorlake.config import DEFAULT_THRESHOLD, job_folder
from tremorlake.operators.aggregates import quake_events
from tremorlake.operators.revisions import latest_revision
from tremorlake.sources.tables import QUAKE_FEATURES
from tremorlake.streaming.sinks import (
    EPOCH,
    MAX_FILES_PER_TRIGGER,
    compact,
    epoch_writer,
    landing_stream,
    latest_by_key,
    read_current,
    read_log,
    run_available,
)


def _delivery_stream(spark: SparkSession, folder: str, file_glob: str | None, files_per_batch: int) -> DataFrame:
    schema = spark.read.parquet(f"{folder}/{file_glob}" if file_glob else folder).schema
    return landing_stream(spark, folder, schema, file_glob, files_per_batch)


def _table_glob() -> str:
    return f"{QUAKE_FEATURES}.parquet"


# --- running counts -------------------------------------------------------------

def run_counts(spark: SparkSession, folder: str, root: str, file_glob: str | None = None,
               files_per_batch: int = MAX_FILES_PER_TRIGGER) -> None:
    counts = (quake_events(_delivery_stream(spark, folder, file_glob, files_per_batch))
              .groupBy("date", "area").agg(F.count(F.lit(1)).alias("n")))
    run_available(counts, epoch_writer(f"{root}/counts"), f"{root}/checkpoint", "update")


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current running count of every (date, region) cell."""
    return read_current(spark, f"{root}/counts", ["date", "area"], f"{root}/counts_base")


def compact_counts(spark: SparkSession, root: str) -> int | None:
    """Fold the counts log into a snapshot, so later reads skip the folded epochs."""
    return compact(spark, f"{root}/counts", f"{root}/counts_base", lambda rows: latest_by_key(rows, ["date", "area"]))


def stream_count_by_day_area(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running counts per (UTC day, region) over delivered rows, late ones included."""
    root = root or job_folder(spark, "stream_counts")
    run_counts(spark, data_dir, root, _table_glob())
    run_counts(spark, data_dir, root, _table_glob())
    return read_counts(spark, root)


# --- latest revision --------------------------------------------------------------

def latest_writer(root: str):
    """``foreachBatch`` function writing each batch's latest revisions as a delta of its own."""
    deltas = epoch_writer(f"{root}/latest")

    def write(batch: DataFrame, epoch_id: int) -> None:
        deltas(latest_revision(batch), epoch_id)
    return write


def run_latest(spark: SparkSession, folder: str, root: str, file_glob: str | None = None,
               files_per_batch: int = MAX_FILES_PER_TRIGGER) -> None:
    run_available(_delivery_stream(spark, folder, file_glob, files_per_batch), latest_writer(root), f"{root}/checkpoint")


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """One row per event over all deltas, or over the folded base and the deltas after it."""
    return latest_revision(read_log(spark, f"{root}/latest", f"{root}/latest_base").drop(EPOCH))


def compact_latest(spark: SparkSession, root: str) -> int | None:
    """Fold the deltas written so far into a base that later reads start from."""
    return compact(spark, f"{root}/latest", f"{root}/latest_base", lambda rows: latest_revision(rows.drop(EPOCH)))


def stream_latest_revision(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """A table holding each event's latest revision, maintained as deliveries stream in."""
    root = root or job_folder(spark, "stream_latest")
    run_latest(spark, data_dir, root, _table_glob())
    run_latest(spark, data_dir, root, _table_glob())
    return read_latest(spark, root)


# --- strong-event alerts ---------------------------------------------------------

def alert_writer(root: str):
    """``foreachBatch`` function: record per-id aggregates and emit first-time alerts once."""
    aggregates = epoch_writer(f"{root}/aggregates")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)  # both writes share one aggregation
        try:
            record(batch, epoch_id)
        finally:
            batch.unpersist()

    def record(batch: DataFrame, epoch_id: int) -> None:
        aggregates(batch, epoch_id)
        spark = batch.sparkSession
        strong = batch.where(F.col("first_alert_at").isNotNull()).select("id", "first_alert_at")
        try:
            earlier = read_log(spark, f"{root}/alerts", f"{root}/alerts_base")
        except AnalysisException:  # no alert written yet
            earlier = None
        if earlier is not None:
            strong = strong.join(earlier.where(F.col(EPOCH) < epoch_id).select("id"), "id", "left_anti")
        strong.write.mode("overwrite").parquet(f"{root}/alerts/{EPOCH}={epoch_id}")
    return write


def run_alerts(spark: SparkSession, folder: str, root: str, threshold: float = DEFAULT_THRESHOLD,
               file_glob: str | None = None, files_per_batch: int = MAX_FILES_PER_TRIGGER) -> None:
    deliveries = _delivery_stream(spark, folder, file_glob, files_per_batch)
    strong = F.col("mag") > F.lit(float(threshold))
    per_id = deliveries.groupBy("id").agg(
        F.min(F.when(strong, F.col("received_at"))).alias("first_alert_at"),
        F.max("mag").alias("max_mag"))
    run_available(per_id, alert_writer(root), f"{root}/checkpoint", "update")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One row per alerted id: its earliest strong arrival and largest magnitude so far."""
    alerted = read_log(spark, f"{root}/alerts", f"{root}/alerts_base").select("id").distinct()
    current = read_current(spark, f"{root}/aggregates", ["id"], f"{root}/aggregates_base")
    return current.join(alerted, "id", "left_semi").select("id", "first_alert_at", "max_mag")


def compact_alerts(spark: SparkSession, root: str) -> int | None:
    """Fold the alert log and the values behind it."""
    compact(spark, f"{root}/aggregates", f"{root}/aggregates_base", lambda rows: latest_by_key(rows, ["id"]))
    return compact(spark, f"{root}/alerts", f"{root}/alerts_base")


def stream_strong_events(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD,
                         root: str | None = None) -> DataFrame:
    """One alert per event the first time a delivery shows it above ``threshold``."""
    root = root or job_folder(spark, "stream_alerts")
    run_alerts(spark, data_dir, root, threshold, _table_glob())
    run_alerts(spark, data_dir, root, threshold, _table_glob())
    return read_alerts(spark, root)
