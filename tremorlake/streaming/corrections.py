"""Call off strong-event alerts once a newer revision puts the event at or below the threshold.

Each micro-batch adds its revisions, reduced to narrow distinct rows, to a log.  The events
it touches are then judged again by all revisions known so far, so rows may arrive in any
order.  A replayed batch rewrites its own folders and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import DEFAULT_THRESHOLD, job_folder
from tremorlake.sources.tables import QUAKE_FEATURES
from tremorlake.streaming.sinks import EPOCH, MAX_FILES_PER_TRIGGER, epoch_writer, landing_stream, latest_by_key, read_epochs, run_available

WINDOW_DAYS = 30

CORRECTED_ALERTS_SQL = """
WITH alert AS (
  SELECT id, received_at, updated, mag FROM quake_features WHERE mag > 5
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, updated DESC, mag DESC) = 1)
SELECT id, a.received_at AS alerted_at, a.mag AS alert_mag, r.received_at AS corrected_at, r.mag AS corrected_mag
FROM alert a JOIN quake_features r USING (id)
WHERE r.updated > a.updated AND r.mag <= 5 AND r.received_at > a.received_at AND r.received_at <= a.received_at + INTERVAL 30 DAY
QUALIFY row_number() OVER (PARTITION BY id ORDER BY r.received_at, r.updated DESC, r.mag) = 1
"""


def find_corrections(revisions: DataFrame, threshold: float = DEFAULT_THRESHOLD, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Each event's alert and the first later revision that takes it back within the window.

    Needs ``id, received_at, updated, mag``; rows without a magnitude say nothing.  Alert and
    correction are grouped minima, combined in each task before the shuffle.
    """
    strong = F.col("mag") > F.lit(float(threshold))
    newest_first = (-F.col("updated")).alias("age")
    alerts = revisions.filter(strong).groupBy("id").agg(
        F.min(F.struct("received_at", newest_first, (-F.col("mag")).alias("weakness"))).alias("alert"))
    later = revisions.filter(~strong).join(alerts, "id").filter(
        (F.col("updated") > -F.col("alert.age")) & (F.col("received_at") > F.col("alert.received_at"))
        & (F.col("received_at") <= F.col("alert.received_at") + F.make_interval(days=F.lit(window_days))))
    first = later.groupBy("id").agg(F.first("alert").alias("alert"), F.min(F.struct("received_at", newest_first, "mag")).alias("correction"))
    return first.select("id", F.col("alert.received_at").alias("alerted_at"), (-F.col("alert.weakness")).alias("alert_mag"),
                        F.col("correction.received_at").alias("corrected_at"), F.col("correction.mag").alias("corrected_mag"))


def correction_writer(root: str, threshold: float, window_days: int):
    """``foreachBatch`` function: log the batch's revisions and judge the events it touches."""
    log, results = epoch_writer(f"{root}/revisions"), epoch_writer(f"{root}/corrections")

    def write(batch: DataFrame, epoch_id: int) -> None:
        log(batch.select("id", "received_at", "updated", "mag").distinct(), epoch_id)
        known = read_epochs(batch.sparkSession, f"{root}/revisions").where(F.col(EPOCH) <= epoch_id)
        touched = known.where(F.col(EPOCH) == epoch_id).select("id").distinct()
        found = find_corrections(known.join(touched, "id", "left_semi").drop(EPOCH), threshold, window_days)
        # An event without a correction gets a row too: an earlier alert may have come to light.
        results(touched.join(found, "id", "left"), epoch_id)
    return write


def run_corrections(spark: SparkSession, folder: str, root: str, threshold: float = DEFAULT_THRESHOLD, window_days: int = WINDOW_DAYS,
                    file_glob: str | None = None, files_per_batch: int = MAX_FILES_PER_TRIGGER) -> None:
    schema = spark.read.parquet(f"{folder}/{file_glob}" if file_glob else folder).schema
    run_available(landing_stream(spark, folder, schema, file_glob, files_per_batch),
                  correction_writer(root, threshold, window_days), f"{root}/checkpoint")


def read_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Alerts that are called off by what has arrived so far."""
    current = latest_by_key(read_epochs(spark, f"{root}/corrections"), ["id"]).where("corrected_at is not null")
    return current.select("id", "alerted_at", "alert_mag", "corrected_at", "corrected_mag")


def corrected_alerts(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD, window_days: int = WINDOW_DAYS,
                     root: str | None = None) -> DataFrame:
    """Strong-event alerts that a newer revision took back within ``window_days``."""
    root = root or job_folder(spark, "corrected-alerts")
    run_corrections(spark, data_dir, root, threshold, window_days, f"{QUAKE_FEATURES}.parquet")
    return read_corrections(spark, root)
