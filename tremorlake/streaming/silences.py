"""Raise an alarm as soon as an active source has brought no good document for too long.

Landings stream in by fetch time, which is also the clock: any source's landing can make
another one's alarm due.  Between batches one row per source is kept, the moment since
which it is silent, so a batch's work depends on its own size and the number of sources.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.config import job_folder
from tremorlake.operators.landings import parse_landings
from tremorlake.plans.documents import LANDING_REASONS_SQL
from tremorlake.sources.storage import written
from tremorlake.sources.tables import FEED_SNAPSHOTS, read_sources
from tremorlake.streaming.sinks import EPOCH, MAX_FILES_PER_TRIGGER, epoch_writer, landing_stream, run_available

LIMIT_HOURS = 24

_STATE = f"source_id BIGINT, since TIMESTAMP, clock TIMESTAMP, {EPOCH} INT"
_ALARMS = f"source_id BIGINT, silent_since TIMESTAMP, alarm_at TIMESTAMP, {EPOCH} INT"

SILENT_SOURCES_SQL = LANDING_REASONS_SQL + """
, start AS (
  SELECT source_id, fetched_at FROM feed_snapshots JOIN judged USING (snapshot_id) WHERE reason IS NULL
  UNION SELECT source_id, min(fetched_at) FROM feed_snapshots GROUP BY source_id),
silence AS (
  SELECT source_id, fetched_at AS since, coalesce(lead(fetched_at) OVER (PARTITION BY source_id ORDER BY fetched_at),
                                                  (SELECT max(fetched_at) FROM feed_snapshots)) AS until FROM start)
SELECT source_id, since AS silent_since, since + INTERVAL 24 HOUR AS alarm_at
FROM silence JOIN feed_sources USING (source_id) WHERE active AND until > since + INTERVAL 24 HOUR
"""


def _earlier(spark: SparkSession, folder: str, schema: str, epoch_id: int) -> DataFrame:
    """What epochs before this one wrote; a replayed batch does not see its own rows."""
    try:
        rows = spark.read.schema(schema).parquet(folder)
    except AnalysisException:  # nothing written yet
        rows = spark.createDataFrame([], schema)
    return rows.where(F.col(EPOCH) < epoch_id)


def silence_writer(sources: DataFrame, root: str, limit_hours: float):
    """``foreachBatch`` function: carry each source's silence on and log the alarms that fall due."""
    states, alarms = epoch_writer(f"{root}/state"), epoch_writer(f"{root}/alarms")

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        landed = written(parse_landings(batch.dropDuplicates(["snapshot_id"])).select("source_id", "fetched_at", "accepted"), "landing-outcomes")
        known = _earlier(spark, f"{root}/state", _STATE, epoch_id)
        last = known.agg(F.max(EPOCH).alias("last"))
        state = known.join(last, F.col(EPOCH) == F.col("last")).select("source_id", "since", "clock")
        first = landed.join(state, "source_id", "left_anti").groupBy("source_id").agg(F.min("fetched_at").alias("since"))
        starts = state.select("source_id", "since").union(first).union(landed.where("accepted").select("source_id", "fetched_at")).distinct()
        clock = landed.select(F.col("fetched_at").alias("clock")).union(state.select("clock")).agg(F.max("clock").alias("clock"))
        following = F.lead("since").over(Window.partitionBy("source_id").orderBy("since"))
        # The clock is a single row.
        silences = written(starts.withColumn("next", following).join(F.broadcast(clock)), "silences")
        states(silences.where("next is null").select("source_id", "since", "clock"), epoch_id)

        due = F.col("since") + F.make_dt_interval(hours=F.lit(limit_hours))
        late = silences.where(F.coalesce("next", "clock") > due).select("source_id", F.col("since").alias("silent_since"), due.alias("alarm_at"))
        raised = _earlier(spark, f"{root}/alarms", _ALARMS, epoch_id)
        alarms(late.join(sources.where("active"), "source_id", "left_semi").join(raised, ["source_id", "silent_since"], "left_anti"), epoch_id)
    return write


def run_silences(spark: SparkSession, folder: str, sources: DataFrame, root: str, limit_hours: int = LIMIT_HOURS,
                 file_glob: str | None = None, files_per_batch: int = MAX_FILES_PER_TRIGGER) -> None:
    schema = spark.read.parquet(f"{folder}/{file_glob}" if file_glob else folder).schema
    run_available(landing_stream(spark, folder, schema, file_glob, files_per_batch), silence_writer(sources, root, limit_hours), f"{root}/checkpoint")


def read_alarms(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_ALARMS).parquet(f"{root}/alarms").drop(EPOCH)


def silent_sources(spark: SparkSession, data_dir: str, limit_hours: int = LIMIT_HOURS, root: str | None = None) -> DataFrame:
    """One alarm for every time an active source brought no good document for over ``limit_hours``."""
    root = root or job_folder(spark, "silent-sources")
    run_silences(spark, data_dir, read_sources(spark, data_dir), root, limit_hours, f"{FEED_SNAPSHOTS}.parquet")
    return read_alarms(spark, root)
