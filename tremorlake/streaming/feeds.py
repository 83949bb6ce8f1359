"""Incremental load: every newly landed day document's features appended to a gold output.

The landing table is read as a stream of files.  A ledger of loaded ``snapshot_id``s,
one folder per epoch, keeps a copy in a later batch from loading twice.  Each micro-batch is
parsed once; rejected landings go to a quarantine folder and accepted documents'
features, stamped with the batch's load time, to the job's own gold folder.  Both
are written per epoch, so a replayed batch replaces its own output, and the
checkpoint makes a restart resume after the last landed file it processed.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import job_folder
from tremorlake.operators import features as feat
from tremorlake.operators.landings import explode_features, parse_landings
from tremorlake.sources.tables import FEED_SNAPSHOTS
from tremorlake.streaming.sinks import EPOCH, MAX_FILES_PER_TRIGGER, compact, landing_stream, read_log, run_available

LOADED = "snapshot_id BIGINT, epoch INT"


def day_landings(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(F.col("feed") == "day")


def new_landings(batch: DataFrame, ledger: str, epoch_id: int) -> DataFrame:
    """The batch's landings that no earlier epoch loaded, one per ``snapshot_id``.

    However late a landing arrives, it counts once.  A replayed epoch does not see its
    own entries.
    """
    try:
        loaded = batch.sparkSession.read.schema(LOADED).parquet(ledger)
    except AnalysisException:  # nothing loaded yet
        return batch.dropDuplicates(["snapshot_id"])
    earlier = loaded.where(F.col(EPOCH) < epoch_id).select("snapshot_id")
    return batch.join(earlier, "snapshot_id", "left_anti").dropDuplicates(["snapshot_id"])


def incremental_batch_writer(gold: str, quarantine: str, ledger: str):
    """``foreachBatch`` function: quarantine rejected landings, append accepted features."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        loaded_at = dt.datetime.now(dt.timezone.utc)
        parsed = parse_landings(new_landings(batch, ledger, epoch_id)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (parsed.where(~F.col("accepted"))
             .select("snapshot_id", "source_id", "feed", "run_date", "fetched_at", "url",
                     "http_status", "reason", "body")
             .write.mode("overwrite").parquet(f"{quarantine}/{EPOCH}={epoch_id}"))
            exploded = explode_features(parsed.where(F.col("accepted")), keep=())
            rows = feat.typed_features(exploded)
            (feat.to_canonical(rows, loaded_at)
             .write.mode("overwrite").parquet(f"{gold}/{EPOCH}={epoch_id}"))
            parsed.select("snapshot_id").write.mode("overwrite").parquet(f"{ledger}/{EPOCH}={epoch_id}")
        finally:
            parsed.unpersist()
    return write


def run_incremental(spark: SparkSession, landing_folder: str, root: str,
                    file_glob: str | None = None, files_per_batch: int = MAX_FILES_PER_TRIGGER) -> None:
    """Process every day landing not yet loaded into ``<root>/gold``, then stop."""
    schema = spark.read.parquet(f"{landing_folder}/{file_glob}" if file_glob else landing_folder).schema
    stream = day_landings(landing_stream(spark, landing_folder, schema, file_glob, files_per_batch))
    run_available(stream, incremental_batch_writer(f"{root}/gold", f"{root}/quarantine", f"{root}/loaded"),
                  f"{root}/checkpoint")


def read_incremental_gold(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, f"{root}/gold", f"{root}/gold_base").drop(EPOCH)


def compact_incremental(spark: SparkSession, root: str) -> int | None:
    """Fold the gold rows of all batches, repeated ones included."""
    return compact(spark, f"{root}/gold", f"{root}/gold_base")


def load_incremental(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the landing table as a stream, stop, restart, and read the gold output.

    The restart finds nothing new, so the result equals one pass over all landings.
    """
    root = root or job_folder(spark, "incremental")
    glob = f"{FEED_SNAPSHOTS}.parquet"
    run_incremental(spark, data_dir, root, glob)
    run_incremental(spark, data_dir, root, glob)
    return read_incremental_gold(spark, root)
