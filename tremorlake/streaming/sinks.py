"""Sources and idempotent sinks for the streaming jobs.

Landed tables arrive as Parquet files in a folder; a stream reads them with a fixed
schema.  Sinks are ``foreachBatch`` functions that write each micro-batch to a
folder named after its epoch, replacing it: when a batch is replayed after a failure
it rewrites the same folder, so no row is added twice.  The checkpoint records
which files each epoch read, so a restarted query resumes after the last one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EPOCH = "epoch"

# Files read per micro-batch: a backlog is worked off in bounded batches (an
# availableNow trigger still processes everything landed, over several batches).
MAX_FILES_PER_TRIGGER = 1000


def landing_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                   max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream the Parquet files landed in ``folder`` (optionally only names matching ``file_glob``).

    What matches ``file_glob`` may be a file or, as Spark writes tables, a folder of files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not file_glob:
        return reader.parquet(folder)
    # In braces a plain name is a pattern too, which may stand for a single file.
    return reader.option("basePath", folder).parquet(f"{folder.rstrip('/')}/{{{file_glob}}}")


def epoch_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``<folder>/epoch=<n>``, replacing it."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/{EPOCH}={epoch_id}")
    return write


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> StreamingQuery:
    """Process everything landed so far, then stop; a later run resumes from ``checkpoint``."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """All rows written by an epoch sink, with their ``epoch`` column."""
    return spark.read.parquet(folder)


def base_snapshot(spark: SparkSession, base: str) -> tuple[DataFrame | None, int | None]:
    """The newest complete snapshot of a compacted log and the last epoch folded into it."""
    try:
        upto = spark.read.parquet(f"{base}_complete").agg(F.max("upto")).first()[0]
    except AnalysisException:  # not compacted yet
        return None, None
    return (None, None) if upto is None else (spark.read.parquet(f"{base}/upto={upto}"), upto)


def read_log(spark: SparkSession, log: str, base: str, upto: int | None = None) -> DataFrame:
    """All rows of an epoch log, of which those folded into the snapshot count for its last epoch.

    Folders of folded epochs are never opened.  With ``upto``, later epochs are left out.
    """
    snapshot, folded = base_snapshot(spark, base)
    rows = read_epochs(spark, log)
    if upto is not None:
        rows = rows.where(F.col(EPOCH) <= F.lit(upto))
    if snapshot is None:
        return rows
    stamped = snapshot.withColumn(EPOCH, F.lit(folded).cast(rows.schema[EPOCH].dataType))
    return rows.where(F.col(EPOCH) > F.lit(folded)).unionByName(stamped.select(*rows.columns))


def read_current(spark: SparkSession, log: str, keys: list[str], base: str) -> DataFrame:
    """Per key, the current value of an update-mode epoch log."""
    return latest_by_key(read_log(spark, log, base), keys)


def compact(spark: SparkSession, log: str, base: str, reduce: Callable[[DataFrame], DataFrame] | None = None) -> int | None:
    """Fold an epoch log into one snapshot that later reads start from; returns its last epoch.

    ``reduce`` may drop rows that readers no longer need.  Nothing is deleted, and a
    snapshot counts only once it is complete, so the log reads the same at any moment.
    Without new epochs nothing is written.
    """
    last = read_epochs(spark, log).agg(F.max(EPOCH)).first()[0]
    if last is None or last == base_snapshot(spark, base)[1]:
        return last
    rows = read_log(spark, log, base, last)
    folded = (reduce(rows) if reduce else rows).drop(EPOCH)
    # Few large files; a large log is dealt out by its measured size.
    folded.hint("rebalance").write.mode("overwrite").parquet(f"{base}/upto={last}")
    spark.createDataFrame([(last,)], "upto long").coalesce(1).write.mode("append").parquet(f"{base}_complete")
    return last


def files_to_read(spark: SparkSession, log: str, base: str) -> int:
    """How many data files with rows a reader of the log opens."""
    snapshot, folded = base_snapshot(spark, base)
    rows = read_epochs(spark, log)
    parts = [rows if folded is None else rows.where(F.col(EPOCH) > F.lit(folded))] + ([] if snapshot is None else [snapshot])
    return sum(part.select("_metadata.file_path").distinct().count() for part in parts)


def latest_by_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest epoch (an update-mode sink's current value)."""
    cols = [c for c in rows.columns if c not in keys and c != EPOCH]
    return (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.col(EPOCH)).alias("_v"))
            .select(*keys, "_v.*"))

