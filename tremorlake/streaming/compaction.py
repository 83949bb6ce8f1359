"""Upkeep of the stored stream results: fewer files, the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import job_folder
from tremorlake.sources.tables import read_quakes, read_snapshots
from tremorlake.streaming import events, feeds
from tremorlake.streaming.sinks import files_to_read

BATCHES = 4

# Per stored result: how it is built, read and compacted, and the log that its readers open.
STORED_RESULTS = {
    "load_incremental": (feeds.run_incremental, feeds.read_incremental_gold, feeds.compact_incremental, "gold"),
    "stream_latest_revision": (events.run_latest, events.read_latest, events.compact_latest, "latest"),
    "stream_count_by_day_area": (events.run_counts, events.read_counts, events.compact_counts, "counts"),
    "stream_strong_events": (events.run_alerts, events.read_alerts, events.compact_alerts, "aggregates"),
}


def land_by_arrival(rows: DataFrame, time: str, folder: str, batches: int) -> int:
    """Write ``rows`` in about equal spans of ``time``, the earliest first; returns the files that make a batch.

    A span is written by the tasks that read the table, in as many files as they need, so no
    task gathers a whole batch.  Rows without a time come first.
    """
    borders = rows.agg(F.percentile_approx(time, [k / batches for k in range(1, batches)])).first()[0] if batches > 1 else None
    at, after = F.col(time), None
    for border in [*(borders or []), None]:
        span = rows if after is None else rows.where(at > F.lit(after))
        if border is not None:
            span = span.where((at <= F.lit(border)) | at.isNull())
        span.write.mode("append").parquet(folder)
        after = border
    return -(-len(rows.sparkSession.read.parquet(folder).inputFiles()) // batches)


def compact_streams(spark: SparkSession, data_dir: str, root: str | None = None, batches: int = BATCHES) -> DataFrame:
    """Fold the small files that the streaming jobs leave, batch by batch, in all four stored results.

    The tables are landed by arrival and streamed in about ``batches`` batches.
    Returns, for each result, its rows afterwards and the data files that a reader opens
    before and after.  A stream that goes on later resumes from its checkpoint.
    """
    root = root or job_folder(spark, "stream-results")
    deliveries, landings = f"{root}/deliveries", f"{root}/landings"
    per_batch = {deliveries: land_by_arrival(read_quakes(spark, data_dir), "received_at", deliveries, batches),
                 landings: land_by_arrival(read_snapshots(spark, data_dir), "fetched_at", landings, batches)}
    report = []
    for name, (run, read, fold, log) in STORED_RESULTS.items():
        own = f"{root}/{name}"
        source = landings if name == "load_incremental" else deliveries
        run(spark, source, own, files_per_batch=per_batch[source])
        before = files_to_read(spark, f"{own}/{log}", f"{own}/{log}_base")
        fold(spark, own)
        report.append((name, read(spark, own).count(), before, files_to_read(spark, f"{own}/{log}", f"{own}/{log}_base")))
    return spark.createDataFrame(report, "result string, n_rows bigint, files_before bigint, files_after bigint")
