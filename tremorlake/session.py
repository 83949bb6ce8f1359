"""Session settings the jobs are written for.

None of the jobs set configuration themselves; a deployment passes these (or its own)
when it builds the session.  They matter at scale:

- adaptive execution re-plans at runtime: it coalesces small shuffle partitions, splits
  skewed ones (one region or network holds a large share of all rows), and turns a join
  into a broadcast only when the side's measured size is below the threshold;
- the RocksDB state store keeps streaming state (running counts, per-event alert
  state) off the JVM heap;
- all text rendering of times is UTC by construction, and a UTC session keeps
  displayed timestamps consistent with it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 2000, max_partition_mb: int = 256) -> dict[str, str]:
    """Settings for a cluster run; ``shuffle_partitions`` sized so a partition stays near 100-200 MB."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": f"{max_partition_mb}MB",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }


def build_session(app_name: str = "tremorlake", master: str | None = None,
                  checkpoint_dir: str | None = None, **overrides: str) -> SparkSession:
    """A session with ``recommended_conf``; ``checkpoint_dir`` is the shared folder jobs write to."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = recommended_conf()
    conf.update(overrides)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
