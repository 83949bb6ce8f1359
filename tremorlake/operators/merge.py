"""Upsert of event rows into a partitioned Parquet table by event id.

Parquet has no row-level update, so an upsert rewrites only the partitions it
touches:

1. the incoming rows are already reduced to one per id (the caller picks the rule);
2. the stored ``(id, compare..., partition)`` columns -- a narrow read of the table --
   are joined to the incoming ids to find which stored rows an incoming row replaces
   (its ``compare`` columns are strictly greater) and which incoming rows lose;
3. the touched partitions are those of winning incoming rows and of replaced rows;
4. the new contents of the touched partitions (stored rows minus replaced ones, plus
   winners) overwrite exactly those partitions, and a partition that loses its last row
   is overwritten with no rows.

No id is ever stored twice: an id lives in one partition, and it is removed from
its old partition whenever its replacement lands in another.  Applying the same
incoming rows again changes nothing.  Rows with a null id never match and are
appended.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tremorlake.sources.storage import write_partition, write_partitions

def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:  # no table written yet at this path
        return None


def upsert_by_id(spark: SparkSession, path: str, best: DataFrame, key: str = "id",
                 compare: tuple[str, ...] = ("updated",), partition: str = "date") -> None:
    """Insert new ids and replace stored rows an incoming row is strictly newer than."""
    stored = _stored(spark, path)
    if stored is None:
        write_partitions(best, path, (partition,))
        return
    # The incoming rows feed several branches below.
    best = best.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _replace(spark, path, stored, best, key, compare, partition)
    finally:
        best.unpersist()


def _replace(spark: SparkSession, path: str, stored: DataFrame, best: DataFrame, key: str,
             compare: tuple[str, ...], partition: str) -> None:
    stored_keys = stored.select(
        F.col(key).alias("_k"), F.struct(*compare).alias("_c"), F.col(partition).alias("_p"))
    incoming_ids = best.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    matched = stored_keys.join(incoming_ids, "_k")
    probe = best.select(key, F.struct(*compare).alias("_in")).join(
        matched, F.col(key) == F.col("_k"), "left")
    wins = probe.where(F.col("_k").isNull() | (F.col("_in") > F.col("_c")))
    winners = best.join(wins.select(key).where(F.col(key).isNotNull()), key, "left_semi").unionByName(
        best.where(F.col(key).isNull()))
    replaced = wins.where(F.col("_k").isNotNull()).select(F.col("_k").alias(key), "_p")

    touched = winners.select(F.col(partition).alias("_p")).union(replaced.select("_p")).distinct()
    kept = (stored.join(touched, stored[partition].eqNullSafe(touched["_p"]), "left_semi")
            .join(replaced.select(key), key, "left_anti"))
    new_contents = kept.unionByName(winners.select(*stored.columns))

    # Partitions whose stored rows are all replaced elsewhere, counted on the narrow columns:
    # at most one row for each touched partition.
    changes = (stored_keys.select("_p", F.lit(1).alias("n")).unionByName(replaced.select("_p", F.lit(-1).alias("n")))
               .unionByName(winners.select(F.col(partition).alias("_p"), F.lit(1).alias("n"))))
    emptied = [r["_p"] for r in changes.groupBy("_p").agg(F.sum("n").alias("n")).filter("n = 0").collect()]
    write_partitions(new_contents, path, (partition,))
    for value in emptied:
        write_partition(spark.createDataFrame([], stored.schema), path, {partition: value})
