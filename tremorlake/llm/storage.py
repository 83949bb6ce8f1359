"""Samples, folds and running totals shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.sources.storage import written
from tremorlake.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def hash_sample(df: DataFrame, size: int, column: str = "doc_id") -> DataFrame:
    """About ``size`` rows chosen by a hash of ``column``, the same ones on every run."""
    share = min(1.0, size / max(df.count(), 1))
    return df.filter(F.pmod(F.xxhash64(column), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))


def held_out(remainder: int, parts: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def running_total(df: DataFrame, group: str, order: list[Column], amount: Column, name: str, job: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the group's earlier rows in ``order``.

    A window over a group puts the whole group into one task.  Here the rows are
    range-partitioned by group and order, so that a large group spans many tasks; each
    task sums its own rows and adds what earlier tasks hold of the group.  The row
    order must be total for the result to be the same on every run.
    """
    keyed = df.withColumn("_amount", amount.cast("long"))
    placed = written(keyed.repartitionByRange(F.col(group), *order).withColumn("_part", F.spark_partition_id()), job)
    held = placed.groupBy(group, "_part").agg(F.sum("_amount").alias("_held"))
    # One row per task and group; a group spans neighbouring tasks only.
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = held.select(F.col(group).alias("_group"), F.col("_part").alias("_at"),
                         F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    joined = summed.join(before, (F.col("_part") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_group")))
    return (joined.withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_amount", "_part", "_group", "_at", "_before", "_within"))


def hash_filter(df: DataFrame, hashes: Column, bits: int = 1 << 26) -> Callable[[np.ndarray], np.ndarray]:
    """A test for the 64-bit ``hashes`` of a table; it never misses one of them.

    The filter marks three bits for each hash and has a fixed size of 8 MB, however many
    there are, so it can be sent to every task.  The more hashes, the more others pass too:
    of a million, one in 12,000.  Joins must follow it.
    """
    places = [F.pmod(F.shiftright(hashes, shift), F.lit(bits)) for shift in _SHIFTS]
    found = (df.select(F.explode(F.array(*places)).alias("at")).groupBy(F.expr("cast(at div 64 as int)").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("held")).toArrow())
    held = np.zeros(bits // 64, np.int64)
    held[found["word"].to_numpy()] = found["held"].to_numpy()

    def test(hashes: np.ndarray) -> np.ndarray:
        passed = np.ones(len(hashes), bool)
        for shift in _SHIFTS:
            at = (hashes >> shift) % bits
            passed &= (held[at // 64] >> (at % 64)) & 1 == 1
        return passed

    return test


_SHIFTS = (0, 17, 36)
