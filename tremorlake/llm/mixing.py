"""Mix sources to target weights by proportionate-fair scheduling.

Each source is a queue of blocks of equal size.  Its target weight gives every block a
release time and a deadline, and among released blocks the one with the earliest deadline
goes next.  At any point of the mix a source is then less than one block away from its
share.  Weights are counted in whole quanta, so the schedule repeats; only one period of
it is computed, and its size depends on the number of sources alone.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.storage import read_documents, running_total

BLOCK_BYTES = 256 << 10
QUANTA = 10_000  # slots of a period; more when there are many sources


def capped_weights(sizes: dict[str | None, int], cap: float = 1.0) -> dict[str | None, float]:
    """Each source's natural share, with what large sources hold beyond ``cap`` taken off."""
    cap = max(cap, min(1.0, 2 / max(len(sizes), 1)))
    free, left, weights = dict(sizes), 1.0, {}
    while free:
        total = sum(free.values())
        over = [s for s, size in free.items() if size * left > cap * total]
        if not over:
            return weights | {s: left * size / total if total else left / len(free) for s, size in free.items()}
        for source in over:
            weights[source] = cap
            left -= cap
            del free[source]
    return weights


def whole_quanta(weights: dict[str | None, float]) -> dict[str | None, int]:
    """Weights as whole numbers of at least 1 that add up to the period."""
    period = max(QUANTA, 20 * len(weights))
    total = sum(weights.values())
    exact = {s: max(1.0, period * w / total) for s, w in weights.items()}
    quanta = {s: int(x) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (quanta[s] - exact[s], str(s)))
    for k in range(max(0, period - sum(quanta.values()))):
        quanta[by_rest[k % len(by_rest)]] += 1
    return quanta


def fair_period(quanta: dict[str | None, int]) -> list[tuple[str | None, int, int]]:
    """``(source, block, slot)`` for one period, by earliest deadline among released blocks."""
    period = sum(quanta.values())
    waiting = [(0, -(-period // n), str(s), s, 0) for s, n in quanta.items()]  # release, deadline, ..., block
    heapq.heapify(waiting)
    ready: list[tuple[int, str, str | None, int]] = []
    schedule = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, deadline, name, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, name, source, block))
        _, name, source, block = heapq.heappop(ready)
        schedule.append((source, block, slot))
        n, after = quanta[source], block + 1
        if after < n:
            heapq.heappush(waiting, (after * period // n, -(-(after + 1) * period // n), name, source, after))
    return schedule


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None,
                block_bytes: int = BLOCK_BYTES, max_share: float = 1.0) -> DataFrame:
    """The place of every document in the mix; needs ``doc_id, text, source``.

    Read in the order of ``slot`` and ``before``, the documents keep to the weights.
    ``in_mix`` is false for what a source holds beyond its share of the longest mix that
    every source can feed.  Without ``weights`` each source keeps its natural share and none
    has such a rest, unless a lower ``max_share`` is asked for.  Within a source the order is
    that of a hash of the id.  A null source is a source of its own, null and empty texts count one byte, repeated rows stay repeated.
    Sources missing from given ``weights`` are not in the mix and have no slot.
    """
    spark = documents.sparkSession
    sized = documents.select("doc_id", F.to_json(F.struct("source")).alias("_key"), "source",
                             F.greatest(F.coalesce(F.octet_length("text"), F.lit(1)), F.lit(1)).cast("long").alias("size"))
    ordered = running_total(sized, "_key", [F.xxhash64("doc_id"), F.col("doc_id")], F.col("size"), "before", "mixing")
    ended = ordered.groupBy("source").agg(F.sum("size").alias("size"))
    sizes = {r["source"]: r["size"] for r in ended.toLocalIterator()}
    weights = {s: w for s, w in (weights or capped_weights(sizes, max_share)).items() if w > 0 and s in sizes}
    if not weights:
        return ordered.select("doc_id", "source", "size", "before", F.lit(None).cast("long").alias("block"),
                              F.lit(None).cast("long").alias("slot"), F.lit(False).alias("in_mix"))
    total = sum(weights.values())
    length = min(sizes[s] * total / w for s, w in weights.items())
    quanta = whole_quanta(weights)
    period = sum(quanta.values())
    shares = spark.createDataFrame([(s, n, length * weights[s] / total) for s, n in quanta.items()],
                                   "_source string, quanta long, share double")
    # One row per slot of a period and one per source.
    slots = spark.createDataFrame(fair_period(quanta), "_from string, _block long, _slot long")
    placed = (ordered.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("_source")), "left")
              .withColumn("block", F.when(F.col("quanta").isNotNull(), F.floor(F.col("before") / F.lit(block_bytes))))
              .withColumn("_within", F.col("block") % F.col("quanta")))
    timed = placed.join(F.broadcast(slots), F.col("source").eqNullSafe(F.col("_from"))
                        & (F.col("_within") == F.col("_block")), "left")
    slot = F.floor(F.col("block") / F.col("quanta")) * F.lit(period) + F.col("_slot")
    return timed.select("doc_id", "source", "size", "before", "block", slot.alias("slot"),
                        F.coalesce(F.col("before") < F.round("share"), F.lit(False)).alias("in_mix"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """An order of the corpus in which no source dominates at any point."""
    return mix_sources(read_documents(spark, data_dir))
