"""Shards of near-equal size from a k-d tree over document metadata.

The tree splits the documents at weighted medians, each node along the dimension in
which its documents are spread widest, until every leaf holds one shard's bytes.
Neighbouring sources, languages and lengths thus share shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.llm.storage import read_documents, running_total
from tremorlake.sources.storage import written

SHARDS = 24
ROW_BYTES = 8        # what a document costs besides its text
GROUP_SHARE = 0.1    # equal texts stay together up to this share of a shard

_DIMENSIONS = ("k0", "k1", "k2")
_RANK_BITS, _TIE_BITS, _DIGIT = 12, 20, 16


def _coordinate(rank: Column, tie: Column) -> Column:
    """A dimension's value with a hash behind it, so that equal values can be split too."""
    return F.shiftleft(F.least(rank, F.lit((1 << _RANK_BITS) - 1)).cast("long"), _TIE_BITS) + tie


def _ranked(documents: DataFrame, column: str) -> DataFrame:
    """Distinct values in order, scaled to the range of a rank; one row per value."""
    values = documents.select(F.col(column).alias(f"_{column}")).distinct()
    place = F.percent_rank().over(Window.orderBy(f"_{column}"))
    return values.withColumn(f"{column}_rank", F.floor(place * F.lit((1 << _RANK_BITS) - 1)))


def _measured(documents: DataFrame, shards: int) -> DataFrame:
    """Size, checksum, group and coordinates of every document, without its text."""
    text = F.coalesce("text", F.lit(""))
    rows = written(documents.select("doc_id", "lang", "source", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                                    F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group")), "shard-sizes")
    # Copies take the metadata of their smallest member, so that they meet in one place.
    groups = rows.groupBy("group").agg(F.min("source").alias("source"), F.min("lang").alias("lang"),
                                       F.max("size").alias("length"), F.sum("size").alias("held"))
    limit = GROUP_SHARE * (rows.agg(F.sum("size")).first()[0] or 0) / shards
    groups = (groups.join(_ranked(rows, "source"), F.col("source").eqNullSafe(F.col("_source")))
              .join(_ranked(rows, "lang"), F.col("lang").eqNullSafe(F.col("_lang")))
              .select("group", (F.col("held") > limit).alias("large"), "source_rank", "lang_rank",
                      F.floor(F.log2("length") * 100).alias("length_rank")))
    tie = F.pmod(F.when(F.col("large"), F.xxhash64("group", "doc_id")).otherwise(F.xxhash64("group")), F.lit(1 << _TIE_BITS))
    placed = rows.join(groups, "group").select("doc_id", "size", "text_crc32", *(
        _coordinate(F.col(rank), tie).alias(name)
        for name, rank in zip(_DIMENSIONS, ("source_rank", "lang_rank", "length_rank"))))
    return written(placed, "shard-coordinates")


def _crossing(rows: DataFrame, digit: Column, before: dict[int, float], goals: dict[int, float]) -> dict[int, tuple[int, float]]:
    """For each node, the digit in which its running size passes the goal, and the size before it."""
    held = rows.groupBy("node", digit.alias("digit")).agg(F.sum("size").alias("held"))
    running = held.withColumn("upto", F.sum("held").over(Window.partitionBy("node").orderBy("digit")))
    goal = F.create_map(*(F.lit(x) for node in goals for x in (node, float(goals[node] - before[node]))))[F.col("node")]
    found = (running.filter(F.col("upto") >= goal).groupBy("node")
             .agg(F.min(F.struct("digit", (F.col("upto") - F.col("held")).alias("before"), "held")).alias("first")))
    return {r["node"]: (r["first"]["digit"], before[r["node"]] + r["first"]["before"], r["first"]["held"])
            for r in found.collect()}


def grow_tree(rows: DataFrame, shards: int) -> Column:
    """An expression over the coordinates that gives each document its leaf.

    Only sizes and borders of nodes come to the driver, never more rows than shards.
    """
    node, leaves, first = F.lit(0), {0: shards}, {0: 0}
    while any(n > 1 for n in leaves.values()):
        at = rows.withColumn("node", node)
        wide = {r["node"]: r for r in at.groupBy("node").agg(F.sum("size").alias("size"), *(
            (F.max(F.shiftright(k, _TIE_BITS)) - F.min(F.shiftright(k, _TIE_BITS))).alias(k) for k in _DIMENSIONS)).collect()}
        split = [n for n in leaves if leaves[n] > 1 and n in wide]
        if not split:
            break
        axis = {n: max(range(len(_DIMENSIONS)), key=lambda d: wide[n][_DIMENSIONS[d]]) for n in split}
        goals = {n: wide[n]["size"] * (leaves[n] // 2) / leaves[n] for n in split}
        lookup = lambda values: F.create_map(*(F.lit(x) for n in split for x in (n, values[n])))[F.col("node")]
        key = F.array(*_DIMENSIONS)[lookup(axis)]
        inner = at.filter(F.col("node").isin(split)).select("node", "size", key.alias("key"))
        high = _crossing(inner, F.shiftright("key", _DIGIT), dict.fromkeys(split, 0.0), goals)
        digits = {n: high[n][0] for n in split}
        low = _crossing(inner.filter(F.shiftright("key", _DIGIT) == lookup(digits)),
                        F.col("key").bitwiseAND(F.lit((1 << _DIGIT) - 1)), {n: high[n][1] for n in split}, goals)
        # The value that crosses the goal goes to the side that leaves the smaller error.
        border = {n: (digits[n] << _DIGIT) + low[n][0] + int(goals[n] - low[n][1] > low[n][2] / 2) for n in split}
        place = F.array(*_DIMENSIONS)
        go_right = F.coalesce(place[F.create_map(*(F.lit(x) for n in split for x in (n, axis[n])))[node]]
                              >= F.create_map(*(F.lit(x) for n in split for x in (n, border[n])))[node], F.lit(False))
        node = node * 2 + F.when(go_right, 1).otherwise(0)
        grown, starts = {}, {}
        for n, count in leaves.items():
            left = count // 2 if n in split else count
            grown[2 * n], starts[2 * n] = left, first[n]
            if n in split:
                grown[2 * n + 1], starts[2 * n + 1] = count - left, first[n] + left
        leaves, first = grown, starts
    return F.create_map(*(F.lit(x) for n in leaves for x in (n, first[n])))[node]


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document; needs ``doc_id, text, lang, source``.

    Shards hold near-equal bytes.  Equal texts share a shard unless together they exceed
    ``GROUP_SHARE`` of one; then they are spread.  Null texts count as empty, null
    languages and sources sort first, and repeated rows are placed one by one.  With fewer
    documents than shards some shards stay empty.
    """
    rows = _measured(documents, shards)
    placed = rows.select("doc_id", "size", "text_crc32", grow_tree(rows, shards).cast("int").alias("shard"))
    slotted = running_total(placed, "shard", [F.col("doc_id")], F.lit(1), "slot", "shard-slots")
    return slotted.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard that each document is written to, for even reading by parallel trainers."""
    return shard_documents(read_documents(spark, data_dir))
