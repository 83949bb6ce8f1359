"""From raw documents to shards for training: select, de-duplicate, decontaminate, mix, shard.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage
before it kept.  Decisions are joined back by ``doc_id``; documents without an id cannot be
named by a decision and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import job_folder
from tremorlake.llm.decontamination import find_leaks
from tremorlake.llm.importance import resample
from tremorlake.llm.mixing import mix_sources
from tremorlake.llm.near_copies import group_near_copies
from tremorlake.llm.sharding import shard_documents
from tremorlake.llm.storage import read_documents
from tremorlake.sources.storage import written
from tremorlake.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that read like those people labelled as good."""
    kept = resample(docs, read_table(spark, data_dir, "labels")).select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").unionByName(docs.filter("doc_id is null"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies, and one row of every id."""
    extra = group_near_copies(docs).filter("doc_id != component_id").select("doc_id")
    again = docs.groupBy("doc_id").count().filter("doc_id is not null and count > 1").select("doc_id")
    once = docs.join(again, "doc_id", "left_anti").unionByName(
        docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return once.join(extra, "doc_id", "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark questions."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str,
                    weights: dict[str | None, float] | None = None) -> DataFrame:
    """Give every document its ``mix_place`` and drop what sources hold beyond their target ``weights``.

    Read in the order of their places, the documents keep to the weights at every point.
    Without any weights, all documents stay.
    """
    places = mix_sources(docs, weights).groupBy("doc_id").agg(
        F.min(F.struct("slot", "before")).alias("mix_place"), F.bool_and("in_mix").alias("in_mix"))
    docs = docs.drop("mix_place")
    return (docs.join(places.filter("in_mix").drop("in_mix"), "doc_id")
            .unionByName(docs.filter("doc_id is null"), allowMissingColumns=True))


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's ``shard`` and its ``slot`` there, in place of columns of that name.

    Slots follow the documents' places in the mix, if they have any, so that a shard read from
    its start is mixed too.  Rows are numbered once and placed by that number, so those
    without an id, or with the same one, have slots of their own.
    """
    rows = written(docs.drop("shard", "slot").withColumn("_row", F.monotonically_increasing_id()), "pipeline-rows")
    order = F.struct(*(c for c in ("mix_place", "_row") if c in rows.columns))
    placed = shard_documents(rows.select(order.alias("doc_id"), "text", "lang", "source"))
    return rows.join(placed.select("doc_id._row", "shard", "slot"), "_row").drop("_row", "mix_place")


STAGES = [
    ("quality", select_quality),
    ("near copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", balance_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, data_dir: str, weights: dict[str | None, float] | None = None) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again.

    ``weights`` are the sources' target weights in the mix, if they have any.
    """
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        folder = job_folder(spark, "corpus-pipeline")
        stated = {"weights": weights} if stage is balance_sources else {}
        stage(spark, docs, data_dir, **stated).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
