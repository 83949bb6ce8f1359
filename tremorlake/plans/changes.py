"""What each month document of a source changed since the one before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.operators.features import CANONICAL_COLUMNS, to_canonical, typed_features
from tremorlake.operators.landings import distinct_landings, explode_features, parse_landings
from tremorlake.sources.storage import written
from tremorlake.sources.tables import read_snapshots

FEED_DAYS = 30  # a month document drops events older than this


def _fingerprint() -> Column:
    """A hash of an event's canonical columns that tells nulls in different columns apart."""
    flat = [F.col(c) for c in CANONICAL_COLUMNS if c not in ("insert_date", "geometry")]
    flat += [F.col(f"geometry.{c}") for c in ("longitude", "latitude", "depth")]
    return F.xxhash64(*flat, *(c.isNull() for c in flat))


def consecutive_documents(documents: DataFrame) -> DataFrame:
    """Both roles of each source's latest document per run date: the later and the earlier of a pair.

    Returns ``snapshot_id``, whether it ``is_later``, and the pair's ``run_date``,
    ``previous_run_date`` and ``fetched_at`` of the later document.
    """
    latest = documents.groupBy("source_id", "run_date").agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("doc")).select(
        "source_id", "run_date", "doc.*")
    by_date = Window.partitionBy("source_id").orderBy("run_date")
    beside = latest.withColumns({"before": F.lag("run_date").over(by_date), "after": F.lead(F.struct("run_date", "fetched_at")).over(by_date)})
    role = lambda is_later, run_date, previous, fetched_at: F.struct(
        F.lit(is_later).alias("is_later"), F.col(run_date).alias("run_date"), F.col(previous).alias("previous_run_date"), F.col(fetched_at).alias("fetched_at"))
    roles = F.array(role(True, "run_date", "before", "fetched_at"), role(False, "after.run_date", "run_date", "after.fetched_at"))
    return beside.select("snapshot_id", F.inline(roles)).filter("run_date is not null and previous_run_date is not null")


def document_changes(features: DataFrame, pairs: DataFrame) -> DataFrame:
    """Events that only one document of a pair has, or that both have with different content.

    Both sides are reduced to a fingerprint and meet in one grouped aggregate, so no rows of
    events are joined.  An event that left only because of its age is no change.
    """
    event = to_canonical(features, extra=("snapshot_id", "source_id", "pos")).filter("id is not null").select(
        "snapshot_id", "source_id", "id", F.struct("pos", _fingerprint().alias("content"), "mag", "time").alias("event"))
    sides = event.join(pairs, "snapshot_id").groupBy("source_id", "run_date", "previous_run_date", "fetched_at", "id").agg(
        F.max(F.when(F.col("is_later"), F.col("event"))).alias("after"), F.max(F.when(~F.col("is_later"), F.col("event"))).alias("before"))
    aged_out = F.coalesce(F.col("before.time") < F.col("fetched_at") - F.make_interval(days=F.lit(FEED_DAYS)), F.lit(False))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), F.when(~aged_out, "removed"))
              .when(F.col("before.content") != F.col("after.content"), "changed"))
    return sides.withColumn("change", change).filter("change is not null").select(
        "source_id", "run_date", "id", "change", "previous_run_date", F.col("before.mag").alias("mag_before"), F.col("after.mag").alias("mag_after"))


def feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that each month document added, withdrew or revised since the source's one before.

    Corrections and deletions can so be followed into gold, which a load alone only
    overwrites or appends to.
    """
    month = distinct_landings(read_snapshots(spark, data_dir).where(F.col("feed") == "month"))
    documents = written(parse_landings(month).where("accepted").select("snapshot_id", "source_id", "run_date", "fetched_at", "features"), "month-documents")
    features = typed_features(explode_features(documents, ("snapshot_id", "source_id")), ("snapshot_id", "source_id", "pos"))
    return document_changes(features, consecutive_documents(documents.drop("features")))
