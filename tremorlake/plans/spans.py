"""Questions about spans of days, answered from stored daily summaries.

A summary is written once per day and holds a sketch, which merges with those of other
days.  Any span is answered from the summaries alone; deliveries are not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import DEFAULT_AS_OF, job_folder, to_date
from tremorlake.functions.region import area_suffix
from tremorlake.functions.times import utc_date_of_epoch_ms
from tremorlake.sources.storage import write_partitions
from tremorlake.sources.tables import read_quakes

SPANS = (1, 7, 30)

# 2**14 registers: a standard error of 0.8%, so that 5% is never reached.
DISTINCT_PRECISION = 14

# Values kept per level: a rank error below 0.4% with 99% confidence.
QUANTILE_PRECISION = 1000


def _covering(day: str, days: tuple[int, ...]) -> Column:
    """Each span length, with the last dates of the spans that contain ``day``."""
    def spans(n: int) -> Column:
        return F.transform(F.sequence(F.col(day), F.date_add(day, n - 1)), lambda last: F.struct(last.alias("last_date"), F.lit(n).alias("days")))
    return F.explode(F.flatten(F.array(*map(spans, days))))


def store_deliveries(quakes: DataFrame, folder: str) -> None:
    """Write a summary for each run date of ``quakes``; those of other run dates stay."""
    daily = quakes.groupBy("run_date").agg(F.count("*").alias("n_rows"), F.hll_sketch_agg("id", F.lit(DISTINCT_PRECISION)).alias("events"))
    write_partitions(daily, folder, ("run_date",))


def count_delivered(summaries: DataFrame, days: tuple[int, ...] = SPANS) -> DataFrame:
    """Rows and distinct events delivered in every span that ends on a date of the summaries' range."""
    dates = summaries.agg(F.explode(F.sequence(F.min("run_date"), F.max("run_date"))).alias("last_date"))
    every = dates.select("last_date", F.explode(F.array(*map(F.lit, days))).alias("days"))
    spans = summaries.select("n_rows", "events", _covering("run_date", days).alias("span")).select("span.*", "n_rows", "events")
    merged = spans.groupBy("last_date", "days").agg(F.sum("n_rows").alias("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("events")).alias("n_events"))
    return every.join(merged, ["last_date", "days"], "left").fillna(0, ["n_rows", "n_events"])


def delivered_events_by_span(spark: SparkSession, data_dir: str, days: tuple[int, ...] = SPANS, folder: str | None = None) -> DataFrame:
    """How many rows and different events the deliveries of each span of days brought."""
    folder = folder or job_folder(spark, "delivered-events")
    store_deliveries(read_quakes(spark, data_dir), folder)
    return count_delivered(spark.read.parquet(folder), days)


def store_magnitudes(quakes: DataFrame, folder: str) -> None:
    """Write a summary of each region's magnitudes for each event date, by the events' latest revisions."""
    latest = F.max(F.struct("updated", "received_at", "mag", "time", "place")).alias("latest")
    events = quakes.filter("id is not null").groupBy("id").agg(latest).select("latest.*").filter("mag is not null")
    daily = events.groupBy(utc_date_of_epoch_ms("time").alias("date"), area_suffix("place").alias("area")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("mag", F.lit(QUANTILE_PRECISION)).alias("magnitudes"))
    write_partitions(daily, folder, ("date",))


def magnitude_percentiles(summaries: DataFrame, last_date=DEFAULT_AS_OF, days: tuple[int, ...] = SPANS) -> DataFrame:
    """Each region's median and 95th-percentile magnitude over the spans that end with ``last_date``."""
    last = F.lit(to_date(last_date))
    within = F.filter(F.array(*map(F.lit, days)), lambda n: F.col("date") > F.date_sub(last, n))
    spans = summaries.filter(F.col("date") <= last).select(F.explode(within).alias("days"), "area", "n", "magnitudes")
    merged = spans.groupBy("days", "area").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("magnitudes", F.lit(QUANTILE_PRECISION)).alias("all"))
    at = lambda share: F.kll_sketch_get_quantile_double("all", F.lit(share))
    return merged.select("days", "area", "n", at(0.5).alias("p50"), at(0.95).alias("p95"))


def magnitude_percentiles_by_span(spark: SparkSession, data_dir: str, last_date=DEFAULT_AS_OF, days: tuple[int, ...] = SPANS,
                                  folder: str | None = None) -> DataFrame:
    """Median and 95th-percentile magnitude of each region over the past day, week and month."""
    folder = folder or job_folder(spark, "magnitudes")
    store_magnitudes(read_quakes(spark, data_dir), folder)
    return magnitude_percentiles(spark.read.parquet(folder), last_date, days)
