"""Aggregates behind the analysis questions, over an event frame.

The event frame has ``id, mag, area, time, date`` (see ``quake_events``).  Every
grouped aggregate here is decomposable (count, sum, min, max, mean), so Spark
combines it map-side before the shuffle and a hot region or day costs one partial
row per task.  A null ``area`` is its own group; null magnitudes are skipped by
means and maxima.  Top-1 questions use ``orderBy(...).limit(1)``, which Spark plans
as a per-partition top-k followed by one merge of those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.config import DEFAULT_THRESHOLD
from tremorlake.functions.region import area
from tremorlake.functions.times import epoch_ms_to_timestamp, utc_date_of_epoch_ms
from tremorlake.operators.ranking import with_position


def quake_events(quakes: DataFrame, area_mode: str = "suffix") -> DataFrame:
    """Event frame of the questions from delivered rows: id, mag, area, time, date."""
    return quakes.select(
        "id", "mag",
        area("place", area_mode).alias("area"),
        epoch_ms_to_timestamp("time").alias("time"),
        utc_date_of_epoch_ms("time").alias("date"),
    )


def _strong(threshold: float) -> Column:
    return F.col("mag") > F.lit(float(threshold))


def count_by(events: DataFrame, *keys: str) -> DataFrame:
    """Rows per group of ``keys``: ``keys..., n``."""
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def avg_mag_by_area(events: DataFrame) -> DataFrame:
    return events.groupBy("area").agg(F.avg("mag").alias("avg_mag"))


def mean_of_counts(events: DataFrame, *keys: str) -> DataFrame:
    """One row: the mean, over non-empty groups of ``keys``, of their row counts."""
    return count_by(events, *keys).agg(F.avg("n").cast("double").alias("avg_n"))


def mean_value_by(events: DataFrame, keys: tuple[str, ...], value: Column | None = None) -> DataFrame:
    """Mean of a per-event ``value`` (the constant 1 by default) per group of ``keys``."""
    value = F.lit(1.0) if value is None else value
    return events.groupBy(*keys).agg(F.avg(value).cast("double").alias("mean_value"))


def max_mag(events: DataFrame) -> DataFrame:
    """One row: the largest non-null magnitude, null when there is none."""
    return events.agg(F.max("mag").alias("max_mag"))


def strong_areas(events: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return events.where(_strong(threshold)).select("area").distinct()


def strong_events(events: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return events.where(_strong(threshold)).select("area", "mag")


def strong_area_counts(events: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per region with strong events: how many and the strongest."""
    return (events.where(_strong(threshold)).groupBy("area")
            .agg(F.count(F.lit(1)).alias("n_strong"), F.max("mag").alias("max_mag")))


def area_summary(events: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return events.groupBy("area").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("mag").alias("avg_mag"),
        F.max("mag").alias("max_mag"),
        F.count(F.when(_strong(threshold), F.lit(1))).alias("n_strong"),
    )


def daily_summary(events: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return events.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("mag").alias("avg_mag"),
        F.max("mag").alias("max_mag"),
        F.count(F.when(_strong(threshold), F.lit(1))).alias("n_strong"),
        F.countDistinct("area").alias("n_areas"),
    )


def top_area(per_area: DataFrame, metric: str) -> DataFrame:
    """The region with the highest ``metric`` (nulls last); ties to the smaller area, null last."""
    return per_area.orderBy(F.desc_nulls_last(metric), F.asc_nulls_last("area")).limit(1)


def most_frequent_area(events: DataFrame) -> DataFrame:
    return top_area(count_by(events, "area"), "n")


def strongest_area(events: DataFrame) -> DataFrame:
    return top_area(events.groupBy("area").agg(F.max("mag").alias("max_mag")), "max_mag")


def rank_areas(events: DataFrame) -> DataFrame:
    """Every region with its count, mean magnitude and 1-based position.

    Order: count descending, mean magnitude descending (nulls last), region
    ascending (null last).
    """
    per_area = events.groupBy("area").agg(F.count(F.lit(1)).alias("n"), F.avg("mag").alias("avg_mag"))
    order = [F.desc("n"), F.desc_nulls_last("avg_mag"), F.asc_nulls_last("area")]
    return with_position(per_area, order).select("area", "n", "avg_mag", "position")
