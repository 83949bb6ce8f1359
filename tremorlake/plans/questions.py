"""Analysis questions over the delivered-feature table, as jobs taking ``(spark, data_dir)``.

Every question reads ``quake_features`` in full -- repeats and revisions included --
derives ``area`` by the suffix rule and ``date`` as the UTC date of the event time,
and answers with one grouped aggregate.  Time-window filters are applied to the
stored epoch-millisecond column, so they reach the Parquet scan.

Each job has a SQL statement beside it stating the same answer over the same
tables; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import DEFAULT_AS_OF, DEFAULT_THRESHOLD, MS_PER_HOUR
from tremorlake.functions.region import area_suffix
from tremorlake.functions.times import utc_date_of_epoch_ms
from tremorlake.operators import aggregates as agg
from tremorlake.operators.filters import (
    above_magnitude as keep_above,
    recent_by_date as keep_last_week,
    recent_by_instant as keep_recent,
)
from tremorlake.operators.revisions import latest_revision
from tremorlake.sources.tables import read_quakes

# The event frame in SQL: suffix region, UTC timestamp and UTC date of epoch ms.
EVENTS_SQL = """
WITH ev AS (
  SELECT id, mag,
         substr(place, instr(place, 'of') + 3) AS area,
         make_timestamp(time * 1000) AS time,
         CAST(make_timestamp(time * 1000) AS DATE) AS date
  FROM quake_features)
"""
# Rows of the last 168 hours back from 2024-03-31 12:00:00 UTC.
RECENT_SQL = EVENTS_SQL + ", recent AS (SELECT * FROM ev WHERE time >= TIMESTAMP '2024-03-24 12:00:00')\n"
# Rows dated on or after 2024-03-24 (the date of 2024-03-31 12:00 UTC minus seven days).
LAST_WEEK_SQL = EVENTS_SQL + ", week AS (SELECT * FROM ev WHERE date >= DATE '2024-03-24')\n"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.quake_events(read_quakes(spark, data_dir))


def _recent_events(spark, data_dir, as_of) -> DataFrame:
    return agg.quake_events(keep_recent(read_quakes(spark, data_dir), as_of))


def _last_week_events(spark, data_dir, as_of) -> DataFrame:
    return agg.quake_events(keep_last_week(read_quakes(spark, data_dir), as_of))


RECENT_BY_DATE_SQL = LAST_WEEK_SQL + "SELECT * FROM week"


def recent_by_date(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Events of the last week counted in calendar dates (eight UTC dates, no upper bound)."""
    return _last_week_events(spark, data_dir, as_of)


RECENT_BY_INSTANT_SQL = RECENT_SQL + "SELECT * FROM recent"


def recent_by_instant(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Events of the last 168 hours back from ``as_of``."""
    return _recent_events(spark, data_dir, as_of)


ABOVE_MAGNITUDE_SQL = EVENTS_SQL + "SELECT * FROM ev WHERE mag > 5"


def above_magnitude(spark: SparkSession, data_dir: str, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Events with magnitude strictly above ``threshold``."""
    return agg.quake_events(keep_above(read_quakes(spark, data_dir), threshold))


ROW_COUNT_SQL = "SELECT count(*) AS n FROM quake_features"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of delivered rows, repeats included."""
    return read_quakes(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


COUNT_BY_AREA_SQL = EVENTS_SQL + "SELECT area, count(*) AS n FROM ev GROUP BY area"


def count_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per region."""
    return agg.count_by(_events(spark, data_dir), "area")


AVG_MAG_BY_AREA_SQL = EVENTS_SQL + "SELECT area, avg(mag) AS avg_mag FROM ev GROUP BY area"


def avg_mag_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean magnitude per region."""
    return agg.avg_mag_by_area(_events(spark, data_dir))


COUNT_BY_DAY_SQL = EVENTS_SQL + "SELECT date, count(*) AS n FROM ev GROUP BY date"


def count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC day."""
    return agg.count_by(_events(spark, data_dir), "date")


COUNT_BY_DAY_RECENT_SQL = RECENT_SQL + "SELECT date, count(*) AS n FROM recent GROUP BY date"


def count_by_day_recent(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Events per UTC day over the last 168 hours; the oldest day is partial."""
    return agg.count_by(_recent_events(spark, data_dir, as_of), "date")


COUNT_BY_DAY_AREA_SQL = EVENTS_SQL + "SELECT date, area, count(*) AS n FROM ev GROUP BY date, area"


def count_by_day_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC day and region."""
    return agg.count_by(_events(spark, data_dir), "date", "area")


COUNT_BY_DAY_AREA_RECENT_SQL = (
    RECENT_SQL + "SELECT date, area, count(*) AS n FROM recent GROUP BY date, area"
)


def count_by_day_area_recent(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Events per UTC day and region over the last 168 hours."""
    return agg.count_by(_recent_events(spark, data_dir, as_of), "date", "area")


AVG_DAILY_COUNT_SQL = (
    EVENTS_SQL + "SELECT avg(n) AS avg_n FROM (SELECT count(*) AS n FROM ev GROUP BY date)"
)


def avg_daily_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean events per day, over days that have events."""
    return agg.mean_of_counts(_events(spark, data_dir), "date")


AVG_DAILY_COUNT_RECENT_SQL = (
    RECENT_SQL + "SELECT avg(n) AS avg_n FROM (SELECT count(*) AS n FROM recent GROUP BY date)"
)


def avg_daily_count_recent(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean events per day over the last 168 hours; the partial first day counts as a day."""
    return agg.mean_of_counts(_recent_events(spark, data_dir, as_of), "date")


AVG_DAY_AREA_COUNT_SQL = (
    EVENTS_SQL + "SELECT avg(n) AS avg_n FROM (SELECT count(*) AS n FROM ev GROUP BY date, area)"
)


def avg_day_area_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean events per non-empty (day, region) cell."""
    return agg.mean_of_counts(_events(spark, data_dir), "date", "area")


MEAN_BY_DAY_AREA_RECENT_SQL = (
    RECENT_SQL + "SELECT date, area, avg(1.0) AS mean_value FROM recent GROUP BY date, area"
)


def mean_by_day_area_recent(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                            value=None) -> DataFrame:
    """Mean of a per-event value per (day, region) over the last 168 hours (1.0 by default)."""
    return agg.mean_value_by(_recent_events(spark, data_dir, as_of), ("date", "area"), value)


MAX_MAG_LAST_WEEK_SQL = LAST_WEEK_SQL + "SELECT max(mag) AS max_mag FROM week"


def max_mag_last_week(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Highest magnitude of the last week in calendar dates."""
    return agg.max_mag(_last_week_events(spark, data_dir, as_of))


STRONG_AREAS_SQL = EVENTS_SQL + "SELECT DISTINCT area FROM ev WHERE mag > 5"


def strong_areas(spark: SparkSession, data_dir: str, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Regions with at least one event above ``threshold``."""
    return agg.strong_areas(_events(spark, data_dir), threshold)


STRONG_EVENTS_SQL = EVENTS_SQL + "SELECT area, mag FROM ev WHERE mag > 5"


def strong_events(spark: SparkSession, data_dir: str, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Region and magnitude of every event above ``threshold``."""
    return agg.strong_events(_events(spark, data_dir), threshold)


STRONG_AREAS_LAST_WEEK_SQL = LAST_WEEK_SQL + (
    "SELECT area, count(*) AS n_strong, max(mag) AS max_mag FROM week WHERE mag > 5 GROUP BY area"
)


def strong_areas_last_week(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Regions with events above ``threshold`` in the last week: how many and how strong."""
    quakes = keep_above(keep_last_week(read_quakes(spark, data_dir), as_of), threshold)
    return agg.strong_area_counts(agg.quake_events(quakes), threshold)


STRONGEST_AREA_RECENT_SQL = RECENT_SQL + (
    "SELECT area, max(mag) AS max_mag FROM recent GROUP BY area "
    "ORDER BY max_mag DESC NULLS LAST, area ASC NULLS LAST LIMIT 1"
)


def strongest_area_recent(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The region with the strongest event of the last 168 hours."""
    return agg.strongest_area(_recent_events(spark, data_dir, as_of))


RANK_AREAS_SQL = EVENTS_SQL + """
SELECT area, n, avg_mag,
       CAST(row_number() OVER (ORDER BY n DESC, avg_mag DESC NULLS LAST, area ASC NULLS LAST) AS INTEGER)
         AS position
FROM (SELECT area, count(*) AS n, avg(mag) AS avg_mag FROM ev GROUP BY area)
"""


def rank_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """All regions by count, then mean magnitude, with their 1-based position."""
    return agg.rank_areas(_events(spark, data_dir))


MOST_FREQUENT_AREA_SQL = EVENTS_SQL + (
    "SELECT area, count(*) AS n FROM ev GROUP BY area ORDER BY n DESC, area ASC NULLS LAST LIMIT 1"
)


def most_frequent_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region with the most events."""
    return agg.most_frequent_area(_events(spark, data_dir))


STRONGEST_AREA_SQL = EVENTS_SQL + (
    "SELECT area, max(mag) AS max_mag FROM ev GROUP BY area "
    "ORDER BY max_mag DESC NULLS LAST, area ASC NULLS LAST LIMIT 1"
)


def strongest_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region with the highest maximum magnitude."""
    return agg.strongest_area(_events(spark, data_dir))


AREA_SUMMARY_SQL = EVENTS_SQL + """
SELECT area, count(*) AS n, avg(mag) AS avg_mag, max(mag) AS max_mag,
       count(*) FILTER (WHERE mag > 5) AS n_strong
FROM ev GROUP BY area
"""


def area_summary(spark: SparkSession, data_dir: str, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Per region: count, mean and maximum magnitude, events above ``threshold``."""
    return agg.area_summary(_events(spark, data_dir), threshold)


DAILY_SUMMARY_SQL = EVENTS_SQL + """
SELECT date, count(*) AS n, avg(mag) AS avg_mag, max(mag) AS max_mag,
       count(*) FILTER (WHERE mag > 5) AS n_strong, count(DISTINCT area) AS n_areas
FROM ev GROUP BY date
"""


def daily_summary(spark: SparkSession, data_dir: str, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Per UTC day: count, mean and maximum magnitude, strong events, regions active."""
    return agg.daily_summary(_events(spark, data_dir), threshold)


COUNT_BY_AREA_LATEST_SQL = """
WITH ranked AS (
  SELECT place, row_number() OVER (
           PARTITION BY id ORDER BY updated DESC, received_at DESC, place DESC NULLS LAST) AS rk
  FROM quake_features WHERE id IS NOT NULL)
SELECT substr(place, instr(place, 'of') + 3) AS area, count(*) AS n
FROM ranked WHERE rk = 1 GROUP BY 1
"""


def count_by_area_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per region, each counted once at its latest revision."""
    narrow = read_quakes(spark, data_dir).select("id", "updated", "received_at", "place")
    latest = latest_revision(narrow).where(F.col("id").isNotNull())
    return agg.count_by(latest.select(area_suffix("place").alias("area")), "area")


# --- delivery monitoring ----------------------------------------------------------

def delivery_lag_by_day(spark: SparkSession, data_dir: str, late_hours: float = 24.0) -> DataFrame:
    """How late deliveries land, per UTC event day.

    ``n`` rows; ``median_lag_hours`` and ``p95_lag_hours`` from the event time to the
    delivery's arrival (approximate percentiles, combined map-side); ``late_share`` the
    fraction of rows arriving more than ``late_hours`` after the event.  This sizes the
    watermark and the re-run window of the streaming and daily loads.
    """
    lag_hours = (F.unix_millis("received_at") - F.col("time")) / F.lit(float(MS_PER_HOUR))
    events = read_quakes(spark, data_dir).select(
        utc_date_of_epoch_ms("time").alias("date"), lag_hours.alias("lag"))
    return events.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag", 0.5).alias("median_lag_hours"),
        F.percentile_approx("lag", 0.95).alias("p95_lag_hours"),
        F.avg((F.col("lag") > F.lit(float(late_hours))).cast("double")).alias("late_share"),
    )


EVENTS_BY_NETWORK_SQL = """
SELECT net, count(*) AS n, count(DISTINCT id) AS n_events,
       count(*) / count(DISTINCT id) AS revisions_per_event, avg(mag) AS avg_mag
FROM quake_features GROUP BY net
"""


def events_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contributing network: rows, distinct events, deliveries per event, mean magnitude."""
    return (read_quakes(spark, data_dir).groupBy("net").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("id").alias("n_events"),
        F.avg("mag").alias("avg_mag"))
        .select("net", "n", "n_events", (F.col("n") / F.col("n_events")).alias("revisions_per_event"),
                "avg_mag"))


MAGNITUDE_BANDS_SQL = EVENTS_SQL + """
SELECT area, floor(mag / 0.5) * 0.5 AS band, count(*) AS n
FROM ev WHERE mag IS NOT NULL GROUP BY 1, 2
"""


def magnitude_bands(spark: SparkSession, data_dir: str, width: float = 0.5) -> DataFrame:
    """Events per region and magnitude band ``[band, band + width)``; events without a magnitude are left out."""
    events = _events(spark, data_dir).where(F.col("mag").isNotNull())
    band = F.floor(F.col("mag") / F.lit(float(width))) * F.lit(float(width))
    return events.groupBy("area", band.cast("double").alias("band")).agg(F.count(F.lit(1)).alias("n"))
