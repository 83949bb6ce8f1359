"""How complete and how early the catalogue of events is, taking ``(spark, data_dir)``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import MS_PER_HOUR
from tremorlake.functions.region import area_suffix
from tremorlake.functions.times import utc_date_of_epoch_ms
from tremorlake.sources.tables import read_quakes

_LATEST_SQL = """
WITH event AS (
  SELECT id, mag, time, CASE WHEN instr(place, 'of') > 0 THEN substr(place, instr(place, 'of') + 3) ELSE substr(place, 3) END AS area
  FROM quake_features
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, received_at DESC NULLS LAST,
                             mag DESC NULLS LAST, time DESC NULLS LAST, place DESC NULLS LAST) = 1)
"""

EARLY_MAGNITUDES_SQL = _LATEST_SQL + """
SELECT event.id, hours, count(r.id) > 0 AS known,
       first(r.mag ORDER BY r.updated DESC, r.received_at DESC, r.mag DESC NULLS LAST, r.time DESC) AS mag, any_value(event.mag) AS final_mag
FROM event CROSS JOIN (SELECT unnest([1, 6, 24]) AS hours)
LEFT JOIN quake_features r ON r.id = event.id AND epoch_us(r.received_at) <= (event.time + hours * 3600000) * 1000
GROUP BY event.id, hours
"""


def early_magnitudes(spark: SparkSession, data_dir: str, hours: tuple[int, ...] = (1, 6, 24)) -> DataFrame:
    """The magnitude that was known so many ``hours`` after each event, beside the final one.

    A revision counts from its arrival on.  Each moment's newest revision is a grouped
    maximum, so an event delivered very often costs each task one partial row.
    """
    rows = read_quakes(spark, data_dir).filter("id is not null").select(
        "id", "received_at", F.struct("updated", "received_at", "mag", "time").alias("revision"))
    final = rows.groupBy("id").agg(F.max("revision").alias("final"))
    since = F.unix_micros("received_at") - F.col("final.time") * 1000
    known = [F.max(F.when(since <= h * MS_PER_HOUR * 1000, F.col("revision"))).alias(f"after_{h}") for h in hours]
    moments = rows.join(final, "id").groupBy("id").agg(F.first("final").alias("final"), *known)
    return moments.select("id", "final", F.inline(F.array(*(F.struct(
        F.lit(h).alias("hours"), F.col(f"after_{h}").isNotNull().alias("known"), F.col(f"after_{h}.mag").alias("mag")) for h in hours)))).select(
        "id", "hours", "known", "mag", F.col("final.mag").alias("final_mag"))


CATALOGUE_COMPLETENESS_SQL = _LATEST_SQL + """
, banded AS (SELECT area, mag, CAST(floor(CAST(mag AS DECIMAL(18, 6)) * 10) AS INTEGER) AS band FROM event WHERE mag IS NOT NULL),
peak AS (SELECT area, band AS least FROM banded GROUP BY area, band
         QUALIFY row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, band DESC) = 1)
SELECT banded.area, count(*) AS n, least / 10.0::DOUBLE AS completeness, count(*) FILTER (band >= least) AS n_complete,
       CASE WHEN max(mag) > least / 10.0::DOUBLE
            THEN log10(exp(1)) / (avg(mag) FILTER (band >= least) - least / 10.0::DOUBLE) END AS b_value
FROM banded JOIN peak ON banded.area IS NOT DISTINCT FROM peak.area GROUP BY banded.area, least
"""


def catalogue_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the magnitude from which on its catalogue is complete, and its b-value.

    Small events often go unnoticed, so the most frequent band of magnitudes (0.1 wide)
    marks where the catalogue becomes complete.  The b-value says how many more small
    events than large ones there are beyond it; it is null if all have the same magnitude.
    """
    latest = F.max(F.struct("updated", "received_at", "mag", "time", "place")).alias("latest")
    events = read_quakes(spark, data_dir).filter("id is not null").groupBy("id").agg(latest).filter("latest.mag is not null")
    # As decimals, because 10 times a double may fall just below the edge of its band.
    band = F.floor(F.col("latest.mag").cast("decimal(20,10)") * 10)
    bands = events.groupBy(area_suffix("latest.place").alias("area"), band.alias("band")).agg(
        F.count("*").alias("n"), F.sum("latest.mag").alias("total"), F.max("latest.mag").alias("largest"))
    peaks = bands.groupBy(F.col("area").alias("of_area")).agg(F.sum("n").alias("n_all"), F.max(F.struct("n", "band")).alias("peak"))
    beyond = bands.join(peaks, F.col("area").eqNullSafe(F.col("of_area"))).filter("band >= peak.band").groupBy("area", "n_all", "peak.band").agg(
        F.sum("n").alias("n_complete"), F.sum("total").alias("total"), F.max("largest").alias("largest"))
    least = F.col("band").cast("double") / 10
    return beyond.select("area", F.col("n_all").alias("n"), least.alias("completeness"), "n_complete", F.when(
        F.col("largest") > least, F.log10(F.lit(math.e)) / (F.col("total") / F.col("n_complete") - least)).alias("b_value"))


ACTIVITY_TOTALS_SQL = """
WITH ev AS (
  SELECT id, net, mag, CAST(make_timestamp(time * 1000) AS DATE) AS date,
         CASE WHEN instr(place, 'of') > 0 THEN substr(place, instr(place, 'of') + 3) ELSE substr(place, 3) END AS area
  FROM quake_features)
SELECT grouping(net) = 1 AS all_nets, grouping(area) = 1 AS all_areas, grouping(date) = 1 AS all_dates, net, area, date,
       count(*) AS n, count(DISTINCT id) AS n_events, max(mag) AS max_mag
FROM ev GROUP BY CUBE (net, area, date)
"""


def activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, events and the largest magnitude by network, region and day, with every subtotal.

    ``all_nets``, ``all_areas`` and ``all_dates`` say what a row sums up, which a null alone
    does not: a region can be null itself.  Deliveries are first reduced to one row per
    event and cell, so the eight kinds of totals are not built from repeats.
    """
    cells = read_quakes(spark, data_dir).select(
        "id", "net", "mag", area_suffix("place").alias("area"), utc_date_of_epoch_ms("time").alias("date"))
    once = cells.groupBy("net", "area", "date", "id").agg(F.count("*").alias("n"), F.max("mag").alias("mag"))
    summed = lambda column: (F.grouping(column) == 1)
    return once.cube("net", "area", "date").agg(
        summed("net").alias("all_nets"), summed("area").alias("all_areas"), summed("date").alias("all_dates"),
        F.sum("n").alias("n"), F.count_distinct("id").alias("n_events"), F.max("mag").alias("max_mag")).select(
        "all_nets", "all_areas", "all_dates", "net", "area", "date", "n", "n_events", "max_mag")
