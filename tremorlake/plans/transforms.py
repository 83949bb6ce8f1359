"""Row-level transforms over the delivered-feature table, as jobs taking ``(spark, data_dir)``.

These are the building blocks of the loads applied to every row (or every distinct
value) of ``quake_features``: region rules, time text, load stamps, geometry, and
the storage layouts.  Each is a projection, so it runs inside the scan's stage with
no shuffle; the ``distinct`` variants add one map-side-combined aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.config import DEFAULT_AS_OF
from tremorlake.functions import region, times
from tremorlake.operators import features, layouts
from tremorlake.operators.revisions import latest_revision as keep_latest
from tremorlake.sources.tables import read_quakes

# --- region rules over distinct places ---------------------------------------------

AREA_SUFFIX_SQL = """
SELECT DISTINCT place, substr(place, instr(place, 'of') + 3) AS area FROM quake_features
"""


def _distinct_places(spark, data_dir) -> DataFrame:
    return read_quakes(spark, data_dir).select("place").distinct()


def area_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of each distinct place by the suffix rule."""
    return _distinct_places(spark, data_dir).select("place", region.area_suffix("place").alias("area"))


AREA_SPLIT_SQL = r"""
SELECT DISTINCT place,
  CASE WHEN place IS NULL OR instr(place, 'of') = 0 THEN 'Unknown'
       ELSE regexp_replace(split_part(place, 'of', 2), '^\s+|\s+$', '', 'g') END AS area
FROM quake_features
"""


def area_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of each distinct place by the split rule."""
    return _distinct_places(spark, data_dir).select("place", region.area_split("place").alias("area"))


AREA_CLEAN_SQL = r"""
SELECT DISTINCT place,
  coalesce(nullif(regexp_replace(
    regexp_replace(place, '^\s*\d+(\.\d+)?\s*km\s+[NSEW]{1,3}\s+of\s+', ''),
    '^\s+|\s+$', '', 'g'), ''), 'Unknown') AS area
FROM quake_features
"""


def area_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region of each distinct place with only a leading distance prefix removed."""
    return _distinct_places(spark, data_dir).select("place", region.area_clean("place").alias("area"))


# --- time text ---------------------------------------------------------------------

def _distinct_epochs(spark, data_dir) -> DataFrame:
    q = read_quakes(spark, data_dir)
    return q.select(F.col("time").alias("ms")).union(q.select(F.col("updated").alias("ms"))).distinct()


EPOCH_TO_UTC_TEXT_SQL = """
SELECT DISTINCT ms, strftime(make_timestamp(CAST(floor(ms / 1000.0) AS BIGINT) * 1000000),
                             '%Y-%m-%d %H:%M:%S') AS text
FROM (SELECT time AS ms FROM quake_features UNION ALL SELECT updated FROM quake_features)
"""


def epoch_to_utc_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC text of every distinct epoch among event and revision times, seconds floored."""
    return _distinct_epochs(spark, data_dir).select("ms", times.epoch_to_utc_text("ms").alias("text"))


EPOCH_TO_LOCAL_TEXT_SQL = """
SELECT DISTINCT ms, strftime(make_timestamp(CAST(trunc(ms / 1000.0) AS BIGINT) * 1000000),
                             '%Y-%m-%d %H:%M:%S') AS text
FROM (SELECT time AS ms FROM quake_features UNION ALL SELECT updated FROM quake_features)
"""


def epoch_to_local_text(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Text of every distinct epoch in ``zone``, seconds truncated toward zero."""
    return _distinct_epochs(spark, data_dir).select(
        "ms", times.epoch_to_local_text("ms", zone).alias("text"))


def _distinct_time_text(spark, data_dir) -> DataFrame:
    distinct = read_quakes(spark, data_dir).select("time").distinct()
    return distinct.select("time", times.epoch_to_utc_text("time").alias("_text"))


EVENT_DATE_SQL = """
SELECT DISTINCT time, CAST(make_timestamp(time * 1000) AS DATE) AS date FROM quake_features
"""


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar date read from each distinct event time's UTC text."""
    return _distinct_time_text(spark, data_dir).select("time", times.event_date("_text").alias("date"))


EVENT_DAY_TEXT_SQL = """
SELECT DISTINCT time, strftime(make_timestamp(time * 1000), '%Y-%m-%d') AS day FROM quake_features
"""


def event_day_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day key (first ten characters) of each distinct event time's UTC text."""
    return _distinct_time_text(spark, data_dir).select("time", times.event_day_text("_text").alias("day"))


PARSE_DATE_PATTERN_SQL = """
SELECT DISTINCT strftime(make_timestamp(time * 1000), '%Y-%m-%d') AS day,
       CAST(make_timestamp(time * 1000) AS DATE) AS date
FROM quake_features
"""


def parse_date_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct UTC day key of the event times parsed back into a date."""
    days = (read_quakes(spark, data_dir)
            .select(times.event_day_text(times.epoch_to_utc_text("time")).alias("day"))
            .distinct())
    return days.select("day", times.parse_date_pattern("day").alias("date"))


# --- load stamps ---------------------------------------------------------------------

STAMP_INSERT_TIME_SQL = """
SELECT id, received_at, TIMESTAMPTZ '2024-03-31 12:00:00+00' AS insert_date FROM quake_features
"""


def stamp_insert_time(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every row stamped with one load timestamp."""
    return read_quakes(spark, data_dir).select(
        "id", "received_at", times.instant_literal(as_of).alias("insert_date"))


STAMP_INSERT_DATE_SQL = """
SELECT id, received_at, '2024-03-31' AS insert_date FROM quake_features
"""


def stamp_insert_date(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every row stamped with the load's UTC date as text."""
    return read_quakes(spark, data_dir).select(
        "id", "received_at", times.utc_date_text_literal(as_of).alias("insert_date"))


# --- geometry ---------------------------------------------------------------------

GEOMETRY_STRUCT_SQL = """
SELECT id, updated, received_at,
       {'longitude': coordinates[1], 'latitude': coordinates[2], 'depth': coordinates[3]} AS geometry
FROM quake_features
"""


def geometry_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates as a longitude, latitude, depth struct."""
    return read_quakes(spark, data_dir).select(
        "id", "updated", "received_at", features.geometry_struct("coordinates").alias("geometry"))


GEOMETRY_FLAT_SQL = """
SELECT id, updated, received_at, coordinates[1] AS longitude, coordinates[2] AS latitude,
       coordinates[3] AS depth
FROM quake_features
"""


def geometry_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates as top-level longitude, latitude and depth."""
    q = read_quakes(spark, data_dir).select("id", "updated", "received_at", "coordinates")
    return features.geometry_flat(q)


# --- layouts -------------------------------------------------------------------------

STRINGIFY_NULLS_SQL = """
SELECT id, coalesce(place, 'None') AS place,
       coalesce(strftime(make_timestamp(CAST(floor(time / 1000.0) AS BIGINT) * 1000000),
                         '%Y-%m-%d %H:%M:%S'), 'None') AS time,
       coalesce(strftime(make_timestamp(CAST(floor(updated / 1000.0) AS BIGINT) * 1000000),
                         '%Y-%m-%d %H:%M:%S'), 'None') AS updated_time
FROM quake_features
"""


def stringify_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and times as text with nulls written as 'None'."""
    return layouts.stringify_nulls(read_quakes(spark, data_dir))


ENRICH_EVENTS_SQL = """
SELECT id, place, substr(place, instr(place, 'of') + 3) AS area,
       strftime(make_timestamp(CAST(trunc(time / 1000.0) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS time,
       strftime(make_timestamp(CAST(trunc(updated / 1000.0) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')
         AS updated,
       TIMESTAMPTZ '2024-03-31 12:00:00+00' AS insert_date
FROM quake_features
"""


def enrich_events(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Region, load stamp and both times as UTC text, one row per delivered row."""
    return layouts.enrich_events(read_quakes(spark, data_dir), as_of)


_TEXT_TIME = "strftime(make_timestamp(CAST({fn}({c} / 1000.0) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')"
_SPLIT_AREA = (r"CASE WHEN place IS NULL OR instr(place, 'of') = 0 THEN 'Unknown' "
               r"ELSE regexp_replace(split_part(place, 'of', 2), '^\s+|\s+$', '', 'g') END")


def _geometry_sql(kind: str) -> str:
    return ("{" + ", ".join(f"'{n}': CAST(coordinates[{i}] AS {kind})"
                            for i, n in enumerate(("longitude", "latitude", "depth"), 1)) + "}")


CONFORM_LAYOUT_A_SQL = f"""
SELECT CAST(mag AS FLOAT) AS mag, place,
       {_TEXT_TIME.format(fn="trunc", c="time")} AS time,
       {_TEXT_TIME.format(fn="trunc", c="updated")} AS updated,
       CAST(tz AS VARCHAR) AS tz, url, detail, CAST(felt AS INTEGER) AS felt,
       CAST(cdi AS FLOAT) AS cdi, CAST(mmi AS FLOAT) AS mmi, alert, status,
       CAST(tsunami AS INTEGER) AS tsunami, CAST(sig AS INTEGER) AS sig, net, code, ids, sources,
       types, CAST(nst AS INTEGER) AS nst, CAST(dmin AS FLOAT) AS dmin, CAST(rms AS FLOAT) AS rms,
       CAST(gap AS FLOAT) AS gap, magType, type, title, {_geometry_sql("FLOAT")} AS geometry,
       substr(place, instr(place, 'of') + 3) AS area,
       TIMESTAMPTZ '2024-03-31 12:00:00+00' AS insert_date
FROM quake_features
"""


def conform_layout_a(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delivered rows in the flat 29-column layout A."""
    return layouts.conform_layout_a(read_quakes(spark, data_dir), as_of)


CONFORM_LAYOUT_B_SQL = f"""
SELECT CAST(mag AS FLOAT) AS mag, coalesce(place, 'None') AS place,
       coalesce({_TEXT_TIME.format(fn="floor", c="time")}, 'None') AS time,
       coalesce({_TEXT_TIME.format(fn="floor", c="updated")}, 'None') AS updated_time,
       tz, url, detail, felt, CAST(cdi AS FLOAT) AS cdi, CAST(mmi AS FLOAT) AS mmi, alert, status,
       tsunami, sig, net, code, ids, sources, types, nst, CAST(dmin AS FLOAT) AS dmin,
       CAST(rms AS FLOAT) AS rms, CAST(gap AS FLOAT) AS gap, magType, type,
       {_geometry_sql("FLOAT")} AS geometry, {_SPLIT_AREA} AS area
FROM quake_features
"""


def conform_layout_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows in the staged load's 27-column silver layout B."""
    return layouts.conform_layout_b(read_quakes(spark, data_dir))


CONFORM_LAYOUT_C_SQL = f"""
SELECT coalesce(place, 'None') AS place, mag,
       coalesce({_TEXT_TIME.format(fn="floor", c="time")}, 'None') AS time,
       coalesce({_TEXT_TIME.format(fn="floor", c="updated")}, 'None') AS updated_time,
       tz, url, detail, felt, cdi, mmi, alert, status, tsunami, sig, net, code, ids, sources, types,
       nst, dmin, rms, gap, magType, type, CAST(NULL AS VARCHAR) AS title,
       {_geometry_sql("DOUBLE")} AS geometry, {_SPLIT_AREA} AS area, '2024-03-31' AS insert_date
FROM quake_features
"""


def conform_layout_c(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delivered rows in the staged load's place-first gold layout C."""
    return layouts.conform_layout_c(read_quakes(spark, data_dir), as_of)


CONFORM_CANONICAL_SQL = """
SELECT id, mag, place, make_timestamp(time * 1000) AS time, make_timestamp(updated * 1000) AS updated,
       tz, url, detail, felt, cdi, mmi, alert, status, tsunami, sig, net, code, ids, sources, types,
       nst, dmin, rms, gap, magType, type, title,
       {'longitude': coordinates[1], 'latitude': coordinates[2], 'depth': coordinates[3]} AS geometry,
       substr(place, instr(place, 'of') + 3) AS area,
       TIMESTAMPTZ '2024-03-31 12:00:00+00' AS insert_date,
       CAST(make_timestamp(time * 1000) AS DATE) AS date
FROM quake_features
"""


def conform_canonical(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delivered rows as the canonical 31-column event table."""
    return features.to_canonical(read_quakes(spark, data_dir), as_of)


LATEST_REVISION_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY
    updated DESC, received_at DESC, mag DESC NULLS LAST, place DESC NULLS LAST, time DESC NULLS LAST,
    tz DESC NULLS LAST, url DESC NULLS LAST, detail DESC NULLS LAST, felt DESC NULLS LAST,
    cdi DESC NULLS LAST, mmi DESC NULLS LAST, alert DESC NULLS LAST, status DESC NULLS LAST,
    tsunami DESC NULLS LAST, sig DESC NULLS LAST, net DESC NULLS LAST, code DESC NULLS LAST,
    ids DESC NULLS LAST, sources DESC NULLS LAST, types DESC NULLS LAST, nst DESC NULLS LAST,
    dmin DESC NULLS LAST, rms DESC NULLS LAST, gap DESC NULLS LAST, magType DESC NULLS LAST,
    type DESC NULLS LAST, title DESC NULLS LAST, coordinates DESC NULLS LAST, feed DESC NULLS LAST,
    run_date DESC NULLS LAST) AS rk
  FROM quake_features WHERE id IS NOT NULL)
WHERE rk = 1
UNION ALL
SELECT * FROM quake_features WHERE id IS NULL
"""


def latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id: its latest revision across all deliveries."""
    return keep_latest(read_quakes(spark, data_dir))


REVISION_HISTORY_SQL = """
WITH revision AS (
  SELECT id, updated, mag, status, min(received_at) OVER (PARTITION BY id, updated) AS first_received_at,
         row_number() OVER (PARTITION BY id, updated
                            ORDER BY received_at DESC, mag DESC NULLS LAST, status DESC NULLS LAST) AS rk
  FROM quake_features)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS revision, make_timestamp(updated * 1000) AS valid_from,
       make_timestamp(lead(updated) OVER w * 1000) AS valid_to, mag, mag - lag(mag) OVER w AS mag_change,
       status, first_received_at
FROM revision WHERE rk = 1 WINDOW w AS (PARTITION BY id ORDER BY updated)
"""


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of every event with the time span it held.

    Magnitudes can so be read as of any moment.  Repeated deliveries of a revision
    collapse before the window, which then holds one row per revision of an event.
    """
    revisions = (read_quakes(spark, data_dir).groupBy("id", "updated")
                 .agg(F.max(F.struct("received_at", "mag", "status")).alias("latest"),
                      F.min("received_at").alias("first_received_at")))
    in_order = Window.partitionBy("id").orderBy("updated")
    mag = F.col("latest.mag")
    return revisions.select(
        "id", F.row_number().over(in_order).alias("revision"), times.epoch_ms_to_timestamp("updated").alias("valid_from"),
        times.epoch_ms_to_timestamp(F.lead("updated").over(in_order)).alias("valid_to"), mag.alias("mag"),
        (mag - F.lag(mag).over(in_order)).alias("mag_change"), F.col("latest.status").alias("status"), "first_received_at")
