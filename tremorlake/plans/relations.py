"""Jobs that relate events to each other, taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import DEFAULT_THRESHOLD
from tremorlake.operators.aftershocks import link_to_mainshocks
from tremorlake.operators.components import connected_components
from tremorlake.operators.swarms import find_swarms
from tremorlake.sources.storage import written
from tremorlake.sources.tables import read_quakes


def _latest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, mag, time, longitude, latitude`` of every event's latest revision."""
    latest = F.max(F.struct("updated", "received_at", "mag", "time", F.get("coordinates", F.lit(0)).alias("longitude"),
                            F.get("coordinates", F.lit(1)).alias("latitude"))).alias("latest")
    events = read_quakes(spark, data_dir).filter("id is not null").groupBy("id").agg(latest)
    return events.select("id", "latest.mag", "latest.time", "latest.longitude", "latest.latitude")


EVENT_ALIASES_SQL = r"""
WITH RECURSIVE seen AS (
  SELECT row_number() OVER () AS r, id, ids FROM (SELECT DISTINCT id, ids FROM quake_features)),
name AS (
  SELECT r, id AS alias FROM seen WHERE id IS NOT NULL
  UNION
  SELECT r, entry FROM (
    SELECT r, regexp_replace(unnest(string_split(ids, ',')), '^\s+|\s+$', '', 'g') AS entry FROM seen)
  WHERE entry <> ''),
link AS (SELECT DISTINCT x.alias AS a, y.alias AS b FROM name x JOIN name y USING (r)),
reached AS (
  SELECT a, b FROM link
  UNION
  SELECT reached.a, link.b FROM reached JOIN link ON reached.b = link.a)
SELECT a AS alias, min(own.id) AS event_id, count(*) AS n_aliases
FROM reached LEFT JOIN (SELECT DISTINCT id FROM seen) own ON own.id = b GROUP BY a
"""


def event_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The common id behind every id under which networks report an earthquake.

    A delivery names one earthquake by its ``id`` and by each entry of ``ids``; deliveries
    that share a name mean the same one, also through others.  The common id is the
    smallest of the group's names that are an ``id`` themselves.
    """
    seen = read_quakes(spark, data_dir).select("id", "ids").distinct()
    entries = F.filter(F.transform(F.split("ids", ","), lambda e: F.regexp_replace(e, r"(?U)^\s+|\s+$", "")), lambda e: e != "")
    names = F.array_compact(F.concat(F.array("id"), F.coalesce(entries, F.array().cast("array<string>"))))
    links = written(seen.withColumn("names", names).select(
        "id", F.get("names", F.lit(0)).alias("a"), F.explode("names").alias("b")), "event-names")

    known = links.groupBy(F.col("b").alias("alias")).agg(F.max(F.col("b").eqNullSafe(F.col("id"))).alias("is_id"))
    reached = connected_components(links.select("a", "b"))
    grouped = known.join(reached, F.col("alias") == F.col("node"), "left").select(
        "alias", "is_id", F.coalesce("component", "alias").alias("component"))
    events = grouped.groupBy("component").agg(F.min(F.when(F.col("is_id"), F.col("alias"))).alias("event_id"),
                                              F.count("*").alias("n_aliases"))
    return grouped.join(events, "component").select("alias", "event_id", "n_aliases")


LINK_AFTERSHOCKS_SQL = """
WITH event AS (
  SELECT id, mag, time, coordinates[1] AS lon, coordinates[2] AS lat FROM quake_features WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    updated DESC NULLS LAST, received_at DESC NULLS LAST, mag DESC NULLS LAST, time DESC NULLS LAST,
    coordinates[1] DESC NULLS LAST, coordinates[2] DESC NULLS LAST) = 1),
claim AS (
  SELECT e.id, m.id AS mainshock_id, (e.time - m.time) / 3600000.0 AS hours_after
  FROM event e JOIN event m ON m.mag > 5 AND e.mag < m.mag
    AND e.time > m.time AND e.time <= m.time + 30 * CAST(86400000 AS BIGINT)
  WHERE 2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(m.lat - e.lat) / 2), 2)
    + cos(radians(e.lat)) * cos(radians(m.lat)) * pow(sin(radians(m.lon - e.lon) / 2), 2)))) <= 50
  QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY m.mag DESC, m.time, m.id) = 1)
SELECT id, mainshock_id, CAST(hours_after AS DOUBLE) AS hours_after FROM event LEFT JOIN claim USING (id)
"""


def link_aftershocks(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD,
                     radius_km: float = 50.0, window_days: int = 30) -> DataFrame:
    """The strong earthquake each event follows, if any, and the hours since then.

    Aftershocks can so be told from independent events.  Each event counts by its latest
    revision; deliveries without an id are left out.
    """
    return link_to_mainshocks(_latest_places(spark, data_dir), threshold, radius_km, window_days)


SWARMS_SQL = """
WITH RECURSIVE event AS (
  SELECT id, time, lon, lat FROM (
    SELECT id, time, coordinates[1] AS lon, coordinates[2] AS lat FROM quake_features WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
      updated DESC NULLS LAST, received_at DESC NULLS LAST, mag DESC NULLS LAST, time DESC NULLS LAST,
      coordinates[1] DESC NULLS LAST, coordinates[2] DESC NULLS LAST) = 1)
  WHERE time IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL),
near AS (
  SELECT x.id AS a, y.id AS b FROM event x JOIN event y ON y.time BETWEEN x.time - 86400000 AND x.time + 86400000
  WHERE 2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(y.lat - x.lat) / 2), 2)
    + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin(radians(y.lon - x.lon) / 2), 2)))) <= 10),
core AS (SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 10),
link AS (SELECT a, b FROM near WHERE a IN (FROM core) AND b IN (FROM core)),
reached AS (
  SELECT a, b FROM link
  UNION
  SELECT reached.a, link.b FROM reached JOIN link ON reached.b = link.a),
swarm AS (SELECT a AS id, min(b) AS swarm_id FROM reached GROUP BY a)
SELECT id, swarm_id, true AS is_core FROM swarm
UNION ALL
SELECT a, min(swarm_id), false FROM near JOIN swarm ON b = id WHERE a NOT IN (FROM core) GROUP BY a
"""


def swarms(spark: SparkSession, data_dir: str, radius_km: float = 10.0, window_hours: int = 24, min_events: int = 10) -> DataFrame:
    """Earthquake swarms: groups of events crowded together in space and time.

    A swarm without one strong earthquake can point to moving fluids or magma.  Each event
    counts by its latest revision; deliveries without an id are left out.
    """
    return find_swarms(_latest_places(spark, data_dir), radius_km, window_hours, min_events)
