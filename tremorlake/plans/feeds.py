"""Feed manifest and fetch jobs over ``feed_sources``, taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.config import to_date
from tremorlake.functions.region import strip_space
from tremorlake.operators.landings import distinct_landings, parse_landings
from tremorlake.sources.fetch import fetch_urls
from tremorlake.sources.tables import read_snapshots, read_sources

FEEDS = ("day", "month")

FEED_MANIFEST_SQL = r"""
SELECT source_id, 'day' AS feed, regexp_replace(day_url, '^\s+|\s+$', '', 'g') AS url
FROM feed_sources WHERE active
UNION ALL
SELECT source_id, 'month' AS feed, regexp_replace(month_url, '^\s+|\s+$', '', 'g') AS url
FROM feed_sources WHERE active
"""


def manifest(sources: DataFrame, feeds: tuple[str, ...] = FEEDS) -> DataFrame:
    """One URL per active source and requested feed kind, surrounding white space removed."""
    unknown = set(feeds) - set(FEEDS)
    if unknown:
        raise ValueError(f"unknown feed kinds {sorted(unknown)}; expected {FEEDS}")
    per_feed = F.array(*[
        F.struct(F.lit(f).alias("feed"), F.col(f"{f}_url").alias("url")) for f in feeds
    ])
    return (sources.where(F.col("active"))
            .select("source_id", F.inline(per_feed))
            .select("source_id", "feed", strip_space("url").alias("url")))


def feed_manifest(spark: SparkSession, data_dir: str, feeds: tuple[str, ...] = FEEDS) -> DataFrame:
    """The feed URLs to fetch: one per active source and feed kind."""
    return manifest(read_sources(spark, data_dir), feeds)


def feed_fetch(spark: SparkSession, data_dir: str, feeds: tuple[str, ...] = FEEDS,
               timeout: float = 10.0) -> DataFrame:
    """Fetch each manifest URL on the executors, keeping status, body or error per URL."""
    return fetch_urls(feed_manifest(spark, data_dir, feeds), on_error="keep", timeout=timeout)


MISSED_DAILY_FETCHES_SQL = r"""
WITH span AS (SELECT min(run_date) AS first, max(run_date) AS last FROM feed_snapshots),
due AS (
  SELECT source_id, day_url, CAST(d AS DATE) AS run_date
  FROM feed_sources, span, unnest(generate_series(first, last, INTERVAL 1 DAY)) AS days(d)
  WHERE active AND (added_at IS NULL OR CAST(d AS DATE) >= CAST(added_at AS DATE))),
tried AS (
  SELECT source_id, run_date, count(DISTINCT snapshot_id) AS attempts,
         arg_max(http_status, (fetched_at, snapshot_id)) AS last_status,
         bool_or(coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)) AS good
  FROM feed_snapshots WHERE feed = 'day' GROUP BY ALL)
SELECT source_id, run_date, regexp_replace(day_url, '^\s+|\s+$', '', 'g') AS url,
       coalesce(attempts, 0) AS attempts, last_status
FROM due LEFT JOIN tried USING (source_id, run_date) WHERE NOT coalesce(good, false)
"""


def missed_daily_fetches(spark: SparkSession, data_dir: str, first=None, last=None) -> DataFrame:
    """Daily fetches that were due but never brought a good document, to be run again.

    One fetch is due per active source and date from ``first`` to ``last`` (default: all
    run dates landed), from the day the source was added.  ``attempts`` counts its landings
    and ``last_status`` is that of the latest one.
    """
    snapshots = read_snapshots(spark, data_dir)
    span = snapshots.agg(F.min("run_date"), F.max("run_date")).first()
    first, last = (F.lit(to_date(given) or found).cast("date") for given, found in zip((first, last), span))
    start = F.greatest(first, F.date_from_unix_date(F.floor(F.unix_seconds("added_at") / 86400).cast("int")))
    due = (read_sources(spark, data_dir).where(F.col("active") & (start <= last))
           .select("source_id", strip_space("day_url").alias("url"), F.explode(F.sequence(start, last)).alias("run_date")))
    tried = (parse_landings(distinct_landings(snapshots.where(F.col("feed") == "day")))
             .groupBy("source_id", "run_date")
             .agg(F.count("*").alias("attempts"), F.max(F.struct("fetched_at", "snapshot_id", "http_status")).alias("latest"),
                  F.bool_or("accepted").alias("good")))
    return (due.join(tried, ["source_id", "run_date"], "left").where(~F.coalesce("good", F.lit(False)))
            .select("source_id", "run_date", "url", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    F.col("latest.http_status").alias("last_status")))
