"""Epoch, timestamp and date-text expressions.

Every expression here gives the same answer whatever the session time zone: UTC
wall-clock values are built as ``TIMESTAMP_NTZ`` by arithmetic on the epoch, and UTC
dates come from integer division of the epoch by one day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorlake.config import MS_PER_DAY, to_utc_instant



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """The instant ``ms`` milliseconds after 1970-01-01 UTC, milliseconds kept."""
    return F.timestamp_millis(_col(ms))


def utc_date_of_epoch_ms(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    days = F.floor(_col(ms) / F.lit(float(MS_PER_DAY))).cast("int")
    return F.date_from_unix_date(days)


def _utc_wall_clock(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def epoch_to_utc_text(ms: Column | str) -> Column:
    """UTC ``'yyyy-MM-dd HH:mm:ss'`` of epoch milliseconds, seconds floored; null stays null."""
    seconds = F.floor(_col(ms) / F.lit(1000.0))
    return _utc_wall_clock(seconds).cast("string")


def epoch_to_local_text(ms: Column | str, zone: str = "UTC") -> Column:
    """``'yyyy-MM-dd HH:mm:ss'`` of epoch milliseconds in ``zone``.

    The seconds count is truncated toward zero, as ``from_unixtime(ms / 1000)`` does.
    """
    seconds = (_col(ms) / F.lit(1000.0)).cast("bigint")
    wall = _utc_wall_clock(seconds)
    if zone.upper() not in ("UTC", "Z", "GMT", "+00:00"):
        wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), wall)
    return wall.cast("string")


def event_date(text: Column | str) -> Column:
    """Calendar date at the start of a time text; null for text that is not a date."""
    return _col(text).try_cast("date")


def event_day_text(text: Column | str) -> Column:
    """Day key: the first ten characters of a time text."""
    return F.substring(_col(text), 1, 10)


def parse_date_pattern(text: Column | str) -> Column:
    """Parse ``'yyyy-MM-dd'`` text into a date, month read as month; null if it does not parse."""
    parsed = F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd"))
    # Parse and date conversion use the same zone, so the wall-clock date is kept.
    return parsed.cast("date")


def parse_iso_naive(text: Column | str) -> Column:
    """Wall-clock time of ISO-8601 text, offset ignored (not converted); null if unparseable."""
    return _col(text).try_cast("timestamp_ntz")


def run_partition(feed: Column | str, run_date: Column | str) -> Column:
    """Landing partition key: ``yyyyMMdd`` of the run date, prefixed by ``daily`` for day feeds."""
    prefix = F.when(_col(feed) == F.lit("day"), F.lit("daily")).otherwise(F.lit(""))
    return F.concat(prefix, F.date_format(_col(run_date), "yyyyMMdd"))


def instant_literal(as_of) -> Column:
    """One timestamp literal for a whole run (never the per-row clock)."""
    return F.lit(to_utc_instant(as_of)).cast("timestamp")


def utc_date_text_literal(as_of) -> Column:
    """The UTC date of ``as_of`` as ``'yyyy-MM-dd'`` text."""
    return F.lit(to_utc_instant(as_of).strftime("%Y-%m-%d"))
