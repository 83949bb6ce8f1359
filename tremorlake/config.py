"""Shared parameters and the folders jobs write to."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Default load instant: noon UTC on the last day of the quarter the feeds cover.
DEFAULT_AS_OF = dt.datetime(2024, 3, 31, 12, 0, 0, tzinfo=dt.timezone.utc)

# Default magnitude threshold of the "strong event" questions (strictly greater).
DEFAULT_THRESHOLD = 5.0

# Length of "recent" in hours (seven days back from as_of).
RECENT_HOURS = 168

# "Last week" in calendar dates: the date of as_of minus this many days, inclusive.
LAST_WEEK_DAYS = 7

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def to_utc_instant(value: str | dt.datetime | dt.date | None) -> dt.datetime:
    """Normalise an instant to an aware UTC datetime.

    Strings are read as ISO text; naive values are taken as UTC.
    """
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def to_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(value.strip()[:10])


def epoch_ms(instant: dt.datetime) -> int:
    """Milliseconds since 1970-01-01 UTC of an aware datetime."""
    delta = to_utc_instant(instant) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and job-owned tables.

    This is the checkpoint folder the session names (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``), which on a cluster is shared storage that
    survives the loss of any executor.  The SQL warehouse folder is the fallback.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tremorlake/{job}/{uuid.uuid4().hex}"
