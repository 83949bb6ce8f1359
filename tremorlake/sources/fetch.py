"""Fetching feed URLs on the executors.

The manifest of URLs is a DataFrame; ``fetch_urls`` spreads it over tasks and each
task fetches its URLs with the standard library, one HTTP GET per URL, returning
the status, the body text and any error.  Nothing passes through the driver.

The per-task function only uses the standard library and pandas, so executors need
nothing of this package installed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = (
    "source_id bigint, feed string, url string, fetched_at timestamp, "
    "http_status int, body string, error string"
)


def make_fetcher(timeout: float = 30.0, opener: Callable | None = None, on_error: str = "keep"):
    """The per-task function of ``fetch_urls``: batches of (source_id, feed, url) to fetch results.

    ``opener(url, timeout)`` returns a response with ``read()`` and ``status`` (the
    standard ``urlopen`` by default); it can be replaced, for instance to read from
    another transport.
    """
    if on_error not in ("keep", "raise"):
        raise ValueError("on_error must be 'keep' or 'raise'")

    def fetch_batches(batches):
        import datetime as dt
        import urllib.error
        import urllib.request

        import pandas as pd

        open_url = opener or (lambda url, t: urllib.request.urlopen(url, timeout=t))

        def fetch_one(url):
            try:
                with open_url(url, timeout) as response:
                    status = getattr(response, "status", None) or 200
                    return status, response.read().decode("utf-8", errors="replace"), None
            except urllib.error.HTTPError as err:
                body = err.read().decode("utf-8", errors="replace") if err.fp else None
                return err.code, body, f"HTTP {err.code}"
            except Exception as err:  # network, DNS, timeout, bad URL: kept per URL
                return None, None, f"{type(err).__name__}: {err}"

        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                fetched_at = pd.Timestamp(dt.datetime.now(dt.timezone.utc))
                status, body, error = fetch_one(row.url)
                if error is not None and on_error == "raise":
                    raise RuntimeError(f"fetch of {row.url} failed: {error}")
                out.append((row.source_id, row.feed, row.url, fetched_at, status, body, error))
            frame = pd.DataFrame(out, columns=["source_id", "feed", "url", "fetched_at",
                                               "http_status", "body", "error"])
            yield frame.astype({"http_status": "Int32"})

    return fetch_batches


def fetch_urls(manifest: DataFrame, on_error: str = "keep", timeout: float = 30.0,
               opener: Callable | None = None, partitions: int | None = None) -> DataFrame:
    """Fetch every manifest URL on the executors.

    ``on_error='keep'`` records failures in ``error`` (status null for network errors);
    ``'raise'`` fails the task on the first failed fetch.  URLs are hash-spread over
    ``partitions`` tasks (default: the cluster's parallelism).
    """
    fetcher = make_fetcher(timeout, opener, on_error)
    spread = manifest.select("source_id", "feed", "url")
    n = partitions or spread.sparkSession.sparkContext.defaultParallelism
    return spread.repartition(n, F.col("url")).mapInPandas(fetcher, FETCH_SCHEMA)


def as_landings(fetched: DataFrame, run_date) -> DataFrame:
    """Fetch results as landing rows (``snapshot_id, source_id, feed, run_date, fetched_at,
    url, http_status, body``), ready for the loads.

    The landing id is a hash of the URL and the fetch instant, so fetching the same
    URL again gives a new landing.  A fetch is not repeatable, so write the landings
    once (append them to the landing table) before anything else reads them.
    """
    return fetched.select(
        F.xxhash64("url", "fetched_at").alias("snapshot_id"),
        "source_id", "feed",
        F.lit(run_date).cast("date").alias("run_date"),
        "fetched_at", "url", "http_status", "body",
    )
