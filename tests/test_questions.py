"""Analysis questions against SQL stating the same answers, plus ordering and edge cases."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, rows_of
from tremorlake.operators import aggregates as agg
from tremorlake.plans import questions as q

CASES = [
    (q.recent_by_date, q.RECENT_BY_DATE_SQL),
    (q.recent_by_instant, q.RECENT_BY_INSTANT_SQL),
    (q.above_magnitude, q.ABOVE_MAGNITUDE_SQL),
    (q.row_count, q.ROW_COUNT_SQL),
    (q.count_by_area, q.COUNT_BY_AREA_SQL),
    (q.avg_mag_by_area, q.AVG_MAG_BY_AREA_SQL),
    (q.count_by_day, q.COUNT_BY_DAY_SQL),
    (q.count_by_day_recent, q.COUNT_BY_DAY_RECENT_SQL),
    (q.count_by_day_area, q.COUNT_BY_DAY_AREA_SQL),
    (q.count_by_day_area_recent, q.COUNT_BY_DAY_AREA_RECENT_SQL),
    (q.avg_daily_count, q.AVG_DAILY_COUNT_SQL),
    (q.avg_daily_count_recent, q.AVG_DAILY_COUNT_RECENT_SQL),
    (q.avg_day_area_count, q.AVG_DAY_AREA_COUNT_SQL),
    (q.mean_by_day_area_recent, q.MEAN_BY_DAY_AREA_RECENT_SQL),
    (q.max_mag_last_week, q.MAX_MAG_LAST_WEEK_SQL),
    (q.strong_areas, q.STRONG_AREAS_SQL),
    (q.strong_events, q.STRONG_EVENTS_SQL),
    (q.strong_areas_last_week, q.STRONG_AREAS_LAST_WEEK_SQL),
    (q.strongest_area_recent, q.STRONGEST_AREA_RECENT_SQL),
    (q.rank_areas, q.RANK_AREAS_SQL),
    (q.most_frequent_area, q.MOST_FREQUENT_AREA_SQL),
    (q.strongest_area, q.STRONGEST_AREA_SQL),
    (q.area_summary, q.AREA_SUMMARY_SQL),
    (q.daily_summary, q.DAILY_SUMMARY_SQL),
    (q.count_by_area_latest, q.COUNT_BY_AREA_LATEST_SQL),
    (q.events_by_network, q.EVENTS_BY_NETWORK_SQL),
    (q.magnitude_bands, q.MAGNITUDE_BANDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_counts_sum_to_row_count(spark, sf001):
    total = q.row_count(spark, sf001).first().n
    assert q.count_by_area(spark, sf001).agg(F.sum("n")).first()[0] == total
    assert q.count_by_day_area(spark, sf001).agg(F.sum("n")).first()[0] == total


def test_threshold_is_a_parameter(spark, sf001):
    strict = {r.area for r in q.strong_areas(spark, sf001, threshold=7).collect()}
    loose = {r.area for r in q.strong_areas(spark, sf001).collect()}
    assert strict <= loose
    assert all(r.mag > 7 for r in q.strong_events(spark, sf001, threshold=7).collect())


def test_rank_positions_follow_the_order(spark, sf001):
    ranked = sorted(q.rank_areas(spark, sf001).collect(), key=lambda r: r.position)
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(-r.n, -(r.avg_mag if r.avg_mag is not None else -1e300),
             (r.area is None, r.area or "")) for r in ranked]
    assert keys == sorted(keys)


def test_recent_windows_differ_by_half_a_day(spark, sf001):
    # Calendar "last week" starts at midnight; the 168-hour window at noon.
    by_date = q.recent_by_date(spark, sf001).agg(F.min("time")).first()[0]
    by_instant = q.recent_by_instant(spark, sf001).agg(F.min("time")).first()[0]
    assert by_date >= dt.datetime(2024, 3, 24)
    assert by_instant >= dt.datetime(2024, 3, 24, 12)


def test_empty_input_gives_empty_or_null_answers(spark, sf001):
    empty = agg.quake_events(spark.read.parquet(f"{sf001}/quake_features.parquet").limit(0))
    assert agg.count_by(empty, "area").count() == 0
    assert agg.most_frequent_area(empty).count() == 0
    assert agg.strongest_area(empty).count() == 0
    assert agg.mean_of_counts(empty, "date").first().avg_n is None
    assert agg.max_mag(empty).first().max_mag is None


def test_ties_go_to_the_smaller_area_and_null_last(spark):
    # Made-up events for the test: two regions tie on count, a null region ties too.
    rows = [("a", 1.0, "Zeta", None, None), ("b", 1.0, "Alpha", None, None),
            ("c", 1.0, None, None, None)]
    events = spark.createDataFrame(rows, "id string, mag double, area string, time timestamp, date date")
    assert rows_of(agg.most_frequent_area(events)) == [("Alpha", 1)]
    assert rows_of(agg.strongest_area(events)) == [("Alpha", 1.0)]


def test_delivery_lag_against_plain_python(spark, odd):
    rows = pq.read_table(f"{odd}/quake_features.parquet", columns=["time", "received_at"]).to_pylist()
    by_day: dict = {}
    for r in rows:
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r["time"])).date()
        lag = (r["received_at"].timestamp() * 1000 - r["time"]) / 3_600_000
        by_day.setdefault(day, []).append(lag)
    got = {r.date: r for r in q.delivery_lag_by_day(spark, odd).collect()}
    assert set(got) == set(by_day)
    for day, lags in by_day.items():
        lags.sort()
        row = got[day]
        assert row.n == len(lags)
        assert row.late_share == pytest.approx(sum(x > 24 for x in lags) / len(lags))
        # An approximate percentile is one of the values, near the requested rank.
        assert row.median_lag_hours in [pytest.approx(x) for x in lags]
        rank = sum(x <= row.median_lag_hours + 1e-9 for x in lags) / len(lags)
        assert 0.5 - 1 / len(lags) - 0.01 <= rank <= 0.5 + 1 / len(lags) + 0.01 or len(lags) < 3
