"""Catalogue profiles against SQL, and stored daily summaries against a count of everything."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck, rows_of
from tremorlake.plans import catalogue, spans
from tremorlake.sources.tables import read_quakes


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (catalogue.early_magnitudes, catalogue.EARLY_MAGNITUDES_SQL),
    (catalogue.catalogue_completeness, catalogue.CATALOGUE_COMPLETENESS_SQL),
    (catalogue.activity_totals, catalogue.ACTIVITY_TOTALS_SQL),
], ids=["early_magnitudes", "catalogue_completeness", "activity_totals"])
def test_profiles_match_sql(spark, request, scale, job, sql):
    data = request.getfixturevalue(scale)
    assert_same(job(spark, data), data, sql)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_delivered_events_of_every_span(spark, request, scale):
    data = request.getfixturevalue(scale)
    exact = duck(data).execute("""
        SELECT last_date, days, count(q.run_date), count(DISTINCT id)
        FROM (SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS last_date FROM quake_features)
        CROSS JOIN (SELECT unnest([1, 7, 30]) AS days)
        LEFT JOIN quake_features q ON q.run_date <= last_date AND q.run_date > last_date - days GROUP BY ALL""").fetchall()
    got = {(r.last_date, r.days): r for r in spans.delivered_events_by_span(spark, data).collect()}
    assert len(got) == len(exact)
    for last_date, days, n_rows, n_events in exact:
        row = got[last_date, days]
        assert row.n_rows == n_rows and abs(row.n_events - n_events) <= 0.05 * n_events


def test_loading_a_run_date_again_replaces_only_its_summary(spark, sf0001, tmp_path):
    quakes, folder = read_quakes(spark, sf0001), str(tmp_path / "daily")
    spans.store_deliveries(quakes, folder)
    before = rows_of(spans.count_delivered(spark.read.parquet(folder)))
    day = quakes.groupBy("run_date").count().orderBy(F.desc("count"), "run_date").first()[0]
    of_day = quakes.where(F.col("run_date") == F.lit(day))
    spans.store_deliveries(of_day, folder)
    assert rows_of(spans.count_delivered(spark.read.parquet(folder))) == before
    spans.store_deliveries(of_day.limit(1), folder)
    changed = set(before) ^ set(rows_of(spans.count_delivered(spark.read.parquet(folder))))
    assert {r[0] for r in changed if r[1] == 1} == {day} and min(r[0] for r in changed) == day


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_magnitude_percentiles_of_spans(spark, request, scale):
    data = request.getfixturevalue(scale)
    known = {}
    for area, day, mag in duck(data).execute(catalogue._LATEST_SQL + """
            SELECT area, CAST(make_timestamp(time * 1000) AS DATE), mag FROM event WHERE mag IS NOT NULL""").fetchall():
        for days in (1, 7, 30):
            if 0 <= (dt.date(2024, 3, 31) - day).days < days:
                known.setdefault((days, area), []).append(mag)
    got = spans.magnitude_percentiles_by_span(spark, data).collect()
    assert {(r.days, r.area): r.n for r in got} == {k: len(v) for k, v in known.items()}
    for r in got:
        mags = known[r.days, r.area]
        for share, value in ((0.5, r.p50), (0.95, r.p95)):
            assert sum(m < value for m in mags) <= (share + 0.01) * len(mags)
            assert sum(m <= value for m in mags) >= (share - 0.01) * len(mags)
