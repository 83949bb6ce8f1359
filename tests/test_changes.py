"""Changes between month documents against a plain comparison of every pair."""

from __future__ import annotations

import datetime as dt

import feed_oracle as plain
from oracle import normal, rows_of
from tremorlake.plans.changes import feed_changes


def _expected(data_dir):
    documents, rows = {}, []
    for landing in plain.landings(data_dir):
        if landing["feed"] == "month" and plain.document(landing) is not None:
            documents.setdefault(landing["source_id"], {}).setdefault(landing["run_date"], []).append(landing)
    for source, dates in documents.items():
        latest = {day: max(found, key=lambda r: (r["fetched_at"], r["snapshot_id"])) for day, found in dates.items()}
        events = {day: {f["id"]: plain.canonical(f, None) for f in plain.features(r) if f.get("id") is not None} for day, r in latest.items()}
        for before, after in zip(sorted(latest), sorted(latest)[1:]):
            oldest = latest[after]["fetched_at"].replace(tzinfo=None) - dt.timedelta(days=30)
            for event in events[before].keys() | events[after].keys():
                old, new = events[before].get(event), events[after].get(event)
                aged = new is None and old[3] is not None and old[3] < oldest
                if old != new and not aged:
                    change = "added" if old is None else "removed" if new is None else "changed"
                    rows.append((source, after, event, change, before, old and old[1], new and new[1]))
    return sorted((normal(r) for r in rows), key=repr)


def test_changes_equal_a_comparison_of_all_documents(spark, sf001):
    expected = _expected(sf001)
    assert {"added", "changed"} <= {r[3] for r in expected}
    assert rows_of(feed_changes(spark, sf001)) == expected


def test_changes_of_made_up_documents(spark, tmp_path):
    day = lambda n: dt.date(2024, 2, n)
    body = lambda *events: '{"features": [%s]}' % ", ".join(
        '{"id": %s, "properties": {"mag": %s, "time": %d, "tz": %s, "felt": %s}}' % e for e in events)
    recent, old = 1706800000000, 1700000000000
    first = body(('"same"', 1, recent, "null", 5), ('"moved"', 1, recent, "null", 5), ('"gone"', 2, recent, 1, 1), ('"aged"', 2, old, 1, 1), ("null", 9, recent, 1, 1))
    second = body(('"same"', '"1.0"', recent, "null", "5.0"), ('"moved"', 1, recent, 5, "null"), ('"new"', 3, recent, 1, 1), ('"new"', 4, recent, 1, 1))
    rows = [(1, 7, "month", day(1), dt.datetime(2024, 2, 1), 200, first), (2, 7, "month", day(2), dt.datetime(2024, 2, 2), 200, second),
            (2, 7, "month", day(2), dt.datetime(2024, 2, 2), 200, second), (3, 7, "month", day(2), dt.datetime(2024, 2, 2, 1), 200, "{"),
            (4, 8, "month", day(2), dt.datetime(2024, 2, 2), 200, first), (5, 7, "month", day(3), dt.datetime(2024, 2, 3), 200, "{}")]
    spark.createDataFrame(rows, "snapshot_id long, source_id long, feed string, run_date date, fetched_at timestamp, http_status int, body string") \
        .write.parquet(str(tmp_path / "feed_snapshots.parquet"))
    got = {(r.run_date.day, r.id, r.change, r.mag_before, r.mag_after) for r in feed_changes(spark, str(tmp_path)).collect()}
    assert got == {(2, "moved", "changed", 1.0, 1.0), (2, "gone", "removed", 2.0, None), (2, "new", "added", None, 4.0),
                   (3, "same", "removed", 1.0, None), (3, "moved", "removed", 1.0, None), (3, "new", "removed", 4.0, None)}
