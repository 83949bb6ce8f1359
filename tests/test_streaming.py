"""Streaming jobs: equal to the batch answer, and restarts add nothing or lose nothing."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

import feed_oracle as fo
from oracle import normal, rows_of
from tremorlake.config import job_folder
from tremorlake.plans import questions
from tremorlake.streaming import compaction, corrections, events, feeds, silences


def test_counts_equal_the_batch_counts(spark, sf001):
    assert rows_of(events.stream_count_by_day_area(spark, sf001)) == \
        rows_of(questions.count_by_day_area(spark, sf001))


def _land_in_parts(table_path: str, folder: str, parts: int) -> list[tuple]:
    """Split a delivered table into ``parts`` files by arrival order (late rows land last)."""
    table = pq.read_table(table_path)
    order = sorted(range(table.num_rows), key=lambda i: table["received_at"][i].as_py())
    size = -(-len(order) // parts)
    files = []
    for k in range(parts):
        chunk = table.take(order[k * size:(k + 1) * size])
        path = f"{folder}/part-{k:03d}.parquet"
        files.append((path, chunk))
    return files


def test_counts_survive_restarts_between_landings(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    root = job_folder(spark, "stream_counts_test")
    os.makedirs(landing)
    for path, chunk in _land_in_parts(f"{sf001}/quake_features.parquet", landing, 3):
        pq.write_table(chunk, path)
        events.run_counts(spark, landing, root)
    events.run_counts(spark, landing, root)
    assert rows_of(events.read_counts(spark, root)) == rows_of(questions.count_by_day_area(spark, sf001))


def test_counts_after_compaction(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    root = job_folder(spark, "stream_compact_test")
    os.makedirs(landing)
    for k, (path, chunk) in enumerate(_land_in_parts(f"{sf001}/quake_features.parquet", landing, 3)):
        pq.write_table(chunk, path)
        events.run_counts(spark, landing, root)
        if k == 1:
            assert events.compact_counts(spark, root) is not None
    assert rows_of(events.read_counts(spark, root)) == rows_of(questions.count_by_day_area(spark, sf001))
    events.compact_counts(spark, root)
    assert rows_of(events.read_counts(spark, root)) == rows_of(questions.count_by_day_area(spark, sf001))


def test_strong_event_alerts(spark, sf001):
    got = rows_of(events.stream_strong_events(spark, sf001))
    table = pq.read_table(f"{sf001}/quake_features.parquet").to_pylist()
    first, top = {}, {}
    for r in table:
        if r["mag"] is not None:
            top[r["id"]] = max(top.get(r["id"], r["mag"]), r["mag"])
            if r["mag"] > 5:
                at = r["received_at"].replace(tzinfo=None)
                first[r["id"]] = min(first.get(r["id"], at), at)
    want = sorted(((i, first[i], top[i]) for i in first), key=repr)
    assert got == want


def test_incremental_load_equals_batch(spark, sf001):
    got = feeds.load_incremental(spark, sf001).drop("insert_date")
    want = []
    for landing in fo.landings(sf001):
        if landing["feed"] == "day":
            want.extend(fo.canonical(f, None) for f in fo.features(landing))
    want = sorted((normal(r[:-2] + r[-1:]) for r in want), key=repr)
    assert rows_of(got) == want


def test_incremental_load_restart_adds_nothing(spark, sf001):
    root = job_folder(spark, "incremental_test")
    feeds.run_incremental(spark, sf001, root, "feed_snapshots.parquet")
    once = feeds.read_incremental_gold(spark, root).count()
    feeds.run_incremental(spark, sf001, root, "feed_snapshots.parquet")
    assert feeds.read_incremental_gold(spark, root).count() == once


def test_late_rows_still_count(spark, tmp_path):
    landing = str(tmp_path / "late")
    os.makedirs(landing)
    root = job_folder(spark, "late_counts")
    schema = ("id string, mag double, place string, time bigint, received_at timestamp")
    # Made-up deliveries: the second file brings a row for a day long past.
    first = spark.createDataFrame(
        [("a", 1.0, "1 km N of X", 1710000000000, None)], schema)
    late = spark.createDataFrame(
        [("b", 2.0, "1 km N of X", 1700000000000, None), ("c", 3.0, "1 km N of X", 1710000000000, None)],
        schema)
    first.write.parquet(f"{landing}/a")
    events.run_counts(spark, f"{landing}/*", root)
    late.write.parquet(f"{landing}/b")
    events.run_counts(spark, f"{landing}/*", root)
    got = {(str(r.date), r.n) for r in events.read_counts(spark, root).collect()}
    assert got == {("2024-03-09", 2), ("2023-11-14", 1)}


def test_incremental_load_keeps_landings_that_arrive_late(spark, tmp_path):
    landing, root = str(tmp_path / "landings"), job_folder(spark, "late_landings")
    os.makedirs(landing)
    schema = ("snapshot_id bigint, source_id bigint, feed string, run_date date, fetched_at timestamp, "
              "url string, http_status int, body string")
    # Made-up landings: days arrive out of order, and the first one comes a second time.
    for k, day in enumerate((10, 11, 8, 12, 10)):
        at = dt.datetime(2024, 3, day, 1)
        row = (day, 1, "day", at.date(), at, "u", 200, '{"features": [{"id": "e%d", "properties": {}}]}' % day)
        spark.createDataFrame([row], schema).write.parquet(f"{landing}/{k}")
        feeds.run_incremental(spark, f"{landing}/*", root)
    feeds.run_incremental(spark, f"{landing}/*", root)
    assert sorted(r.id for r in feeds.read_incremental_gold(spark, root).collect()) == ["e10", "e11", "e12", "e8"]


def test_folded_revisions_read_the_same(spark, sf001):
    root = job_folder(spark, "folded_revisions")
    before = rows_of(events.stream_latest_revision(spark, sf001, root))
    events.compact_latest(spark, root)
    assert rows_of(events.read_latest(spark, root)) == before


def test_compaction_changes_no_row(spark, sf0001):
    root = job_folder(spark, "compaction_test")
    report = compaction.compact_streams(spark, sf0001, root)
    want = {"load_incremental": feeds.load_incremental(spark, sf0001), "stream_latest_revision": events.stream_latest_revision(spark, sf0001),
            "stream_count_by_day_area": events.stream_count_by_day_area(spark, sf0001), "stream_strong_events": events.stream_strong_events(spark, sf0001)}
    assert {r.result: r.n_rows for r in report.collect()} == {name: df.count() for name, df in want.items()}
    assert all(r.files_after < r.files_before for r in report.collect())
    for name, (run, read, fold, _) in compaction.STORED_RESULTS.items():
        own, stamps = f"{root}/{name}", ["insert_date"] if name == "load_incremental" else []
        rows = rows_of(want[name].drop(*stamps))
        assert rows_of(read(spark, own).drop(*stamps)) == rows
        fold(spark, own)  # again, without new deliveries
        assert rows_of(read(spark, own).drop(*stamps)) == rows
        folder = f"{root}/{'landings' if name == 'load_incremental' else 'deliveries'}"
        # The stream goes on: some of its deliveries come once more.
        spark.read.parquet(folder).limit(20).write.mode("append").parquet(folder)
        run(spark, folder, own)
        again = rows_of(read(spark, own).drop(*stamps))
        if name == "stream_count_by_day_area":
            assert sum(r[2] for r in again) > sum(r[2] for r in rows) and len(again) == len(rows)
        else:
            assert again == rows


def test_batches_are_landed_in_order_by_many_tasks(spark, tmp_path):
    folder, source = str(tmp_path / "landed"), str(tmp_path / "source")
    # Made-up arrivals: some at the same time, some at none.
    rows = spark.range(4000).selectExpr("id", "if(id % 100 = 0, null, timestamp_seconds(1700000000 + id div 3 % 700)) as at")
    rows.repartition(6).write.parquet(source)
    per_batch = compaction.land_by_arrival(spark.read.parquet(source), "at", folder, 4)
    landed = spark.read.parquet(folder)
    assert rows_of(landed) == rows_of(rows) and per_batch > 1
    spans = landed.groupBy("_metadata.file_path", "_metadata.file_modification_time").agg({"at": "min"}).collect()
    starts = [r[2] for r in sorted(spans, key=lambda r: r[1])]
    assert len(starts) == len(landed.inputFiles()) <= 4 * per_batch and starts[0] < starts[-1]


def test_an_unfinished_compaction_is_ignored(spark, sf0001):
    root = job_folder(spark, "unfinished_compaction")
    before = rows_of(events.stream_count_by_day_area(spark, sf0001, root))
    events.read_counts(spark, root).limit(1).write.parquet(f"{root}/counts_base/upto=1")
    assert rows_of(events.read_counts(spark, root)) == before
    events.compact_counts(spark, root)
    assert rows_of(events.read_counts(spark, root)) == before


@pytest.fixture(scope="module")
def sf001_folders(spark, sf001, tmp_path_factory) -> str:
    """The same tables, each stored as a folder of several files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("feed_sources", "feed_snapshots", "quake_features"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    corrections.corrected_alerts,
    feeds.load_incremental,
    silences.silent_sources,
    events.stream_count_by_day_area,
    events.stream_latest_revision,
    events.stream_strong_events,
])
def test_streams_read_tables_stored_as_folders(spark, sf001, sf001_folders, job):
    got, want = (rows_of(job(spark, folder).drop("insert_date")) for folder in (sf001_folders, sf001))
    assert got == want
