"""Silver and gold sinks, feed manifest and fetch, and the physical plans of the jobs."""

from __future__ import annotations

import contextlib
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, rows_of
from tremorlake.config import job_folder
from tremorlake.operators import aggregates as agg
from tremorlake.plans import documents, feeds, questions, storage
from tremorlake.sources.fetch import fetch_urls
from tremorlake.sources.storage import write_silver
from tremorlake.sources.tables import read_quakes


def _quakes(spark, data):
    return read_quakes(spark, data)


def test_silver_write_replaces_only_its_run_date(spark, sf001):
    path = job_folder(spark, "silver_test")
    quakes = _quakes(spark, sf001)
    day = quakes.agg(F.max("run_date")).first()[0]
    # A marker row in another run date must survive the write.
    marker = quakes.where(F.col("run_date") != F.lit(day)).limit(1).withColumn("id", F.lit("marker"))
    write_silver(marker, path)
    for _ in range(2):
        got = storage.silver_write(spark, sf001, path=path)
        assert rows_of(got) == rows_of(quakes.where(F.col("run_date") == day))
    assert spark.read.parquet(path).where("id = 'marker'").count() == 1


def test_silver_read_scans_one_partition(spark, sf001):
    quakes = _quakes(spark, sf001)
    day = quakes.groupBy("run_date").count().orderBy(F.desc("count")).first().run_date
    got = storage.silver_read(spark, sf001, run_date=day)
    assert rows_of(got) == rows_of(quakes.where(F.col("run_date") == day))
    plan = _plan(got)
    assert "PartitionFilters: [isnotnull(run_date" in plan


def test_silver_write_projected_schema(spark, sf001):
    got = storage.silver_write_projected(spark, sf001)
    assert len(got.columns) == 27 and "title" not in got.columns and "id" not in got.columns
    assert dict(got.dtypes)["mag"] == "float"
    assert got.count() == _quakes(spark, sf001).count()


def test_gold_overwrite_and_append(spark, odd):
    quakes = rows_of(_quakes(spark, odd))
    table, path = "gold_twice_test", job_folder(spark, "gold_twice_test")
    assert rows_of(storage.gold_overwrite(spark, odd, table=table, path=path)) == quakes
    assert rows_of(storage.gold_overwrite(spark, odd, table=table, path=path)) == quakes
    assert rows_of(storage.gold_append(spark, odd)) == sorted(quakes + quakes, key=repr)
    assert rows_of(storage.gold_scan(spark, odd)) == quakes


def test_gold_sql(spark, sf001):
    assert_same(storage.gold_sql(spark, sf001), sf001, storage.GOLD_SQL_SQL)


def test_gold_partitioned_by_date(spark, sf001):
    assert_same(storage.gold_write_partitioned(spark, sf001), sf001, storage.GOLD_WRITE_PARTITIONED_SQL)


def test_feed_manifest(spark, sf001):
    assert_same(feeds.feed_manifest(spark, sf001), sf001, feeds.FEED_MANIFEST_SQL)
    assert rows_of(feeds.feed_manifest(spark, sf001, feeds=("day",))) == \
        [r for r in rows_of(feeds.feed_manifest(spark, sf001)) if r[1] == "day"]


def test_fetch_reads_files_and_keeps_errors(spark, tmp_path):
    # Made-up feed documents served from local files; one URL does not exist.
    good = tmp_path / "day.geojson"
    good.write_text(json.dumps({"type": "FeatureCollection", "features": []}))
    manifest = spark.createDataFrame(
        [(1, "day", good.as_uri()), (2, "day", (tmp_path / "missing.geojson").as_uri())],
        "source_id bigint, feed string, url string")
    got = {r.source_id: r for r in fetch_urls(manifest, partitions=2).collect()}
    assert got[1].body.startswith('{"type"') and got[1].error is None
    assert got[2].body is None and got[2].error


def test_fetch_can_fail_fast(spark, tmp_path):
    manifest = spark.createDataFrame(
        [(1, "day", (tmp_path / "missing.geojson").as_uri())], "source_id bigint, feed string, url string")
    with pytest.raises(Exception):
        fetch_urls(manifest, on_error="raise", partitions=1).collect()


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(questions.count_by_area(spark, sf001))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "place" in schema and "url" not in schema and "coordinates" not in schema


@pytest.mark.parametrize("job", [questions.area_summary, questions.daily_summary,
                                 questions.count_by_area_latest, questions.most_frequent_area])
def test_no_python_and_no_single_partition(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_ranking_moves_only_partition_sizes_to_one_task(spark, sf001):
    plan = _plan(questions.rank_areas(spark, sf001))
    assert "Python" not in plan
    # The only single-task step is the running sum over one row per sorted partition,
    # which is broadcast to the join.
    assert plan.count("SinglePartition") <= 1
    assert "BroadcastExchange" in plan


def test_document_jobs_stay_on_the_jvm(spark, sf001):
    for df in (documents.project_properties(spark, sf001), documents.cast_floats(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan


def test_checkpoint_folder_comes_from_the_session(spark):
    root = job_folder(spark, "x")
    assert root.startswith(spark.sparkContext.getCheckpointDir().rstrip("/"))
    assert not os.path.exists(root)


def test_fetched_documents_flow_into_the_loads(spark, tmp_path):
    from tremorlake.operators.landings import explode_features, parse_landings
    from tremorlake.sources.fetch import as_landings

    # Made-up feed documents served from local files; one is truncated on purpose.
    good = tmp_path / "month.geojson"
    good.write_text(json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": "zz1", "properties": {"mag": 2.5, "place": "3 km N of Ybor, ZZ",
                                                        "time": 1710000000000, "updated": 1710000001000},
         "geometry": {"type": "Point", "coordinates": [1.0, 2.0, 3.0]}}]}))
    broken = tmp_path / "day.geojson"
    broken.write_text('{"type": "FeatureCollection", "features": [{"id": "zz')
    manifest = spark.createDataFrame(
        [(1, "month", good.as_uri()), (1, "day", broken.as_uri()),
         (2, "day", (tmp_path / "missing.geojson").as_uri())],
        "source_id bigint, feed string, url string")
    landed = as_landings(fetch_urls(manifest, partitions=2), "2024-03-09")
    parsed = parse_landings(landed)
    reasons = {r.feed + str(r.source_id): r.reason for r in parsed.collect()}
    assert reasons == {"month1": None, "day1": "malformed_json", "day2": "http_status"}
    ids = [r.feature.id for r in explode_features(parsed.where("accepted")).collect()]
    assert ids == ["zz1"]


@pytest.mark.parametrize("job,sql", [
    (storage.silver_write, storage.SILVER_WRITE_SQL),
    (storage.silver_read, storage.SILVER_READ_SQL),
    (storage.silver_write_projected, storage.SILVER_WRITE_PROJECTED_SQL),
    (storage.gold_overwrite, storage.GOLD_OVERWRITE_SQL),
    (storage.gold_append, storage.GOLD_APPEND_SQL),
    (storage.gold_scan, storage.GOLD_SCAN_SQL),
    (documents.run_partition, documents.RUN_PARTITION_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_sinks_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("format", ["orc", "parquet", "json"])
def test_gold_reads_back_unchanged_in_every_format(spark, odd, format):
    table, path = f"gold_format_{format}", job_folder(spark, "gold_format_test")
    want = rows_of(_quakes(spark, odd))
    for _ in range(2):
        assert rows_of(storage.gold_write_format(spark, odd, format, table=table, path=path)) == want
