"""The recommended session settings are valid for the jobs."""

from __future__ import annotations

from oracle import rows_of
from tremorlake.config import job_folder
from tremorlake.plans import questions
from tremorlake.session import recommended_conf
from tremorlake.streaming import events


def test_recommended_settings_cover_adaptive_execution_and_state():
    conf = recommended_conf(shuffle_partitions=64)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "64"
    assert conf["spark.sql.session.timeZone"] == "UTC"
    assert conf["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")


def test_counts_stream_runs_on_the_recommended_state_store(spark, sf001):
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    spark.conf.set(key, recommended_conf()[key])
    try:
        root = job_folder(spark, "rocksdb_counts")
        events.run_counts(spark, sf001, root, "quake_features.parquet")
        got = rows_of(events.read_counts(spark, root))
    finally:
        spark.conf.set(key, previous)
    assert got == rows_of(questions.count_by_day_area(spark, sf001))
