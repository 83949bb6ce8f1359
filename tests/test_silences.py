"""Alarms for silent sources: equal to SQL over all landings, once each, also across restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, rows_of
from tremorlake.config import job_folder
from tremorlake.sources.tables import read_snapshots, read_sources
from tremorlake.streaming import silences


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_alarms_match_sql(spark, request, scale):
    data = request.getfixturevalue(scale)
    assert_same(silences.silent_sources(spark, data), data, silences.SILENT_SOURCES_SQL)


def test_alarms_come_once_and_as_soon_as_they_are_due(spark, sf001, tmp_path):
    folder, root = str(tmp_path / "landings"), job_folder(spark, "silences_test")
    landings, before = read_snapshots(spark, sf001), set()
    for low, high in (("2000-01-01", "2024-02-10"), ("2024-02-10", "2024-03-05"), ("2024-03-05", "2100-01-01")):
        part = landings.where((F.col("fetched_at") >= low) & (F.col("fetched_at") < high))
        part.coalesce(1).write.mode("append").parquet(folder)
        silences.run_silences(spark, folder, read_sources(spark, sf001), root)
        raised = rows_of(silences.read_alarms(spark, root))
        assert len(set(raised)) == len(raised) and before <= set(raised)
        before = set(raised)
    assert_same(silences.read_alarms(spark, root), sf001, silences.SILENT_SOURCES_SQL)
