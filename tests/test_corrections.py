"""Called-off alerts: equal to SQL over all rows, whatever the order and restarts of the stream."""

from __future__ import annotations

import pytest

from oracle import assert_same, rows_of
from tremorlake.config import job_folder
from tremorlake.sources.tables import read_quakes
from tremorlake.streaming import corrections


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_corrections_match_sql(spark, request, scale):
    data = request.getfixturevalue(scale)
    assert_same(corrections.corrected_alerts(spark, data), data, corrections.CORRECTED_ALERTS_SQL)


def test_rows_out_of_order_and_restarts_change_nothing(spark, sf001, tmp_path):
    folder, root = str(tmp_path / "deliveries"), job_folder(spark, "corrections_test")
    for part in read_quakes(spark, sf001).randomSplit([1.0] * 3, seed=3):  # no order at all
        part.coalesce(1).write.mode("append").parquet(folder)
        corrections.run_corrections(spark, folder, root)
    corrections.run_corrections(spark, folder, root)
    assert_same(corrections.read_corrections(spark, root), sf001, corrections.CORRECTED_ALERTS_SQL)


def test_an_earlier_alert_that_arrives_late_moves_the_correction(spark, tmp_path):
    folder, root = str(tmp_path / "deliveries"), job_folder(spark, "late_alert")
    schema = "id string, received_at timestamp, updated long, mag double"
    # Made-up revisions of two events.
    batches = [[("a", 3, 30, 6.0), ("a", 4, 40, 4.0), ("b", 1, 10, 7.0), ("b", 2, 10, 4.0)], [("a", 1, 50, 5.5), ("b", 3, 20, None)]]
    for rows in batches:
        spark.createDataFrame(rows, "id string, day int, updated long, mag double").selectExpr(
            "id", "make_timestamp(2024, 1, day, 0, 0, 0) as received_at", "updated", "mag").to(
            spark.createDataFrame([], schema).schema).coalesce(1).write.mode("append").parquet(folder)
        corrections.run_corrections(spark, folder, root)
        found = rows_of(corrections.read_corrections(spark, root).select("id", "alert_mag", "corrected_mag"))
        assert found == ([("a", 6.0, 4.0)] if rows is batches[0] else [])
