"""Landing validation, parsing, de-duplication and choice on small made-up landings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from oracle import rows_of
from tremorlake.operators.landings import (
    distinct_landings,
    explode_features,
    latest_landings,
    parse_landings,
)

SCHEMA = ("snapshot_id bigint, source_id bigint, feed string, run_date date, fetched_at timestamp, "
          "url string, http_status int, body string")
DAY = dt.date(2024, 2, 1)

# Made-up bodies for the test: good, empty, broken and oddly shaped documents.
BODIES = [
    (1, 200, '{"type":"FeatureCollection","features":[{"id":"a","properties":{"mag":"2.5"}},'
             '{"id":"b","properties":{"mag":3}}]}', None, 2),
    (2, 200, '{"features": []}', None, 0),
    (3, 200, "{}", None, 0),
    (4, 404, "<html><body>404</body></html>", "http_status", None),
    (5, 500, None, "http_status", None),
    (6, 200, None, "empty_body", None),
    (7, 200, "   \n\t", "empty_body", None),
    (8, 200, '{"features":[{"id":"a"', "malformed_json", None),
    (9, 200, "<html>oops</html>", "malformed_json", None),
    (10, 200, "null", "not_object", None),
    (11, 200, "[1, 2]", "not_object", None),
    (12, 200, '"text"', "not_object", None),
    (13, 200, '{"features": "none here"}', None, 0),
    (14, 200, '{"features": [null, 5, {"id": "c"}]}', None, 3),
    (15, 200, '{"features": [{"id": "d", "geometry": null, "properties": null}]}', None, 1),
    (17, 200, '{"a": 1} junk', "malformed_json", None),
    (18, 200, '{"a": 1}, {"b": 2}', "malformed_json", None),
    (19, 200, '{"a": 1}]', "malformed_json", None),
    (20, 200, '{"a": 1}],[{}', "malformed_json", None),
    (21, 200, "{'a': 1}", "malformed_json", None),
    (22, 200, '{"mag": NaN}', "malformed_json", None),
    (23, 200, '{"a": 1}}', "malformed_json", None),
    (24, 200, ' \n{"a": [1, {"b": "]"}]}\n', None, 0),
    (16, 200, '{"features":\n[{"id": "e", "properties": {"place": "x\\ny"}}]}', None, 1),
]


def _landings(spark, rows=BODIES):
    data = [(sid, 1, "day", DAY, dt.datetime(2024, 2, 1, 1), "u", status, body)
            for sid, status, body, _, _ in rows]
    return spark.createDataFrame(data, SCHEMA)


def test_reasons_and_feature_counts(spark):
    got = rows_of(parse_landings(_landings(spark)).select("snapshot_id", "reason", "n_features"))
    assert got == sorted(((sid, reason, n) for sid, _, _, reason, n in BODIES), key=repr)


def test_odd_shapes_still_give_one_row_per_element(spark):
    exploded = explode_features(parse_landings(_landings(spark)).where("accepted"))
    got = rows_of(exploded.select("snapshot_id", "pos", F.col("feature.id")))
    assert (14, 2, "c") in got and (14, 0, None) in got and (14, 1, None) in got
    assert (15, 0, "d") in got and (16, 0, "e") in got
    assert len([r for r in got if r[0] == 1]) == 2


def test_copies_of_a_landing_count_once(spark):
    copies = _landings(spark).unionByName(_landings(spark).where("snapshot_id in (1, 14)"))
    assert distinct_landings(copies).count() == len(BODIES)


def test_copies_in_files_count_once_and_bodies_are_not_sorted(spark, tmp_path):
    _landings(spark).unionByName(_landings(spark).where("snapshot_id in (1, 14)")).write.parquet(str(tmp_path / "landings"))
    stored = spark.read.parquet(str(tmp_path / "landings"))
    distinct = distinct_landings(stored.where("snapshot_id < 20"))
    assert sorted(r.snapshot_id for r in distinct.collect()) == list(range(1, 20))
    assert distinct.columns == stored.columns
    sorts = [line for line in distinct._jdf.queryExecution().toString().splitlines() if "Sort" in line]
    assert not any("body" in line for line in sorts)


def test_accepting_a_body_reads_it_once(spark):
    accepted = parse_landings(_landings(spark)).where("accepted").select("snapshot_id")
    assert accepted._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_latest_landing_per_key(spark):
    rows = [
        (1, 1, "day", DAY, dt.datetime(2024, 2, 1, 1), "u", 200, "{}"),
        (2, 1, "day", DAY, dt.datetime(2024, 2, 1, 3), "u", 500, None),
        (3, 1, "day", DAY, dt.datetime(2024, 2, 1, 3), "u", 200, "{}"),
        (4, 2, "day", DAY, dt.datetime(2024, 2, 1, 2), "u", 200, "{}"),
        (4, 2, "day", DAY, dt.datetime(2024, 2, 1, 2), "u", 200, "{}"),
    ]
    chosen = latest_landings(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.snapshot_id for r in chosen.collect()) == [3, 4]
