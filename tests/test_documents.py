"""Feed document jobs against a plain-Python reading of the same landings."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

import feed_oracle as fo
from oracle import assert_same, normal, rows_of
from tremorlake.config import job_folder
from tremorlake.plans import documents as d

SCALES = ["sf001", "odd"]


def _reason(landing):
    body = landing["body"]
    if landing["http_status"] != 200:
        return "http_status"
    if body is None or not body.strip():
        return "empty_body"
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed_json"
    return None if isinstance(doc, dict) else "not_object"


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine(spark, request, scale):
    data = request.getfixturevalue(scale)
    want = []
    for landing in fo.landings(data):
        reason = _reason(landing)
        n = len(fo.features(landing)) if reason is None else None
        want.append((landing["snapshot_id"], reason is None, reason, n))
    assert rows_of(d.quarantine(spark, data)) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_explode_and_properties(spark, request, scale):
    data = request.getfixturevalue(scale)
    ids, props, floats, ints = [], [], [], []
    for landing in fo.landings(data):
        for pos, f in enumerate(fo.features(landing)):
            p = f.get("properties") or {}
            key = (landing["snapshot_id"], pos)
            ids.append(key + (f.get("id"),))
            props.append(key + (f.get("id"),) + tuple(
                fo.inum(p.get(k)) if k in ("time", "updated") else fo.text(p.get(k))
                for k in fo.PROPS))
            floats.append(key + tuple(fo.fnum(p.get(k)) for k in fo.FLOATS))
            ints.append(key + tuple(fo.inum(p.get(k)) for k in fo.INTS))
    assert rows_of(d.explode_features(spark, data)) == sorted(ids, key=repr)
    assert rows_of(d.project_properties(spark, data)) == sorted((normal(r) for r in props), key=repr)
    assert rows_of(d.cast_floats(spark, data)) == sorted((normal(r) for r in floats), key=repr)
    assert rows_of(d.cast_ints(spark, data)) == sorted(ints, key=repr)


def test_json_roundtrip_keeps_every_feature(spark, sf001):
    by_id = {l["snapshot_id"]: fo.features(l) for l in fo.landings(sf001) if fo.document(l) is not None}
    rows = d.json_roundtrip(spark, sf001).collect()
    assert {r.snapshot_id for r in rows} == set(by_id)
    for r in rows:
        assert "\n" not in r.text
        back = json.loads(r.text).get("features") or []
        want = by_id[r.snapshot_id]
        assert r.n_features == len(want) == len(back)
        for got, f in zip(back, want):
            assert got.get("id") == f.get("id")
            assert got.get("properties") == f.get("properties")
            assert (got.get("geometry") or {}).get("coordinates") == \
                (f.get("geometry") or {}).get("coordinates")


def test_run_partition(spark, sf001):
    for r in d.run_partition(spark, sf001).collect():
        day = r.run_date.strftime("%Y%m%d")
        assert r.partition == ("daily" + day if r.feed == "day" else day)


def _landable(data):
    best = {}
    for l in fo.landings(data):
        if l["http_status"] == 200 and l["body"] is not None:
            key = (l["source_id"], l["feed"], l["run_date"])
            rank = (l["fetched_at"], l["snapshot_id"])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, l)
    return [v[1] for v in best.values()]


def test_bronze_write_lands_one_line_per_run_date(spark, sf001):
    want = [(l["source_id"], l["feed"], l["run_date"], l["snapshot_id"],
             l["body"].replace("\r\n", " ").replace("\r", " ").replace("\n", " "))
            for l in _landable(sf001)]
    root = job_folder(spark, "bronze_test")
    first = rows_of(d.bronze_write(spark, sf001, root=root))
    assert first == sorted(want, key=repr)
    assert rows_of(d.bronze_write(spark, sf001, root=root)) == first


def test_bronze_read_lines_counts_features(spark, odd):
    want = []
    for l in _landable(odd):
        doc = fo.document(l)
        if doc is not None:
            want.append((l["source_id"], l["feed"], l["run_date"], len(doc.get("features") or [])))
    assert rows_of(d.bronze_read_lines(spark, odd)) == sorted(want, key=repr)


def test_bronze_read_document(spark, sf001):
    good = sorted(l["snapshot_id"] for l in fo.landings(sf001) if fo.document(l) is not None)
    first = next(l for l in fo.landings(sf001) if l["snapshot_id"] == good[0])
    want = [(i, f.get("id")) for i, f in enumerate(fo.features(first))]
    assert rows_of(d.bronze_read_document(spark, sf001)) == sorted(want, key=repr)


def test_bronze_read_document_rejects_a_bad_body(spark, sf001):
    bad = [l["snapshot_id"] for l in fo.landings(sf001) if fo.document(l) is None]
    if not bad:
        pytest.skip("no rejected landing at this scale")
    with pytest.raises(ValueError):
        d.bronze_read_document(spark, sf001, snapshot_id=bad[0])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", [(d.quarantine, d.QUARANTINE_SQL),
                                     (d.explode_features, d.EXPLODE_FEATURES_SQL),
                                     (d.cast_floats, d.CAST_FLOATS_SQL),
                                     (d.cast_ints, d.CAST_INTS_SQL),
                                     (d.bronze_write, d.BRONZE_WRITE_SQL),
                                     (d.bronze_read_lines, d.BRONZE_READ_LINES_SQL)],
                         ids=["quarantine", "explode_features", "cast_floats", "cast_ints",
                              "bronze_write", "bronze_read_lines"])
def test_documents_match_sql(spark, request, scale, job, sql):
    data = request.getfixturevalue(scale)
    assert_same(job(spark, data), data, sql)


def _drift(landings):
    """Counts per run date and property from a plain reading of the landings."""
    numeric = set(fo.FLOATS + fo.INTS + ("time", "updated"))
    features = {}
    for landing in landings:
        features.setdefault(landing["run_date"], []).extend(
            (f.get("properties") if isinstance(f, dict) else None) or {} for f in fo.features(landing))
    want = []
    for day, props in features.items():
        for name in {*fo.PROPS, *(n for p in props for n in p)} if props else ():
            values = [p[name] for p in props if p.get(name) is not None]
            want.append((day, name, name in fo.PROPS, sum(name not in p for p in props),
                         sum(name in p and p[name] is None for p in props), len(values),
                         sum(fo.fnum(v) is None for v in values) if name in numeric else 0))
    return sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_property_drift(spark, request, scale):
    data = request.getfixturevalue(scale)
    assert rows_of(d.property_drift(spark, data)) == _drift(fo.landings(data))


def test_property_drift_of_odd_features(spark, tmp_path):
    # Made-up documents: elements that are no features, repeated names, names of other case.
    day = dt.date(2024, 1, 2)
    bodies = ['{"features":[null, 5, {}, {"properties":null}, {"properties":{"mag":"x","mag":1,"Mag":true,"sig":" 1e2 ","gap":[1]}}]}',
              '{"features":[]}', '{"features":7}', '{"features":[{"properties":{"mag":null,"tz":true,"extra.name":null}}]}']
    rows = [(k, day, 200, body) for k, body in enumerate(bodies)]
    spark.createDataFrame([*rows, rows[0]], "snapshot_id long, run_date date, http_status int, body string").write.parquet(
        f"{tmp_path}/feed_snapshots.parquet")
    landings = [{"run_date": day, "http_status": 200, "body": body} for body in bodies if body != bodies[2]]
    assert rows_of(d.property_drift(spark, str(tmp_path))) == _drift(landings)


def test_features_that_are_no_objects_keep_their_rows(spark, tmp_path):
    # Made-up documents: features of every JSON type, and numbers spelled in their own way.
    bodies = ['{"features": [{"id": "a", "properties": {"mag": 2.310, "time": 5}}, 5, null, "x", [1], {"id": 7.0, "properties": 3}]}',
              '{"features": {"id": "b"}}', '{"features": []}']
    (spark.createDataFrame([(k, 200, body) for k, body in enumerate(bodies)], "snapshot_id bigint, http_status int, body string")
     .write.parquet(str(tmp_path / "feed_snapshots.parquet")))
    exploded = d.explode_features(spark, str(tmp_path))
    lifted = d.project_properties(spark, str(tmp_path))
    assert rows_of(lifted.select("snapshot_id", "pos")) == rows_of(exploded.select("snapshot_id", "pos")) == [(0, k) for k in range(6)]
    assert rows_of(lifted.where("id is not null").select("pos", "id", "mag", "time")) == [(0, "a", "2.310", 5), (5, "7.0", None, None)]


def test_only_features_beside_odd_ones_are_written_again(spark, tmp_path, monkeypatch):
    # Made-up documents: plain ones, and one that holds elements which are no features, a text that looks like one among them.
    plain = '{"features": [{"id": "a", "properties": {"mag": 2.310}}, null, {"id": "b", "properties": 3}]}'
    odd = '{"features": [5], "features": [{"id": "c", "properties": {"mag": 1.0}}, "{\\"id\\": \\"d\\"}", 5]}'
    for name, bodies in {"plain": [plain], "both": [plain, odd]}.items():
        (spark.createDataFrame([(k, 200, body) for k, body in enumerate(bodies)], "snapshot_id bigint, http_status int, body string")
         .write.parquet(f"{tmp_path}/{name}/feed_snapshots.parquet"))
    want = [(0, 0, "a", "2.310"), (0, 1, None, None), (0, 2, "b", None), (1, 0, "c", "1.0"), (1, 1, "d", None), (1, 2, None, None)]
    for name, rows in {"plain": want[:3], "both": want}.items():
        job = f"{tmp_path}/{name}/job"
        monkeypatch.setattr(d, "job_folder", lambda *_, job=job: job)
        assert rows_of(d.project_properties(spark, f"{tmp_path}/{name}").select("snapshot_id", "pos", "id", "mag")) == rows_of(spark.createDataFrame(
            rows, "snapshot_id bigint, pos int, id string, mag string"))
        assert os.path.exists(f"{job}/features") == (name == "both")
    assert spark.read.text(f"{tmp_path}/both/job/features").count() == 3
