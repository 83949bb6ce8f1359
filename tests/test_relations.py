"""Event aliases and aftershocks against SQL over the same tables and on small made-up events."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from tremorlake.functions.sphere import distance_km
from tremorlake.operators.aftershocks import link_to_mainshocks
from tremorlake.operators.components import connected_components
from tremorlake.operators.swarms import _cells_in_reach, find_swarms
from tremorlake.plans import relations

EVENT = "id string, mag double, time long, longitude double, latitude double"
DAY = 86_400_000


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (relations.event_aliases, relations.EVENT_ALIASES_SQL),
    (relations.link_aftershocks, relations.LINK_AFTERSHOCKS_SQL),
    (relations.swarms, relations.SWARMS_SQL),
], ids=["event_aliases", "link_aftershocks", "swarms"])
def test_relations_match_sql(spark, request, scale, job, sql):
    data = request.getfixturevalue(scale)
    assert_same(job(spark, data), data, sql)


def test_names_are_joined_through_other_events(spark, tmp_path):
    rows = [("b", ",b, a ,"), ("c", "b,,c"), ("d", None), ("B", "  "), ("d", "d"), (None, "x,y"), ("e", "x\t,e")]
    spark.createDataFrame(rows, "id string, ids string").write.parquet(f"{tmp_path}/quake_features.parquet")
    got = {r.alias: (r.event_id, r.n_aliases) for r in relations.event_aliases(spark, str(tmp_path)).collect()}
    assert got == {"a": ("b", 3), "b": ("b", 3), "c": ("b", 3), "d": ("d", 1), "B": ("B", 1),
                   "x": ("e", 3), "y": ("e", 3), "e": ("e", 3)}


def test_aftershocks_equal_all_pairs(spark):
    rng = random.Random(7)
    rows = []
    for lon, lat in ((10.0, 45.0), (179.9, -17.0), (-120.0, 89.8), (0.0, -90.0)):  # also across 180 degrees and at the poles
        for _ in range(250):
            east = (lon + rng.uniform(-0.7, 0.7) / max(0.01, abs(1 - abs(lat) / 90)) + 180) % 360 - 180
            rows.append((f"e{len(rows)}", round(rng.expovariate(0.5) + 1, 1), int(rng.uniform(0, 80) * DAY), east,
                         max(-90.0, min(90.0, lat + rng.uniform(-0.5, 0.5)))))
    rows += [("early", 9.0, 100 * DAY, 60.0, 0.0), ("last", 3.0, 130 * DAY, 60.0, 0.0), ("late", 3.0, 130 * DAY + 1, 60.0, 0.0),
             ("same time", 3.0, 100 * DAY, 60.0, 0.0), ("equal", 9.0, 101 * DAY, 60.0, 0.0),
             ("no place", 3.0, 101 * DAY, None, 0.0), ("no mag", None, 101 * DAY, 60.0, 0.0)]
    events = spark.createDataFrame(rows, EVENT)
    e, m = events.alias("e"), events.filter("mag > 5").alias("m")
    far = distance_km(F.col("e.longitude"), F.col("e.latitude"), F.col("m.longitude"), F.col("m.latitude"))
    pairs = e.join(m, (F.col("e.mag") < F.col("m.mag")) & (F.col("e.time") > F.col("m.time"))
                   & (F.col("e.time") - F.col("m.time") <= 30 * DAY) & (far <= 50))
    best = pairs.groupBy("e.id").agg(F.min(F.struct(-F.col("m.mag"), F.col("m.time"), F.col("m.id").alias("m"))).alias("c"))
    want = dict.fromkeys((r[0] for r in rows)) | {r["id"]: r["c"]["m"] for r in best.collect()}
    got = link_to_mainshocks(events, 5.0, 50.0, 30).collect()
    assert len(got) == len(rows) and {r.id: r.mainshock_id for r in got} == want
    assert sum(x is not None for x in want.values()) > 200
    assert {r.id: r.hours_after for r in got}["last"] == 720.0 and want["late"] == "equal" and want["equal"] is None
    assert link_to_mainshocks(events.limit(0), 5.0, 50.0, 30).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(chain.union(spark.createDataFrame([(-5, 100), (7, 7)], "a long, b long"))).collect()
    assert {r.node: r.component for r in got} == {k: 1 for k in range(1, 61)} | {-5: -5, 100: -5}


def _swarms_by_all_pairs(rows, radius_km, window, min_events):
    """``(swarm, is core)`` of each id, comparing every event with every other."""
    ids, place = [r[0] for r in rows], np.radians([r[3:5] for r in rows])
    lon, lat = place.T
    h = (np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2)
    time = np.array([r[2] for r in rows])
    near = (2 * 6371 * np.arcsin(np.sqrt(np.minimum(h, 1))) <= radius_km) & (abs(time[:, None] - time) <= window)
    core = near.sum(axis=1) >= min_events
    swarm = {k: ids[k] for k in np.flatnonzero(core)}
    while (lower := {k: min(swarm[j] for j in np.flatnonzero(near[k] & core)) for k in swarm}) != swarm:
        swarm = lower
    beside = {ids[k]: (min(swarm[j] for j in np.flatnonzero(near[k] & core)), False)
              for k in np.flatnonzero(~core & (near & core).any(axis=1))}
    return {ids[k]: (name, True) for k, name in swarm.items()} | beside


def test_only_surroundings_that_may_hold_a_swarm_are_paired(spark, monkeypatch):
    monkeypatch.setattr("tremorlake.operators.swarms.GROUP_CELLS", 100)
    rng = random.Random(4)
    crowd = {tuple(rng.randint(-20, 20) for _ in range(3)) + (rng.randint(-3, 3),): rng.randint(1, 4) for _ in range(3000)}
    alone = {(1000 + 5 * k, -k, k, 7 * k): 9 for k in range(500)}
    cells = spark.createDataFrame([(c, n) for c, n in (crowd | alone).items()], "cell struct<x long, y long, z long, time long>, n long")
    got = {(tuple(r.cell), r.n, tuple(r.other), r.n_other) for r in _cells_in_reach(cells, 10).collect()}
    near = lambda a, b: all(abs(x - y) <= reach for x, y, reach in zip(a, b, (2, 2, 2, 1)))
    around = {a: [b for b in crowd if near(a, b)] for a in crowd}
    assert got == {(a, crowd[a], b, crowd[b]) for a, others in around.items() if sum(crowd[b] for b in others) >= 10 for b in others}
    assert len(got) > 1000


@pytest.mark.parametrize("few_pairs", [1024, 4])  # the smaller one splits boxes many times
def test_swarms_equal_all_pairs(spark, monkeypatch, few_pairs):
    monkeypatch.setattr("tremorlake.operators.swarms.FEW_PAIRS", few_pairs)
    rng = random.Random(11)
    rows = []
    for lon, lat in ((10.0, 45.0), (180.0, -17.0), (-120.0, 89.95), (0.0, -90.0)):  # also across 180 degrees and at the poles
        for start, size, spread, days in ((0, 150, 0.3, 4), (9, 60, 0.03, 3), (20, 40, 0.0, 6)):
            for _ in range(size):
                east = lon + rng.gauss(0, spread) / max(0.01, 1 - abs(lat) / 90)
                rows.append((f"e{rng.random()}", 1.0, int((start + rng.uniform(0, days)) * DAY), (east + 180) % 360 - 180,
                             max(-90.0, min(90.0, lat + rng.gauss(0, spread)))))
    want = _swarms_by_all_pairs(rows, 10.0, DAY, 10)
    odd = [("no place", 1.0, DAY, None, 45.0), ("no time", 1.0, None, 10.0, 45.0)]
    events = spark.createDataFrame(rows + odd, EVENT)
    got = find_swarms(events, 10.0, 24, 10).collect()
    assert {r.id: (r.swarm_id, r.is_core) for r in got} == want and len(got) == len(want)
    assert {core for _, core in want.values()} == {True, False} and len({s for s, _ in want.values()}) > 4
    assert find_swarms(events.limit(0), 10.0, 24, 10).count() == 0
