"""Earthquake swarms: events crowded together in space and time.

The earth is cut into cubes so small that any two places in one are within the radius, and
time into slots of one window.  All events of such a cell are neighbours, so a cell with
enough events needs no comparison, and the core events of a cell always share a swarm.
Swarms are then the connected cells.  Whether two full cells touch is decided on ever
smaller boxes around their events, never by comparing all events of both.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.config import MS_PER_HOUR
from tremorlake.functions.sphere import chord_km, distance_km, position
from tremorlake.operators.components import connected_components
from tremorlake.sources.storage import written

CUBES_PER_RADIUS = 1.75  # over the square root of 3, so that a cube's diagonal is within the radius
FEW_PAIRS = 1024  # pairs of events in two boxes that are compared one by one instead of splitting the boxes
FINEST = 24  # times that boxes are halved at most
ROUNDING = 1e-9  # relative error allowed for when boxes decide
AXES = ("x", "y", "z", "time")
REACH = {"x": 2, "y": 2, "z": 2, "time": 1}  # cells between neighbours at most, along each axis
BLOCK = {"x": 16, "y": 16, "z": 16, "time": 8}  # cells of a block along each axis
GROUP_CELLS = 1 << 14  # cells whose surroundings are searched together


def _box(cube: float, slot: float, halvings: int = 0) -> Column:
    """The box of an event when the sides of cells are halved so many times."""
    sides = dict.fromkeys(AXES, cube / 2 ** halvings) | {"time": slot / 2 ** halvings}
    return F.struct(*(F.floor(F.col(k) / F.lit(sides[k])).alias(k) for k in AXES))


def _pairs_in_reach(cells: pa.Table, min_events: int) -> pa.Table:
    """Pairs of neighbouring cells within blocks, of which the first is ``own`` and has ``min_events`` around it."""
    blocks = np.stack([cells[f"block_{k}"].to_numpy() for k in AXES], axis=1)
    block = np.unique(blocks, axis=0, return_inverse=True)[1].reshape(-1)
    place, strides = block.astype(np.int64), {}
    for i, k in enumerate(AXES):
        width = BLOCK[k] + 2 * REACH[k]
        place = place * width + cells[k].to_numpy() - blocks[:, i] * BLOCK[k] + REACH[k]
        strides = {axis: stride * width for axis, stride in strides.items()} | {k: 1}
    order = np.argsort(place)
    place, own = place[order], np.flatnonzero(cells["own"].to_numpy(zero_copy_only=False)[order])
    upto = np.concatenate([[0], np.cumsum(cells["n"].to_numpy()[order])])
    # Slots of time are innermost, so those in reach of a place lie side by side.
    steps = [sum(strides[k] * d for k, d in zip(AXES, by)) for by in product(*(range(-REACH[k], REACH[k] + 1) for k in AXES[:3]))]
    span = lambda at, step: (np.searchsorted(place, at + step - REACH["time"]), np.searchsorted(place, at + step + REACH["time"], "right"))
    around = np.zeros(len(own), np.int64)
    for step in steps:
        low, high = span(place[own], step)
        around += upto[high] - upto[low]
    own = own[around >= min_events]
    one, two = [own[:0]], [own[:0]]
    for step in steps:
        low, high = span(place[own], step)
        for k in range(2 * REACH["time"] + 1):
            found = low + k < high
            one.append(own[found])
            two.append((low + k)[found])
    sides = {"": cells.take(order[np.concatenate(one)]), "other_": cells.take(order[np.concatenate(two)])}
    return pa.table({f"{side}{c}": rows[c] for side, rows in sides.items() for c in (*AXES, "n")})


def _cells_in_reach(cells: DataFrame, min_events: int) -> DataFrame:
    """``cell, n, other, n_other`` for all pairs of cells that may hold neighbours, each with itself too.

    ``cell`` is only one with at least ``min_events`` events around it; others hold no core event.
    Cells meet in blocks of space and time.  Only those near a border are copied to the next
    block, so what is shuffled does not depend on how many neighbours a cell could have.
    """
    groups = 1 + cells.count() // GROUP_CELLS
    dealt = cells.select("cell.*", "n")
    for k in AXES:
        block = lambda by, k=k: F.floor((F.col(k) + by) / BLOCK[k])
        dealt = dealt.withColumn(f"block_{k}", F.explode(F.sequence(block(-REACH[k]), block(REACH[k]))))
    own = reduce(lambda a, b: a & b, (F.col(f"block_{k}") == F.floor(F.col(k) / BLOCK[k]) for k in AXES))
    group = F.pmod(F.xxhash64(*(f"block_{k}" for k in AXES)), F.lit(groups))
    schema = ", ".join(f"{side}{c} long" for side in ("", "other_") for c in (*AXES, "n"))
    pairs = dealt.withColumns({"own": own, "group": group}).groupBy("group").applyInArrow(
        lambda rows: _pairs_in_reach(rows, min_events), schema)
    cell = lambda side: F.struct(*(F.col(f"{side}{k}").alias(k) for k in AXES))
    return pairs.select(cell("").alias("cell"), "n", cell("other_").alias("other"), F.col("other_n").alias("n_other"))


def _neighbours(events: DataFrame, near: DataFrame, others: DataFrame, radius_km: float, window: int) -> DataFrame:
    """Each of ``events`` beside those of ``others`` (columns ``o_*``) within radius and window."""
    others = others.select(*(F.col(c).alias(f"o_{c}") for c in others.columns))
    return (events.join(near.select("cell", "other"), "cell").join(others, F.col("other") == F.col("o_cell"))
            .filter(_within(radius_km, window, "", "o_")))


def _within(radius_km: float, window: int, a: str, b: str) -> Column:
    return ((F.abs(F.col(f"{a}time") - F.col(f"{b}time")) <= window)
            & (distance_km(*(F.col(p + c) for p in (a, b) for c in ("longitude", "latitude"))) <= radius_km))


def _touching(core: DataFrame, pairs: DataFrame, cube: float, radius_km: float, window: int) -> DataFrame:
    """Those ``pairs`` (``a, b``: names; ``box_a, box_b``: cells) in which two core events are neighbours."""
    limit = chord_km(radius_km) ** 2
    core = core.select("longitude", "latitude", *AXES).distinct()
    found = []
    for halvings in range(FINEST + 1):
        placed = core.withColumn("box", _box(cube, window, halvings))
        boxes = placed.groupBy("box").agg(F.count("*").alias("n"), *(
            f(k).alias(f"{name}_{k}") for k in AXES for name, f in (("min", F.min), ("max", F.max))))
        for side in "ab":
            own = boxes.select(*(F.col(c).alias(f"{side}_{c}") for c in boxes.columns))
            outer = F.struct(*(F.shiftright(F.col(f"{side}_box.{k}"), int(halvings > 0)).alias(k) for k in AXES))
            pairs = pairs.join(own, F.col(f"box_{side}") == outer).drop(f"box_{side}").withColumnRenamed(f"{side}_box", f"box_{side}")
        gap = lambda k, low, high: F.greatest(F.col(f"a_{low}_{k}") - F.col(f"b_{high}_{k}"), F.col(f"b_{low}_{k}") - F.col(f"a_{high}_{k}"))
        least = {k: F.greatest(gap(k, "min", "max"), F.lit(0)) for k in AXES}
        most = {k: gap(k, "max", "min") for k in AXES}
        squared = lambda gaps: sum(gaps[k] * gaps[k] for k in AXES[:3])
        judged = written(
            pairs.filter((squared(least) <= limit * (1 + ROUNDING)) & (least["time"] <= window))
            .select("a", "b", "box_a", "box_b", (F.col("a_n") * F.col("b_n")).alias("work"),
                    ((squared(most) <= limit * (1 - ROUNDING)) & (most["time"] <= window)).alias("sure")), "swarm-boxes")
        sure = judged.filter("sure").select("a", "b").distinct()
        unsure = judged.join(sure, ["a", "b"], "left_anti")
        small = F.lit(halvings == FINEST) | (F.col("work") <= FEW_PAIRS)
        one, two = (placed.select(F.col("box").alias(f"box_{s}"), *(F.col(c).alias(f"{s}_{c}") for c in ("longitude", "latitude", "time")))
                    for s in "ab")
        compared = unsure.filter(small).join(one, "box_a").join(two, "box_b").filter(_within(radius_km, window, "a_", "b_"))
        found.append(written(sure.union(compared.select("a", "b").distinct()), "swarm-links"))
        pairs = unsure.filter(~small).join(found[-1], ["a", "b"], "left_anti").select("a", "b", "box_a", "box_b")
        if pairs.isEmpty():
            break
    return reduce(DataFrame.union, found)


def find_swarms(events: DataFrame, radius_km: float, window_hours: int, min_events: int) -> DataFrame:
    """``id``, ``swarm_id`` and ``is_core`` of every event in a swarm.

    ``events`` has one row per ``id`` with ``time`` (epoch milliseconds), ``longitude`` and
    ``latitude``; those with a null among them are in no swarm.  An event with at least
    ``min_events`` neighbours, itself included, is a core event.  Neighbouring core events
    share a swarm, named by its smallest core id.  Other neighbours of core events join
    their swarm, or the one with the smallest name.
    """
    window = window_hours * MS_PER_HOUR
    cube = chord_km(radius_km) / CUBES_PER_RADIUS
    placed = events.select("id", "time", "longitude", "latitude").dropna().withColumns(position())
    placed = written(placed.withColumn("cell", _box(cube, window)), "swarm-events")
    cells = written(placed.groupBy("cell").agg(F.count("*").alias("n")), "swarm-cells")
    near = written(_cells_in_reach(cells, min_events), "swarm-surroundings")

    # Cells with few events, but enough around them to hold a core event.
    itself = near.filter(F.col("cell") == F.col("other"))
    full, around = itself.filter(F.col("n") >= min_events).select("cell"), itself.filter(F.col("n") < min_events).select("cell")
    unclear = placed.join(around, "cell", "left_semi")
    crowded = (_neighbours(unclear, near, placed, radius_km, window).groupBy("id").count()
               .filter(F.col("count") >= min_events).select("id"))
    core = written(placed.join(full, "cell", "left_semi").unionByName(unclear.join(crowded, "id", "left_semi")), "swarm-cores")

    named = written(core.groupBy("cell").agg(F.min("id").alias("name")), "swarm-names")
    pairs = (near.filter(F.col("cell") < F.col("other")).select(F.col("cell").alias("box_a"), F.col("other").alias("box_b"))
             .join(named.select(F.col("cell").alias("box_a"), F.col("name").alias("a")), "box_a")
             .join(named.select(F.col("cell").alias("box_b"), F.col("name").alias("b")), "box_b"))
    reached = connected_components(_touching(core, pairs, cube, radius_km, window))
    swarms = named.join(reached, F.col("name") == F.col("node"), "left").select("cell", F.coalesce("component", "name").alias("swarm_id"))
    members = written(core.join(swarms, "cell"), "swarm-members")

    edge = (near.filter(F.col("n_other") < min_events).join(named, "cell", "left_semi")
            .select(F.col("other").alias("cell"), F.col("cell").alias("other")))
    beside = (_neighbours(placed, edge, members, radius_km, window).groupBy("id").agg(F.min("o_swarm_id"), F.lit(False))
              .join(core, "id", "left_anti"))
    return members.select("id", "swarm_id", F.lit(True).alias("is_core")).union(beside)
