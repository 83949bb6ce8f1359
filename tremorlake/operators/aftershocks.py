"""Which strong earthquake each event follows, in space and time.

The earth's surface is cut into cubes so small that any two places in one are within the
radius, and time into slots of a sixth of the window.  One to five slots after a strong
earthquake, every event of its cube lies within reach, so one best earthquake per cube and
slot stands for all the others there.  Only earthquakes that rank before that one are
compared event by event: near the radius, and at both ends of the window.  A region with
very many events thus costs one comparison or a few for each event, not one for each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.config import MS_PER_DAY, MS_PER_HOUR
from tremorlake.functions.sphere import EARTH_KM, chord_km, distance_km, position
from tremorlake.sources.storage import written

CUBES_PER_RADIUS = 1.75  # over the square root of 3, so that a cube's diagonal is within the radius
SLOTS_PER_WINDOW = 6


def link_to_mainshocks(events: DataFrame, threshold: float, radius_km: float, window_days: int) -> DataFrame:
    """``id``, ``mainshock_id`` and ``hours_after`` for every event.

    ``events`` has one row per ``id`` with ``mag``, ``time`` (epoch milliseconds),
    ``longitude`` and ``latitude``.  An event above ``threshold`` claims the weaker events
    that follow within the radius and the window.  Of several claims the one of the
    strongest, then earliest event counts, then that of the smallest id.  Events that
    nobody claims, and those with a null among these columns, have null results.
    """
    window = window_days * MS_PER_DAY
    slot_ms = window // SLOTS_PER_WINDOW
    chord = chord_km(radius_km)
    cube = chord / CUBES_PER_RADIUS
    axes = ("x", "y", "z")
    slot_of = lambda time: F.floor(time / F.lit(slot_ms))

    placed = events.dropna(subset=["mag", "time", "longitude", "latitude"]).withColumns(position())
    placed = placed.withColumns({f"c{k}": F.floor(F.col(k) / cube) for k in axes} | {"slot": slot_of(F.col("time"))})
    placed = written(placed, "aftershocks")
    # The smallest claim wins.
    strong = placed.filter(F.col("mag") > threshold).withColumn(
        "claim", F.struct((-F.col("mag")).alias("order"), F.col("time").alias("since"), F.col("id").alias("mainshock_id")))

    place = ["cx", "cy", "cz", "slot"]
    sure = (strong.groupBy(*place).agg(F.min("claim").alias("best"))
            .withColumn("slot", F.explode(F.sequence(F.col("slot") + 1, F.col("slot") + SLOTS_PER_WINDOW - 1)))
            .groupBy(*place).agg(F.min("best").alias("best")))

    near = strong.select("claim", *axes, *place, F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
    for k in axes:  # to all cubes that the radius reaches
        near = near.withColumn(f"c{k}", F.explode(F.sequence(F.col(f"c{k}") - 2, F.col(f"c{k}") + 2)))
    gaps = [F.greatest(F.col(f"c{k}") * cube - F.col(k), F.col(k) - (F.col(f"c{k}") + 1) * cube, F.lit(0.0)) for k in axes]
    centre = F.sqrt(sum(F.pow((F.col(f"c{k}") + 0.5) * cube, 2) for k in axes))
    near = near.filter((sum(gap * gap for gap in gaps) <= chord * chord * 1.0001) & (F.abs(centre - EARTH_KM) <= cube))
    near = near.withColumn("slot", F.explode(F.sequence("slot", slot_of(F.col("claim.since") + window)))).drop(*axes)
    better = near.join(sure, place, "left").filter(F.col("best").isNull() | (F.col("claim") < F.col("best"))).drop("best")

    weaker = lambda claim: F.col("mag") < -F.col(f"{claim}.order")
    after = F.col("time") - F.col("claim.since")
    compared = placed.join(better, place).filter(
        weaker("claim") & (after > 0) & (after <= window)
        & (distance_km(F.col("longitude"), F.col("latitude"), F.col("lon"), F.col("lat")) <= radius_km))
    claims = (placed.join(sure, place).filter(weaker("best")).select("id", F.col("best").alias("claim"))
              .union(compared.select("id", "claim")).groupBy("id").agg(F.min("claim").alias("claim")))
    return events.join(claims, "id", "left").select(
        "id", "claim.mainshock_id", ((F.col("time") - F.col("claim.since")) / MS_PER_HOUR).alias("hours_after"))
