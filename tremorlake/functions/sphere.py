"""Places on the earth, taken as a sphere."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def distance_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance of two places in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def position() -> dict[str, Column]:
    """Kilometres from the earth's centre along three axes, from ``longitude`` and ``latitude``."""
    lon, lat = F.radians("longitude"), F.radians("latitude")
    return {"x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon), "z": EARTH_KM * F.sin(lat)}


def chord_km(arc_km: float) -> float:
    """The straight line between two places that are ``arc_km`` apart on the surface."""
    return 2 * EARTH_KM * math.sin(arc_km / (2 * EARTH_KM))
