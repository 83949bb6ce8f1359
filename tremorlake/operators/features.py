"""From exploded feed features to typed and canonical event rows.

The typed layout has the same columns and types as the delivered-feature table
(``quake_features``), so every later step -- canonical table, compatibility layouts,
latest revision -- is written once and serves both parsed documents and that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.numeric import lenient_double, lenient_long
from tremorlake.functions.region import area
from tremorlake.functions.times import epoch_ms_to_timestamp, instant_literal, utc_date_of_epoch_ms
from tremorlake.schemas import (
    EPOCH_PROPERTIES,
    FLOAT_PROPERTIES,
    INT_PROPERTIES,
    PROPERTY_NAMES,
    column_names,
    CANONICAL_DDL,
)


def _prop(name: str, feature: str = "feature") -> Column:
    return F.col(f"{feature}.properties.`{name}`")


def property_text(exploded: DataFrame, keep: tuple[str, ...] = ("snapshot_id", "pos")) -> DataFrame:
    """Lift the 26 properties to columns, unparsed.

    ``time`` and ``updated`` become integer epoch milliseconds; every other property
    is text, numbers spelled as in the document.  Missing properties give null and
    unknown ones are dropped.
    """
    cols = [F.col("feature.id").alias("id")]
    for name in PROPERTY_NAMES:
        if name in EPOCH_PROPERTIES:
            cols.append(lenient_long(_prop(name)).alias(name))
        else:
            cols.append(_prop(name).alias(name))
    return exploded.select(*keep, *cols)


def typed_feature_columns(feature: str = "feature") -> list[Column]:
    """Typed columns of a parsed feature, in the delivered-feature table's order."""
    cols = [F.col(f"{feature}.id").alias("id")]
    for name in PROPERTY_NAMES:
        raw = _prop(name, feature)
        if name in FLOAT_PROPERTIES:
            cols.append(lenient_double(raw).alias(name))
        elif name in INT_PROPERTIES or name in EPOCH_PROPERTIES:
            cols.append(lenient_long(raw).alias(name))
        else:
            cols.append(raw.alias(name))
    coords = F.transform(F.col(f"{feature}.geometry.coordinates"), lambda c: lenient_double(c))
    cols.append(coords.alias("coordinates"))
    return cols


def typed_features(exploded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Exploded features as typed rows (``keep`` columns first)."""
    return exploded.select(*keep, *typed_feature_columns())


def geometry_struct(coordinates: Column | str = "coordinates", as_type: str = "double") -> Column:
    """``{longitude, latitude, depth}`` from coordinates 0, 1, 2; absent elements give null."""
    c = F.col(coordinates) if isinstance(coordinates, str) else coordinates
    return F.struct(
        F.get(c, 0).cast(as_type).alias("longitude"),
        F.get(c, 1).cast(as_type).alias("latitude"),
        F.get(c, 2).cast(as_type).alias("depth"),
    )


def geometry_flat(df: DataFrame, coordinates: str = "coordinates") -> DataFrame:
    """Replace the coordinate array by top-level ``longitude``, ``latitude``, ``depth``."""
    c = F.col(coordinates)
    return df.withColumns({
        "longitude": F.get(c, 0), "latitude": F.get(c, 1), "depth": F.get(c, 2),
    }).drop(coordinates)


CANONICAL_COLUMNS = column_names(CANONICAL_DDL)


def to_canonical(typed: DataFrame, as_of=None, area_mode: str = "suffix",
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """The canonical 31-column event table from typed feature rows.

    Times become UTC instants (milliseconds kept), ``geometry`` a struct of three
    doubles, ``area`` the region by ``area_mode``, ``insert_date`` the one load instant
    ``as_of``, and ``date`` the UTC date of the event time.  ``extra`` columns are kept
    after the canonical ones.
    """
    derived = {
        "time": epoch_ms_to_timestamp("time"),
        "updated": epoch_ms_to_timestamp("updated"),
        "geometry": geometry_struct("coordinates"),
        "area": area("place", area_mode),
        "insert_date": instant_literal(as_of),
        "date": utc_date_of_epoch_ms("time"),
    }
    cols = [derived[c].alias(c) if c in derived else F.col(c) for c in CANONICAL_COLUMNS]
    return typed.select(*cols, *extra)
