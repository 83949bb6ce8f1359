"""Compatibility storage layouts and the enrichment step, from typed event rows.

Input rows have the delivered-feature columns (epoch-millisecond ``time`` and
``updated``, a ``coordinates`` array).  Each layout is one ``select`` of casts, so
Catalyst folds it into the scan's projection.

- layout A: a flat silver and gold layout (29 columns, single-precision measures,
  ``tz`` as text, times as UTC text, suffix regions, a load timestamp);
- layout B: the staged load's projected silver (27 columns, floored UTC text, null
  place and times stored as ``'None'``, split regions);
- layout C: the staged load's place-first gold (29 columns, doubles, ``title`` always
  null, the load's UTC date as text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.functions.region import area_split, area_suffix
from tremorlake.functions.times import (
    epoch_to_local_text,
    epoch_to_utc_text,
    instant_literal,
    utc_date_text_literal,
)
from tremorlake.operators.features import geometry_struct
from tremorlake.schemas import LAYOUT_A_DDL, LAYOUT_B_DDL, LAYOUT_C_DDL, column_names

NONE_TEXT = "None"


def _none_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(NONE_TEXT))


def stringify_nulls(df: DataFrame) -> DataFrame:
    """``id``, then place and both times as text, with nulls written as ``'None'``."""
    return df.select(
        "id",
        _none_if_null(F.col("place")).alias("place"),
        _none_if_null(epoch_to_utc_text("time")).alias("time"),
        _none_if_null(epoch_to_utc_text("updated")).alias("updated_time"),
    )


def enrich_events(df: DataFrame, as_of=None) -> DataFrame:
    """Region, load stamp and text times; one output row per input row."""
    return df.select(
        "id", "place",
        area_suffix("place").alias("area"),
        epoch_to_local_text("time", "UTC").alias("time"),
        epoch_to_local_text("updated", "UTC").alias("updated"),
        instant_literal(as_of).alias("insert_date"),
    )


def _select_layout(df: DataFrame, ddl: str, derived: dict[str, Column]) -> DataFrame:
    schema = T.StructType.fromDDL(ddl)
    cols = []
    for field in schema.fields:
        expr = derived.get(field.name, F.col(field.name) if field.name in df.columns else F.lit(None))
        cols.append(expr.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform_layout_a(df: DataFrame, as_of=None) -> DataFrame:
    """The flat 29-column layout A."""
    return _select_layout(df, LAYOUT_A_DDL, {
        "time": epoch_to_local_text("time", "UTC"),
        "updated": epoch_to_local_text("updated", "UTC"),
        "tz": F.col("tz").cast("string"),
        "geometry": geometry_struct("coordinates", "float"),
        "area": area_suffix("place"),
        "insert_date": instant_literal(as_of),
    })


def _second_path_common() -> dict[str, Column]:
    return {
        "place": _none_if_null(F.col("place")),
        "time": _none_if_null(epoch_to_utc_text("time")),
        "updated_time": _none_if_null(epoch_to_utc_text("updated")),
        "area": area_split(F.col("place")),
    }


def conform_layout_b(df: DataFrame, measure_type: str = "float") -> DataFrame:
    """The staged load's 27-column projected silver layout B.

    ``measure_type='double'`` keeps the six measures and the coordinates at full
    precision, for a silver stage whose gold is written in doubles.
    """
    derived = _second_path_common()
    derived["geometry"] = geometry_struct("coordinates", measure_type)
    ddl = LAYOUT_B_DDL if measure_type == "float" else LAYOUT_B_DDL.replace("FLOAT", "DOUBLE")
    return _select_layout(df, ddl, derived)


def conform_layout_c(df: DataFrame, as_of=None) -> DataFrame:
    """The staged load's 29-column place-first gold layout C.

    Accepts either typed rows or rows already in layout B (the staged load reads its
    silver back and finishes here).
    """
    if "updated_time" in df.columns:
        derived = {
            "geometry": F.col("geometry").cast("struct<longitude:double,latitude:double,depth:double>"),
        }
    else:
        derived = _second_path_common()
        derived["geometry"] = geometry_struct("coordinates", "double")
    derived["title"] = F.lit(None).cast("string")
    derived["insert_date"] = utc_date_text_literal(as_of)
    return _select_layout(df, LAYOUT_C_DDL, derived)


LAYOUT_A_COLUMNS = column_names(LAYOUT_A_DDL)
LAYOUT_B_COLUMNS = column_names(LAYOUT_B_DDL)
LAYOUT_C_COLUMNS = column_names(LAYOUT_C_DDL)
