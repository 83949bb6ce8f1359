"""Row-level transforms: SQL comparisons and literal edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oracle import assert_same, rows_of
from tremorlake.functions import numeric, region, times
from tremorlake.plans import transforms as t
from tremorlake.operators import layouts
from tremorlake.schemas import LAYOUT_A_DDL, LAYOUT_B_DDL, LAYOUT_C_DDL, QUAKE_FEATURES_DDL

CASES = [
    (t.area_suffix, t.AREA_SUFFIX_SQL),
    (t.area_split, t.AREA_SPLIT_SQL),
    (t.area_clean, t.AREA_CLEAN_SQL),
    (t.epoch_to_local_text, t.EPOCH_TO_LOCAL_TEXT_SQL),
    (t.epoch_to_utc_text, t.EPOCH_TO_UTC_TEXT_SQL),
    (t.event_date, t.EVENT_DATE_SQL),
    (t.event_day_text, t.EVENT_DAY_TEXT_SQL),
    (t.parse_date_pattern, t.PARSE_DATE_PATTERN_SQL),
    (t.stamp_insert_time, t.STAMP_INSERT_TIME_SQL),
    (t.stamp_insert_date, t.STAMP_INSERT_DATE_SQL),
    (t.geometry_struct, t.GEOMETRY_STRUCT_SQL),
    (t.geometry_flat, t.GEOMETRY_FLAT_SQL),
    (t.stringify_nulls, t.STRINGIFY_NULLS_SQL),
    (t.enrich_events, t.ENRICH_EVENTS_SQL),
    (t.conform_canonical, t.CONFORM_CANONICAL_SQL),
    (t.conform_layout_a, t.CONFORM_LAYOUT_A_SQL),
    (t.conform_layout_b, t.CONFORM_LAYOUT_B_SQL),
    (t.conform_layout_c, t.CONFORM_LAYOUT_C_SQL),
    (t.latest_revision, t.LATEST_REVISION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


# Made-up place texts for the test, each with its region by the suffix, split and
# clean rules.
PLACES = [
    ("10 km NE of Anza, CA", "Anza, CA", "Anza, CA", "Anza, CA"),
    ("Fiji region", "ji region", "Unknown", "Fiji region"),
    ("Gulf of Alaska", "Alaska", "Alaska", "Gulf of Alaska"),
    ("off the coast of Oregon", " the coast of Oregon", "f the coast", "off the coast of Oregon"),
    ("5 km N of Isle of Palms, SC", "Isle of Palms, SC", "Isle", "Isle of Palms, SC"),
    ("12 km S of Sofia, Bulgaria", "Sofia, Bulgaria", "S", "Sofia, Bulgaria"),
    ("North OF Town", "rth OF Town", "Unknown", "North OF Town"),
    ("west of", "", "", "west of"),
    ("", "", "Unknown", "Unknown"),
    (None, None, "Unknown", "Unknown"),
    ("  7.5 km WSW of Añasco, PR  ", "Añasco, PR  ", "Añasco, PR", "Añasco, PR"),
]


def test_region_rules(spark):
    df = spark.createDataFrame([(p[0],) for p in PLACES], "place string")
    got = rows_of(df.select("place", region.area_suffix("place"), region.area_split("place"),
                            region.area_clean("place")))
    assert got == sorted(PLACES, key=repr)


EPOCHS = [
    (0, "1970-01-01 00:00:00", "1970-01-01 00:00:00"),
    (1704067199999, "2023-12-31 23:59:59", "2023-12-31 23:59:59"),
    (1710037800000, "2024-03-10 02:30:00", "2024-03-10 02:30:00"),
    (-1500, "1969-12-31 23:59:59", "1969-12-31 23:59:58"),
    (None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_epoch_text_ignores_the_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(e[0],) for e in EPOCHS], "ms bigint")
        got = rows_of(df.select("ms", times.epoch_to_local_text("ms"), times.epoch_to_utc_text("ms")))
        dates = rows_of(df.select(times.utc_date_of_epoch_ms("ms").cast("string")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == sorted(EPOCHS, key=repr)
    assert dates == sorted([(None,), ("1970-01-01",), ("2023-12-31",), ("2024-03-10",),
                            ("1969-12-31",)], key=repr)


def test_local_text_in_another_zone(spark):
    df = spark.createDataFrame([(1710037800000,)], "ms bigint")
    assert df.select(times.epoch_to_local_text("ms", "America/New_York")).first()[0] == \
        "2024-03-09 21:30:00"


TEXTS = [
    ("2024-11-13 01:02:03", "2024-11-13", "2024-11-13", "2024-11-13", "2024-11-13 01:02:03"),
    ("2024-11-13T01:02:03+05:30", "2024-11-13", "2024-11-13", "2024-11-13", "2024-11-13 01:02:03"),
    ("None", None, "None", None, None),
]


def test_time_text_parsers(spark):
    df = spark.createDataFrame([(x[0],) for x in TEXTS], "t string")
    got = rows_of(df.select(
        "t",
        times.event_date("t").cast("string"),
        times.event_day_text("t"),
        times.parse_date_pattern(times.event_day_text("t")).cast("string"),
        times.parse_iso_naive("t").cast("string"),
    ))
    assert got == sorted(TEXTS, key=repr)


COERCIONS = [
    ("3", 3.0, 3), ("-3.7", -3.7, -3), ("abc", None, None), (None, None, None),
    ("12.0", 12.0, 12), ("n/a", None, None), ("", None, None), ("-", None, None),
    ("1e3", 1000.0, 1000), (" 2.5 ", 2.5, 2), ("NaN", None, None), ("true", None, None),
]


def test_lenient_numbers(spark):
    df = spark.createDataFrame([(c[0],) for c in COERCIONS], "v string")
    got = rows_of(df.select("v", numeric.lenient_double("v"), numeric.lenient_long("v")))
    assert got == sorted(COERCIONS, key=repr)


def test_number_text_matches_the_document_spelling(spark):
    java = ["5.0E-4", "1.23E-4", "1.0E-5", "1.5E-5", "1.2345678E7", "1.0E16", "2.31", "12.0",
            "-5.0E-4", "abc", None, "9.99E-4"]
    df = spark.createDataFrame([(v,) for v in java], "v string")
    got = dict(df.select("v", numeric.json_number_text("v").alias("o")).collect())
    for v in java:
        want = repr(float(v)) if v not in (None, "abc") else v
        assert got[v] == want, v


def test_layouts_have_their_columns_and_types(spark, sf001):
    for job, ddl in [(t.conform_layout_a, LAYOUT_A_DDL), (t.conform_layout_b, LAYOUT_B_DDL),
                     (t.conform_layout_c, LAYOUT_C_DDL)]:
        df = job(spark, sf001)
        want = T.StructType.fromDDL(ddl)
        assert [(f.name, f.dataType) for f in df.schema.fields] == \
            [(f.name, f.dataType) for f in want.fields]
        assert df.count() == spark.read.parquet(f"{sf001}/quake_features.parquet").count()


def test_second_layout_stores_null_as_none_text(spark):
    # A made-up delivery with no place and no revision time, next to a normal one.
    odd_rows = spark.createDataFrame(
        [("zz1", None, None, 1710000000000, None), ("zz2", 2.5, "3 km N of Ybor, ZZ", 1710000000999, 1710000001000)],
        "id string, mag double, place string, time bigint, updated bigint")
    full = T.StructType.fromDDL(QUAKE_FEATURES_DDL)
    odd_rows = odd_rows.select([
        (F.col(f.name) if f.name in odd_rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in full.fields])
    got = sorted((r.place, r.time, r.updated_time, r.area, r.title, r.insert_date)
                 for r in layouts.conform_layout_c(odd_rows, "2024-03-31T12:00:00Z").collect())
    assert got == [
        ("3 km N of Ybor, ZZ", "2024-03-09 16:00:00", "2024-03-09 16:00:01", "Ybor, ZZ", None, "2024-03-31"),
        ("None", "2024-03-09 16:00:00", "None", "Unknown", None, "2024-03-31"),
    ]



def _py_suffix(place):
    if place is None:
        return None
    i = place.find("of")
    return place[i + 3:] if i >= 0 else place[2:]


def _py_split(place):
    if place is None or "of" not in place:
        return "Unknown"
    return place.split("of")[1].strip()


def _py_clean(place):
    import re

    if place is None:
        return "Unknown"
    rest = re.sub(r"^\s*\d+(\.\d+)?\s*km\s+[NSEW]{1,3}\s+of\s+", "", place).strip()
    return rest or "Unknown"


def test_region_rules_match_plain_python_on_generated_places(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    pieces = st.sampled_from(["of", " of ", "OF", "km", " km ", "NE", "S", "WSW", "12", "3.5", " ",
                              "\t", "\n", "\xa0", " ", "\x1c", "Isle", "Añasco", "Fiji",
                              "region", ",", "Town 7", "off", "Sofia", "٣"])
    places = st.lists(st.one_of(st.none(), st.lists(pieces, max_size=8).map("".join)),
                      min_size=1, max_size=300)

    @settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
    @given(places)
    def check(batch):
        df = spark.createDataFrame([(p,) for p in batch], "place string")
        got = df.select("place", region.area_suffix("place"), region.area_split("place"),
                        region.area_clean("place")).collect()
        for row in got:
            p = row[0]
            assert (row[1], row[2], row[3]) == (_py_suffix(p), _py_split(p), _py_clean(p)), repr(p)

    check()


def _py_double(v):
    import re

    if v is None or not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", v):
        return None
    return float(v)


def _py_long(v):
    f = _py_double(v)
    if f is None or f != f or abs(f) >= 2 ** 63:
        return None
    stripped = v.strip()
    return int(stripped) if stripped.lstrip("+-").isdigit() else int(f)


def test_lenient_numbers_match_plain_python_on_generated_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    numbers = st.one_of(
        st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
        st.integers(-10 ** 12, 10 ** 12).map(str),
        st.sampled_from(["", " ", "-", "+", ".", "1.", ".5", "+7", "-0", "1e3", "2E-2", "n/a",
                         "NaN", "inf", "1,5", "0x10", "1d", " 3 ", "\t4.5\n", "--1", "1e", "e1"]),
    )

    @settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(numbers, min_size=1, max_size=300))
    def check(batch):
        df = spark.createDataFrame([(v,) for v in batch], "v string")
        for row in df.select("v", numeric.lenient_double("v"), numeric.lenient_long("v")).collect():
            assert (row[1], row[2]) == (_py_double(row[0]), _py_long(row[0])), repr(row[0])

    check()
