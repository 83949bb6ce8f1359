"""Landed feed documents: de-duplication, choice of the latest landing, validation, parsing.

A landing is one row of ``feed_snapshots``: a fetched document with its status and raw
body.  Bodies are large (a month document reaches hundreds of KB), so every step here
avoids moving them more than once: duplicates are found on the narrow id column, the
choice of the latest landing is an aggregate over narrow keys, and a body is read twice:
once for its content, and once to test that it is valid JSON.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.schemas import DOCUMENT_DDL, FEATURE_STRUCT

# Reasons a landing is rejected, in the order they are tested.
REJECT_REASONS = ("http_status", "empty_body", "malformed_json", "not_object")


def distinct_landings(snapshots: DataFrame) -> DataFrame:
    """One row per ``snapshot_id``: rows equal in ``snapshot_id`` are copies.

    Of rows read from files, the first place of each repeated id is found on narrow columns,
    so bodies are never sorted.  Their one shuffle deals them out evenly for parsing.
    """
    try:
        rows = snapshots.withColumn("_place", F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:  # rows that come from no file, such as a stream's batch
        return snapshots.dropDuplicates(["snapshot_id"])
    repeated = rows.groupBy("snapshot_id").agg(F.min("_place").alias("_first"), F.count("*").alias("_n")).filter("_n > 1")
    placed = rows.repartition("snapshot_id").join(repeated.drop("_n"), "snapshot_id", "left")
    return placed.filter("_first is null or _first = _place").select(*snapshots.columns)


def latest_landings(snapshots: DataFrame,
                    keys: tuple[str, ...] = ("source_id", "feed", "run_date")) -> DataFrame:
    """Per ``keys``, the landing with the latest ``fetched_at``, then the larger ``snapshot_id``.

    The choice is an aggregate over narrow columns with map-side partial aggregation,
    so a source holding a large share of all landings does not overload one task.
    """
    chosen = (
        snapshots.select(*keys, "fetched_at", "snapshot_id")
        .groupBy(*keys)
        .agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("latest"))
        .select(F.col("latest.snapshot_id").alias("snapshot_id"))
    )
    return distinct_landings(snapshots.join(chosen, "snapshot_id", "left_semi"))


def _blank(body: Column) -> Column:
    return body.isNull() | body.rlike(r"^\s*$")


def parse_landings(landings: DataFrame) -> DataFrame:
    """Validate and parse each landing once.

    Adds ``reason`` (null when accepted, else the first of ``http_status``,
    ``empty_body``, ``malformed_json``, ``not_object``), ``accepted``, ``features``
    (the parsed array, null when absent or rejected) and ``n_features``.

    The body is parsed with the fixed document schema.  A body that is a JSON object
    whose shape differs from that schema (say, a feature that is not an object) is
    still accepted, and its features are re-read one by one.
    """
    body = F.col("body")
    ok_status = F.coalesce(F.col("http_status") == 200, F.lit(False))
    parseable = ok_status & ~_blank(body)
    with_doc = landings.withColumn("_doc", F.when(parseable, F.from_json(body, DOCUMENT_DDL)))
    doc = F.col("_doc")
    clean_parse = doc.isNotNull() & doc["_corrupt_record"].isNull()
    # The body must be one JSON value: placed before its own hash in an array, it may add no
    # value of its own and not end the array.
    own = F.xxhash64(body).cast("string")
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(","), own, F.lit("]")), "ARRAY<STRING>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # One comparison covers length and hash: a filter computes each mention of ``listed`` anew.
    one_value = F.coalesce(F.slice(listed, 2, 2) == F.array(own), F.lit(False))
    is_object = body.rlike(r"^[ \t\r\n]*\{")
    reason = (
        F.when(~ok_status, F.lit("http_status"))
        .when(_blank(body), F.lit("empty_body"))
        .when(~one_value, F.lit("malformed_json"))
        .when(is_object, F.lit(None).cast("string"))
        .otherwise(F.lit("not_object"))
    )
    one_by_one = F.transform(
        F.from_json(F.get_json_object(body, "$.features"), "ARRAY<STRING>"),
        lambda element: F.from_json(element, FEATURE_STRUCT),
    )
    features = F.when(clean_parse, doc["features"]).when(is_object, one_by_one)
    return (
        with_doc.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .withColumn("features", features)
        .withColumn(
            "n_features",
            F.when(
                F.col("accepted"),
                F.when(F.col("features").isNull(), F.lit(0)).otherwise(F.size("features")).cast("bigint"),
            ),
        )
        .drop("_doc")
    )


def accepted_documents(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("accepted"))


def rejected_documents(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("accepted"))


def explode_features(documents: DataFrame, keep: tuple[str, ...] = ("snapshot_id",)) -> DataFrame:
    """One row per element of each document's ``features``: ``keep`` columns, ``pos``, ``feature``.

    The outer form is used and its padding rows dropped afterwards: for the inner form
    Spark infers a ``size(features) > 0`` filter below the generator, which would parse
    every body a second time.
    """
    exploded = documents.select(*keep, F.posexplode_outer(F.col("features")).alias("pos", "feature"))
    return exploded.where(F.col("pos").isNotNull())
