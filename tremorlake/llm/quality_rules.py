"""Quality rules: text statistics with fixed limits, then robust multivariate outliers.

Every document gets a vector of transformed statistics.  Per language and source, a
minimum-covariance-determinant estimate describes what most documents look like, and a
document far from it in Mahalanobis distance is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tremorlake.llm.storage import read_documents
from tremorlake.llm.texts import Texts, by_chunk, count_per_text, find_words, mix, span_hashes, window_hashes
from tremorlake.sources.storage import written

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

FEATURES = ("word_length", "symbols", "marks", "capitals", "dup_lines", "repeats", "echoes")
# Smallest spread a feature is credited with, so that a statistic that is constant in a
# group does not turn a harmless difference into an outlier.
FLOORS = (0.25, 0.04, 0.04, 0.04, 0.06, 0.06, 0.06)
# Words of typical text added to every document: rates of short texts move less.
PRIOR_WORDS = 50
PRIOR_WORD_LENGTH = 6.0

CORE_SHARE = 0.75  # of a group's documents the estimate rests on
STEPS = 4          # concentration steps
MIN_GROUP = 200    # smaller groups are judged by their language, or by all documents
MAX_DISTANCE = 11.0
CONSISTENCY = 1.5   # widens the core's covariance to that of the whole group

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_lines",
           "n_echoes")
_SCHEMA = StructType([StructField(name, LongType()) for name in _COUNTS])


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _bytes("#*$%&|<>")
_MARKS = _bytes("!?#*$%&|<>=+~^_{}[]\\/@")
_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def count_statistics(texts: Texts) -> tuple[np.ndarray, ...]:
    """The counts named in ``_COUNTS`` for each text, over its whole length."""
    data, offsets = texts
    words = find_words(texts)
    n_words = np.diff(words.first)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] = 1
    inside[words.ends] -= 1
    letters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(breaks + 1, offsets[:-1])
    held = np.diff(np.append(np.searchsorted(words.starts, line_starts), len(words.starts))) > 0
    line_starts = line_starts[held]  # lines with a word
    line_doc = np.searchsorted(offsets, line_starts, "right") - 1
    stops = np.append(breaks, len(data))
    stops = np.minimum(stops[np.searchsorted(stops, line_starts)], offsets[line_doc + 1])
    lines = np.bincount(line_doc, minlength=texts.count)
    keys = mix(span_hashes(data, line_starts, stops) + mix(line_doc.astype(np.uint64)))
    _, firsts = np.unique(keys, return_index=True)
    dup_lines = lines - np.bincount(line_doc[firsts], minlength=texts.count)

    word_keys = span_hashes(data, words.starts, words.ends)
    echoes = (word_keys[1:] == word_keys[:-1]) & (words.doc[1:] == words.doc[:-1])
    repeated = np.zeros(len(words.starts) + 1, np.int64)
    if len(words.starts) >= WINDOW:
        windows = window_hashes(word_keys, WINDOW)
        whole = words.doc[:len(windows)] == words.doc[WINDOW - 1:]
        keys = mix(windows + mix(words.doc[:len(windows)].astype(np.uint64)))
        ordered = np.sort(keys[whole])
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            found = np.flatnonzero(whole & (twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys))
            repeated[found] += 1
            np.subtract.at(repeated, found + WINDOW, 1)
    covered = np.cumsum(repeated[:-1]) > 0
    return (n_words, count_per_text(letters, offsets), count_per_text(_SYMBOLS[data], offsets), dup_lines,
            np.bincount(words.doc[covered], minlength=texts.count), count_per_text(_MARKS[data], offsets),
            count_per_text(_CAPITALS[data], offsets), lines,
            np.bincount(words.doc[1:][echoes], minlength=texts.count))


@F.arrow_udf(_SCHEMA)
def text_statistics(text: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in by_chunk(text, count_statistics, len(_COUNTS))],
                                      names=list(_COUNTS))


def _features() -> list:
    """The transformed statistics: shrunken rates, on a square-root scale that evens their spread."""
    words = F.col("n_words") + F.lit(PRIOR_WORDS)
    rate = lambda name: F.sqrt(F.col(name) / words)
    return [(F.col("word_chars") + F.lit(PRIOR_WORDS * PRIOR_WORD_LENGTH)) / words, rate("n_symbols"), rate("n_marks"),
            rate("n_capitals"), F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + F.lit(5))), rate("n_repeat_words"),
            rate("n_echoes")]


def _groups(stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Name the group that judges each language and source, and all groups that its documents describe.

    The judge is the pair itself, its language, or all documents.  The groups of a language
    and of all documents hold large and small pairs alike.
    """
    sizes = stats.groupBy("lang", "source").agg(F.count("*").alias("n"))
    by_lang = sizes.groupBy(F.col("lang").alias("_lang")).agg(F.sum("n").alias("n_lang"))
    own, language = F.to_json(F.struct("lang", "source", F.lit(1).alias("own"))), F.to_json(F.struct("lang"))
    pairs = written(sizes.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.array(own, language, F.lit("")).alias("all"),
        F.when(F.col("n") >= MIN_GROUP, own).when(F.col("n_lang") >= MIN_GROUP, language).otherwise("").alias("group")),
        "quality-groups")
    judges = pairs.select("_lang", "_source", "group")
    described = pairs.select("_lang", "_source", F.explode("all").alias("group"))
    return judges, described.join(pairs.select("group").distinct(), "group", "left_semi")


def _start(stats: DataFrame) -> DataFrame:
    """Medians and quartile ranges of each group, as a first centre and precision."""
    size = len(FEATURES)
    spread = [F.expr(f"pow((q{k}[2] - q{k}[0]) / 1.349, 2)") + F.lit(FLOORS[k] ** 2) for k in range(size)]
    precision = [F.lit(1.0) / spread[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size)]
    quartiles = stats.groupBy("group").agg(
        *(F.percentile_approx(f"f{k}", [0.25, 0.5, 0.75]).alias(f"q{k}") for k in range(size)))
    return quartiles.select("group", F.array(*(F.col(f"q{k}")[1] for k in range(size))).alias("centre"),
                            F.array(*precision).alias("precision"))


def _with_distance(stats: DataFrame, model: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance of each document from its group."""
    size = len(FEATURES)
    away = [F.col(f"f{k}") - F.col("centre")[k] for k in range(size)]
    terms = [away[i] * away[j] * F.col("precision")[i * size + j] for i in range(size) for j in range(size)]
    return stats.join(model, "group").withColumn("d2", sum(terms[1:], terms[0])).drop("centre", "precision")


def _invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    size, floor = len(FEATURES), np.diag(np.square(FLOORS))
    for rows in batches:
        centres, precisions = [], []
        for mean, moment in zip(rows["mean"], rows["moment"]):
            covariance = np.reshape(moment, (size, size)) - np.outer(mean, mean)
            centres.append(list(mean))
            precisions.append(np.linalg.inv(CONSISTENCY * covariance + floor).ravel().tolist())
        yield pd.DataFrame({"group": rows["group"], "centre": centres, "precision": precisions})


def _concentrate(stats: DataFrame, model: DataFrame) -> DataFrame:
    """One step of the estimate: mean and covariance of the closest ``CORE_SHARE`` of each group."""
    size = range(len(FEATURES))
    near = _with_distance(stats, model)
    limits = near.groupBy("group").agg(F.percentile_approx("d2", CORE_SHARE).alias("limit"))
    core = near.join(limits, "group").filter("d2 <= limit").groupBy("group").agg(
        F.array(*(F.avg(f"f{i}") for i in size)).alias("mean"),
        F.array(*(F.avg(F.col(f"f{i}") * F.col(f"f{j}")) for i in size for j in size)).alias("moment"))
    return core.mapInPandas(_invert, "group string, centre array<double>, precision array<double>")


def judge_quality(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of every document; needs ``doc_id, text, lang, source``.

    ``base_failed``: under 20 words, or over 30% of the words in repeated 8-word windows.
    ``kept`` also asks for a distance of at most ``MAX_DISTANCE`` from the group's robust
    estimate.  A null text counts as empty and fails; null languages and sources form
    groups of their own; repeated rows each get their verdict; other columns are ignored.
    """
    counted = documents.select("doc_id", "lang", "source", text_statistics("text").alias("s"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = written(counted.select("doc_id", "lang", "source", "s.*").select(
        "*", failed.alias("base_failed"), *(x.alias(f"f{k}") for k, x in enumerate(_features()))), "quality-stats")
    judged, described = (stats.join(groups, F.col("lang").eqNullSafe(F.col("_lang"))
                                    & F.col("source").eqNullSafe(F.col("_source"))).drop("_lang", "_source")
                         for groups in _groups(stats))
    model = written(_start(described), "quality-model")
    for _ in range(STEPS):
        model = written(_concentrate(described, model), "quality-model")
    distance = F.sqrt(F.greatest("d2", F.lit(0.0)))
    return _with_distance(judged, model).select(
        "doc_id", *_COUNTS[:5], "base_failed", (~F.col("base_failed") & (distance <= MAX_DISTANCE)).alias("kept"),
        distance.alias("distance"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like running text, and the counts the decision rests on."""
    return judge_quality(read_documents(spark, data_dir))
