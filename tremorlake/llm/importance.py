"""Quality selection by importance resampling.

Two generative models count hashed n-grams: one of the texts people labelled as good
(the target), one of all texts (raw).  A document's weight is the ratio of its
probabilities under both.  Adding Gumbel noise to the log weights and taking the k
largest draws k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tremorlake.llm.storage import hash_sample, read_documents, running_total
from tremorlake.llm.texts import SPACES, Texts, by_chunk, chunks, find_words, mix, span_hashes, utf8, window_hashes
from tremorlake.sources.storage import written
from tremorlake.sources.tables import read_table

BUCKETS = 1 << 16
TARGET_SAMPLE = 20_000  # labelled documents the target model counts
PRIOR = 20.0            # counts added to both models, so a rare n-gram speaks for neither

_UPPER, _LOWER, _DIGIT, _OTHER = 1, 2, 4, 8
_KINDS = np.array([_UPPER if 65 <= b < 91 else _LOWER if 97 <= b < 123 or b >= 128 else _DIGIT if 48 <= b < 58
                   else 0 if SPACES[b] else _OTHER for b in range(256)], np.uint8)


def gram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The document and the bucket of every n-gram.

    The n-grams run over word forms: which kinds of character a word has, the sign it
    ends in, and whether it repeats the word before it.  Forms occur in every language,
    so the models judge how a text is written and not what it is about.
    """
    words = find_words(texts)
    if not len(words.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kinds = np.bitwise_or.reduceat(_KINDS[texts.data], words.starts)
    last = texts.data[words.ends - 1]
    last = np.where(_KINDS[last] == _OTHER, last, _KINDS[last])
    keys = span_hashes(texts.data, words.starts, words.ends)
    echo = np.append(False, (keys[1:] == keys[:-1]) & (words.doc[1:] == words.doc[:-1]))
    forms = mix(kinds.astype(np.uint64) + (last.astype(np.uint64) << np.uint64(8)) + (echo.astype(np.uint64) << np.uint64(16)))
    docs, grams = [words.doc], [forms]
    for width in (2, 3):
        windows = window_hashes(forms, width)
        inside = words.doc[:len(windows)] == words.doc[width - 1:]
        docs.append(words.doc[:len(windows)][inside])
        grams.append(windows[inside])
    return np.concatenate(docs), (np.concatenate(grams) & np.uint64(BUCKETS - 1)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        wanted = batch["wanted"].to_numpy(zero_copy_only=False)
        for rows in chunks(batch["text"]):
            docs, grams = gram_buckets(utf8(batch["text"][rows]))
            raw += np.bincount(grams, minlength=BUCKETS)
            target += np.bincount(grams[wanted[rows][docs]], minlength=BUCKETS)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])],
                                     names=["gram", "raw", "target"])


def fit_log_ratios(documents: DataFrame, good_ids: DataFrame) -> np.ndarray:
    """Log ratio of target to raw probability for each bucket.

    ``good_ids`` holds at most about ``TARGET_SAMPLE`` ids; the raw model covers every text.
    """
    marked = documents.select("doc_id", "text").join(F.broadcast(good_ids.withColumn("wanted", F.lit(True))), "doc_id", "left")
    counts = (marked.select("text", F.coalesce("wanted", F.lit(False)).alias("wanted"))
              .mapInArrow(_count_grams, "gram long, raw long, target long")
              .groupBy("gram").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["gram"]], target[counts["gram"]] = counts["raw"], counts["target"]
    expected = raw * target.sum() / max(raw.sum(), 1.0)  # counts if good texts were like all others
    return np.log((target + PRIOR) / (expected + PRIOR))


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    def score(texts: Texts) -> tuple[np.ndarray]:
        docs, grams = gram_buckets(texts)
        return (np.bincount(docs, weights=ratios[grams], minlength=texts.count),)

    @F.arrow_udf(DoubleType())
    def weigh(column: pa.Array) -> pa.Array:
        return pa.array(by_chunk(column, score, 1)[0], pa.float64())

    return weigh(text)


def resample(documents: DataFrame, labels: DataFrame, size: int | None = None) -> DataFrame:
    """The ``size`` drawn documents, with ``log_weight`` and the noisy ``draw_key`` they were ranked by.

    ``documents`` needs ``doc_id, text``; ``labels`` needs ``doc_id, quality`` (1: good).
    Without ``size``, as many documents are drawn as are at least as likely under the
    target model as under the raw one.  Empty and null texts have the neutral weight 0.
    Equal keys are ranked by id; repeated rows are drawn one by one; without labels all
    documents are neutral and stay.
    """
    good = labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct()
    ratios = fit_log_ratios(documents, hash_sample(good, TARGET_SAMPLE)) if not good.isEmpty() else np.zeros(BUCKETS)
    # The noise is a function of the id, so that a repeated task draws the same value.
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 40)) + F.lit(0.5)) / F.lit(float(1 << 40))
    weights = documents.select("doc_id", log_weight(F.col("text"), ratios).alias("log_weight"))
    scored = written(weights.withColumn("draw_key", F.col("log_weight") - F.log(-F.log(uniform))), "resampling-weights")
    if size is None:
        size = scored.filter("log_weight >= 0").count()
    order = [F.col("draw_key").desc(), F.col("doc_id")]
    ranked = running_total(scored.withColumn("_all", F.lit(0)), "_all", order, F.lit(1), "rank", "resampling-ranks")
    return ranked.filter(F.col("rank") < size).select("doc_id", "log_weight", "draw_key", F.lit(True).alias("kept"))


def select_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that read like those people labelled as good."""
    return resample(read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))
