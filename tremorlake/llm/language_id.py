"""Language identification by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of hashed byte trigrams.  Each language is
described by a few centroids, found by clustering a bounded sample of its labelled
documents, and a text takes the language of the centroid with the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from tremorlake.llm.storage import held_out, read_documents
from tremorlake.llm.texts import LOWER, Texts, by_chunk, chunks, utf8

DIMENSIONS = 4096
CENTROIDS = 3
SAMPLE_PER_LANGUAGE = 1500  # documents the centroids of a language are fitted on
ROWS = 256                  # documents vectorised at a time
UNDETERMINED = "und"

# Letters keep their lower-case byte; everything else separates words.
_LETTERS = np.where([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)], LOWER, 32).astype(np.uint32)


def trigram_counts(texts: Texts) -> np.ndarray:
    """How often each hashed trigram stands in each text, as one row per text.

    However many signs stand between two words, they count as one gap.
    """
    letters, size = _LETTERS[texts.data], DIMENSIONS
    kept = np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))[:len(letters)]
    kept[texts.offsets[:-1][texts.offsets[:-1] < len(letters)]] = True
    offsets = np.append(0, np.cumsum(kept))[texts.offsets]
    letters = letters[kept]
    if len(letters) < 3:
        return np.zeros((texts.count, size), np.float32)
    grams = ((letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]) * np.uint32(2654435761)
    at = np.repeat(np.arange(texts.count) * size, np.diff(offsets))[:-2] + (grams >> np.uint32(20))
    across = np.concatenate([offsets[1:-1] - 1, offsets[1:-1] - 2])  # trigrams that reach into the next text
    at[across[(across >= 0) & (across < len(at))]] = texts.count * size
    return np.bincount(at, minlength=texts.count * size + 1)[:-1].reshape(texts.count, size).astype(np.float32)


def vectors(texts: Texts, idf: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(trigram_counts(texts)) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, seen = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for rows in chunks(batch["text"], ROWS):
            counts = trigram_counts(utf8(batch["text"][rows]))
            total, seen = total + (counts > 0).sum(axis=0), seen + len(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(np.append(total, seen))],
                                     names=["gram", "documents"])


def cluster(points: np.ndarray, count: int = CENTROIDS, steps: int = 8) -> np.ndarray:
    """Centroids of unit vectors by cosine, started from points far from each other."""
    centres = points[:1]
    while len(centres) < min(count, len(points)):
        centres = np.vstack([centres, points[np.argmin((points @ centres.T).max(axis=1))]])
    for _ in range(steps):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.stack([points[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k]
                         for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def fit_centroids(training: DataFrame) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Inverse document frequencies, and each centroid's language, vector and lowest accepted cosine.

    The frequencies cover all of ``training`` (``doc_id, text, lang``); the centroids
    rest on about ``SAMPLE_PER_LANGUAGE`` documents of each language.
    """
    sums = (training.select("text").mapInArrow(_document_frequencies, "gram long, documents long")
            .groupBy("gram").agg(F.sum("documents").alias("documents")).toPandas().set_index("gram")["documents"])
    found = sums.reindex(range(DIMENSIONS + 1), fill_value=0).to_numpy()
    idf = np.log((found[-1] + 1) / (found[:-1] + 1)).astype(np.float32) + np.float32(0.1)

    shares = training.groupBy("lang").agg((F.lit(SAMPLE_PER_LANGUAGE) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / F.lit(1_000_000) < F.col("share")
    sample = training.join(F.broadcast(shares), "lang").filter(drawn).select("lang", "text")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(rows["text"], pa.string())
        points = np.concatenate([vectors(utf8(texts[part]), idf) for part in chunks(texts, ROWS)])
        centres = cluster(points)
        nearest = points @ centres.T
        limits = [np.quantile(own, 0.01) if len(own := nearest[nearest.argmax(axis=1) == k, k]) else 1.0
                  for k in range(len(centres))]
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": list(centres.astype(float)), "lowest": limits})

    fitted = (sample.groupBy("lang").applyInPandas(fit, "lang string, centre array<double>, lowest double")
              .orderBy("lang").toPandas())
    centres = np.array(fitted["centre"].tolist(), np.float32).reshape(len(fitted), DIMENSIONS)
    return idf, fitted["lang"].tolist(), centres, fitted["lowest"].to_numpy()


def nearest_language(text: Column, model: tuple[np.ndarray, list[str], np.ndarray, np.ndarray]) -> Column:
    """``centroid`` (its place in the model), ``score`` (cosine) and ``rejected`` (too far from it)."""
    idf, _, centres, lowest = model

    def nearest(texts: Texts) -> tuple[np.ndarray, ...]:
        cosines = vectors(texts, idf) @ centres.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(best)), best].astype(float), 0.0, 1.0)
        return best, score, score < lowest[best] * 0.8

    @F.arrow_udf(StructType([StructField("centroid", IntegerType()), StructField("score", DoubleType()),
                             StructField("rejected", BooleanType())]))
    def predict(column: pa.Array) -> pa.Array:
        best, score, rejected = by_chunk(column, nearest, 3, ROWS)
        return pa.StructArray.from_arrays([pa.array(best, pa.int32()), pa.array(score, pa.float64()),
                                           pa.array(rejected, pa.bool_())], names=["centroid", "score", "rejected"])

    return predict(text)


def identify_languages(documents: DataFrame) -> DataFrame:
    """The language of every whole text; needs ``doc_id, text, lang``.

    A quarter of the documents, chosen by a checksum of their id, is held out: the model
    never sees them.  ``lang`` only labels the other rows.  A null text, or one without a
    letter, is ``und`` with score 0, as is every text when no row has a language.
    ``rejected`` marks texts far from all centroids; they keep the nearest language.
    """
    kept_out = held_out(2, 4)
    model = fit_centroids(documents.filter(~kept_out & F.col("lang").isNotNull()).select("doc_id", "text", "lang"))
    base = documents.select("doc_id", kept_out.alias("held_out"), "text")
    if not model[1]:
        return base.select("doc_id", "held_out", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(True).alias("rejected"))
    names = F.array(*(F.lit(name) for name in model[1]))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = base.select("doc_id", "held_out", lettered.alias("lettered"), nearest_language(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out",
                        F.when(F.col("lettered"), names[F.col("p.centroid")]).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("p.score")).otherwise(0.0).alias("score"),
                        (F.col("p.rejected") | ~F.col("lettered")).alias("rejected"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language each document is written in, judged from its text alone."""
    return identify_languages(read_documents(spark, data_dir))
