"""Phrases whose words belong together, mined shard by shard (the SON method).

A phrase that is frequent in the whole corpus is frequent in at least one shard, if the
support asked for is lowered to the shard's share of all words.  So every shard is mined
completely at its own support, one phrase length after the other: a phrase can only be
frequent where both phrases that it starts and ends with are.  The phrases frequent in any
shard are the candidates; one more reading counts them exactly over all documents.

Shards are as large as the corpus requires.  Spark spreads each over many tasks, and a
task only counts the phrases of the texts before it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.llm.storage import hash_filter, read_documents
from tremorlake.llm.texts import LOWER, Texts, chunks, find_words, mix, span_hashes, utf8
from tremorlake.sources.storage import written

MAX_WORDS = 4
MIN_COUNT = 30
CONTAINED_PERCENT = 80
TOP = 2000
SHARDS = 4              # the fewer, the closer their support comes to the corpus's
CHUNK_BYTES = 1 << 20

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_SEPARATORS = _BREAKS | np.isin(np.arange(256), list(b" \t"))


def phrases(texts: Texts, salts: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: every phrase's hash, document, and first and last byte.

    ``salts`` keep the phrases of different languages apart.  Phrases of one word come
    first; position ``i`` of the next length starts at the word of position ``i`` before it,
    and the hash is zero where no phrase of that length starts.
    """
    texts = Texts(LOWER[texts.data], texts.offsets)
    words = find_words(texts, _SEPARATORS)
    hashes = mix(span_hashes(texts.data, words.starts, words.ends) + salts[words.doc]) | np.uint64(1)
    piece = np.append(0, np.cumsum(_BREAKS[texts.data]))[words.starts] if len(hashes) else words.starts
    found, ends = hashes, words.ends
    yield found, words.doc, words.starts, ends
    for k in range(1, longest):
        size = max(len(hashes) - k, 0)
        joined = (words.doc[k:] == words.doc[:size]) & (piece[k:] == piece[:size])
        found = np.where(joined, mix(found[:size] * np.uint64(3) + hashes[k:]) | np.uint64(1), np.uint64(0))
        ends = words.ends[k:]
        yield found, words.doc[:size], words.starts[:size], ends


def _scan(rows: DataFrame, schema: str, read: Callable[[pa.RecordBatch, Texts], Iterator[dict[str, np.ndarray]]]) -> DataFrame:
    """``read`` applied to the texts of ``rows`` chunk by chunk."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch["text"], max_bytes=CHUNK_BYTES):
                for columns in read(batch.slice(part.start, part.stop - part.start), utf8(batch["text"][part])):
                    yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})

    return rows.mapInArrow(scan, schema)


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _shard_counts(rows: DataFrame, length: int, frequent: Callable[[np.ndarray], np.ndarray] | None) -> DataFrame:
    """How often each phrase of ``length`` words occurs in each shard, if its two shorter ones are frequent there."""
    def read(batch: pa.RecordBatch, texts: Texts) -> Iterator[dict[str, np.ndarray]]:
        shard = _unsigned(batch["shard"])
        *shorter, (found, doc, *_) = phrases(texts, _unsigned(batch["language"]), length)
        keep = found > 0
        if frequent is not None and len(found):
            before, at, *_ = shorter[-1]
            known = frequent((before ^ shard[at]).view(np.int64))
            keep &= known[:len(found)] & known[1:len(found) + 1]
        found, own = found[keep], shard[doc[keep]]
        _, first, count = np.unique(found ^ own, return_index=True, return_counts=True)
        yield {"shard": own[first].view(np.int64), "phrase": found[first].view(np.int64), "n": count}

    return _scan(rows, "shard long, phrase long, n long", read).groupBy("shard", "phrase").agg(F.sum("n").alias("n"))


def _mine_shards(rows: DataFrame, shards: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Every phrase that is frequent in some shard, measured by the shard's share of its language."""
    mined, frequent = [], None
    for length in range(1, max_words + 1):
        counts = _shard_counts(rows, length, frequent)
        wide = "decimal(38,0)"  # products of counts outgrow 64 bits
        local = written(counts.join(shards, "shard").filter(
            F.col("n").cast(wide) * F.col("total") >= F.col("size").cast(wide) * min_count).select("shard", "phrase"), "shard-phrases")
        frequent = hash_filter(local, F.col("phrase").bitwiseXOR(F.col("shard")))
        mined.append(local.select("phrase"))
    every = mined[0]
    for more in mined[1:]:
        every = every.union(more)
    return every


def _count_everywhere(rows: DataFrame, candidates: DataFrame, max_words: int) -> DataFrame:
    """Exact count ``a`` of each candidate over all shards, and one document ``at`` that has it."""
    candidate = hash_filter(candidates, F.col("phrase"))

    def read(batch: pa.RecordBatch, texts: Texts) -> Iterator[dict[str, np.ndarray]]:
        row = batch["row"].to_numpy()
        for found, doc, *_ in phrases(texts, _unsigned(batch["language"]), max_words):
            keep = np.flatnonzero(found)
            keep = keep[candidate(found[keep].view(np.int64))]
            phrase, first, count = np.unique(found[keep], return_index=True, return_counts=True)
            yield {"phrase": phrase.view(np.int64), "n": count, "row": row[doc[keep[first]]]}

    found = _scan(rows, "phrase long, n long, row long", read)
    return found.groupBy("phrase").agg(F.sum("n").alias("a"), F.min("row").alias("row"))


def _spell_out(rows: DataFrame, counted: DataFrame, max_words: int) -> DataFrame:
    """The words of each counted phrase, read from the document named for it."""
    place = lambda phrase, row: phrase.bitwiseXOR(row)
    wanted = hash_filter(counted, place(F.col("phrase"), F.col("row")))

    def read(batch: pa.RecordBatch, texts: Texts) -> Iterator[dict[str, np.ndarray]]:
        row, data = batch["row"].to_numpy(), LOWER[texts.data].tobytes()
        for words, (found, doc, start, end) in enumerate(phrases(texts, _unsigned(batch["language"]), max_words), 1):
            keep = np.flatnonzero(found)
            keep = keep[wanted(found[keep].view(np.int64) ^ row[doc[keep]])]
            _, first = np.unique(found[keep], return_index=True)
            keep = keep[first]
            spelt = [re.sub(r"[ \t]+", " ", data[a:b].decode()) for a, b in zip(start[keep].tolist(), end[keep].tolist())]
            yield {"phrase": found[keep].view(np.int64), "lang": batch["lang"].take(pa.array(doc[keep])),
                   "words": pa.array(spelt, pa.string())}

    spelt = _scan(rows, "phrase long, lang string, words string", read).dropDuplicates(["phrase"])
    return counted.join(spelt, "phrase").select("lang", F.split("words", " ").alias("words"), "a")


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times in their language.

    Needs ``doc_id, text, lang``.  Returns ``lang, words, a`` and, for each language, its
    number of words ``total``.  Phrases never cross documents or the signs ``. , ; : ! ?``
    and line ends; letters A to Z count as small ones.
    """
    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", F.xxhash64("doc_id", "text").alias("row")).withColumns({
        "language": F.xxhash64("lang"), "shard": F.xxhash64("lang", F.pmod("row", F.lit(shards)))})
    words = _scan(rows, "lang string, shard long, size long", _count_words).groupBy("lang", "shard").agg(F.sum("size").alias("size"))
    sizes = written(words, "shard-sizes")
    totals = sizes.groupBy("lang").agg(F.sum("size").alias("total"))
    candidates = _mine_shards(rows, sizes.join(totals, "lang").select("shard", "size", "total"), min_count, max_words)
    counted = written(_count_everywhere(rows, candidates, max_words).filter(F.col("a") >= min_count), "phrase-counts")
    return written(_spell_out(rows, counted, max_words), "phrases"), totals


def _count_words(batch: pa.RecordBatch, texts: Texts) -> Iterator[dict[str, np.ndarray]]:
    sizes = np.diff(find_words(texts, _SEPARATORS).first)
    yield {"lang": batch["lang"], "shard": batch["shard"], "size": sizes}


def _weakest_cut(found: DataFrame) -> DataFrame:
    """Each phrase with the cut that holds it together least: counts ``l`` and ``r`` of its parts, and the score."""
    length = F.size("words")
    cuts = found.filter(length > 1).select("lang", "words", "a", F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", 1, F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))})
    part = lambda side, n: found.select("lang", F.col("words").alias(side), F.col("a").alias(n))
    score = F.expr("cast(a as decimal(38,0)) * 2000000 div (cast(l as decimal(38,0)) + r)")
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    return scored.groupBy("lang", "words").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))


def _inside_longer(found: DataFrame, percent: int) -> DataFrame:
    """Phrases that mostly occur as a part of one longer frequent phrase."""
    longer = found.filter(F.size("words") > 2).select("lang", "words", F.col("a").alias("whole"),
                                                     F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("k"))
    parts = longer.select("lang", "whole", "k", F.explode(F.expr(
        "transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))")).alias("words"))
    most = parts.groupBy("lang", "words").agg(F.max("whole").alias("whole"))
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    return most.join(found, ["lang", "words"]).filter(wide("whole") * 100 >= wide("a") * percent).select("lang", "words")


def mine_collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, contained_percent: int = CONTAINED_PERCENT,
                      max_words: int = MAX_WORDS) -> DataFrame:
    """The phrases of each language whose words hold together best; needs ``doc_id, text, lang``.

    A phrase is cut where its count ``a`` is lowest against those of its parts, ``l`` and
    ``r``; ``score`` is 2,000,000 a / (l + r), rounded down.  Phrases found mostly inside one
    longer phrase are left out.  Ties go to the larger count, then to the smaller text in
    byte order.  A null ``lang`` is a language of its own, ``und``; null and empty texts
    have no words; repeated rows count each time; no rows give no phrases.
    """
    found, totals = frequent_phrases(documents, min_count, max_words)
    best = _weakest_cut(found).join(_inside_longer(found, contained_percent), ["lang", "words"], "left_anti")
    named = best.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                              F.col("total").alias("n"), F.col("score").cast("long").alias("score"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 closest phrases of each language of the corpus."""
    return mine_collocations(read_documents(spark, data_dir))
