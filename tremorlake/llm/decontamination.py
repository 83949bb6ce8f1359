"""Find benchmark questions in documents, also when their names and numbers were changed.

Texts are read as templates: numbers, units and names become typed placeholders.  Windows
of template words are joined by hash between documents and benchmark items; among many
placeholders a window grows until it holds enough plain words, and the real words are
joined as well.  Where an item's windows line up, each word behind its placeholders must
have one counterpart in the document, as it does when a question is given new parameters
throughout; two words may get the same one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlake.llm.storage import read_documents
from tremorlake.llm.texts import LOWER, Texts, Words, chunks, find_words, mix, span_hashes, utf8
from tremorlake.sources.storage import written
from tremorlake.sources.tables import read_table

WINDOW = 5
SIMILARITY = 0.8   # of an item's words that must stand in matched windows
MAX_SHIFT = 3           # words by which the parts of one question may have moved
CONSISTENCY = 0.9  # of the placeholder words that must have one counterpart
PLAIN = 3          # words of a template window that are no placeholders; with fewer it says too little

# Each unit's forms, the base form first.
UNITS = ("km, m meter meters metre metres, cm, mm, mi mile miles, ft, kg, g gram grams, mg, lb pound pounds, oz, "
         "l litre litres liter liters, ml, s second seconds, min minute minutes, h hour hours, day days, week weeks, "
         "month months, year years, dollar dollars, euro euros, cent cents, percent, mph, kmh")

FILTER_BITS = 1 << 24  # of the fixed-size filter that documents are tested with before the join

_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_DIGITS = np.array([48 <= b < 58 for b in range(256)])
_STOPS = np.array([chr(b) in ".!?:\n" for b in range(256)])


def _unit_hashes() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all units in order, and those of their base forms."""
    forms = [(form, unit.split()[0]) for unit in UNITS.split(",") for form in unit.split()]
    units, bases = (span_hashes(t.data, t.offsets[:-1], t.offsets[1:]) for t in (utf8(pa.array(x)) for x in zip(*forms)))
    order = np.argsort(units)
    return units[order], bases[order]


def _template_spans(plain: np.ndarray, words: Words, item: bool) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every template window: ``WINDOW`` words or more, ``PLAIN`` of them plain.

    Windows grow to the right from each word, and to the left where that gives others.  Of
    an ``item`` only those are taken that are needed to cover it, so that long rows of
    numbers cost no more than their length.
    """
    at = np.arange(len(plain))
    begin, end = words.first[words.doc], words.first[words.doc + 1]
    where, count = np.flatnonzero(plain), np.append(0, np.cumsum(plain))
    ends = np.maximum(at + WINDOW, np.append(where + 1, np.full(PLAIN, len(plain) + 1))[count[:-1] + PLAIN - 1])
    starts = np.minimum(at + 1 - WINDOW, np.append(np.full(PLAIN, -1), where)[count[1:]])
    right, left = ends <= end, (starts >= begin) & (at + 1 - starts > WINDOW)
    if item:
        right &= (ends - at == WINDOW) | plain | (at == begin)
        left &= at + 1 == end
    return np.append(at[right], starts[left]), np.append(ends[right], at[left] + 1)


def _verbatim_spans(plain: np.ndarray, words: Words, item: bool) -> tuple[np.ndarray, np.ndarray]:
    """Windows that are compared by their real words: those with few plain words, and whole short items."""
    at = np.arange(len(plain))
    end, count = words.first[words.doc + 1], np.append(0, np.cumsum(plain))
    starts = [at[at + WINDOW <= end]]
    starts[0] = starts[0][count[starts[0] + WINDOW] - count[starts[0]] < PLAIN]
    sizes = range(1, WINDOW)
    for size in sizes:
        starts.append(at[(at + size == end) & (at == words.first[words.doc])] if item else at[at + size <= end])
    return np.concatenate(starts), np.concatenate([x + size for x, size in zip(starts, (WINDOW, *sizes))])


def template_windows(texts: Texts, item: bool) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words, and for every window its first word, end and hash; then what stands behind the placeholders.

    The last result has one hash per word, units in their base form.  For an ``item`` it is
    zero where no counterpart is asked for.
    """
    words = find_words(texts, _GAPS)
    lower = LOWER[texts.data]
    real = span_hashes(lower, words.starts, words.ends)
    # A capital inside a sentence marks a name; sentences start after a stop or a line break.
    stops = np.append(0, np.cumsum(_STOPS[texts.data]))
    before = np.append(0, words.ends[:-1]) if len(words.ends) else words.ends
    inside = (stops[words.starts] == stops[before]) & np.append(False, words.doc[1:] == words.doc[:-1])[:len(words.doc)]
    capital = (texts.data[words.starts] >= 65) & (texts.data[words.starts] < 91)
    units, bases = _unit_hashes()
    unit = np.minimum(np.searchsorted(units, real), len(units) - 1)
    kind = np.where(_DIGITS[texts.data[words.starts]], 1, np.where(units[unit] == real, 2, np.where(capital & inside, 3, 0)))
    # A sentence's first word may be a name or not, so its windows are read both ways.
    opening = capital & ~inside & (kind == 0)
    either = np.where(opening, 3, kind)
    openings = np.append(0, np.cumsum(opening))
    starts, ends = _template_spans(either == 0, words, item)
    opened = openings[ends] > openings[starts]
    read = [(kind, *_template_spans(kind == 0, words, item)), (either, starts[opened], ends[opened]),
            (np.zeros_like(kind), *_verbatim_spans(kind == 0, words, item))]
    hashes = [span_hashes(np.where(k > 0, k.astype(np.uint64), real), *spans) for k, *spans in read]
    behind = np.where(kind == 2, bases[unit], real)
    if item:
        # An opening word needs a counterpart of its own only if the item has it as a name elsewhere.
        keys = mix(real + mix(words.doc.astype(np.uint64)))
        behind = np.where((kind > 0) | (opening & np.isin(keys, keys[kind == 3])), behind, np.uint64(0))
    return (words, np.concatenate([r[1] for r in read]), np.concatenate([r[2] for r in read]),
            np.concatenate(hashes).view(np.int64), behind.view(np.int64))


def _windows(known: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows as rows; with ``known``, only those that the filter lets pass."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch["text"]):
                words, starts, ends, window, behind = template_windows(utf8(batch["text"][rows]), known is None)
                if known is not None:
                    slot = window & (FILTER_BITS - 1)
                    passed = (known[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0
                    starts, ends, window = starts[passed], ends[passed], window[passed]
                sizes, doc = ends - starts, words.doc[starts]
                offsets = np.append(0, np.cumsum(sizes))
                held = behind[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][rows].take(pa.array(doc)), pa.array(starts - words.first[doc], pa.int32()),
                     pa.array(sizes, pa.int32()), pa.array(window),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(held, pa.int64()))],
                    names=["id", "at", "size", "window", "behind"])

    return read


_ROWS = "id long, at int, size int, window long, behind array<long>"


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that stand in documents: one row per ``doc_id`` and ``item_id``.

    Needs ``doc_id, text`` and ``item_id, text``.  ``similarity`` is the share of the
    item's words in matched windows, ``consistency`` the share of its placeholder words
    with one counterpart.  Items under ``WINDOW`` words, and items with under ``PLAIN`` words
    besides placeholders, are found where they stand word for word.  Texts without a word
    and rows without an id match nothing; repeated rows count once; clean documents have
    no row.
    """
    counted = benchmark.filter(F.col("item_id").isNotNull()).select(F.col("item_id").alias("id"), "text")
    items = counted.mapInArrow(_windows(None), _ROWS).dropDuplicates(["id", "at", "window"])
    slot = F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1))
    # However many windows the benchmark has, the filter stays at FILTER_BITS.
    held = items.groupBy(F.shiftright(slot, 3).alias("byte")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), slot.bitwiseAND(F.lit(7)).cast("int"))).alias("bits")).toPandas()
    known = np.zeros(FILTER_BITS // 8, np.uint8)
    known[held["byte"].to_numpy(np.int64)] = held["bits"].to_numpy(np.uint8)

    found = (documents.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("id"), "text")
             .mapInArrow(_windows(known), _ROWS))
    sizes = items.groupBy("id").agg(F.max(F.col("at") + F.col("size")).alias("n_words"))
    wanted = items.join(sizes, "id").select(F.col("id").alias("item_id"), F.col("at").alias("item_at"),
                                            F.col("size").alias("item_size"), "window", F.col("behind").alias("item_behind"), "n_words")
    # One place of an item in a document: all windows the same distance apart.
    # Written, because places are judged both alone and together.
    places = written(found.join(wanted, "window")
              .groupBy(F.col("id").alias("doc_id"), "item_id", (F.col("at") - F.col("item_at")).alias("start"))
              .agg(F.first("n_words").alias("n_words"), F.collect_set(F.struct("item_at", "item_size")).alias("matched"),
                   F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_behind", "behind")))).alias("pairs")), "question-places")
    # A word put in or left out moves the rest of a question: places a few words apart also
    # count as one, whose placeholders must agree throughout.
    nearby = Window.partitionBy("doc_id", "item_id").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(nearby) > MAX_SHIFT, F.lit(True))
    chained = places.withColumn("apart", apart).withColumn("chain", F.sum(F.col("apart").cast("int")).over(nearby))
    chains = chained.groupBy("doc_id", "item_id", "chain").agg(
        F.min("start").alias("start"), F.first("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("matched"))).alias("matched"),
        F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"), F.count("*").alias("n")).filter("n > 1")

    pairs = F.filter("pairs", lambda p: p["item_behind"] != 0)
    values = F.size(F.array_distinct(F.transform(pairs, lambda p: p["item_behind"])))
    covered = F.array_distinct(F.flatten(F.transform(
        "matched", lambda w: F.sequence(w["item_at"], w["item_at"] + w["item_size"] - F.lit(1)))))
    judged = places.unionByName(chains.select(places.columns)).select(
        "doc_id", "item_id", "start", (F.size(covered) / F.col("n_words")).alias("similarity"),
        F.when(F.size(pairs) == 0, 1.0).otherwise(values / F.size(pairs)).alias("consistency"))
    return (judged.filter((F.col("consistency") >= CONSISTENCY) & (F.col("similarity") >= SIMILARITY)).groupBy("doc_id", "item_id")
            .agg(F.max("similarity").alias("similarity"), F.max("consistency").alias("consistency"), F.min("start").alias("first_word")))


def leaked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents to leave out because they give benchmark questions away."""
    return find_leaks(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
