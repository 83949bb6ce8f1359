"""Licence scan with a positional index of rare words.

A licence notice is looked up by the rarest word of its mandatory phrase, judged by how many
files hold each licence word.  Every place of that word in a file proposes a place of the
notice; it counts once the whole phrase stands there word for word.  Licence words that agree
with the notice on their relative position then tell a full notice from a mere mention.
Only DataFrame functions are used, and no file is compared with another.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.license_texts import COMMON, NAMED, NOTICES, Template
from tremorlake.llm.storage import read_documents
from tremorlake.sources.storage import written

WORDS = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"


def _licence_words(text: Column, vocabulary: set[str]) -> Column:
    """The number of words, and each licence word with its place among all words."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORDS), F.lit(0))
    placed = F.filter(F.transform(words, lambda word, at: F.struct(word.alias("word"), at.alias("at"))),
                      lambda w: w["word"].isin(sorted(vocabulary)))
    return F.struct(F.size(words).cast("long").alias("n_words"), placed.alias("found"))


def _places(template: Template, idf: dict[str, float]) -> Column:
    """Where the template's phrase stands in ``found``: its first word and the notice's share around it.

    All words of a phrase are licence words, so those of a complete phrase are neighbours in
    ``found`` too, and only a slice of that list is read for each proposed place.
    """
    phrase, notice = template.phrase.split(), template.notice.split()
    rarest = max(range(len(phrase)), key=lambda k: idf[phrase[k]])
    before = next(k for k in range(len(notice)) if notice[k:k + len(phrase)] == phrase) + rarest
    weights = [0.0 if word in COMMON and word not in phrase else idf[word] for word in notice]

    part = lambda hit, back, size: F.slice("found", F.greatest(hit["nth"] - back, F.lit(0)) + 1, F.lit(size))

    def complete(hit: Column) -> Column:
        words = part(hit, rarest, len(phrase))
        return ((words["word"] == F.lit(phrase)) & (F.get(words, F.lit(0))["at"] == hit["at"] - rarest)
                & (F.get(words, F.lit(len(phrase) - 1))["at"] == hit["at"] - rarest + len(phrase) - 1))

    def share(hit: Column) -> Column:
        in_place = lambda w: F.get(F.lit(notice), w["at"] - hit["at"] + before) == w["word"]
        weight = lambda w: F.when(in_place(w), F.get(F.lit(weights), w["at"] - hit["at"] + before)).otherwise(0.0)
        return F.aggregate(part(hit, before, len(notice)), F.lit(0.0), lambda total, w: total + weight(w)) / sum(weights)

    hits = F.filter(F.transform("found", lambda w, nth: F.struct(w["word"].alias("word"), w["at"].alias("at"), nth.alias("nth"))),
                    lambda w: w["word"] == phrase[rarest])
    return F.transform(F.filter(hits, complete), lambda hit: F.struct(
        (hit["at"] - rarest).cast("long").alias("start"), F.least(share(hit), F.lit(1.0)).alias("share")))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licences named in every whole text; needs ``doc_id, text``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the places of the
    phrases of ``NAMED``; ``labels`` adds those of ``NOTICES``.  ``score`` is the largest share
    of a notice that stands in place, by the rarity of its words: 1 for a full notice, less
    for a mere mention.  A null text has no words; a text without a licence has no labels,
    null places and score 0.  Repeated rows are judged one by one.
    """
    templates = NAMED + NOTICES
    vocabulary = {w for t in templates for w in [*t.phrase.split(), *(set(t.notice.split()) - COMMON)]}
    scanned = documents.select("doc_id", _licence_words(F.coalesce("text", F.lit("")), vocabulary).alias("s"))
    files = written(scanned.select("doc_id", "s.*"), "licence-words")

    # One row for each word of the templates comes back.
    holding = files.select(F.explode(F.array_distinct("found.word")).alias("word")).groupBy("word").count()
    holders = {r["word"]: r["count"] for r in holding.toLocalIterator()}
    n_files = files.count()
    idf = {w: math.log1p((n_files + 1) / (holders.get(w, 0) + 1)) for t in templates for w in t.notice.split()}

    places = files.select("doc_id", "n_words", *(
        F.when(F.size("found") > 0, _places(t, idf)).alias(t.label.replace(".", "_")) for t in templates))
    column = lambda t: F.col(f"`{t.label.replace('.', '_')}`")
    labels = lambda some: F.concat_ws(",", F.array_sort(F.array_compact(F.array(
        *(F.when(F.size(column(t)) > 0, F.lit(t.label)) for t in some)))))
    found = lambda some, field: F.flatten(F.array(*(F.coalesce(column(t)[field], F.array()) for t in some)))
    return places.withColumns({"starts": found(NAMED, "start"), "shares": found(templates, "share")}).select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"), F.array_min("starts").alias("first_word"),
        F.array_max("starts").alias("last_word"), labels(NAMED).alias("base_labels"), labels(templates).alias("labels"),
        F.coalesce(F.array_max("shares"), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document names, so that a corpus can be limited to permitted ones."""
    return scan_licenses(read_documents(spark, data_dir))
