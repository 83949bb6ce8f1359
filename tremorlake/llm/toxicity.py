"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are read as insults, threats, targets, negations and verbs of reporting.  Small
transducers mark the insults and threats that follow a target, a negation or a verb of
reporting, each reading what the one before it wrote; the last one names the clause's
pattern, such as ``insult target``.  They are composed into one table of states, and every
pattern has a weight learned from labelled documents.  A document's score
combines its matched clauses; single words outside a clause pattern count for nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tremorlake.llm.storage import hash_sample, held_out, read_documents
from tremorlake.sources.storage import written
from tremorlake.sources.tables import read_table

LABELLED_SAMPLE = 20_000  # labelled documents the insult stems and weights are learned from
THRESHOLD = 0.7

# Closed word classes in English, German, French and Spanish.
TARGETS = "you your he him his she her they them du dich dir ihr euch tu te toi vous il elle ils tú te usted él ella ellos"
NEGATIONS = "not never no isn aren nicht nie kein keine ne pas jamais nunca tampoco"
REPORTS = "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó"
INTENTS = "will gonna ll werde werden wird vais va vont voy vamos van"  # "I will ...": a threat may follow
THREATS = "kill hurt shoot destroy töten schlagen erschießen tuer frapper détruire matar golpear destruir"
_CLASSES = {word: tag for tag, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS),
                                         ("threat", THREATS)) for word in words.split()}

TAGS = ("insult", "threat", "target", "negation", "report", "other")
NEGATION_REACH = 3  # words a negation covers
INTENT_REACH = 2  # words after a verb of intent where a threat stands
# Readings of a clause; a later one replaces those before it.
READINGS = ("", "threat", "insult reported", "insult negated", "threat target", "insult", "insult then target", "insult target")
# Weights before any label is seen: share of toxic documents among those with the pattern.
PRIOR_SHARES = {"insult": 0.8, "insult target": 0.9, "insult then target": 0.85, "insult negated": 0.5, "insult reported": 0.5,
                "threat target": 0.6}
PRIOR_STRENGTH = 2.0

STEM_LENGTHS = range(3, 9)
FOLDS = 5  # of the labelled documents, to choose the limits of insult stems
# Toxic documents a stem must stand in, and how many of them for each other document with it.
LIMITS = [(least, purity) for least in (3, 4, 5, 6, 8, 12, 20) for purity in (9, 20, 50)]
_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"[.!?;:\n]+")


def stems(text: str | None) -> set[str]:
    """The beginnings of a text's words, so that inflected and compound forms meet, and whole words ending in ``$``."""
    words = set(_WORD.findall((text or "").lower()))
    return {word[:size] for word in words for size in STEM_LENGTHS if len(word) >= size} | {word + "$" for word in words}


def _stem_counter(wanted: frozenset[str] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[str, int]] = Counter()
        for rows in batches:
            for text, fold in zip(rows["text"].to_pylist(), rows["fold"].to_pylist()):
                found.update((stem, fold) for stem in (stems(text) if wanted is None else stems(text) & wanted))
        yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in found], pa.string()), pa.array([f for _, f in found], pa.int32()),
                                          pa.array(found.values(), pa.int64())], names=["stem", "fold", "n"])

    return count


def _passed(toxic: int, clean: int) -> int:
    """The ``LIMITS`` that a stem with these counts keeps to, one bit each."""
    return sum(1 << k for k, (least, purity) in enumerate(LIMITS) if toxic >= max(least, purity * clean))


def learn_insults(labelled: DataFrame) -> list[str]:
    """Word stems and whole words that mark toxic documents.

    All are taken that are common enough in toxic documents and rare enough in others.
    The limits are those with the fewest errors when each fold of the documents is judged
    by the stems of the other folds.  ``labelled`` (``doc_id, text, toxic``) is a sample of
    bounded size; so are the counts that come back from it.
    """
    rows = labelled.select("text", "toxic", F.floor(F.crc32(F.col("doc_id").cast("string")) / 3 % FOLDS).cast("int").alias("fold"))
    per_fold = [F.coalesce(F.sum(F.when(F.col("fold") == k, F.col("n"))), F.lit(0)) for k in range(FOLDS)]

    def counts(toxic: int, wanted: frozenset[str] | None, least: int) -> dict[str, list[int]]:
        found = rows.filter(F.col("toxic") == toxic).select("text", "fold").mapInArrow(
            _stem_counter(wanted), "stem string, fold int, n long").groupBy("stem").agg(F.array(*per_fold).alias("n"), F.sum("n").alias("all"))
        return {r["stem"]: r["n"] for r in found.filter(F.col("all") >= least).toLocalIterator()}

    in_toxic = counts(1, None, min(least for least, _ in LIMITS))
    # The longest stem that covers the same documents stands for its shorter beginnings.
    longer: Counter[str] = Counter()
    for stem, n in in_toxic.items():
        if not stem.endswith("$"):
            longer[stem[:-1]] = max(longer[stem[:-1]], sum(n))
    in_toxic = {stem: n for stem, n in in_toxic.items() if longer[stem] < sum(n)}
    in_clean = counts(0, frozenset(in_toxic), 1)
    none = [0] * FOLDS
    passed = [{stem: bits for stem, n in in_toxic.items()
               if (bits := _passed(sum(n) - n[k], sum(c := in_clean.get(stem, none)) - c[k]))} for k in range(FOLDS)]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        errors = [0] * len(LIMITS)
        for part in batches:
            for text, toxic, fold in zip(part["text"], part["toxic"], part["fold"]):
                bits = 0
                for stem in stems(text):
                    bits |= passed[fold].get(stem, 0)
                errors = [n + ((bits >> k & 1) != toxic) for k, n in enumerate(errors)]
        yield pd.DataFrame({"limit": range(len(LIMITS)), "errors": errors})

    errors: Counter[int] = Counter()
    for r in rows.mapInPandas(judge, "limit int, errors long").toLocalIterator():
        errors[r["limit"]] += r["errors"]
    best = min(range(len(LIMITS)), key=lambda k: (errors[k], k))
    chosen = {stem for stem, n in in_toxic.items() if _passed(sum(n), sum(in_clean.get(stem, none))) >> best & 1}
    # A chosen stem finds all words that begin with it.
    return sorted(stem for stem in chosen if not any(stem[:size] in chosen for size in STEM_LENGTHS if size < len(stem)))


def learn_threats(labelled: DataFrame, insults: list[str]) -> list[str]:
    """Those of the learned stems that mostly follow a verb of intent, as in "I will ..."."""
    stem = _matcher(insults)
    intents = set(INTENTS.split())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[tuple[str, bool]] = Counter()
        for rows in batches:
            for text in rows["text"]:
                for clause in _CLAUSE.split((text or "").lower()):
                    words = _WORD.findall(clause)
                    found.update((hit[0], not intents.isdisjoint(words[max(0, k - INTENT_REACH):k]))
                                 for k, word in enumerate(words) if (hit := stem.match(word)))
        yield pd.DataFrame([(w, t, n) for (w, t), n in found.items()], columns=["stem", "intended", "n"])

    found = labelled.filter("toxic = 1").select("text").mapInPandas(count, "stem string, intended boolean, n long")
    shares = found.groupBy("stem").agg((F.sum(F.when(F.col("intended"), F.col("n")).otherwise(0)) / F.sum("n")).alias("share"))
    intended = {r["stem"] for r in shares.filter("share > 0.5").toLocalIterator()}
    return [s for s in insults if s.rstrip("$") in intended]


def _matcher(stems: list[str]) -> re.Pattern[str]:
    return re.compile("|".join(re.escape(s.rstrip("$")) + "$" * s.endswith("$") for s in stems) if stems else r"(?!)")


# A transducer's step: from its state and the symbol it reads to its next state and the symbol it writes.
Step = Callable[[Hashable, str], tuple[Hashable, str]]


def _marker(cause: str, mark: str, reach: int | None) -> Step:
    """Marks insults and threats up to ``reach`` words after a ``cause``, or in all the rest of the clause."""
    def step(left: int, symbol: str) -> tuple[int, str]:
        kind = symbol.split()[0]
        output = f"{kind} {mark}" if left and kind in ("insult", "threat") else symbol
        return (reach or 1) if symbol == cause else left if reach is None else max(left - 1, 0), output

    return step


def _reader(reading: str, symbol: str) -> tuple[str, str]:
    """Keeps the strongest reading; what follows an insult or threat may still change it."""
    if symbol == "target":
        reading = {"insult": "insult then target", "threat": "threat target"}.get(reading, reading)
    elif symbol == "report":
        reading = "insult reported" if reading.startswith("insult") else ""
    elif symbol in READINGS:
        reading = max(reading, symbol, key=READINGS.index)
    return reading, symbol


def compose(steps: list[Step], start: tuple) -> dict[tuple, dict[str, tuple]]:
    """The joint transducer, in which each step reads what the one before it writes: next state by state and tag."""
    table: dict[tuple, dict[str, tuple]] = {}
    open_states = [start]
    while open_states:
        state = open_states.pop()
        if state in table:
            continue
        table[state] = {}
        for tag in TAGS:
            symbol, reached = tag, []
            for step, own in zip(steps, state):
                own, symbol = step(own, symbol)
                reached.append(own)
            table[state][tag] = tuple(reached)
        open_states += table[state].values()
    return table


START = (0, 0, 0, "")
GRAMMAR = compose([_marker("target", "target", None), _marker("negation", "negated", NEGATION_REACH),
                   _marker("report", "reported", None), _reader], START)


def clause_pattern(clause: str, insult: re.Pattern[str], threat: re.Pattern[str] = _matcher([])) -> str | None:
    """The pattern that the composed transducers read in one lower-case clause."""
    state = START
    for word in _WORD.findall(clause):
        tag = "threat" if threat.match(word) else "insult" if insult.match(word) else _CLASSES.get(word, "other")
        state = GRAMMAR[state][tag]
    return state[-1] if state[-1] in PRIOR_SHARES else None


def pattern_reader(insults: list[str], threats: list[str]) -> Callable[[str | None], list[str]]:
    """A function that lists the patterns of all clauses of a text; ``threats`` are among the ``insults``."""
    insult, threat = _matcher(insults), _matcher(threats)
    seeds = [*(s.rstrip("$") for s in insults), *THREATS.split()]

    def read(text: str | None) -> list[str]:
        lowered = (text or "").lower()
        if not any(seed in lowered for seed in seeds):
            return []
        return [p for clause in _CLAUSE.split(lowered) if (p := clause_pattern(clause, insult, threat))]

    return read


def learn_weights(labelled: DataFrame, read: Callable[[str | None], list[str]]) -> tuple[dict[str, float], float]:
    """For each pattern, and for texts without one, the share of toxic documents."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[tuple[str, int]] = Counter()
        for rows in batches:
            for text, toxic in zip(rows["text"], rows["toxic"]):
                found.update((pattern, int(toxic)) for pattern in set(read(text)) or {""})
        yield pd.DataFrame([(p, t, n) for (p, t), n in found.items()], columns=["pattern", "toxic", "n"])

    counts: Counter[tuple[str, int]] = Counter()
    for r in labelled.select("text", "toxic").mapInPandas(count, "pattern string, toxic int, n long").toLocalIterator():
        counts[r["pattern"], r["toxic"]] += r["n"]
    share = lambda p, prior: ((counts[p, 1] + prior * PRIOR_STRENGTH)
                              / (counts[p, 0] + counts[p, 1] + PRIOR_STRENGTH))
    return {p: share(p, prior) for p, prior in PRIOR_SHARES.items()}, share("", 0.05)


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """A toxicity score for every whole text; needs ``doc_id, text`` and ``doc_id, toxic``.

    A third of the documents, chosen by a checksum of their id, is held out of learning.
    Null and empty texts get the low score of texts without a pattern.  Repeated rows are
    scored alike.  Without labels the prior weights hold and no insult is known.
    """
    kept_out = held_out(1, 3)
    known = labels.filter(~kept_out & F.col("toxic").isNotNull()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    labelled = written(documents.select("doc_id", "text").join(F.broadcast(hash_sample(known, LABELLED_SAMPLE)), "doc_id"),
                       "toxicity-sample")
    insults = learn_insults(labelled)
    read = pattern_reader(insults, learn_threats(labelled, insults))
    weights, base = learn_weights(labelled, read)

    def score(text: str | None) -> float:
        return 1.0 - (1.0 - base) * math.prod(1.0 - weights[p] for p in read(text))

    @F.arrow_udf(DoubleType())
    def toxicity(column: pa.Array) -> pa.Array:
        return pa.array([score(text.as_py()) for text in column], pa.float64())

    return (documents.select("doc_id", kept_out.alias("held_out"), toxicity("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document insults or threatens someone."""
    return score_toxicity(read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))
