"""Statistics, languages, quality, toxicity and licences on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tremorlake.llm.importance import resample
from tremorlake.llm.language_id import identify_languages, trigram_counts
from tremorlake.llm.license_texts import NAMED, NOTICES
from tremorlake.llm.licenses import scan_licenses
from tremorlake.llm.quality_rules import judge_quality
from tremorlake.llm.texts import utf8
from tremorlake.llm.toxicity import clause_pattern, score_toxicity

WORDS = {"en": "the of and river stone walks under bright morning light house".split(),
         "de": "der die und fluss steine geht unter heller morgen licht hauser".split()}


def _prose(rng, lang="en", size=60):
    return ". ".join(" ".join(rng.choice(WORDS[lang]) for _ in range(6)).capitalize() for _ in range(size // 6))


def test_quality_counts_and_verdicts(documents):
    rng = random.Random(1)
    texts = [_prose(rng) for _ in range(250)]
    texts += [None, "", "a b\na b\n\n \na b", " ".join("one two three four five six seven eight".split() * 3),
              " ".join(w + "###" for w in _prose(rng).split()), "ünï code\x0b# <b>" * 9]
    got = {r.doc_id: r for r in judge_quality(documents(texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        assert tuple(got[k][1:6]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                      len(lines) - len(set(lines)), len(covered))
        assert got[k].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert all(got[k].kept for k in range(250)) and not got[254].kept
    assert judge_quality(documents([])).count() == 0


def test_small_sources_are_judged_by_documents_of_large_ones(documents):
    rng = random.Random(7)
    junk = lambda: " ".join(w + "###" for w in _prose(rng).split())
    rows = [(k, _prose(rng), "en", "large", 1) for k in range(300)]
    rows += [(k, junk(), "en", "small", 1) for k in range(300, 350)] + [(350, junk(), "de", "lone", 1)]
    rows += [(k, _prose(rng), "en", "tidy", 1) for k in range(351, 360)] + [(360, _prose(rng, "de"), "de", "tidy", 1)]
    kept = {r.doc_id for r in judge_quality(documents(rows)).filter("kept").collect()}
    assert kept == {*range(300), *range(351, 361)}


def test_languages_of_unseen_texts(documents):
    rng = random.Random(2)
    rows = [(k, _prose(rng, lang := "en" if k % 3 else "de"), lang, "s", 1) for k in range(200)]
    rows += [(200, None, "en", "s", 1), (201, "12 + 3", None, "s", 1), (202, "", "de", "s", 1)]
    got = {r.doc_id: r for r in identify_languages(documents(rows)).collect()}
    assert all(got[r[0]].lang_pred == r[2] for r in rows[:200]) and any(r.held_out for r in got.values())
    assert {got[k].lang_pred for k in (200, 201, 202)} == {"und"}
    assert [r.lang_pred for r in identify_languages(documents([(1, "text", None, None, None)])).collect()] == ["und"]
    assert identify_languages(documents([])).count() == 0


def test_trigrams_do_not_depend_on_signs_or_neighbours():
    texts = ["", "The  river!!", "a", " the river ", None, "!the|river?"]
    together = trigram_counts(utf8(pa.array(texts)))
    assert (together == np.concatenate([trigram_counts(utf8(pa.array([t], pa.string()))) for t in texts])).all()
    assert (together[3] == together[5]).all() and together[1].sum() == 8 and not together[[0, 2, 4]].any()


def test_resampling_rejects_what_nobody_labelled_good(spark, documents):
    rng = random.Random(3)
    texts = [_prose(rng) if k % 5 else " | ".join(_prose(rng).upper().split()) + "!!" for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(100)], "doc_id long, quality int")
    kept = {r.doc_id for r in resample(documents(texts), labels).collect()}
    assert kept == {k for k in range(200) if k % 5}
    assert resample(documents(texts), labels, 10).count() == 10
    assert resample(documents([None, "", "x"]), labels.limit(0)).count() == 3
    assert resample(documents([]), labels).count() == 0


def test_insults_are_learned_and_found_in_unseen_texts(spark, documents):
    rng = random.Random(4)
    # Made-up insults: the stem "grumb" with different endings.
    texts = [_prose(rng) + (f". You are a grumb{rng.choice(['el', 'ol', 'us'])}" if k % 4 == 0 else "") for k in range(240)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(240)], "doc_id long, toxic int")
    got = score_toxicity(documents([*texts, None, ""]), labels).collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in got if r.doc_id < 240)
    assert all(0 <= r.score < 0.7 for r in got if r.doc_id >= 240)
    assert score_toxicity(documents([]), labels).count() == 0


def test_insults_are_learned_that_only_stand_beside_others(spark, documents):
    rng = random.Random(8)
    # Made-up insults: "grumbel" in every toxic text, "snorfix" in a few of them.
    texts = [_prose(rng) + (". You are a grumbel" + " and a snorfix" * (k % 90 == 0) if k % 2 == 0 else ". You are a friend and a guest") for k in range(900)]
    labels = spark.createDataFrame([(k, int(k % 2 == 0)) for k in range(900)], "doc_id long, toxic int")
    got = score_toxicity(documents([*texts, _prose(rng) + ". You are a snorfix", _prose(rng)]), labels)
    assert {r.doc_id: r.predicted for r in got.filter("doc_id >= 900").collect()} == {900: 1, 901: 0}


@pytest.mark.parametrize("clause,pattern", [
    ("what a fool", "insult"), ("you are a fool", "insult target"), ("you are not a fool", "insult negated"),
    ("he said you are a fool", "insult reported"), ("i will hurt you", "threat target"),
    ("i will never hurt you", None), ("a fine day", None), ("fools like you", "insult then target"),
    ("you are a fool he said", "insult reported"), ("you are no saint but rather a real fool", "insult target"),
    ("ich werde dich schlagen", "threat target"), ("you said he will hurt them", None), ("never mind all that you fool", "insult target")])
def test_clause_patterns(clause, pattern):
    assert clause_pattern(clause, re.compile("fool")) == pattern


def test_licences_equal_brute_force(documents):
    texts = ["Licensed under the Apache License, Version 2.0.", "MIT License mit-license CC BY\nCC_BY-NC 4.0", None, "",
             "GNU General\tPublic LICENSE; gnu general license", "éapache license apache licenseé", "by cc by", "no words of law",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files"]
    got = {r.doc_id: r for r in scan_licenses(documents([*texts, texts[0]])).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(i, label) for label, phrase, _ in NAMED for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert tuple(got[k][1:6]) == (len(words), len(places), min(places, default=(None,))[0], max(places, default=(None,))[0],
                                      ",".join(sorted({label for _, label in places})))
    assert got[0].labels == "apache,apache-2.0" and got[8].labels == "mit-text" and got[0].score == 1.0
    assert scan_licenses(documents([])).count() == 0


def test_every_notice_is_found_and_outscores_a_mention(documents):
    templates = NAMED + NOTICES
    rng = random.Random(12)
    texts = [f"{_prose(rng)} {t.notice} {_prose(rng)}" for t in templates] + [f"{_prose(rng)} {t.phrase}" for t in templates]
    # Phrases at both ends, overlapping beginnings and a very long text full of mentions.
    texts += ["mit mit license mit license", "gnu gnu general public license gnu general public", "cc by " * 30_000]
    got = {r.doc_id: r for r in scan_licenses(documents(texts)).collect()}
    for k, t in enumerate(templates):
        assert t.label in got[k].labels.split(",") and got[k].score == pytest.approx(1.0)
        assert t.label in got[k + len(templates)].labels.split(",")
        if len(t.notice.split()) > 20:
            assert got[k + len(templates)].score < 0.8
    assert [tuple(got[k][2:5]) for k in range(len(templates) * 2, len(texts))] == [(2, 1, 3), (1, 1, 1), (30_000, 0, 59_998)]


def test_threats_are_learned_and_told_from_denied_ones(spark, documents):
    rng = random.Random(13)
    # Made-up threat: the verb "zarnify"; friendly texts use the same frame.
    texts = [_prose(rng) + f". I will {'zarnify' if k % 3 == 0 else 'visit'} you" for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int")
    extra = [_prose(rng) + end for end in (". We will zarnify them", ". I will never zarnify you", ". He said I will zarnify you")]
    got = score_toxicity(documents(texts + extra), labels).filter("doc_id >= 300").collect()
    assert {r.doc_id: r.predicted for r in got} == {300: 1, 301: 0, 302: 0}
