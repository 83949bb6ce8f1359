"""Documents with overlapping word shingles against brute force on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from tremorlake.llm import word_overlap
from tremorlake.llm.texts import utf8


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(zip(words, words[1:])) or frozenset(words)


def _groups(texts, percent=80):
    sets = [_shingles(t) for t in texts]
    near = [[i == j or bool(a and b) and 100 * len(a & b) >= percent * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    group = list(range(len(texts)))
    while (new := [min(g for g, linked in zip(group, row) if linked) for row in near]) != group:
        group = new
    return sets, group


def _edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(9999)}"
    return " ".join(words)


def test_groups_equal_brute_force(documents, monkeypatch):
    rng = random.Random(9)
    texts = [None, "", " \n\t", "one", "ONE", "one two", "One  two\x0b", "É a", "é a", "a b c a b c", "a b c a b"]
    for size in (5, 12, 40, 200):
        for _ in range(6):
            first = [f"w{rng.randrange(9999)}" for _ in range(size)]
            texts += [_edited(rng, first, k) for k in range(0, size // 8 + 2)]
    family = [f"w{k}" for k in range(90)]  # alike, but mostly just below the threshold
    texts += [_edited(rng, family, 3 + (k % 3 > 0)) for k in range(150)]
    sets, group = _groups(texts)
    assert 1 < len({g for g in group[-150:]}) < 150
    for block in (512, 20):
        monkeypatch.setattr(word_overlap, "BLOCK", block)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in word_overlap.group_overlapping(documents(texts)).collect()}
        assert got == {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


def test_rows_without_ids_repeated_rows_and_no_rows(documents):
    rows = [(5, "a b c", None, None, None)] * 2 + [(None, "A b c", None, None, None), (None, "x y", None, None, None), (7, None, None, None, None)]
    got = word_overlap.group_overlapping(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (5, 5), (7, 7)]
    assert word_overlap.group_overlapping(documents([])).count() == 0


def test_sketches_of_short_texts_agree_as_often_as_their_sets():
    texts = [f"{k}a {k}b {k}c {k}d {k}e {end}" for k in range(400) for end in (f"{k}f", f"{k}g")]  # share 4 of 6 shingles
    minima = word_overlap.bin_minima(*word_overlap.shingle_sets(utf8(pa.array(texts))))
    assert abs((minima[::2] == minima[1::2]).mean() - 4 / 6) < 0.02
    assert np.isin(minima, word_overlap._EMPTY).sum() == 0
