"""Phrases against a count of everything, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tremorlake.llm.collocations import mine_collocations


def _expected(rows, least, top):
    counts, totals, result = {}, Counter(), []
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found, scored = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, []
        for p, a in found.items():
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            inside = lambda q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
            if not any(inside(q) and 100 * b >= 80 * a for q, b in found.items()):
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, k, p.decode(), -a, l, r, totals[lang], -score) for k, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_phrases_equal_a_count_of_everything(documents):
    rng = random.Random(12)
    words = {"en": ["a", "b", "C", "dé", "e-f", " ", "g"], "de": ["x", "y", "Z"], None: ["p", "q"]}
    rows = []
    for k in range(300):
        lang = rng.choice([*words])
        text = "".join(rng.choice(words[lang]) + rng.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\r\n", "!"]) for _ in range(rng.randint(0, 60)))
        rows.append((text + ("New York City " * 2 if k % 5 == 0 else ""), lang))
    rows += [(None, "en"), ("", "fr"), (" . \n", "fr")] + [rows[0]] * 9
    docs = documents([(k % 250, text, lang, "s", 1) for k, (text, lang) in enumerate(rows)])
    for least, top in ((30, 2000), (2, 40)):
        assert sorted(tuple(r) for r in mine_collocations(docs, least, top).collect()) == _expected(rows, least, top)


def test_no_documents_have_no_phrases(documents):
    assert mine_collocations(documents([])).count() == 0
