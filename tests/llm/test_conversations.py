"""Repaired chats against a search through all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from tremorlake.llm import conversations as chats

SCHEMA = "conv_id long, turn long, role string, text string"


def _cheapest(turns):
    """Least cost and first audit over all edits of ``(initial, must_go, flaw)`` turns, by plain recursion."""
    @cache
    def best(i, state):
        ends = [(0, "")] if i == len(turns) and state in "-a" else []
        need = "u" if state in "-sa" else "a"
        if i < len(turns):
            role, must_go, flaw = turns[i]
            ends.append(_then(3, "D", best(i + 1, state)))
            if not must_go:
                if role == need or role == "s" and state == "-":
                    ends.append(_then(flaw, "K", best(i + 1, role)))
                if role != need:
                    ends.append(_then(flaw + 2, "R", best(i + 1, need)))
        if inserted[i] < 3:
            inserted[i] += 1
            ends.append(_then(2, "I", best.__wrapped__(i, need)))
            inserted[i] -= 1
        return min(ends, default=(1 << 40, ""))

    inserted = [0] * (len(turns) + 1)
    return best.__wrapped__(0, "-")


def _then(cost, edit, rest):
    return cost + rest[0], edit + rest[1]


def _expected(rows):
    """The whole report of one chat, worked out turn by turn."""
    rows = sorted(((t is not None, t or 0), r or " ", x or " " if x != "" else "") for t, r, x in rows)
    seen, turns, counts = set(), [], [0, 0, 0]
    for _, role, text in rows:
        fault = (0 if not re.search(r"[^\x20\x09-\x0D]", text) else 1 if (role, text) in seen else
                 2 if re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        turns.append((role[:1], fault in (0, 1), int(fault == 2)))
    cost, audit = _cheapest(tuple(turns))
    left, source, need = [], iter(rows), "user"
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(source)
        if edit == "D":
            continue
        role = role if edit == "K" else need
        left.append(f"{role}:{text}")
        need = "assistant" if role == "user" else "user"
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    numbers = {t[1] for t, *_ in rows if t[0]}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest()


def _chat(rng, size):
    texts = ["Fine.", "Why?", "and then", "", " \n", "So be it! ", "Ja.", None, *(f"Line {k}." for k in range(40))]
    role = lambda k: rng.choice([None, "system", "tool", "user", "assistant"]) if rng.random() < 0.3 else ("user", "assistant")[k % 2]
    return [(rng.choice([k, k + 1, None]), role(k), rng.choice(texts)) for k in range(size)]


@pytest.mark.parametrize("piece_turns", [64, 3])  # whole chats, and chats cut into pieces
def test_repairs_equal_a_search_through_all_edits(spark, monkeypatch, piece_turns):
    monkeypatch.setattr(chats, "PIECE_TURNS", piece_turns)
    rng = random.Random(6)
    known = {k: _chat(rng, rng.randint(1, 11)) for k in range(300)} | {None: _chat(rng, 5)}
    rows = [(k, *turn) for k, turns in known.items() for turn in turns]
    got = chats.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.conv_id: tuple(r[1:]) for r in got} == {k: _expected(turns) for k, turns in known.items()}


def test_long_chats_and_no_chats(spark):
    rng = random.Random(7)
    turns = [(1, k, ("user", "assistant")[k % 2], f"Line {k}." if rng.random() < 0.9 else "") for k in range(3000)]
    row = chats.repair_report(spark.createDataFrame(turns, SCHEMA)).first()
    assert len(row.audit.replace("I", "")) == 3000 and row.audit.count("D") == row.blank
    repaired = [t for p in chats.repair_conversations(spark.createDataFrame(turns, SCHEMA)).orderBy("piece").collect() for t in p.repaired]
    assert [t.role for t in repaired] == ["user", "assistant"] * (len(repaired) // 2)
    assert chats.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
