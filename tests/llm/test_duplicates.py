"""Repeated passages and near copies against brute force on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tremorlake.llm.near_copies import _PARITY, _compare, codeword_index, group_near_copies, segment_keys


def _texts(seed=3):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéü") for _ in range(rng.randint(1, 7)))
    shared = " ".join(word() for _ in range(30))
    texts = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(40)]
    texts[5] = texts[2] + " end"
    texts[7] = texts[8] = "x" * 300
    for k in (10, 11, 12):
        texts[k] = texts[k] + shared + texts[k][:9]
    return [*texts, None, "", " \n ", shared[:49], shared[:50], texts[2], texts[2]]


def test_golay_keys_are_shared_within_two_bits():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 300).astype(np.uint64)
    messages = np.arange(1 << 12, dtype=np.int32)
    codewords = messages << 11 | _PARITY
    for error in (0, 1, 1 << 22 | 1 << 9, 1 << 13 | 1 << 5 | 1):  # up to three wrong bits
        assert (codeword_index(codewords ^ np.int32(error)) == messages).all()
    for _ in range(20):
        flips = (np.uint64(1) << rng.integers(0, 23, 300).astype(np.uint64)) | (np.uint64(1) << rng.integers(0, 23, 300).astype(np.uint64))
        for a, b in zip(segment_keys(words, 0), segment_keys(words ^ flips, 0)):
            assert set(a[a >= 0]) & set(b[b >= 0])


def test_near_copies_equal_brute_force(documents):
    docs = documents(_texts())
    rows = docs.collect()
    prints = []
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(max(len(words) - 3, 1))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = [r.doc_id for r in rows]
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(rows))]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in group_near_copies(docs).collect()}
    assert got == {r.doc_id: (f"{p:016x}", g) for r, p, g in zip(rows, prints, group)}
    assert group_near_copies(documents([])).count() == 0


def test_large_buckets_are_connected_without_all_pairs():
    values = np.array([(1 << k) - 1 for k in range(60)], np.uint64)  # a chain, one bit apart
    links = [pair for found in _compare(values, np.zeros(60, int), 4) for pair in zip(*found)]
    assert len(links) == 59
