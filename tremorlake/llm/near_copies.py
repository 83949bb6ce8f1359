"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into three segments.  If two fingerprints differ in at most
four bits, two of their segments differ in at most two bits together.  The perfect
(23, 12) Golay code gives every segment the indices of the codewords nearest to it and to
its one-bit neighbours; segments at most two bits apart share such an index.  So linked
fingerprints share a pair of indices; pairs that do are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from tremorlake.llm.storage import read_documents
from tremorlake.llm.texts import chunks
from tremorlake.operators.components import connected_components
from tremorlake.sources.storage import written

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit and width
PAIRS = ((0, 1), (0, 2), (1, 2))
GROUP_FINGERPRINTS = 50_000  # aimed at when fingerprints are dealt out to be compared
SMALL_BUCKET = 16

_GENERATOR = 0b101011100011  # of the Golay code, degree 11


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - 11)
    return word


_PARITY = np.array([_remainder(message << 11) for message in range(1 << 12)], np.int32)
_ERRORS = np.zeros(1 << 11, np.int32)  # the error of weight 3 or less that each syndrome stands for
for _weight in (1, 2, 3):
    for _bits in combinations(range(23), _weight):
        _error = sum(1 << bit for bit in _bits)
        _ERRORS[_remainder(_error)] = _error


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The number, 0 to 4095, of the codeword nearest to each 23-bit word."""
    syndrome = (words & 0x7FF) ^ _PARITY[words >> 11]
    return (words ^ _ERRORS[syndrome]) >> 11


def segment_keys(fingerprints: np.ndarray, segment: int) -> np.ndarray:
    """Codeword indices near each fingerprint's segment: rows of 24, repeats set to -1."""
    first, width = SEGMENTS[segment]
    words = ((fingerprints >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int32)
    flips = np.array([0, *(1 << bit for bit in range(23))], np.int32)
    keys = np.sort(codeword_index(words[:, None] ^ flips), axis=1)
    keys[:, 1:][keys[:, 1:] == keys[:, :-1]] = -1
    return keys


def text_fingerprints(texts: list[bytes], width: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text's word shingles, repeats included; no words give zero."""
    digest, hashes, sizes = xxhash.xxh64_intdigest, [], np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)[:max(len(words) - width + 1, 1)].tolist()
        joined = b" ".join(words)
        hashes.append(np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(width, len(words)) - 1:].tolist())),
                                  np.uint64, len(starts)))
        sizes[k] = len(starts)
    result = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return result
    values, offsets = np.concatenate(hashes), np.append(0, np.cumsum(sizes[filled])[:-1])
    half, lanes = sizes[filled].astype(np.uint64), np.uint64(0x0000000100000001)
    for bit in range(32):  # counts bits ``bit`` and ``bit + 32`` in the two halves of a word
        counts = np.add.reduceat((values >> np.uint64(bit)) & lanes, offsets)
        result[filled] |= ((counts & np.uint64(0xFFFFFFFF)) * np.uint64(2) > half).astype(np.uint64) << np.uint64(bit)
        result[filled] |= ((counts >> np.uint64(32)) * np.uint64(2) > half).astype(np.uint64) << np.uint64(bit + 32)
    return result


def fingerprint_documents(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    @F.arrow_udf(LongType())
    def fingerprint(column: pa.Array) -> pa.Array:
        binary = column.cast(pa.binary()).fill_null(b"")
        parts = [text_fingerprints(binary[rows].to_pylist(), width) for rows in chunks(column)]
        return pa.array(np.concatenate(parts).view(np.int64) if parts else [], pa.int64())

    return documents.select("doc_id", fingerprint("text").alias("bits"))


def _compare(values: np.ndarray, keys: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between values with an equal key that differ in at most ``max_bits`` bits.

    Large buckets are walked from link to link, which connects all that belongs together
    without listing all pairs.
    """
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    rest = np.repeat(sizes, sizes) - (np.arange(len(keys)) - np.repeat(starts, sizes))
    rest[np.repeat(sizes, sizes) > SMALL_BUCKET] = 0
    for step in range(1, SMALL_BUCKET):
        at = np.flatnonzero(rest > step)
        if not len(at):
            break
        at = at[np.bitwise_count(values[at] ^ values[at + step]) <= max_bits]
        yield values[at], values[at + step]
    for k in np.flatnonzero(sizes > SMALL_BUCKET):
        left = values[starts[k]:starts[k] + sizes[k]]
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                here = reached.pop()
                near = np.bitwise_count(left ^ here) <= max_bits
                if near.any():
                    yield np.full(near.sum(), here), left[near]
                    reached.extend(left[near])
                    left = left[~near]


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """Links enough to connect what the given links connect, at most one per value."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept: tuple[list[int], list[int]] = ([], [])
    for x, y in zip(a.tolist(), b.tolist()):
        if (rx := root(x)) != (ry := root(y)):
            parent[rx] = ry
            kept[0].append(x)
            kept[1].append(y)
    return kept


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``bits`` at most ``max_bits`` (up to 4) apart."""
    # So many bits of the second index join the first in dealing out work that groups stay small.
    depth = min(12, max(0, int(np.ceil(np.log2(max(fingerprints.count() * 5.3 / 4096 / GROUP_FINGERPRINTS, 1))))))

    @F.arrow_udf(ArrayType(IntegerType()))
    def groups(bits: pa.Array) -> pa.Array:
        values = bits.to_numpy().view(np.uint64)
        keys = [segment_keys(values, segment) for segment in range(3)]
        rows = []
        for k in range(len(values)):
            own = [x[k][x[k] >= 0] for x in keys]
            rows.append(np.unique(np.concatenate([
                ((pair << 24) + (own[i][:, None] << 12) + (own[j][None, :] >> (12 - depth))).ravel()
                for pair, (i, j) in enumerate(PAIRS)])))
        return pa.array(rows, pa.list_(pa.int32()))

    def compare(table: pa.Table) -> pa.Table:
        values = table["bits"].to_numpy().view(np.uint64)
        group = table["group"][0].as_py()
        second = segment_keys(values, PAIRS[group >> 24][1])
        row, column = np.nonzero(second >= 0)
        keys = second[row, column]
        own = keys >> (12 - depth) == group & 0xFFF
        found = list(_compare(values[row[own]], keys[own], max_bits))
        a, b = _spanning(*(np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.uint64) for k in (0, 1)))
        as_long = lambda x: pa.array(np.array(x, np.uint64).view(np.int64))
        return pa.table({"a": as_long(a), "b": as_long(b)})

    dealt = fingerprints.select("bits", F.explode(groups("bits")).alias("group"))
    return dealt.groupBy("group").applyInArrow(compare, "a long, b long").distinct()


def group_near_copies(documents: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every whole text; needs ``doc_id, text``.

    ``component_id`` is the smallest id reachable over fingerprints at most ``max_bits``
    apart.  Texts without words have fingerprint zero and are linked like any other.
    Repeated rows fall into one group; a null id gets the group of its fingerprint.
    """
    marked = written(fingerprint_documents(documents, width), "fingerprints")
    distinct = written(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    reached = connected_components(link_fingerprints(distinct.select("bits"), max_bits))
    named = distinct.join(reached, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "root").select("bits", "component_id")
    return marked.join(groups, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies or near copies of each other."""
    return group_near_copies(read_documents(spark, data_dir))
