"""Near-duplicate documents by the overlap of their word shingles.

One hash divides a document's shingles over 512 bins, each of which keeps its smallest
value.  An empty bin copies the bin that its own random walk meets first (optimal
densification), so short texts fill all bins without losing independence.  Bands of eight
bins form buckets; two documents that share 80% of their shingles miss each other in all
64 bands once in 130,000 times.

Each bucket sends out a star: its smallest member against all others, never all pairs.
These candidates are confirmed on the full sets.  Stars connect nearly everything.  Where
a star leaves a family of similar documents in several parts, the parts are compared on
their full sets too, in blocks of bounded size, so no link is lost to the stars' shape.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.llm.storage import hash_filter, read_documents
from tremorlake.llm.texts import LOWER, Texts, chunks, find_words, mix, span_hashes, utf8
from tremorlake.operators.components import connected_components
from tremorlake.sources.storage import written

SHINGLE_WORDS = 2
PERCENT = 80            # of all shingles of two documents that both must have
BANDS, ROWS = 64, 8
BLOCK = 512             # documents of one family compared at once
PACK = 4096             # documents of small families that share a task

_EMPTY = np.uint64(2**64 - 1)
_BINS = BANDS * ROWS
# Each bin's random walk over all bins.
_WALKS = np.stack([np.random.default_rng(k).permutation(_BINS) for k in range(_BINS)], axis=1).astype(np.int16)


def shingle_sets(texts: Texts, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, sorted, and where each document's begin.

    A text with fewer than ``width`` words has them all as its one shingle.
    """
    texts = Texts(LOWER[texts.data], texts.offsets)
    words = find_words(texts)
    hashes = span_hashes(texts.data, words.starts, words.ends)
    left = words.first[words.doc + 1] - np.arange(len(hashes))  # words from here to the text's end
    total = hashes.copy()
    for k in range(1, width):
        more = np.flatnonzero(left > k)
        total[more] = mix(total[more] * np.uint64(3) + hashes[more + k])
    count = np.diff(words.first)
    starts = (left >= width) | ((count[words.doc] < width) & (left == count[words.doc]))
    doc, total = words.doc[starts], total[starts]
    order = np.lexsort((total, doc))
    doc, total = doc[order], total[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (total[1:] != total[:-1]))[:len(doc)]
    return total[new], np.searchsorted(doc[new], np.arange(texts.count + 1))


def set_digests(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each distinct set; zero for an empty one."""
    sums = np.append(np.uint64(0), np.cumsum(mix(values + np.uint64(1))))
    sizes = np.diff(first).astype(np.uint64)
    return np.where(sizes > 0, mix(sums[first[1:]] - sums[first[:-1]] + sizes) | np.uint64(1), np.uint64(0))


def bin_minima(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The densified one-permutation sketch of each non-empty set, one row each."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = doc * _BINS + (values >> np.uint64(55)).astype(np.int64)  # nine bits name the bin
    order = np.lexsort((spread := mix(values ^ np.uint64(0x5851F42D4C957F2D)), place))
    place, spread = place[order], spread[order]
    lead = np.append(True, place[1:] != place[:-1])[:len(place)]
    minima = np.full((len(first) - 1) * _BINS, _EMPTY)
    minima[place[lead]] = spread[lead]
    known = minima != _EMPTY
    empty = np.flatnonzero(~known & np.repeat(np.diff(first) > 0, _BINS))
    for step in _WALKS:
        if not len(empty):
            break
        seen = empty - empty % _BINS + step[empty % _BINS]
        found = known[seen]
        minima[empty[found]] = minima[seen[found]]
        empty = empty[~found]
    return minima.reshape(-1, _BINS)


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One bucket for each band of each sketch."""
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(minima), BANDS)).copy()
    for row in range(ROWS):
        keys = mix(keys * np.uint64(3) + minima[:, row::ROWS])
    return keys


def sketch_documents(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, the number of shingles ``n``, the set's digest ``node`` and its bucket ``keys``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch["text"], 2048):
                values, first = shingle_sets(utf8(batch["text"][rows]), width)
                keys = band_keys(bin_minima(values, first))
                keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][rows], pa.array(np.diff(first)),
                                                  pa.array(set_digests(values, first).view(np.int64)), keys], ["doc_id", "n", "node", "keys"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n long, node long, keys array<long>")


def _full_sets(documents: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The full shingle set ``items`` of each of the ``nodes``, read from one document that has it."""
    wanted = hash_filter(nodes, F.xxhash64("doc_id"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted(batch["hash"].to_numpy())))
            for rows in chunks(batch["text"], 2048):
                values, first = shingle_sets(utf8(batch["text"][rows]), width)
                yield pa.RecordBatch.from_arrays([pa.array(set_digests(values, first).view(np.int64)),
                                                  pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))], ["node", "items"])

    found = documents.select(F.xxhash64("doc_id").alias("hash"), "text").mapInArrow(read, "node long, items array<long>")
    return found.join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])


def _similar(shared: Column, a: Column, b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def _compare_blocks(percent: int):
    """Exact links between documents of one family that lie in different parts of it."""
    def links(sets: list[np.ndarray], part: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(s) for s in sets])
        values, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        common = np.bincount(column) > 1
        column, row = (np.cumsum(common) - 1)[column][common[column]], row[common[column]]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(common.sum()), 4096):  # exact: counts stay far below 2**24
            own = slice(*np.searchsorted(column, [start, start + 4096]))
            has = np.zeros((len(sets), 4096), np.float32)
            has[row[own], column[own] - start] = 1
            shared += has @ has.T
        alike = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
        return np.nonzero(alike & (part[:, None] < part[None, :]) & ((side[:, None] != side[None, :]) | (side.min() == side.max())))

    def compare(table: pa.Table) -> pa.Table:
        family, node, part, side = (table[c].to_numpy() for c in ("family", "node", "part", "side"))
        items = table["items"].combine_chunks()
        order = np.argsort(family, kind="stable")
        out = [np.zeros((2, 0), np.int64)]
        for own in np.split(order, np.flatnonzero(np.diff(family[order])) + 1):
            sets = [items[int(k)].values.to_numpy() for k in own]
            a, b = links(sets, part[own], side[own])
            # One link for each pair of parts connects them.
            _, once = np.unique(np.stack([part[own][a], part[own][b]]), axis=1, return_index=True)
            out.append(np.stack([node[own][a[once]], node[own][b[once]]]))
        a, b = np.concatenate(out, axis=1)
        return pa.table({"a": a, "b": b})

    return compare


def _links_between_parts(pairs: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that the stars could not see: both ends in one family, but in different parts of it.

    ``pairs`` are all star candidates and ``parts`` names the part of each connected node.
    """
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(parts, "node", "left")
    nodes = written(nodes.select("node", F.coalesce("component", "node").alias("part")), "overlap-parts")
    of = lambda end: nodes.select(F.col("node").alias(end), F.col("part").alias(f"part_{end}"))
    apart = pairs.join(of("a"), "a").join(of("b"), "b").filter("part_a != part_b").select(
        F.col("part_a").alias("a"), F.col("part_b").alias("b"))
    families = connected_components(apart).select(F.col("node").alias("part"), F.col("component").alias("family"))
    members = nodes.join(families, "part")
    sizes = members.groupBy("family").count().filter("count > 2").select("family", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    members = written(members.join(sizes, "family"), "overlap-families")
    packs = max(1, members.count() // PACK)
    # A large family is cut into blocks, and each pair of blocks meets in a task of its own.
    side = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = members.withColumn("side", side).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")).select(
        "family", "node", "part", "side", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"),
        F.when(F.col("blocks") > 1, F.col("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(packs))).alias("pack"))
    return dealt.join(sets, "node").groupBy("pack", "i", "j").applyInArrow(_compare_blocks(percent), "a long, b long")


def group_overlapping(documents: DataFrame, percent: int = PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of documents linked by sharing ``percent`` of their word shingles; needs ``doc_id, text``.

    Returns ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``, the smallest id
    reachable over links.  Texts without words have no shingles and are linked with nothing;
    so is a null text.  Equal texts and repeated rows are always linked.  A row without an
    id takes the component of the documents it is linked to, or none.
    """
    sketched = written(sketch_documents(documents, width), "overlap-sketches")
    distinct = written(sketched.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys")), "overlap-nodes")
    rows = distinct.select("node", F.explode("keys").alias("key"))
    hubs = rows.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1").select("key", "hub")
    pairs = written(rows.join(hubs, "key").filter("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct(), "overlap-stars")

    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = written(_full_sets(documents, distinct.select("node", "doc_id").join(ends, "node"), width), "overlap-sets")
    of = lambda end: sets.select(F.col("node").alias(end), F.col("items").alias(f"items_{end}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b")
    links = written(both.filter(_similar(F.size(F.array_intersect("items_a", "items_b")), F.size("items_a"), F.size("items_b"), percent))
                    .select("a", "b"), "overlap-links")
    parts = written(connected_components(links), "overlap-components")
    between = written(_links_between_parts(pairs, parts, sets, percent), "overlap-links-between")
    if not between.isEmpty():
        parts = connected_components(links.union(between))

    named = distinct.select("node", "doc_id").join(parts, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = named.join(smallest, "root").select("node", "component_id")
    return sketched.join(groups, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share most of their word pairs, and which one of each group to keep."""
    found = group_overlapping(read_documents(spark, data_dir))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
