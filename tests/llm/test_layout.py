"""Decontamination, mixing, sharding and the whole pipeline on made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from tremorlake.llm.decontamination import find_leaks
from tremorlake.llm.mixing import fair_period, mix_sources, whole_quanta
from tremorlake.llm.sharding import shard_documents

QUESTION = "A farmer sells 12 eggs to Maria and later Maria gives 5 kg of flour to the farmer for every egg"


def _filler(seed, size=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubdgklmnprst") for _ in range(rng.randint(2, 8))) for _ in range(size))


def test_leaks_are_found_with_new_names_and_numbers(spark, documents):
    changed = QUESTION.replace("12", "30").replace("Maria", "Ahmed").replace("kg", "pounds")
    mixed = QUESTION.replace("later Maria", "later Ahmed")
    texts = [_filler(1), f"{_filler(2)} {QUESTION} {_filler(3)}", f"{_filler(4)}. {changed}.", f"{_filler(5)}. {mixed}. ",
             None, "", QUESTION[:30], "1 2 3 4 5 6 7 8 9"]
    items = spark.createDataFrame([(1, QUESTION), (2, None), (3, "two words"), (None, QUESTION)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(texts), items).collect()}
    assert found == {(1, 1), (2, 1)}
    assert find_leaks(documents([]), items).count() == 0 and find_leaks(documents(texts), items.limit(0)).count() == 0


def test_placeholders_must_agree_over_a_whole_question(spark, documents):
    changed = QUESTION.replace("12", "30").replace("Maria", "Ahmed").replace("kg", "pounds")
    first, second = QUESTION[:46], QUESTION[46:]
    texts = [QUESTION.replace("and later Maria", "and much later Ahmed"),     # not one person any more
             changed.replace("and later", "and much later"),                  # new values and one more word
             changed.replace("and later", "and"),                             # new values and one word less
             f"{second} {_filler(6, 30)} {first}"]                            # both halves, far apart and swapped
    found = find_leaks(documents([f"{_filler(k)}. {t}. {_filler(k + 50)}" for k, t in enumerate(texts)]),
                       spark.createDataFrame([(1, QUESTION)], "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == {1, 2}


def test_leaks_full_of_numbers_and_short_ones_are_found(spark, documents):
    items = ["Add 5 km, 300 m and 20 cm", "Sum 12 kg, 15 kg, 20 kg and 30 kg, then divide the total by the number of boxes",
             "Take 17 times 23", "1 2 3 4 5 6 7 8 9", "7 8 9 10 11 12 are followed by which number, 13 or 14 or 15"]
    texts = [f"{_filler(k)}. {item} {_filler(k + 50)}" for k, item in enumerate(items)]
    texts += [_filler(9), f"{_filler(10)}. Sum 2 kg, 5 kg, 21 kg and 3 kg, then divide the total by the number of boxes",
              "Add 6 km, 200 m and 30 cm. Take 17 times 24. 9 8 7 6 5 4 3 2 1"]
    known = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(documents(texts), known).collect()}
    assert found == {(0, 0): 1.0, (1, 1): 1.0, (2, 2): 1.0, (3, 3): 1.0, (4, 4): 1.0, (6, 1): 1.0}


def test_leaks_are_found_when_new_values_coincide_or_open_a_sentence(spark, documents):
    items = ["The basket on the table holds 3 apples and 4 pears for the guests",
             "The first train needs 2 hours and the second train needs 3 hours for the way",
             "Tom has 3 apples. Tom gives 2 to Ann.", "Lena walks to school with Omar. Lena carries 3 books for him"]
    texts = [items[0].replace("3", "5").replace("4", "5"), items[1].replace("2 hours", "1 hour"),
             items[2].replace("Tom", "Ben").replace("3", "7"), items[3].replace("Lena", "Ida"),
             items[1].replace("3 hours", "3 days")]
    known = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in
             find_leaks(documents([f"{_filler(k)}. {t}. {_filler(k + 50)}" for k, t in enumerate(texts)]), known).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (3, 3)}


def test_every_source_stays_within_a_block_of_its_share():
    quanta = whole_quanta({"a": 0.5, "b": 0.3, None: 0.15, "c": 0.05})
    period, given = sum(quanta.values()), Counter()
    for source, block, slot in fair_period(quanta):
        assert block == given[source]
        given[source] += 1
        assert all(abs(given[s] - (slot + 1) * n / period) < 1 for s, n in quanta.items())
    assert given == quanta


def test_mixing_places_every_document_and_trims_only_the_large_source(documents):
    rows = [(k, "x" * 100, "en", "big" if k % 2 else f"s{k % 20}", 100) for k in range(2000)] + [(None, None, None, None, None)]
    got = mix_sources(documents(rows), block_bytes=500, max_share=0.25).collect()
    assert len(got) == len(rows) and all(r.slot is not None for r in got)
    assert {r.source for r in got if not r.in_mix} == {"big"}
    kept = Counter(r.source for r in got if r.in_mix)
    assert abs(kept["big"] / sum(kept.values()) - 0.25) < 0.01
    assert mix_sources(documents(rows), block_bytes=500).filter("not in_mix").count() == 0
    assert mix_sources(documents([])).count() == 0


def test_pipeline_drops_from_a_large_source_only_for_stated_weights(spark, documents):
    docs = documents([(k, "x" * 100, "en", "big" if k % 2 else f"s{k % 20}", 100) for k in range(2000)])
    assert corpus_pipeline.balance_sources(spark, docs, "").count() == 2000
    weights = {"big": 0.5} | {f"s{k}": 0.05 for k in range(0, 20, 2)}
    assert corpus_pipeline.balance_sources(spark, docs, "", weights).count() == 2000
    kept = corpus_pipeline.balance_sources(spark, docs, "", weights | {"big": 0.25})
    assert kept.filter("source = 'big'").count() == 500 and kept.count() == 1500


def test_pipeline_keeps_one_row_of_a_repeated_document(spark, documents):
    row = lambda k, text: (k, text, "en", "s", 1)
    docs = documents([row(1, _filler(1))] * 3 + [row(2, _filler(1)), row(3, _filler(3)), row(None, "x"), row(None, "x")])
    kept = [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [1, 3, None, None]


def test_shards_are_even_gapless_and_keep_copies_together(documents):
    rng = random.Random(5)
    rows = [(k, _filler(k % 900, rng.randint(5, 20)) if k < 1800 else "copy", rng.choice(["en", "de", None]), f"s{k % 7}", 1)
            for k in range(1900)]
    rows = [(k, dict.fromkeys([_filler(k % 900, 5 + k % 900 % 15)]).popitem()[0] if k < 1800 else t, *r) for k, t, *r in rows]
    got = shard_documents(documents([*rows, (1, None, None, None, None)]), 6).collect()
    assert len(got) == len(rows) + 1
    sizes = Counter()
    for r in got:
        sizes[r.shard] += r.size
    assert set(sizes) == set(range(6)) and max(sizes.values()) < 1.1 * min(sizes.values())
    for shard in sizes:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    where = {}
    for r in got:
        where.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert all(len(shards) == 1 for shards in where.values())
    assert shard_documents(documents([])).count() == 0


def test_pipeline_gives_every_row_a_slot_of_its_own(spark, documents):
    rows = [(None if k < 5 else k % 50, _filler(k), "en", "s", 1) for k in range(100)]
    docs = documents(rows).selectExpr("*", "'old' as shard", "0 as slot", "doc_id as size")
    got = corpus_pipeline.place_in_shards(spark, docs, "").collect()
    assert len(got) == len({(r.shard, r.slot) for r in got}) == 100
    assert sorted(r.text for r in got) == sorted(r[1] for r in rows) and all(r["size"] == r.doc_id for r in got)


def test_pipeline_fills_shards_in_the_order_of_the_mix(spark, documents):
    docs = documents([(k, _filler(k), "en", "big" if k < 1000 else "small", 1) for k in range(1500)])
    place = {r.doc_id: (r.slot, r.before) for r in mix_sources(docs).collect()}
    mixed = corpus_pipeline.balance_sources(spark, docs, "")
    shards = {}
    for r in corpus_pipeline.place_in_shards(spark, mixed, "").orderBy("slot").collect():
        shards.setdefault(r.shard, []).append(place[r.doc_id])
    assert sum(map(len, shards.values())) == 1500 and all(found == sorted(found) for found in shards.values())


def test_pipeline_keeps_clean_documents_once(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = corpus_pipeline.run(spark, sf0001)
    ids = [r.doc_id for r in got.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.5 * docs.count() < len(ids) < docs.count()
    assert got.select(*docs.columns).exceptAll(docs).count() == 0
    assert got.filter("shard is null or slot is null").count() == 0
