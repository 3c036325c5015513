"""Copied items are found wherever they stand.  All texts are made up for the test."""

import random

import pytest

from relform.llm import contamination as c

DOCS, ITEMS = "doc_id bigint, text string, item_id string", "item_id bigint, text string, doc_id string"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    vocabulary = ["the", "of", "Á", *(f"w{i}" for i in range(300))]
    items = [(i, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([15, 16, 23, 31, 40, 59] * 3)]
    docs, expected = [], set()
    for i in range(300):
        words = rng.choices(vocabulary, k=rng.randrange(0, 90))
        if i % 3 == 0:
            item, text = rng.choice(items)
            copy = text.split()
            if i % 2 and len(copy) > 35:
                copy[rng.choice([0, 1, -1, -2])] = "other"
            at = rng.randrange(len(words) + 1)
            words[at:at] = copy
            expected.add((i, item))
        docs.append((i, "\n ".join(words).upper() if i % 5 else "  ".join(words)))
    return docs, items, expected


@pytest.mark.parametrize("rows", [500_000, 0])
def test_finds_copies_only(spark, monkeypatch, corpus, rows):
    monkeypatch.setattr(c, "BROADCAST_ROWS", rows)
    docs, items, expected = corpus
    docs = docs + [docs[0], (None, items[0][1]), (900, None), (901, ""), (902, "a " * 9000)]
    items = items + [items[0], (None, "x " * 20), (50, None), (51, "two words"), (52, "")]
    got = c.find_benchmark_items(
        spark.createDataFrame([(*d, "x") for d in docs], DOCS), spark.createDataFrame([(*i, "x") for i in items], ITEMS)).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == expected and len(got) == len(expected)
    text = {i: t.lower().split() for i, t in docs if t}
    item = {i: t.lower().split() for i, t in items if t}
    exact = [r for r in got if r["similarity"] == 1]
    assert len(exact) > 50
    assert all(text[r["doc_id"]][r["start_word"] :][: len(item[r["item_id"]])] == item[r["item_id"]] for r in exact)


@pytest.mark.parametrize("size", [13, 15, 16])
def test_altered_edge_word_at_every_offset(spark, size):
    item = [f"i{k}" for k in range(size)]
    copies = [["other", *item[1:]], [*item[:-1], "other"]]
    docs = [(2 * at + k, " ".join([*(f"d{j}" for j in range(at)), *copy, "end"]), "x")
            for at in range(16) for k, copy in enumerate(copies)]
    got = c.find_benchmark_items(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, " ".join(item), "x")], ITEMS), 0.8)
    assert sorted(r["doc_id"] for r in got.collect()) == list(range(32))


def similarity(item, passage):
    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    return len(shingles(item) & shingles(passage)) / len(shingles(item) | shingles(passage))


def test_finds_what_a_comparison_of_all_places_finds(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)]
    items = [(n, rng.choices(vocabulary, k=n)) for n in (5, 6, 7, 8, 11, 12, 13, 14, 17, 25, 40, 59)]
    docs = []
    for i in range(900):
        words, copy = rng.choices(vocabulary, k=rng.randrange(60)), list(rng.choice(items)[1])
        for _ in range(rng.choice([0, 0, 1, 2])):
            copy[rng.choice([0, -1, rng.randrange(len(copy))])] = "other"
        at = rng.randrange(len(words) + 1)
        docs.append((i, [*words[:at], *copy, *words[at:]]))
    expected = {(i, n) for i, doc in docs for n, item in items
                if any(similarity(item, doc[at : at + n]) >= 0.8 for at in range(len(doc) - n + 1))}
    got = c.find_benchmark_items(spark.createDataFrame([(i, " ".join(d), "x") for i, d in docs], DOCS),
                                 spark.createDataFrame([(n, " ".join(t), "x") for n, t in items], ITEMS)).collect()
    found = {(r["doc_id"], r["item_id"]) for r in got}
    assert not found - expected and len(found) >= 0.98 * len(expected) > 400


def test_near_copy_of_an_item_under_several_ids(spark):
    words = [f"i{k}" for k in range(59)]
    copy = " ".join([*words[:30], "other", *words[31:]])
    for ids in (1, 2, 3):
        items = spark.createDataFrame([(i, " ".join(words), "x") for i in range(ids)], ITEMS)
        got = c.find_benchmark_items(spark.createDataFrame([(7, copy, "x")], DOCS), items).collect()
        assert [round(r["similarity"], 6) for r in got] == [round(50 / 60, 6)] * ids


def test_fingerprint_counts_bits(spark):
    words = [f"w{i}" for i in range(8)]
    frame = spark.createDataFrame([(words,)], "w array<string>")
    value, hashes = frame.select(c.simhash(c.F.col("w"), 8), c.F.transform("w", lambda x: c.F.xxhash64(x))).first()
    for bit in range(64):
        assert (value >> bit) & 1 == (sum((h >> bit) & 1 for h in hashes) > 4)


def test_empty_tables(spark):
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    some = spark.createDataFrame([(1, "a b c d e f g h", "x")], ITEMS)
    assert c.find_benchmark_items(no_docs, some).count() == 0
    assert c.find_benchmark_items(some.toDF("doc_id", "text", "x"), no_items).count() == 0
