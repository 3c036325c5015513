"""Near-duplicate classes equal those of a comparison of all pairs.  All texts are made up for the test."""

import random

import pytest

from relform.llm import near_duplicates as nd

SCHEMA = "doc_id bigint, text string, label string, component_id string"


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(docs, percent):
    sets = {i: shingles(t) for i, t in docs}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {(i, len(sets[i]), root[i], root[i] == i) for i in sets}


def made_up_documents():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    docs = []
    for _ in range(30):
        words = rng.choices(vocabulary, k=rng.choice([60, 150]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 3, 8])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append(" ".join(copy))
    docs += [None, "", "  \n\t", "one two", "ONE  two", "one two three", "word " * 3000, "word " * 5000]
    rng.shuffle(docs)
    return list(enumerate(docs, 10))


@pytest.mark.parametrize("block", [1_000, 3])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", block)
    docs = made_up_documents()
    frame = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], SCHEMA)
    got = nd.near_duplicates(frame, percent=85).collect()
    assert sorted(map(tuple, got)) == sorted(expected(docs, 85))


def test_large_group_that_only_part_of_the_leader_links(spark, monkeypatch):
    """A chain of versions: neighbours are alike, but most are too far from the first to be linked with it."""
    monkeypatch.setattr(nd, "BLOCK_DOCUMENTS", 4)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(120)]
    docs = []
    for i in range(40):
        docs.append((i, " ".join(words)))
        words[rng.randrange(120)] = f"n{i}"
    docs += [(100 + i, " ".join(["same"] * 5 + [f"w{k}" for k in range(100)] + [f"end{i}"])) for i in range(30)]
    rng.shuffle(docs)
    got = nd.near_duplicates(spark.createDataFrame([(i, t, "x", "y") for i, t in docs], SCHEMA), percent=85).collect()
    assert sorted(map(tuple, got)) == sorted(expected(docs, 85))


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f", None, None)] * 2 + [(None, "a b c d e f", None, None), (2, None, None, None)]
    got = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, 2, 1, True), (1, 2, 1, True), (None, 2, None, True), (2, 0, 2, True)], key=str)
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
