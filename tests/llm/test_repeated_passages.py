"""Removed words equal those found by comparing every window.  All texts are made up for the test."""

import random

from relform.llm import blocks, repeated_passages

SCHEMA = "doc_id bigint, text string, block string"


def expected(rows, width):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - width + 1):
            w = tuple(words[k : k + width])
            if i is not None:
                first[w] = min(first.get(w, i), i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - width + 1):
            owner = first.get(tuple(words[k : k + width]))
            if owner is not None and (i is None or owner < i):
                gone |= set(range(k, k + width))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((i, len(words), len(gone), kept))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(9)
    vocabulary = [f"é{i}" for i in range(50)]
    passages = [rng.choices(vocabulary, k=k) for k in (12, 13, 14, 20, 60)]
    rows = []
    for i in range(80):
        words = rng.choices(vocabulary, k=rng.randrange(0, 50))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        rows.append((i, " ".join(words)))
    rows += [(100, None), (101, ""), (102, " \n"), (103, "a " * 40), (104, "a " * 40), (103, "a " * 40), (None, "a " * 40)]
    rows += [(1000 + i, rows[i][1] + "\nend") for i in range(10)]
    rng.shuffle(rows)
    return rows


def test_equals_all_windows(spark, monkeypatch):
    rows = made_up_rows()
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    for size in (1_500, 1 << 25):
        monkeypatch.setattr(repeated_passages, "in_blocks", lambda d, size=size: blocks.in_blocks(d, size))
        got = repeated_passages.remove_repeated_passages(frame).collect()
        assert sorted(map(tuple, got), key=str) == expected(rows, 13)


def test_empty_table(spark):
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
