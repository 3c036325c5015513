"""Maximal repeats and removed bytes equal those of a comparison of all strings.  All texts are made up for the test."""

import random

import numpy as np
import pandas as pd

from relform.llm import blocks, maximal_repeats

SCHEMA = "doc_id bigint, text string, block string"


def test_intervals_are_the_maximal_repeats():
    rng = random.Random(3)
    for _ in range(40):
        text = "".join(rng.choices("ab", k=25))
        order = sorted(range(len(text)), key=lambda i: text[i:])
        common = [0]
        for a, b in zip(order, order[1:], strict=False):
            k = 0
            while max(a, b) + k < len(text) and text[a + k] == text[b + k]:
                k += 1
            common.append(k)
        before = [ord(text[i - 1]) if i else -1 for i in order]
        found = {(text[order[f] :][:n], frozenset(order[f : last + 1]))
                 for f, last, n in maximal_repeats.repeat_intervals(np.array(common), np.array(before), 2)}
        expected = set()
        for i in range(len(text)):
            for j in range(i + 2, len(text) + 1):
                at = frozenset(k for k in range(len(text)) if text.startswith(text[i:j], k))
                right = {text[k + j - i : k + j - i + 1] or k for k in at}
                left = {text[k - 1] if k else -1 for k in at}
                if len(at) > 1 and len(right) > 1 and (len(left) > 1 or -1 in left):
                    expected.add((text[i:j], at))
        assert found == expected


def expected(rows, least=50):
    first = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, t in data:
        for k in range(len(t) - least + 1):
            if i is not None:
                w = t[k : k + least]
                first[w] = min(first.get(w, i), i)
    out = []
    for i, t in data:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - least + 1):
            owner = first.get(t[k : k + least])
            if owner is not None and (i is None or owner < i):
                gone[k : k + least] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((i, len(t), int(gone.sum()), spans, bytes(b for k, b in enumerate(t) if not gone[k])))
    return sorted(out, key=str)


def test_equals_all_strings(spark, monkeypatch):
    rng = random.Random(6)
    passages = ["".join(rng.choices("abcé \n\0", k=k)) for k in (40, 48, 50, 51, 60, 90, 300)]
    rows = []
    for i in range(90):
        text = "".join(rng.choices("abcdefgh ", k=rng.randrange(0, 120)))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(passages)[rng.randrange(3) :] + text[at:]
        rows.append((i, text))
    for i in range(30):
        copy = list(rows[i % 6 + 60][1])
        if copy and i % 3:
            copy[rng.randrange(len(copy))] = "#"
        rows.append((200 + i, "".join(copy)))
    rows += [(100, None), (101, ""), (102, "a" * 49), (103, "a" * 400), (104, "a" * 300), (103, "a" * 400), (None, "a" * 90)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    for size in (3_000, 1 << 25):
        monkeypatch.setattr(maximal_repeats, "in_blocks", lambda d, size=size: blocks.in_blocks(d, size))
        got = [(*r[:4], bytes(r[4])) for r in maximal_repeats.remove_repeated_bytes(frame).collect()]
        assert sorted(got, key=str) == expected(rows)


def test_empty_table(spark):
    assert maximal_repeats.remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_order_of_rows_does_not_change_the_pieces(monkeypatch):
    monkeypatch.setattr(maximal_repeats, "_CHUNK", 100)
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefgh ", k=k)).encode() for k in (700, 0, 60, 95, 30, 0, 240, 99)]

    def pieces(order):
        block = pd.DataFrame({"doc_id": order, "text": [texts[i] for i in order]})
        cut = maximal_repeats._Bytes(block, 50)
        begin = np.repeat(np.cumsum(cut.sizes) - cut.sizes, cut.sizes)[cut.first]
        return sorted(zip(cut.owner, cut.first - begin, cut.last - begin, cut.keys, strict=True))

    assert pieces([0, 1, 2, 3, 4, 5, 6, 7]) == pieces([5, 3, 6, 7, 2, 0, 4, 1])
