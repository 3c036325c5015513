"""Counts against plain Python, and held-out accuracy of the language model.  All texts are made up for the test."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from relform.llm import pitman_yor

SCHEMA = "doc_id bigint, text string, score string"


def base_scores(rows):
    tokens = [[*(t or "").encode().lower().split(), b" "] for _, t in rows]
    out = [zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0 for i, _ in rows]
    counts = Counter(w for ws, o in zip(tokens, out, strict=True) if not o for w in ws)
    n, v = sum(counts.values()), len(counts)
    return [(i, o, len(ws), sum(counts[w] > 0 for w in ws), n,
             round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws), 6))
            for (i, _), o, ws in zip(rows, out, tokens, strict=True)]


def made_up_rows():
    rng = random.Random(2)
    parts = ["ta", "ri", "mon", "é", "shel", "Ku", "bo", "wen", "la", "dis", "ope", "ful"]
    rows = [(i, " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))))
            for i in range(300)]
    return rows + [(300, None), (301, ""), (302, " \n"), (5, rows[5][1]), (None, "ta ri"), (303, "ta " * 20_000)]


@pytest.mark.parametrize("size", [20_000, 1 << 25])
def test_counts(spark, monkeypatch, size):
    monkeypatch.setattr(pitman_yor, "BLOCK_BYTES", size)
    rows = made_up_rows()
    got = pitman_yor.score_texts(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    flat = [(r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in got]
    assert sorted(flat, key=str) == sorted(base_scores(rows), key=str)


def test_held_out_texts_are_likelier_than_under_unigrams(spark, sf001):
    got = pitman_yor.document_language_scores(spark, sf001).where("held_out").collect()
    assert sum(r["score"] for r in got) > sum(r["base_score"] for r in got)


def test_probabilities_of_a_context_sum_to_one():
    rng = np.random.default_rng(1)
    context = int.from_bytes(b"abcde", "big") << 8
    sequences = np.array([context + k for k in range(256)], np.uint64)
    counts = rng.poisson(0.3, 256) * rng.integers(1, 500, 256)
    chances = pitman_yor.sample_restaurants(sequences, counts, 0.5, 1.0, 2, 3, 1)
    assert abs(chances.sum() - 1) < 1e-9 and (chances > 0).all()


def test_empty_table(spark):
    assert pitman_yor.score_texts(spark.createDataFrame([], SCHEMA)).count() == 0
