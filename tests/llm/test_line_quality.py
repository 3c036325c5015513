"""Text statistics, decoding and held-out accuracy of the line field.  All texts are made up for the test."""

import itertools
import random
import re

import numpy as np

from relform.llm import line_quality as lq

TEXTS = [None, "", " \n\t ", "one two three", "a b c d e f g h i j k l", "é ü ñ | # done\n" * 4,
         "same five words come again " * 3 + "and then ten other words stand here without any repetition at all",
         "line one is here.\n\nline one is here.\nline two x.\n line one is here.", "x" * 50_000, "w " * 30_000]


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = {w: 0 for w in windows}
    for w in windows:
        counts[w] += 1
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_statistics(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[4], None)]
    field = np.zeros((len(lq.FEATURES), 2)), np.zeros((2, 2))
    got = lq.line_quality(spark.createDataFrame(rows, "doc_id bigint, text string, kept string"), field).collect()
    assert sorted((tuple(r)[:7] for r in got), key=str) == sorted(((r[0], *statistics(r[1])) for r in rows), key=str)
    assert all(r["kept"] != r["base_failed"] for r in got)
    assert lq.line_quality(spark.createDataFrame([], "doc_id bigint, text string"), field).count() == 0


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(3)
    for n in (1, 2, 7):
        scores, follows = rng.normal(size=(n, 2)), rng.normal(size=(2, 2))

        def score(labels, scores=scores, follows=follows):
            return sum(scores[i, x] for i, x in enumerate(labels)) + sum(follows[a, b] for a, b in itertools.pairwise(labels))

        best = max(itertools.product((0, 1), repeat=n), key=score)
        assert tuple(lq.viterbi(scores, follows)) == best


def test_trained_field_separates_held_out_documents(spark):
    rng = random.Random(1)

    def document(good):
        if good:
            return "\n".join(" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) + "." for _ in range(4))
        return "\n".join(" | ".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=4)) for _ in range(9))

    rows = [(i, document(i % 2), i % 2) for i in range(120)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    field = lq.fit_line_field(frame, frame.where("doc_id < 60").select("doc_id", "quality"))
    judged = lq.line_quality(frame.where("doc_id >= 60"), field).collect()
    assert np.mean([r["kept"] == bool(r["doc_id"] % 2) for r in judged if not r["base_failed"]]) > 0.95


def test_learns_from_any_line_and_only_from_labels_of_given_documents(spark):
    rng = random.Random(2)
    prose = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=1000)) + "." for _ in range(11)]
    menu = [" | ".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=4)) for _ in range(40)]
    docs = spark.createDataFrame([(i, "\n".join(prose + menu * (i % 2))) for i in range(20)], "doc_id bigint, text string")
    labels = spark.range(20_000).selectExpr("id as doc_id", "cast(1 - id % 2 as int) as quality")
    field = lq.fit_line_field(docs, labels)
    new = spark.createDataFrame([(1, "\n".join(menu[:9])), (2, "\n".join(prose[:9]))], "doc_id bigint, text string")
    assert {r["doc_id"]: r["content_share"] for r in lq.line_quality(new, field).collect()} == {1: 0.0, 2: 1.0}
