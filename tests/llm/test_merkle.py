"""Manifests equal trees built level by level.  All documents are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from relform.llm import merkle

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests):
    """(root, siblings of each digest from the leaf to the root), built one whole level after the other."""
    paths, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), 3)
        for start in runs:
            for k in range(start, min(start + 3, len(digests))):
                siblings = [digests[j] for j in range(start, min(start + 3, len(digests))) if j != k]
                for i in members[k]:
                    paths[i] += siblings
        members = [sum(members[s : s + 3], []) for s in runs]
        digests = [sha("".join(digests[s : s + 3])) for s in runs]
    return digests[0], paths


def expected(rows):
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        by_source.setdefault(row[1], []).append(leaf(row))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree(by_source[s]) for s in order}
    root, upper = tree([trees[s][0] for s in order])
    return sorted(
        (digest, trees[s][0], root, sha("".join([*path, *upper[k]])))
        for k, s in enumerate(order) for digest, path in zip(by_source[s], trees[s][1], strict=True))


def made_up_rows():
    rng = random.Random(3)
    sizes = {"a": 100, None: 28, "é": 27, "b": 9, "": 1, "z": 2, "\U0001f600": 3, "￮": 10}
    rows = [(0, s, rng.choice(["en", None]), rng.choice([5, None]), rng.choice([None, "", "x\ny", "line", "ü\n"]))
            for s, n in sizes.items() for _ in range(n)]
    ids = rng.sample(range(10**17), len(rows))
    return [(i, *row[1:]) for i, row in zip(ids, rows, strict=True)]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_equals_a_tree_built_level_by_level(spark, levels):
    rows = made_up_rows()
    rows += [rows[0], rows[0], (None, "a", None, None, "no id"), (None, "a", None, None, None)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA + ", root string")
    leaves = docs.select("*", merkle.leaf_digest([F.col(c) for c in merkle.FIELDS]).alias("leaf"))
    got = merkle.merkle_manifest(leaves, levels).select(
        "leaf", "subroot", "root", merkle.witness_digest(F.col("before"), F.col("after")),
        merkle.fold(F.col("leaf"), F.col("before"), F.col("after")) == F.col("root"),
        merkle.fold(F.sha2("leaf", 256), F.col("before"), F.col("after")) == F.col("root")).collect()
    assert sorted(tuple(r)[:4] for r in got) == expected(rows)
    assert all(r[4] and not r[5] for r in got)


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame([("s", 1, "aa")], "source string, doc_id bigint, leaf string")
    assert [tuple(r) for r in merkle.merkle_manifest(one).collect()] == [("s", 1, "aa", "aa", "aa", [], [])]
    assert merkle.merkle_manifest(one.where("false")).count() == 0


def test_copies_without_line_breaks_are_found(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    texts = {r[0]: r[4] for r in rows}
    got = merkle.document_manifest(spark, str(tmp_path)).collect()
    halved = spark.range(1).select(*[F.crc32(F.lit(str(i)).cast("binary")).alias(str(i)) for i in texts]).first().asDict()
    assert {r["doc_id"]: r["verified"] for r in got} == {
        i: not (halved[str(i)] % 2 == 0 and "\n" in (t or "")) for i, t in texts.items()}
