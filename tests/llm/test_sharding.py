"""Shards follow their weights, keep records when one is added, and number slots without gaps."""

import zlib
from collections import defaultdict

from relform.llm.sharding import rendezvous_shard, shard_documents, shard_rows


def test_slots_and_growth(spark):
    rows = [(i, f"text é {i % 90}", "x") for i in range(3000)] + [(5, None, None)] * 3 + [(None, "", None)] * 2
    got = shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string, shard string")).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 16)
    assert set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 100 < sum(r["grown_shard"] == 16 for r in got) < 260
    data = {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows}
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in got} == data
    assert shard_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_weights(spark):
    shards = spark.range(20_000).groupBy(rendezvous_shard("id", [1, 3]).alias("s")).count().collect()
    assert abs({r["s"]: r["count"] for r in shards}[1] / 20_000 - 0.75) < 0.02


def test_rows_keep_their_columns(spark):
    rows = [(i % 500, f"text {i % 700}", "own", None) for i in range(1000)] + [(None, None, "own", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, slot string")
    got = shard_rows(docs, [1.0, 2.0]).collect()
    assert sorted((r["doc_id"], r["text"], r["source"]) for r in got if r["text"]) == sorted(r[:3] for r in rows if r[1])
    for shard in (0, 1):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots))) and slots
