"""The stages hand documents on with their columns, and each one's decisions take effect."""

import random
from collections import Counter

import pytest

import corpus_pipeline


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_stages(spark, data_root, tmp_path, table):
    data_dir = f"{data_root}/{table}"
    result = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    source = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = [source.count()]
    for number in range(1, len(corpus_pipeline.STAGES)):
        kept = spark.read.parquet(f"{tmp_path}/stage_{number}")
        assert kept.columns == source.columns
        assert kept.exceptAll(source).count() == 0 or number == 4
        assert kept.select("doc_id").subtract(source.select("doc_id")).isEmpty()
        counts.append(kept.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert result.count() == counts[4] > 0
    assert set(result.columns) == {*source.columns, "shard", "slot"}


def test_each_stage_drops_what_it_should(spark, tmp_path):
    # Documents, labels and benchmark are made up for the test.
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(5000)]

    def prose(n=80):
        return " ".join(rng.choices(vocabulary, k=n))

    item, original = prose(20), prose()
    clean = {f"clean {i}": prose() for i in range(20)}
    copies = {f"copy {i}": f"{original} end{i}" for i in range(3)}
    texts = {**clean, **copies, "short": "only four words here", "missing": None, "empty": "", "leak": f"{prose()} {item} {prose()}"}
    ids = {"clean 0": None, "clean 1": None, "clean 2": 7, "clean 3": 7, "copy 1": None}
    docs = [(ids.get(name, 100 + k), text, "en", "one", len(text or ""), name) for k, (name, text) in enumerate(texts.items())]
    tables = {
        "documents": (docs, "doc_id bigint, text string, lang string, source string, n_chars bigint, name string"),
        "labels": ([], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    final = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    def names(number):
        return Counter(r["name"] for r in spark.read.parquet(f"{tmp_path}/out/stage_{number}").collect())

    assert names(1) == Counter([*clean, *copies, "leak"])
    assert sum(names(2)[name] for name in copies) == 1 and set(names(2)) >= {*clean, "leak"}
    assert names(3) == names(2) - Counter(["leak"])
    assert set(names(4)) == set(names(3)) and max(names(4).values()) <= 2
    stored = final.collect()
    assert Counter(r["name"] for r in stored) == names(4) and all(r["text"] == texts[r["name"]] for r in stored)
    for shard in {r["shard"] for r in stored}:
        slots = [r["slot"] for r in spark.read.parquet(f"{tmp_path}/out/stage_5/shard={shard}").collect()]
        assert sorted(slots) == list(range(len(slots)))


def test_empty_tables(spark, tmp_path):
    for name, schema in {"documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
                         "labels": "doc_id bigint, quality int, toxic int", "benchmark": "item_id bigint, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == 0
