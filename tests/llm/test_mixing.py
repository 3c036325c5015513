"""Targets, sums and repeatability of the source mix."""

import itertools

import numpy as np

from relform.llm.mixing import closest_subset, fit_budget, mix_sources

SCHEMA = "doc_id bigint, text string, source string, size string"


def test_closest_subset_equals_all_subsets():
    rng = np.random.default_rng(2)
    for _ in range(30):
        lengths = np.unique(rng.integers(2, 40, 4))
        counts = rng.integers(1, 4, len(lengths))
        budget = int(rng.integers(1, 120))
        sums = {int(np.dot(c, lengths)) for c in itertools.product(*[range(n + 1) for n in counts])}
        taken = closest_subset(lengths, counts, budget)
        assert (taken <= counts).all()
        assert int(taken @ lengths) == max(s for s in sums if s <= budget)


def test_fit_budget_bridges_large_gaps():
    lengths, counts = np.arange(1, 3000), np.full(2999, 3)
    taken = fit_budget(lengths, counts, 7_654_321)
    assert (taken <= counts).all() and int(taken @ lengths) == 7_654_321


def expected_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    budget, open_, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        rate = budget / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * rate > 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * rate for s in open_}
        for s in full:
            target[s] = 2.0 * sizes[s]
            budget -= target[s]
        open_ -= full
    return target


def test_sources_reach_their_targets(spark):
    rng = np.random.default_rng(4)
    sources = ["a", "b", "é", "z", None]
    rows = [(i, "w " * int(rng.integers(1, 60)), sources[min(4, int(rng.exponential(1.2)))], "x") for i in range(600)]
    rows += [(600, None, "a", None), (601, "", None, None), (7, "w " * 5, "b", None), (7, "w " * 5, "b", None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(frame).select("*", "record.source").collect()
    assert len(got) == len(rows)
    sizes = {s: sum(len((r[1] or "").split()) for r in rows if r[2] == s) for s in sources}
    target = expected_targets(sizes)
    for s in sources:
        own = [r for r in got if r["source"] == s]
        assert all(r["source_size"] == sizes[s] and abs(r["target"] - target[s]) < 1e-6 for r in own)
        assert abs(sum(r["taken"] for r in own) - target[s]) <= 1
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)
    again = mix_sources(frame.repartition(5)).select("doc_id", "taken").collect()
    assert sorted((r["doc_id"], r["taken"]) for r in got) == sorted(map(tuple, again))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mix_sources(spark.createDataFrame([(1, None, None, None)], SCHEMA).limit(1)).first()["taken"] == 0
