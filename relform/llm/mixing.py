"""Mixing sources to target weights by fitting subset sums.

Documents are counted by source and exact length.  Each source gets a target in
words; whole passes over the source fill what they can, and for the rest a number of
documents of each length is chosen so that their lengths add up to the remaining
budget.  Only the last stretch needs a search: most of the budget is filled in
proportion to the counts, and a bounded-knapsack table over the spare documents
closes the gap.  Which documents of a length are taken is decided by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm.ranking import number_within
from relform.operators.keys import with_row_ids
from relform.runtime import materialize
from relform.sources.tables import read_table

_GAP = 100_000


def closest_subset(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of ``counts`` items to take of each length for the largest sum up to ``budget``.

    Bounded knapsack: counts are split into powers of two, and each reachable sum
    remembers the piece that first reached it.
    """
    first = np.full(budget + 1, -1, np.int64)
    reached = np.zeros(budget + 1, bool)
    reached[0] = True
    pieces = []
    for k in np.argsort(-lengths, kind="stable"):
        left, times = int(min(counts[k], budget // lengths[k])), 1
        while left and not reached[budget]:
            times = min(times, left)
            weight = times * int(lengths[k])
            if weight > budget:
                break
            new = np.flatnonzero(reached[:-weight] & ~reached[weight:]) + weight
            first[new] = len(pieces)
            reached[new] = True
            pieces.append((k, times))
            left, times = left - times, 2 * times
    taken = np.zeros(len(lengths), np.int64)
    at = int(np.flatnonzero(reached)[-1])
    while at:
        k, times = pieces[first[at]]
        taken[k] += times
        at -= times * int(lengths[k])
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each positive length to take so that their words come close to ``budget``."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = (counts * (budget / total)).astype(np.int64)
    gap = budget - int((lengths * taken).sum())
    for k in np.argsort(-lengths, kind="stable"):
        more = min(int(counts[k] - taken[k]), max(0, gap - _GAP) // int(lengths[k]))
        taken[k] += more
        gap -= more * int(lengths[k])
    small = (lengths <= gap) & (counts > taken)
    if small.any():
        taken[small] += closest_subset(lengths[small], (counts - taken)[small], gap)
    return taken


def _targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add each source's target: by weight, stopped at ``most`` times its size, the excess reshared.

    The word rate per weight unit rises until no source exceeds its stop; each round
    sums over the source table and brings two numbers to the driver.
    """
    stop = F.col("source_size") * most
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    rate = 0.0
    while True:
        stopped = stop <= F.col("weight") * rate
        held, weight = sources.agg(
            F.sum(F.when(stopped, stop).otherwise(0.0)), F.sum(F.when(stopped, 0).otherwise(F.col("weight")))).first()
        if not weight or (risen := (budget - held) / weight) <= rate:
            break
        rate = risen
    return sources.withColumn("target", F.least(stop, F.col("weight") * rate).cast("double"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 7
) -> DataFrame:
    """How often each document enters the mix.

    Sources, in code-point order with NULL last, take ``weights`` in turn and share
    ``share`` times all words; no source gets more than ``most`` times its own words.
    Columns: doc_id, size (words), source_size, target (both of the source), times
    (0 to ``most``), taken (words the mix takes from it) and record, a struct of all
    input columns.

    NULL and empty texts have size 0 and are taken as often as whole passes over the
    source take every document.  Repeated rows count one by one.  The result depends
    only on the rows and ``seed``.  One source's table of lengths, with a row for each
    distinct length, is fitted in one task; the documents themselves never are.
    """
    sized = docs.select(
        F.struct("*").alias("record"), F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"))
    lengths = materialize(sized.groupBy("source", "size").count())
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
    placed = with_row_ids(totals, [F.col("source").asc_nulls_last()], "place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = _targets(
        materialize(placed.withColumn("weight", F.get(turn, ((F.col("place") - 1) % len(weights)).cast("int")))),
        share, float(most))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        passes = min(most, int(target // size)) if size else 0
        rest = round(target - passes * size) if passes < most else 0
        group = group.assign(passes=passes, extra=0)
        words = (group["size"] > 0).to_numpy()
        if rest:
            group.loc[words, "extra"] = fit_budget(
                group["size"].to_numpy()[words], group["count"].to_numpy()[words], rest)
        return group[["place", "size", "passes", "extra"]]

    fitted = lengths.join(sources, lengths["source"].eqNullSafe(sources["source"])).select(
        "place", "size", "count", "source_size", "target")
    plan = fitted.groupBy("place").applyInPandas(fit, "place bigint, size bigint, passes int, extra bigint")
    per_length = materialize(plan.join(sources, "place").select(
        F.col("source").alias("of_source"), F.col("size").alias("of_size"), "source_size", "target", "passes", "extra"))
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    ranked = number_within(sized, ["source", "size"], order, "rank")
    same = ranked["source"].eqNullSafe(per_length["of_source"]) & (ranked["size"] == per_length["of_size"])
    return (
        ranked.join(per_length, same)
        .withColumn("times", F.col("passes") + (F.col("rank") < F.col("extra")).cast("int"))
        .select("doc_id", "size", "source_size", "target", "times",
                (F.col("size") * F.col("times")).alias("taken"), "record")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents over their sources, one row per document."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("record")
