"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

Two fixed permutations replace one permutation per signature coordinate: the first
scatters shingles over a ring of positions, the second is a table of random ranks
around that ring, read one step further on for every coordinate.  A shingle thus
contributes one contiguous slice of the table, and a signature is the minimum over
those slices.

Signatures only propose candidates.  Documents that agree on a band meet in the
group of the band's smallest document, its leader; inside a group similarities are
computed on the full shingle sets, and only links to the smallest member of each
connected part are returned, never all pairs.

Groups above a size are split into blocks, so no task receives an unbounded group.
Every block first compares its members with the leader and each other.  Only members
that nothing connects with the leader are then compared with the other blocks: two
that are both connected with it need no comparison.  A large group of near copies of
one text thus costs one pass over its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm.components import connected_components
from relform.llm.wordhash import mix, shingle_set
from relform.runtime import materialize
from relform.sources.tables import read_table

_RING_BITS = 22
#: Shingles and documents of one side of a block comparison.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1_000_000, 1_000


@lru_cache(maxsize=1)
def _ring(coordinates: int, seed: int) -> np.ndarray:
    """Row p holds the ranks at positions p, p+1, ... around the ring: one per coordinate."""
    ranks = np.random.Generator(np.random.PCG64(seed)).permutation(1 << _RING_BITS).astype(np.uint32)
    return sliding_window_view(np.concatenate([ranks, ranks[: coordinates - 1]]), coordinates)


def signature(shingles: np.ndarray, coordinates: int, seed: int = 1) -> np.ndarray:
    """Circulant MinHash signature of a non-empty set of shingle hashes."""
    ring = _ring(coordinates, seed)
    at = (mix(shingles + np.uint64(seed)) >> np.uint64(64 - _RING_BITS)).astype(np.int64)
    lowest = np.full(coordinates, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(at), 1024):
        np.minimum(lowest, ring[at[start : start + 1024]].min(axis=0), out=lowest)
    return lowest


def band_keys(signature_: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` coordinates; keys of different bands never meet."""
    bands = signature_.reshape(-1, rows).astype(np.uint64)
    keys = np.arange(len(bands), dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
    return keys.view(np.int64)


def _links_of_group(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> np.ndarray:
    """Smallest linked index for each set, over links of sets on different sides (or all, if one side).

    A set is compared with all others through one table of shingle numbers, at the cost
    of one pass over the group's shingles.  With one side, sets already connected with the
    first need no pass of their own: whatever they link to is connected too or has its own.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    label = np.arange(len(sets))
    held = np.zeros(len(distinct), np.int64)
    one_side = sides.min() == sides.max()
    for i in range(len(sets)):
        if (i and label[i] == 0) if one_side else sides[i] != sides.min():
            continue
        own = numbers[starts[i] : starts[i] + sizes[i]]
        held[own] = 1
        shared = np.add.reduceat(held[numbers], starts)
        held[own] = 0
        linked = 100 * shared >= percent * (sizes + sizes[i] - shared)
        if not one_side:
            linked &= sides != sides[i]
        linked[i] = True
        reached = np.isin(label, label[linked])
        label[reached] = label[reached].min()
    return label


def _blocks() -> Column:
    """Into how many blocks the members of a group go."""
    return F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS))


def near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    bands: int = 32,
    rows: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: (doc_id, n_shingles, component_id, kept).

    Documents are linked when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` / 100.  ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the document that has it.  With the
    default bands a pair at 0.85 is missed as a candidate with probability 3e-7 and
    one at 0.8 with 6e-5.

    Documents without words, NULL texts included, have no shingles and are linked
    with nothing; texts below ``width`` words are one shingle.  Ids should be unique:
    different texts under one id may each take the links of the other.  Rows with a NULL id are returned with a NULL
    component and kept.  Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                shingles = shingle_set(text, width)
                if len(shingles):
                    keys = band_keys(signature(shingles, bands * rows), rows)
                    out.append((len(shingles), _digest(shingles), keys))
                else:
                    out.append((0, None, None))
            yield pd.DataFrame(out, columns=["n_shingles", "same", "keys"]).assign(doc_id=batch["doc_id"])

    described = materialize(source.mapInPandas(
        describe, "n_shingles bigint, same binary, keys array<bigint>, doc_id bigint"))

    # Documents with equal sets are one class, standing under its smallest id.
    classes = materialize(
        described.where("same is not null and doc_id is not null").groupBy("same").agg(
            F.min("doc_id").alias("member"), F.first("n_shingles").alias("size"), F.first("keys").alias("keys")))
    banded = classes.select("member", "size", F.explode("keys").alias("key"))
    leaders = banded.groupBy("key").agg(F.min("member").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = materialize(banded.join(leaders, "key").groupBy("leader", "member").agg(F.max("size").alias("size")))
    split = materialize(members.groupBy("leader").agg(_blocks().alias("blocks")).where("blocks > 1"))
    placed = members.join(split, "leader", "left").select("leader", "member", F.coalesce("blocks", F.lit(1)).alias("blocks"))
    own, every = F.pmod(F.xxhash64("member"), "blocks").cast("int"), F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(text, width) for text in group["text"]]
        order = np.argsort(group["member"].to_numpy(), kind="stable")
        order = order[[len(sets[k]) > 0 for k in order]]
        group, sets = group.iloc[order], [sets[k] for k in order]
        member = group["member"].to_numpy()
        label = _links_of_group(sets, group["side"].to_numpy(), percent)
        compared = pd.DataFrame({"leader": group["leader"].to_numpy(), "a": member, "b": member[label],
                                 "size": [len(s) for s in sets], "blocks": group["blocks"].to_numpy()})
        return compared[(compared["a"] != compared["b"]) | (compared["blocks"] > 1)]

    def compared(placed: DataFrame) -> DataFrame:
        return placed.join(source.withColumnRenamed("doc_id", "member"), "member").groupBy("leader", "block", "part").applyInPandas(
            compare, "leader bigint, a bigint, b bigint, size bigint, blocks bigint")

    # The leader stands in every block of its group, all others in one.
    inside = materialize(compared(placed.select(
        "leader", "member", "blocks", F.lit(0).alias("side"), F.lit(0).alias("part"),
        F.explode(F.when(F.col("member") == F.col("leader"), every).otherwise(F.array(own))).alias("block"))))
    loose = inside.where("blocks > 1 and b <> leader").select("leader", F.col("a").alias("member"), "size", "blocks")
    links = inside
    if not loose.isEmpty():  # else the texts need no second shuffle
        parts = loose.groupBy("leader").agg(_blocks().alias("parts"))
        part = F.pmod(F.xxhash64("member", F.lit(1)), "parts").cast("int")
        links = inside.union(compared(
            loose.join(parts, "leader").select(
                "leader", "member", "blocks", F.lit(0).alias("side"), part.alias("part"), F.explode(every).alias("block"))
            .union(placed.join(parts, "leader").select(
                "leader", "member", "blocks", F.lit(1).alias("side"),
                F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int"))).alias("part"), own.alias("block")))))
    component = connected_components(links.where("a <> b")).withColumnRenamed("node", "member")
    of_text = classes.select("same", "member").join(component, "member", "left").select(
        "same", F.coalesce("component", "member").alias("component_id"))
    return (
        described.join(of_text, "same", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id",
                F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def _digest(shingles: np.ndarray) -> bytes:
    """128 bits that stand for the whole set."""
    low = np.bitwise_xor.reduce(mix(shingles))
    high = np.add.reduce(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
    return low.tobytes() + high.tobytes()


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole document table at a similarity of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
