"""Merkle manifests: one root digest over a whole table and a proof for each row.

Every ``ARITY`` consecutive digests become one, level by level, until one is left.
Trees grow by appending.  A finished subtree starts with a partial witness, the
siblings on its left; each sibling that is finished later extends it.  All leaves of
a subtree share its witness, so an append costs one step for each level it completes.

The leaves of one source are cut into aligned blocks of equal height, which tasks grow
independently.  The blocks' roots are then appended in the same way, and so on until
each source has one root; the sources' roots form the last tree.  A task never holds
more than one block, whatever the size of a source.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.keys import with_row_ids
from relform.runtime import materialize
from relform.sources.tables import read_table

ARITY = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass
class Subtree:
    """A finished subtree: its digest, the digests of its siblings, and the subtree it became part of."""

    digest: str
    before: str = ""
    after: str = ""
    parent: Subtree | None = None

    def witness(self) -> tuple[list[str], list[str]]:
        """Digests on the left and on the right at each level from here to the root."""
        before, after, node = [], [], self
        while node.parent:
            before.append(node.before)
            after.append(node.after)
            node = node.parent
        return before, after


class GrowingTree:
    """A tree that takes digests one by one; ``runs[k]`` is the unfinished run of level k."""

    def __init__(self, arity: int = ARITY):
        self.arity = arity
        self.runs: list[list[Subtree]] = [[]]

    def append(self, digest: str, level: int = 0) -> Subtree:
        """Add a finished subtree after all others of its level."""
        run = self.runs[level]
        node = Subtree(digest, before="".join(sibling.digest for sibling in run))
        for sibling in run:
            sibling.after += digest
        run.append(node)
        if len(run) == self.arity:
            self._finish_run(level)
        return node

    def _finish_run(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        if level + 1 == len(self.runs):
            self.runs.append([])
        parent = self.append(hashlib.sha256("".join(node.digest for node in run).encode()).hexdigest(), level + 1)
        for node in run:
            node.parent = parent

    def close(self, levels: int) -> str:
        """Finish all runs below ``levels``, short ones too, and return the root there."""
        for level in range(levels):
            if self.runs[level]:
                self._finish_run(level)
        return self.runs[levels][0].digest


def height(leaves: int, arity: int = ARITY) -> int:
    """Levels above the leaves until one digest is left."""
    levels = 0
    while leaves > arity**levels:
        levels += 1
    return levels


def _grow_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Add to ``nodes(_tree, _place, _count, _digest, ...)`` their witness inside their block and its root."""

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("_place")
        tree = GrowingTree()
        grown = [tree.append(digest) for digest in block["_digest"].to_pylist()]
        root = tree.close(min(levels, height(block["_count"][0].as_py())))
        before, after = zip(*(node.witness() for node in grown), strict=True)
        steps = pa.list_(pa.string())
        return (block.append_column("_root", pa.array([root] * len(grown), pa.string()))
                .append_column("_before", pa.array(before, steps)).append_column("_after", pa.array(after, steps)))

    added = "_root string, _before array<string>, _after array<string>"
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    block = F.floor(F.col("_place") / ARITY**levels)
    return materialize(nodes.groupBy("_tree", block).applyInArrow(grow, f"{schema}, {added}"))


def witnesses(nodes: DataFrame, levels: int = 6) -> DataFrame:
    """Witness of every node of any number of trees, and the root of its tree.

    ``nodes`` has _tree, _place (0, 1, ... in the tree), _count (nodes of the tree),
    _digest and any further columns, which are kept.  Blocks have ``ARITY ** levels`` nodes.
    """
    size = ARITY**levels
    grown = _grow_blocks(nodes, levels)
    if grown.where(F.col("_count") > size).isEmpty():
        return grown
    blocks = grown.where(F.col("_place") % size == 0).select(
        "_tree", F.floor(F.col("_place") / size).alias("_place"), F.ceil(F.col("_count") / size).alias("_count"),
        F.col("_root").alias("_digest"))
    above = witnesses(blocks, levels).select(
        F.col("_tree").alias("_of"), F.col("_place").alias("_block"), F.col("_root").alias("_top"),
        F.col("_before").alias("_left"), F.col("_after").alias("_right"))
    found = grown.join(above, (F.col("_tree") == F.col("_of")) & (F.floor(F.col("_place") / size) == F.col("_block")))
    return found.select(*nodes.columns, F.col("_top").alias("_root"), F.concat("_before", "_left").alias("_before"),
                        F.concat("_after", "_right").alias("_after"))


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row's fields, each as its length in bytes, a colon and its text, or ``-`` if NULL."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts
    ]), 256)


def fold(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(F.arrays_zip(before.alias("l"), after.alias("r")), leaf,
                       lambda digest, step: F.sha2(F.concat(step["l"], digest, step["r"]), 256))


def witness_digest(before: Column, after: Column) -> Column:
    """SHA-256 of all digests of a witness, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda l, r: F.concat(l, r)), ""), 256)


def merkle_manifest(leaves: DataFrame, levels: int = 6) -> DataFrame:
    """Add subroot, root, before and after to ``leaves(source, doc_id, leaf, ...)``.

    The leaves of a source stand in order of doc_id, the sources in bytewise order with
    NULL first.  ``subroot`` is the root of the row's source and ``root`` that of the table;
    ``before`` and ``after`` hold, for each level, the sibling digests on either side, and
    ``fold`` leads from a leaf over them to the root.

    Rows without doc_id come first in their source; rows that share a doc_id are ordered by
    their leaf, so equal rows are interchangeable.  An empty table gives no rows.  Further
    columns are kept unless they have one of the four names or start with an underscore.
    """
    own = [c for c in leaves.columns if c not in ("subroot", "root", "before", "after") and not c.startswith("_")]
    ordered = with_row_ids(materialize(leaves.select(*own)), ["source", "doc_id", "leaf"], "_row", start=0)
    sources = with_row_ids(ordered.groupBy("source").agg(F.min("_row").alias("_first"), F.count("*").alias("_count")),
                           ["source"], "_tree", start=0).withColumnRenamed("source", "_source")
    placed = ordered.join(sources, ordered["source"].eqNullSafe(sources["_source"])).select(
        *own, "_tree", (F.col("_row") - F.col("_first")).alias("_place"), "_count", F.col("leaf").alias("_digest"))
    rows = witnesses(placed, levels)
    subroots = rows.where("_place = 0").select(
        F.lit(0).cast("bigint").alias("_tree"), F.col("_tree").alias("_place"), F.lit(sources.count()).cast("bigint").alias("_count"),
        F.col("_root").alias("_digest"))
    above = witnesses(subroots, levels).select(
        F.col("_place").alias("_of"), F.col("_root").alias("root"), F.col("_before").alias("_left"), F.col("_after").alias("_right"))
    return rows.join(above, F.col("_tree") == F.col("_of")).select(
        *own, F.col("_root").alias("subroot"), "root", F.concat("_before", "_left").alias("before"),
        F.concat("_after", "_right").alias("after"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the document table, tried on copies of which half have lost their line breaks.

    ``verified`` tells whether the copy still leads to the root.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = {name: F.col(name) for name in FIELDS}
    damaged = leaf_digest([*{**fields, "text": F.translate("text", "\n", "")}.values()])
    half = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    leaf = leaf_digest([*fields.values()])
    leaves = docs.select("source", "doc_id", leaf.alias("leaf"), F.when(half, damaged).otherwise(leaf).alias("copy"))
    witness = F.col("before"), F.col("after")
    return merkle_manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root", witness_digest(*witness).alias("proof_sha256"),
        fold(F.col("copy"), *witness).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
