"""Assigning records to weighted shards by rendezvous hashing.

Every shard draws a number for a record from the record's key alone, and the
smallest draw wins.  Draws are exponential with the shard's weight as rate, so a
shard wins in proportion to its weight.  A shard added later can only win records
for itself; no record moves between the shards that were there before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm.ranking import number_within
from relform.runtime import materialize
from relform.sources.tables import read_table


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The winning shard, 0 to ``len(weights)`` - 1, for a key."""
    draws = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def shard_rows(rows: DataFrame, weights: Sequence[float] = (1.0,) * 16) -> DataFrame:
    """All ``rows`` with their columns, and the ``shard`` and ``slot`` that ``shard_documents`` describes.

    ``rows`` must give the same rows each time it is read, as a stored table does.  Columns
    of these two names are replaced.
    """
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = rows.select(*own, rendezvous_shard(F.col("doc_id"), weights).alias("shard"))
    return number_within(placed, ["shard"], F.xxhash64("doc_id", "text"), "slot").select(*own, "shard", "slot")


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * 16) -> DataFrame:
    """One row per document: its shard, its slot there, and its shard if one more were added.

    Columns: doc_id, size (UTF-8 bytes plus 1), text_crc32, law (always ``key``: only
    doc_id and the shards decide), shard, slot (0, 1, ... without gaps in each shard)
    and grown_shard (with one more shard of weight 1).

    NULL texts count as empty.  Rows that share a doc_id, NULL included, share a
    shard and take a slot each.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.col("doc_id")
    placed = materialize(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).select(
        "*", F.lit("key").alias("law"), rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, 1.0]).alias("grown_shard")))
    order = F.xxhash64("doc_id", "size", "text_crc32")
    return number_within(placed, ["shard"], order, "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 16 equal shards."""
    return shard_documents(read_table(spark, data_dir, "documents"))
