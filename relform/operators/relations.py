"""Foreign-key lookups, many-to-many bridges and list re-aggregation.

Lookups are plain equi-joins.  Small dimensions come marked for broadcast from
``operators.keys``; people and patients grow with the input, so nothing here forces
a broadcast.  Bridges aggregate per (parent, item) pair with partial
aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fk_lookup(
    df: DataFrame,
    key_col: str,
    dim: DataFrame,
    dim_key: str,
    dim_id: str,
    out_col: str | None = None,
    drop_key: bool = False,
) -> DataFrame:
    """Attach the id of ``key_col`` from a dimension; NULL or unmatched keys give NULL.

    Every input row is kept.  The dimension must be unique on ``dim_key``.
    """
    out_col = out_col or dim_id
    lookup = dim.select(F.col(dim_key).alias("__k"), F.col(dim_id).alias(out_col))
    joined = df.join(lookup, df[key_col] == lookup["__k"], "left").drop("__k")
    return joined.drop(key_col) if drop_key else joined


def scalar_lookup(df: DataFrame, key_col: str, dim: DataFrame, dim_key: str, dim_id: str) -> DataFrame:
    """Attach the one id of ``key_col``; a key in use that several dimension rows match is an error.

    NULL or unmatched keys give NULL, and every input row is kept once.
    """
    single = dim.groupBy(F.col(dim_key).alias("__k")).agg(
        F.min(dim_id).alias("__id"), F.count(F.lit(1)).alias("__n"))
    several = F.raise_error(F.concat(F.lit(f"several rows have {dim_key} = "), F.col("__k").cast("string")))
    found = F.when(F.col("__n") > 1, several.cast(dim.schema[dim_id].dataType)).otherwise(F.col("__id"))
    return df.join(single, df[key_col] == single["__k"], "left").withColumn(dim_id, found).drop("__k", "__id", "__n")


def explode_positions(df: DataFrame, id_col: str, array_col: str, item_col: str = "item") -> DataFrame:
    """(id, pos 1-based, item) for each element of an array column; empty arrays give no rows."""
    return df.select(id_col, F.posexplode(array_col).alias("__pos", item_col)).select(
        id_col, (F.col("__pos") + 1).cast("int").alias("pos"), item_col
    )


def _resolved_pairs(
    items: DataFrame, parent_id: str, dim: DataFrame, dim_name: str, dim_id: str
) -> DataFrame:
    lookup = dim.select(F.col(dim_name).alias("item"), F.col(dim_id))
    return items.join(lookup, "item", "inner")


def bridge_plain(
    items: DataFrame, parent_id: str, dim: DataFrame, dim_name: str, dim_id: str
) -> DataFrame:
    """Distinct (parent id, item id) pairs; items missing from the dimension are dropped."""
    return _resolved_pairs(items, parent_id, dim, dim_name, dim_id).select(parent_id, dim_id).distinct()


def bridge_ordinal(
    items: DataFrame, parent_id: str, dim: DataFrame, dim_name: str, dim_id: str, pos_out: str
) -> DataFrame:
    """Distinct pairs with the 1-based position of the first mention (repeats leave gaps)."""
    pairs = _resolved_pairs(items, parent_id, dim, dim_name, dim_id)
    return pairs.groupBy(parent_id, dim_id).agg(F.min("pos").cast("int").alias(pos_out))


def bridge_primary(
    items: DataFrame, parent_id: str, dim: DataFrame, dim_name: str, dim_id: str, flag_out: str
) -> DataFrame:
    """Distinct pairs flagged true when the first mention is the list's first item."""
    pairs = _resolved_pairs(items, parent_id, dim, dim_name, dim_id)
    return pairs.groupBy(parent_id, dim_id).agg((F.min("pos") == 1).alias(flag_out))


def names_joined(
    bridge: DataFrame, parent_id: str, dim: DataFrame, dim_id: str, dim_name: str, out_col: str,
    sep: str = ", ",
) -> DataFrame:
    """Per parent: its distinct names sorted by code point and joined with ``sep``.

    Parents without names are absent (a later left join yields NULL for them).
    """
    named = bridge.select(parent_id, dim_id).join(dim.select(dim_id, dim_name), dim_id)
    return named.groupBy(parent_id).agg(
        F.array_join(F.array_sort(F.collect_set(dim_name)), sep).alias(out_col)
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
