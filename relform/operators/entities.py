"""Entities and deduplication: one row per natural key, chosen deterministically.

All of these are aggregations with a partial (map-side) phase, so a key holding a
large share of the rows is combined inside each map task before the shuffle
instead of being sent whole to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], ord_col: str, cols: Sequence[str] | None = None) -> DataFrame:
    """The whole first row (smallest ``ord_col``) per key, NULL values included.

    ``min_by`` over a struct keeps NULL fields, unlike ``first(ignorenulls)``.
    Returns keys, ``ord_col`` (the first position) and ``cols``.
    """
    keys = list(keys)
    cols = [c for c in (cols if cols is not None else df.columns) if c not in keys and c != ord_col]
    payload = F.struct(*[F.col(c) for c in cols]) if cols else F.lit(None)
    agg = df.groupBy(*keys).agg(
        F.min(ord_col).alias(ord_col),
        F.min_by(payload, F.col(ord_col)).alias("__row"),
    )
    return agg.select(*keys, ord_col, *[F.col("__row")[c].alias(c) for c in cols])


def most_frequent(
    df: DataFrame,
    key: str,
    value: str,
    out_col: str | None = None,
    weight_distinct: str | None = None,
) -> DataFrame:
    """Most frequent non-NULL value per key; ties go to the smallest value; all-NULL gives NULL.

    Rows with a NULL key are dropped.  With ``weight_distinct``, each distinct value
    of that column counts once per (key, value).
    """
    out_col = out_col or value
    keyed = df.where(F.col(key).isNotNull())
    if weight_distinct:
        counts = keyed.groupBy(key, value).agg(F.count_distinct(weight_distinct).alias("__n"))
    else:
        counts = keyed.groupBy(key, value).agg(F.count(F.lit(1)).alias("__n"))
    return most_counted(counts, key, value, "__n").withColumnRenamed(value, out_col)


def most_counted(counts: DataFrame, key: str, value: str, count: str) -> DataFrame:
    """(key, value) with the value of the highest count; non-NULL values go first, ties to the smallest."""
    rank = F.struct(
        F.col(value).isNull().alias("missing"), (-F.col(count)).alias("n"), F.col(value).alias("v")
    )
    best = counts.groupBy(key).agg(F.min(rank).alias("__best"))
    return best.select(key, F.col("__best.v").alias(value))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove fully identical rows."""
    return df.distinct()


def dedup_keep_first(df: DataFrame, content_cols: Sequence[str], ord_col: str) -> DataFrame:
    """One row per group of rows equal on ``content_cols`` (NULL equals NULL), with the
    smallest ``ord_col`` of the group."""
    return df.groupBy(*content_cols).agg(F.min(ord_col).alias(ord_col)).select(
        ord_col, *content_cols
    )


def first_n(df: DataFrame, ord_col: str, n: int) -> DataFrame:
    """The n rows with the smallest ``ord_col``, before any other step (a top-n, not a sort)."""
    return df.orderBy(ord_col).limit(n)
