"""Numbering rows inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE, _BEFORE = "_slice", "_rows_before"


def number_within(df: DataFrame, keys: Sequence[str], order: Column, name: str, slices: int = 256) -> DataFrame:
    """Add ``name``: 0, 1, ... inside each group of ``keys``, in a fixed pseudo-random order.

    ``order`` is a 64-bit hash.  Its remainder cuts every group into ``slices``
    parts that are sorted on their own, so a group holding much of the table is
    spread over many tasks; a part starts after the rows of the parts before it.
    Rows with equal hashes are told apart arbitrarily.
    """
    sliced = df.withColumn(_SLICE, F.pmod(order, F.lit(slices)).cast("int"))
    starts = sliced.groupBy(*keys, _SLICE).count().select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col(_SLICE).alias("_of"),
        F.coalesce(F.sum("count").over(Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias(_BEFORE))
    match = F.col(_SLICE) == F.col("_of")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_{k}"))
    place = F.row_number().over(Window.partitionBy(*keys, _SLICE).orderBy(order)) - 1
    return (
        sliced.withColumn(name, place.cast("bigint"))
        .join(starts, match)
        .withColumn(name, F.col(name) + F.col(_BEFORE))
        .drop(_SLICE, _BEFORE, "_of", *[f"_{k}" for k in keys])
    )
