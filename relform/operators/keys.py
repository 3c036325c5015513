"""Surrogate keys: dense 1-based ids without a single-task window.

A global ``row_number()`` over an unpartitioned window would pull every row into one
task.  Instead, frames of every size are range-partitioned on the (total) order,
sorted inside each partition and checkpointed, so partition contents are fixed even if an
executor is lost.  Each row's id is its position inside its partition plus the
number of rows in all earlier partitions.  The per-partition counts form a table
with one row per partition, so broadcasting it is bounded by the partition count,
not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relform.runtime import materialize

_PID = "__pid"
_POS = "__pos"
_OFF = "__off"
_MIN_ORD = "__first_ord"

#: Dimensions up to this size are sent whole to every task that joins them.
BROADCAST_BYTES = 1 << 20
_ROW_BYTES = 16

OrderSpec = Sequence[str | Column]


def _order_columns(order_by: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def with_row_ids(df: DataFrame, order_by: OrderSpec, id_col: str, start: int | Column = 1) -> DataFrame:
    """Add ``id_col`` numbering rows start, start+1, ... in ``order_by`` order.

    ``order_by`` must be a total order (no ties) for the ids to be reproducible.
    ``start`` may be a literal or a scalar Column (e.g. a current maximum + 1).
    Range partitioning samples ``df`` once before it moves the rows, so an input that
    is costly to compute is best stored first.
    """
    order = _order_columns(order_by)
    start_col = start if isinstance(start, Column) else F.lit(start)
    fixed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order))
    tagged = fixed.select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_POS),
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFF))
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(id_col, (local + F.col(_OFF) + start_col).cast("bigint"))
        .drop(_PID, _POS, _OFF)
    )


def _small_for_joins(dim: DataFrame, name_col: str) -> DataFrame:
    """Mark a numbered dimension for broadcast if its values take up little room.

    Rows share few values of a small dimension, so a join that shuffles them by value
    would send most of them to one task.
    """
    size = dim.agg(F.sum(F.octet_length(F.col(name_col).cast("string")) + _ROW_BYTES)).first()[0] or 0
    return F.broadcast(dim) if size <= BROADCAST_BYTES else dim


def dim_first_seen(
    df: DataFrame,
    value_col: str,
    ord_col: str,
    id_col: str,
    name_col: str | None = None,
    keep_null: bool = False,
) -> DataFrame:
    """Distinct values numbered 1..n by the first ``ord_col`` at which each occurs.

    NULL values are skipped unless ``keep_null`` (then NULL is one value).
    Returns (id_col, name_col).
    """
    name_col = name_col or value_col
    src = df if keep_null else df.where(F.col(value_col).isNotNull())
    firsts = src.groupBy(value_col).agg(F.min(ord_col).alias(_MIN_ORD))
    ided = with_row_ids(firsts, [_MIN_ORD], id_col)
    return _small_for_joins(ided.select(id_col, F.col(value_col).alias(name_col)), name_col)


def dim_sorted(df: DataFrame, value_col: str, id_col: str, name_col: str | None = None) -> DataFrame:
    """Distinct non-NULL values numbered 1..n in binary (code-point) order of the value."""
    name_col = name_col or value_col
    distinct = df.where(F.col(value_col).isNotNull()).select(F.col(value_col).alias(name_col)).distinct()
    return _small_for_joins(with_row_ids(distinct, [name_col], id_col).select(id_col, name_col), name_col)


def dim_from_items(df: DataFrame, array_cols: Sequence[str], id_col: str, name_col: str) -> DataFrame:
    """One sorted dimension over the items of one or more array columns (set union)."""
    items = None
    for c in array_cols:
        part = df.select(F.explode(F.col(c)).alias(name_col))
        items = part if items is None else items.unionByName(part)
    return dim_sorted(items, name_col, id_col)


def factorize(df: DataFrame, value_col: str, ord_col: str, code_col: str) -> DataFrame:
    """Give every row the first-seen number of its value; NULL counts as one value."""
    codes = dim_first_seen(df, value_col, ord_col, code_col, name_col="__v", keep_null=True)
    return df.join(codes, df[value_col].eqNullSafe(codes["__v"]), "left").drop("__v")


def new_values(
    existing: DataFrame,
    candidates: DataFrame,
    id_col: str,
    name_col: str,
    order_by: OrderSpec | None = None,
) -> DataFrame:
    """(id_col, name_col) of the values a dimension lacks, numbered after its current maximum
    in ``order_by`` order (default: the value itself).
    """
    fresh = candidates.join(existing.select(name_col), name_col, "left_anti")
    start = existing.agg(F.coalesce(F.max(id_col), F.lit(0)) + 1).first()[0]
    return with_row_ids(fresh, order_by or [name_col], id_col, start=start).select(id_col, name_col)


def append_new_values(
    existing: DataFrame,
    candidates: DataFrame,
    id_col: str,
    name_col: str,
    order_by: OrderSpec | None = None,
) -> DataFrame:
    """Extend a dimension: existing rows keep their ids; values not yet present get
    ids after the current maximum, in ``order_by`` order (default: the value itself).

    Running it again with the same candidates adds nothing.
    """
    return existing.unionByName(new_values(existing, candidates, id_col, name_col, order_by))
