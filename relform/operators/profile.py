"""Profiling a flat table before normalizing it: lists, keys and dependencies.

Keys and dependencies are searched in two steps.  A bounded sample refutes most
candidates: two rows that contradict a candidate there contradict it everywhere.  Each
column set that is left is then tested on all rows by one aggregation of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relform.functions.text import split_items
from relform.runtime import materialize

#: Most rows of the sample that refutes candidates; the driver reads it.
SAMPLE_ROWS = 10_000


def _tuple(cols: Sequence[str]):
    # A struct is never NULL, so tuples holding NULLs are counted, NULL equal to NULL.
    return F.struct(*[F.col(c) for c in cols])


def comma_share(df: DataFrame, columns: Sequence[str], threshold: float = 0.1) -> DataFrame:
    """(column_name, comma_share, multivalued) per text column, in one pass."""
    aggs = []
    for c in columns:
        aggs.append(F.count(F.col(c)).alias(f"n_{c}"))
        aggs.append(F.count_if(F.col(c).contains(",")).alias(f"k_{c}"))
    row_df = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', `n_{c}`, `k_{c}`" for c in columns)
    long = row_df.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, n, k)")
    share = F.when(F.col("n") > 0, F.col("k") / F.col("n")).otherwise(F.lit(0.0))
    return long.select("column_name", share.alias("comma_share"), (share > threshold).alias("multivalued"))


class Sample:
    """Up to ``rows`` rows in which rows that agree on columns stay together.

    For every column, all rows with one of a few of its values are taken.  Rows that
    agree on several columns agree on each, so they are taken or left out as a group.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], rows: int):
        share = int((1 << 30) * rows / max(len(columns) * df.count(), rows))
        taken = [F.pmod(F.xxhash64(F.lit(i), F.col(c)), F.lit(1 << 30)) < share for i, c in enumerate(columns)]
        chosen = df.select(*columns).where(reduce(Column.__or__, taken)).limit(rows).collect()
        self.size = len(chosen)
        self._values = {c: ["NaN" if r[i] != r[i] else r[i] for r in chosen] for i, c in enumerate(columns)}

    def distinct(self, columns: Sequence[str]) -> int:
        """Number of distinct tuples, NULL equal to NULL."""
        return len(set(zip(*(self._values[c] for c in columns), strict=True)))


def candidate_keys(
    df: DataFrame, columns: Sequence[str], max_size: int = 3, sample_rows: int = SAMPLE_ROWS
) -> list[tuple[str, ...]]:
    """Minimal column sets of up to ``max_size`` columns whose tuples are all different (NULL equal to NULL).

    Level by level: sets containing an already found key are not tested.
    """
    df = materialize(df.select(*columns))
    sample = Sample(df, columns, sample_rows)
    found: list[tuple[str, ...]] = []
    for size in range(1, max_size + 1):
        cands = [cs for cs in combinations(columns, size) if not any(set(k) <= set(cs) for k in found)]
        left = [cs for cs in cands if sample.distinct(cs) == sample.size]
        found += [cs for cs in left if df.groupBy(*cs).count().where("count > 1").isEmpty()]
    return found


def determined_columns(df: DataFrame, lhs: Sequence[str], columns: Sequence[str]) -> list[str]:
    """Those of ``columns`` that have a single value in every group of ``lhs``, NULL being a value."""
    one_value = [F.min(F.struct(c)).eqNullSafe(F.max(F.struct(c))).alias(f"_{i}") for i, c in enumerate(columns)]
    held = df.groupBy(*lhs).agg(*one_value).agg(*[F.bool_and(f"_{i}") for i in range(len(columns))]).first()
    return [c for c, holds in zip(columns, held, strict=True) if holds is not False]


def functional_dependencies(
    df: DataFrame, columns: Sequence[str], max_lhs: int = 2, sample_rows: int = SAMPLE_ROWS
) -> list[tuple[tuple[str, ...], str]]:
    """Minimal dependencies X -> A with |X| <= max_lhs that hold (NULL equal to NULL).

    In the sample, X -> A is refuted unless X and X + A have the same number of distinct tuples.
    """
    df = materialize(df.select(*columns))
    sample = Sample(df, columns, sample_rows)
    found: list[tuple[tuple[str, ...], str]] = []
    for size in range(1, max_lhs + 1):
        smaller = list(found)
        for lhs in combinations(columns, size):
            implied = {a for x, a in smaller if set(x) <= set(lhs)}
            groups = sample.distinct(lhs)
            left = [a for a in columns if a not in lhs and a not in implied and sample.distinct((*lhs, a)) == groups]
            found += [(lhs, a) for a in determined_columns(df, lhs, left)] if left else []
    return found


def list_columns(df: DataFrame, row_id: str, columns: Sequence[str], threshold: float = 0.1) -> DataFrame:
    """(column_name, comma_share, movable_share, is_list) per text column.

    Commas alone do not make a list: dates and prose have them too.  Entries of a list
    change places, so ``movable_share`` is the share of comma-separated items whose text is
    the first item of one row and a later item of another.  A list exceeds ``threshold``
    in both shares.
    """
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    values = df.select(F.col(row_id).alias("row"), named.alias("v")).select("row", "v.*").where("value is not null")
    with_comma = F.col("value").contains(",")
    shares = values.groupBy("column_name").agg(F.avg(with_comma.cast("double")).alias("comma_share"))
    items = values.where(with_comma).select("row", "column_name", F.posexplode(split_items("value")).alias("pos", "item"))
    first, later = F.when(F.col("pos") == 0, F.col("row")), F.when(F.col("pos") > 0, F.col("row"))
    texts = items.groupBy("column_name", "item").agg(
        F.count("*").alias("n"), F.min(first).alias("a"), F.max(first).alias("b"), F.min(later).alias("c"), F.max(later).alias("d"))
    elsewhere = F.coalesce((F.col("a") != F.col("d")) | (F.col("b") != F.col("c")), F.lit(False))
    movable = texts.groupBy("column_name").agg(
        (F.sum(F.when(elsewhere, F.col("n")).otherwise(0)) / F.sum("n")).alias("movable_share"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    found = names.join(shares, "column_name", "left").join(movable, "column_name", "left").na.fill(0.0)
    return found.select("*", ((F.col("comma_share") > threshold) & (F.col("movable_share") > threshold)).alias("is_list"))


def dependency_violations(df: DataFrame, lhs: Sequence[str], rhs: Sequence[str]) -> DataFrame:
    """Number of lhs groups (NULL a value) carrying more than one distinct rhs tuple."""
    per = df.groupBy(*lhs).agg(F.count_distinct(_tuple(rhs)).alias("__k"))
    return per.agg(F.count_if(F.col("__k") > 1).alias("n_violating_groups"))


def cell_reduction(
    original: DataFrame, original_width: int, tables: Mapping[str, DataFrame], order: Sequence[str]
) -> DataFrame:
    """Rows, columns and cells of a flat table and of the tables normalized from it.

    One row per table (``original`` first) with n_rows, n_columns and n_cells, then a
    ``total`` row over the normalized tables with
    ``reduction_pct = (1 - normalized cells / original cells) * 100``, negative when
    normalizing adds cells.  Widths come from the schemas; rows are counted in one
    union of single-row aggregations.
    """
    from relform.sources.sink import row_counts

    widths = {"original": original_width, **{name: len(tables[name].columns) for name in order}}
    counts = row_counts({"original": original, **tables}, ["original", *order])
    width = F.create_map(*[F.lit(x) for kv in widths.items() for x in kv])[F.col("table_name")]
    per = counts.select(
        "table_name", "n_rows", width.cast("int").alias("n_columns"),
        (F.col("n_rows") * width).cast("bigint").alias("n_cells"),
    )
    is_orig = F.col("table_name") == "original"
    total = per.agg(
        F.sum(F.when(~is_orig, F.col("n_rows"))).cast("bigint").alias("n_rows"),
        F.sum(F.when(~is_orig, F.col("n_cells"))).cast("bigint").alias("n_cells"),
        F.max(F.when(is_orig, F.col("n_cells"))).alias("__orig"),
    ).select(
        F.lit("total").alias("table_name"), "n_rows", F.lit(None).cast("int").alias("n_columns"),
        "n_cells",
        ((F.lit(1.0) - F.try_divide(F.col("n_cells"), F.col("__orig"))) * 100).alias("reduction_pct"),
    )
    return per.select("*", F.lit(None).cast("double").alias("reduction_pct")).unionByName(total)
