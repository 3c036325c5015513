"""Writing a set of tables and counting what was stored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])


def write_table_set(
    tables: Mapping[str, DataFrame], out_dir: str, order: Sequence[str] | None = None
) -> dict[str, str]:
    """Write each table as Parquet under ``out_dir/<name>``, parents first, overwriting.

    Returns the path of every written table.
    """
    paths = {}
    for name in order or list(tables):
        path = f"{out_dir.rstrip('/')}/{name}"
        tables[name].write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def store_table(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a table to the new folder ``out_dir/<name>`` and return it as stored."""
    path = f"{out_dir.rstrip('/')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_counts(spark: SparkSession, paths: Mapping[str, str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per table with the number of rows stored at its path (read back)."""
    frames = [
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "n_rows")
        for name in (order or list(paths))
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(tables: Mapping[str, DataFrame], order: Sequence[str] | None = None) -> DataFrame:
    """One row per table with its row count, as one union of single-row aggregations."""
    frames = [
        tables[name].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in (order or list(tables))
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
