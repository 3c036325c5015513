"""A versioned table store on files: readers see a whole version or none of it.

Layout under the store root::

    versions/<version>/<table>/   Parquet data of every table of a version
    _published/                   text records naming published versions

A job writes a complete new version beside the current one, checks it, and
publishes it by appending one record to ``_published``.  Readers take the
newest published version, so a failed or interrupted job leaves the previous
version current and complete.  Version names sort by creation time.

A store can also grow by appends: each version then holds only the rows added, and
readers take all published versions together.  One job at a time may append.

In a growing store, a table whose rows change is kept in numbered parts.  A change
writes the parts it touches anew, the record of its version names them, and readers
take each part from the newest version that has it.
"""

from __future__ import annotations

import time
import uuid
import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.runtime import read_if_present

_PART, _VERSION = "_part", "_version"


@dataclass(frozen=True)
class Rewrite:
    """All rows that the given parts of a table hold from now on, with their part in ``_part``."""

    rows: DataFrame
    parts: Sequence[int]


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_dir(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version, or None when nothing was published yet."""
    recs = read_if_present(lambda: spark.read.text(f"{root.rstrip('/')}/_published"))
    if recs is None:
        return None
    row = recs.agg(F.max(F.substring_index("value", " ", 1)).alias("v")).first()
    return row["v"] if row else None


def publish(spark: SparkSession, root: str, version: str, parts: Sequence[tuple[str, int]] = ()) -> None:
    """Make ``version`` current in one step: one append of a record, with a line for each (table, part) it rewrote."""
    lines = [(version,), *((f"{version} {table} {part}",) for table, part in parts)]
    spark.createDataFrame(lines, "value string").coalesce(1).write.mode("append").text(
        f"{root.rstrip('/')}/_published"
    )


def read_version(spark: SparkSession, root: str, version: str | None, names: Sequence[str]) -> dict[str, DataFrame]:
    """Tables of a version; absent tables are left out."""
    out = {}
    if version is None:
        return out
    for name in names:
        path = f"{version_dir(root, version)}/{name}"
        table = read_if_present(lambda path=path: spark.read.parquet(path))
        if table is not None:
            out[name] = table
    return out


def read_current(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return read_version(spark, root, current_version(spark, root), names)


def write_version(tables: Mapping[str, DataFrame], root: str, version: str, order: Sequence[str]) -> None:
    for name in order:
        if name in tables:
            tables[name].write.mode("overwrite").parquet(f"{version_dir(root, version)}/{name}")


def append_tables(
    spark: SparkSession,
    root: str,
    added: Mapping[str, DataFrame | Rewrite],
    report: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] | None = None,
) -> None:
    """Add rows to a growing store, or rewrite parts of its tables: all of it counts once it is written, or nothing.

    ``report`` makes further tables, such as a log, from the ones just written; they count together with them.
    """
    version = new_version()
    rewritten = {name: change for name, change in added.items() if isinstance(change, Rewrite)}
    whole = {name: change.rows.withColumn(_VERSION, F.lit(version)).repartition(_PART).sortWithinPartitions(_PART)
             for name, change in rewritten.items()}
    write_version({**added, **whole}, root, version, list(added))
    if report is not None:
        further = report(read_version(spark, root, version, list(added)))
        write_version(further, root, version, list(further))
    publish(spark, root, version, [(name, part) for name, change in rewritten.items() for part in change.parts])


def _published(spark: SparkSession, root: str) -> tuple[list[str], dict[str, dict[str, list[int]]]]:
    """All published versions, and for each table in parts the parts that each version still provides."""
    records = read_if_present(lambda: spark.read.text(f"{root.rstrip('/')}/_published"))
    if records is None:
        return [], {}
    field = F.split("value", " ")
    lines = records.select(field[0].alias("version"), F.get(field, 1).alias("name"), F.get(field, 2).cast("int").alias("part"))
    appends = lines.where("name is null").distinct()
    newest = lines.where("name is not null").groupBy("name", "part").agg(F.max("version").alias("version"))
    versions, parts = [], {}
    for row in appends.unionByName(newest).collect():
        if row["name"] is None:
            versions.append(row["version"])
        else:
            parts.setdefault(row["name"], {}).setdefault(row["version"], []).append(row["part"])
    return sorted(versions), parts


def _parts(spark: SparkSession, root: str, name: str, holders: Mapping[str, Sequence[int]]) -> DataFrame:
    held = [(F.col(_VERSION) == version) & F.col(_PART).isin(*parts) for version, parts in holders.items()]
    rows = spark.read.parquet(*(f"{version_dir(root, version)}/{name}" for version in holders))
    return rows.where(reduce(Column.__or__, held)).drop(_VERSION)


def _grown(spark: SparkSession, paths: Sequence[str]) -> DataFrame | None:
    """The rows under all paths that exist, or None if none does."""
    rows = read_if_present(lambda: spark.read.parquet(*paths))
    if rows is None and len(paths) > 1:
        held = [path for path in paths if _grown(spark, [path]) is not None]
        rows = spark.read.parquet(*held) if held else None
    return rows


def read_appended(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Tables of a growing store, over every published append; those that no append holds are left out."""
    versions, parts = _published(spark, root)
    if not versions:
        return {}
    tables = {
        name: _parts(spark, root, name, parts[name]).drop(_PART) if name in parts
        else _grown(spark, [f"{version_dir(root, v)}/{name}" for v in versions])
        for name in names
    }
    return {name: table for name, table in tables.items() if table is not None}


def replace_rows(root: str, name: str, keys: DataFrame, rows: DataFrame, part: Column) -> Rewrite:
    """Put ``rows`` in the place of all stored rows that have one of ``keys``, a table of one column.

    ``part`` computes a row's part from that column.  Only the parts that hold one of the
    keys are read and rewritten.
    """
    spark = rows.sparkSession
    touched = sorted(r[0] for r in keys.select(part.cast("int")).distinct().collect()) or [0]
    rows = rows.withColumn(_PART, part.cast("int"))
    holders = {version: both for version, held in _published(spark, root)[1].get(name, {}).items()
               if (both := sorted(set(held) & set(touched)))}
    if holders:
        rows = _parts(spark, root, name, holders).join(keys, keys.columns, "left_anti").unionByName(rows)
    return Rewrite(rows, touched)


def count_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    names: Sequence[str],
    views: Mapping[str, Callable[[dict[str, DataFrame]], DataFrame]] | None = None,
) -> DataFrame:
    """(table_name, n_rows, present) for every expected table and view.

    A view is present when all the tables it reads are present.
    """
    frames = [spark.createDataFrame([], "table_name string, n_rows bigint, present boolean")]
    for name in names:
        if name in tables:
            frames.append(
                tables[name].agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(name).alias("table_name"), "n_rows", F.lit(True).alias("present"))
            )
        else:
            frames.append(spark.createDataFrame([(name, None, False)], "table_name string, n_rows bigint, present boolean"))
    for name, build in (views or {}).items():
        try:
            v = build(dict(tables))
            frames.append(
                v.agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(name).alias("table_name"), "n_rows", F.lit(True).alias("present"))
            )
        except KeyError:
            frames.append(spark.createDataFrame([(name, None, False)], "table_name string, n_rows bigint, present boolean"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def count_stored(
    spark: SparkSession,
    root: str,
    names: Sequence[str],
    views: Mapping[str, Callable[[dict[str, DataFrame]], DataFrame]] | None = None,
) -> DataFrame:
    """Counts of tables stored as ``root/<name>`` Parquet folders (and views over them)."""
    tables = {}
    for name in names:
        path = f"{root.rstrip('/')}/{name}"
        table = read_if_present(lambda path=path: spark.read.parquet(path))
        if table is None:
            warnings.warn(f"table {name} is missing under {root}")
        else:
            tables[name] = table
    return count_tables(spark, tables, names, views)
