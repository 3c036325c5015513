"""Bulk loading a set of CSV exports into the versioned store, parents first.

Each file is read by header name (a byte-order mark is dropped), empty fields
become NULL, values are cast to the table's declared types, and the rows are
appended to what the store already holds, which is neither read nor written again.
The rows of all tables become visible in one step at the end, or none do.  A missing
file is skipped with a warning.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from relform.runtime import read_if_present
from relform.sources import store
from relform.sources.csv_io import read_csv_by_header


def bulk_load_ordered(
    spark: SparkSession,
    csv_paths: Mapping[str, str],
    schemas: Mapping[str, T.StructType],
    order: Sequence[str],
    root: str,
    multi_line: bool = True,
) -> dict[str, DataFrame]:
    """Append every CSV to its table in ``order``; returns all stored tables.

    Without ``multi_line``, no field may hold a line break, and large files are read by many tasks.
    """
    loaded: dict[str, DataFrame] = {}
    for name in order:
        path = csv_paths.get(name)
        rows = None if path is None else read_if_present(
            lambda path=path, name=name: read_csv_by_header(spark, path, schemas[name], multi_line))
        if rows is not None:
            loaded[name] = rows
        else:
            warnings.warn(f"no file for table {name}; skipped")
    store.append_tables(spark, root, loaded)
    return store.read_appended(spark, root, order)
