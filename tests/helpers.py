"""Comparing Spark results with reference results as multisets of rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

RAW_TABLES = ("title_rows", "invoice_rows", "icu_rows", "title_removals", "manual_credits",
              "patient_intake", "genre_renames")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duckdb_rows(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return Counter(tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter, limit: int = 5) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:limit]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:limit]}"
    )
