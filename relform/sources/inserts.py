"""Rendering rows as SQL INSERT statements (for loading into another database)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_literal(c: Column, dtype: T.DataType) -> Column:
    """A value as quoted SQL text with ' doubled; NULL as the bare word NULL.

    Integers carry no fraction; doubles use Spark's text form, which reads back to
    the same value; timestamps read 'yyyy-MM-dd HH:mm:ss' with a fraction only when
    there is one.
    """
    text = c.cast("string")
    quoted = F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(quoted, F.lit("NULL"))


def insert_statements(df: DataFrame, table: str) -> DataFrame:
    """One ``INSERT INTO <table> VALUES (v1 , v2 );`` text per row, values in column order."""
    values = [sql_literal(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    stmt = F.concat(F.lit(f"INSERT INTO {table} VALUES ("), F.concat_ws(" , ", *values), F.lit(" );"))
    return df.select(stmt.alias("statement"))
