"""CSV exchange: headed UTF-8 or Latin-1 files in, headed UTF-8 files out.

Writers keep leading and trailing spaces, double embedded quotes, write NULL as an
empty field and the empty string as ``""`` so the two stay distinct on the way
back.  Readers take every value as text (or a declared schema), read quoted
multi-line fields, and treat an empty unquoted field as NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relform.functions.text import NA_TOKENS, null_na_tokens

_BOM = "\ufeff"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Spark compares every parsed field with nullValue, so with nullValue '' a quoted
# empty field ("") would turn into NULL as well.  The CSV parser hands back the
# nullValue text for an unquoted empty field only; making it a sentinel keeps the
# two apart: unquoted empty -> NULL, quoted empty -> ''.
_NULL_SENTINEL = "\u0000relform:null\u0000"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _NULL_SENTINEL,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# Python's codec name 'latin-1' is called ISO-8859-1 by the JVM.
LATIN_1 = "ISO-8859-1"


def write_csv(df: DataFrame, path: str) -> None:
    """One headed CSV dataset per table (a part file per task), replacing earlier output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def write_csv_tables(tables: Mapping[str, DataFrame], out_dir: str, order: Sequence[str] | None = None) -> dict[str, str]:
    paths = {}
    for name in order or list(tables):
        paths[name] = f"{out_dir.rstrip('/')}/{name}"
        write_csv(tables[name], paths[name])
    return paths


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read headed CSV with a declared schema; a missing path is an error.

    Without ``multi_line``, no field may hold a line break, and large files are read by many tasks.
    """
    return spark.read.options(**READ_OPTIONS).option("multiLine", multi_line).schema(schema).csv(path)


def read_csv_records(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Read headed CSV with a declared schema, going on after damaged records.

    Three columns follow the declared ones: ``reason`` is NULL for a good record and
    otherwise missing_field, extra_field or bad_value; ``record`` is the text of a damaged
    record, whose other columns hold what could be read; ``file`` is where the record stands.
    """
    reader = spark.read.options(**{**READ_OPTIONS, "mode": "PERMISSIVE"}).option("columnNameOfCorruptRecord", "record")
    rows = reader.schema(T.StructType([*schema.fields, T.StructField("record", T.StringType())])).csv(list(paths))
    unquoted = F.regexp_replace("record", '"[^"]*"', "")
    fields = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","))) + 1
    reason = (
        F.when(F.col("record").isNull(), None)
        .when(fields < len(schema), "missing_field").when(fields > len(schema), "extra_field").otherwise("bad_value")
    )
    return rows.select(*schema.names, reason.alias("reason"), "record", F.col("_metadata.file_path").alias("file"))


def read_csv_text(spark: SparkSession, path: str, encoding: str = "UTF-8", multi_line: bool = True) -> DataFrame:
    """Every column as text, named by the header; a leading byte-order mark is dropped.

    ``multi_line`` is as in ``read_csv_typed``.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", multi_line).option("encoding", encoding)
    df = reader.option("inferSchema", "false").csv(path)
    return df.toDF(*[c.lstrip(_BOM) for c in df.columns])


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Columns matched by header name (any file order), cast to the declared types.

    Empty fields are NULL.  Declared columns absent from the file are NULL.
    ``multi_line`` is as in ``read_csv_typed``.
    """
    df = read_csv_text(spark, path, multi_line=multi_line)
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def read_text_export(
    spark: SparkSession, path: str, text_columns: Sequence[str], long_columns: Sequence[str] = (),
    encoding: str = LATIN_1, na_tokens: tuple[str, ...] = NA_TOKENS, multi_line: bool = True,
) -> DataFrame:
    """Read a charset-encoded export with every value as text; NA tokens become NULL.

    Other values are kept exactly, spaces included.  ``long_columns`` are cast to bigint.
    ``multi_line`` is as in ``read_csv_typed``.
    """
    df = read_csv_text(spark, path, encoding, multi_line)
    cols = [F.col(c).cast("bigint").alias(c) for c in long_columns]
    cols += [null_na_tokens(F.col(c), na_tokens).alias(c) for c in text_columns]
    return df.select(*cols)


def round_trip_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row (n_a, n_b, same): row counts of a and b, and whether they hold the same
    rows with the same multiplicity.

    Both sides are tagged and grouped by every column in one aggregation (NULLs
    group together), so the comparison costs a single shuffle with map-side
    partial counts, however often a row repeats.
    """
    cols = [F.col(f"`{c}`") for c in a.columns]
    tagged = a.select(*cols, F.lit(1).alias("__a"), F.lit(0).alias("__b")).unionByName(
        b.select(*cols, F.lit(0).alias("__a"), F.lit(1).alias("__b"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("__a").alias("__na"), F.sum("__b").alias("__nb"))
    return per_row.agg(
        F.coalesce(F.sum("__na"), F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce(F.sum("__nb"), F.lit(0)).cast("bigint").alias("n_b"),
        (F.count_if(F.col("__na") != F.col("__nb")) == 0).alias("same"),
    )

