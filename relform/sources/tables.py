"""Declared schemas of the raw inputs and the Parquet table reader.

A source folder holds one ``<name>.parquet`` dataset per raw table.  Reading with
the declared schema (instead of trusting whatever the files say) keeps column
types stable across deliveries and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TITLE_ROWS = T.StructType(
    [T.StructField("src_line", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in (
        "show_id", "type", "title", "director", "cast", "country", "date_added")]
    + [T.StructField("release_year", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ("rating", "duration", "listed_in", "description")]
)

INVOICE_ROWS = T.StructType(
    [T.StructField("src_line", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in (
        "invoice_no", "stock_code", "description", "quantity", "invoice_date",
        "unit_price", "customer_id", "country")]
)

ICU_ROWS = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("src_line", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("hospital_id", T.LongType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("gender", T.StringType()),
    T.StructField("icu_id", T.LongType()),
    T.StructField("icu_admit_source", T.StringType()),
    T.StructField("apache_3j_bodysystem", T.StringType()),
    T.StructField("pre_icu_los_days", T.DoubleType()),
    T.StructField("elective_surgery", T.IntegerType()),
    T.StructField("bmi", T.DoubleType()),
    T.StructField("icu_type", T.StringType()),
    T.StructField("risk_score", T.DoubleType()),
])

DECLARED = {"title_rows": TITLE_ROWS, "invoice_rows": INVOICE_ROWS, "icu_rows": ICU_ROWS}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; the three flat inputs are read with their declared schemas."""
    reader = spark.read.schema(DECLARED[name]) if name in DECLARED else spark.read
    return reader.parquet(table_path(data_dir, name))
