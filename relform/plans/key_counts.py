"""Distinct customers, products and invoices per month, kept current by each delivery.

A delivery is reduced to one sketch for each month and key column.  Sketches of several
deliveries or months merge into the sketch of all their lines, so earlier lines are never
read again.  Only the numbers of the counted lines are kept, to leave out repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.plans.sales import kept_lines, typed_lines
from relform.runtime import materialize
from relform.sources.store import append_tables, read_appended

KEY_COLUMNS = ("customer_id", "stock_code", "invoice_no")
#: Sketches have 2^14 slots, which gives a standard error below 1 %.
SKETCH_BITS = 14
_TABLES = ("key_sketches", "counted_lines")


def count_delivery(root: str, raw: DataFrame) -> None:
    """Add the sketches of a delivery's new lines to the store under ``root``.

    Lines without a customer or a valid date count nowhere.
    """
    spark = raw.sparkSession
    state = read_appended(spark, root, _TABLES)
    lines = kept_lines(typed_lines(raw)).where("invoice_date is not null")
    if state:
        lines = lines.join(state["counted_lines"], "src_line", "left_anti")
    lines = materialize(lines.select("src_line", F.trunc("invoice_date", "month").alias("month"), *KEY_COLUMNS))
    if state and lines.isEmpty():
        return
    per_month = lines.groupBy("month").agg(
        F.count("*").alias("n_lines"), *[F.hll_sketch_agg(c, SKETCH_BITS).alias(c) for c in KEY_COLUMNS])
    sketches = per_month.select("month", "n_lines", F.explode(F.array(*[
        F.struct(F.lit(c).alias("key_column"), F.col(c).alias("sketch")) for c in KEY_COLUMNS])).alias("k"))
    append_tables(spark, root, {
        "key_sketches": sketches.select("month", "k.key_column", "n_lines", "k.sketch"), "counted_lines": lines.select("src_line")})


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """(month, key_column, n_lines, approx_distinct, approx_to_date) over all deliveries counted so far."""
    months = read_appended(spark, root, _TABLES)["key_sketches"].groupBy("month", "key_column").agg(
        F.sum("n_lines").alias("n_lines"), F.hll_union_agg("sketch").alias("sketch"))
    to_date = F.hll_union_agg("sketch").over(
        Window.partitionBy("key_column").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return months.withColumn("so_far", to_date).select(
        "month", "key_column", "n_lines", F.hll_sketch_estimate("sketch").cast("double").alias("approx_distinct"),
        F.hll_sketch_estimate("so_far").cast("double").alias("approx_to_date"))
