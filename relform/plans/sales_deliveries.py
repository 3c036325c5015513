"""Taking in a sales export delivery by delivery, with a log of what each one brought.

A delivery is typed and appended to the sales tables, its lines without a customer are
set aside, and product descriptions follow.  The tables, the lines set aside and the log
entry count together or not at all.  The log tells which deliveries are in, so a job that
was stopped goes on with the next one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.plans.appends import SALES_STATE, new_sales_rows, sales_state
from relform.plans.sales import lines_without_customer
from relform.sources.store import append_tables, read_appended

DELIVERY_TABLES = (*SALES_STATE, "lines_without_customer", "delivery_log")
_COUNTED = {
    "n_no_customer": "lines_without_customer",
    "n_items": "invoice_items",
    "n_invoices": "invoices",
    "n_customers": "customers",
}


def _log_entry(number: int, raw: DataFrame, written: dict[str, DataFrame], known: DataFrame | None) -> DataFrame:
    """One row: the lines of a delivery, the rows it added, and the known products it described anew."""
    # The parts written anew also hold products that stayed as they were.
    products = written["products"].select("stock_code", F.struct("description").alias("now"))
    if known is None:
        products = products.withColumn("before", F.lit(None).cast("struct<description string>"))
    else:
        products = products.join(known.select("stock_code", F.struct("description").alias("before")), "stock_code", "left")
    changed = F.col("before").isNotNull() & ~F.col("now").eqNullSafe(F.col("before"))
    described = products.agg(F.struct(
        F.count_if(F.col("before").isNull()).alias("added"), F.count_if(changed).alias("changed")))
    return raw.agg(F.count_distinct("src_line").alias("n_lines")).select(
        F.lit(number).alias("delivery"), "n_lines",
        *[written[table].agg(F.count("*")).scalar().alias(column) for column, table in _COUNTED.items()],
        described.scalar().alias("products"),
    ).select("delivery", "n_lines", *_COUNTED, F.col("products.added").alias("n_products"),
             F.col("products.changed").alias("n_redescribed"))


def take_delivery(root: str, number: int, raw: DataFrame) -> None:
    """Add delivery ``number`` to the tables under ``root``, unless the log has it or a later one."""
    spark = raw.sparkSession
    state = read_appended(spark, root, DELIVERY_TABLES)
    if state and not state["delivery_log"].where(F.col("delivery") >= number).isEmpty():
        return
    added = new_sales_rows(root, state, raw) if state else sales_state(root, raw)
    aside = lines_without_customer(raw)
    if state:
        aside = aside.join(state["lines_without_customer"].select("src_line"), "src_line", "left_anti")
    append_tables(
        spark, root, {**added, "lines_without_customer": aside},
        report=lambda written: {"delivery_log": _log_entry(number, raw, written, state.get("products"))})


def run_deliveries(spark: SparkSession, root: str, deliveries: Iterable[DataFrame]) -> DataFrame:
    """Take in the deliveries in turn, numbered from 1, and return the log as stored, one row for each.

    Run again after a stop, with the same deliveries, it leaves out those already in.
    """
    for number, raw in enumerate(deliveries, 1):
        take_delivery(root, number, raw)
    return read_appended(spark, root, DELIVERY_TABLES)["delivery_log"]
