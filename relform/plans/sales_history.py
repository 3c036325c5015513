"""What normalizing the sales lines leaves out: earlier countries of customers, and values that differ from their table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relform.functions.text import format_timestamp
from relform.operators.keys import with_row_ids
from relform.plans.sales import build_countries, build_customers, build_invoices, build_products, kept_lines, typed_lines
from relform.runtime import materialize, scratch_dir
from relform.sources.sink import store_table
from relform.sources.tables import read_table

#: Source lines of one customer that are put in order together.
LINES_IN_BLOCK = 1_000_000


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join successive rows of a group that have the same country: (keys, run, country, first_line, n_lines)."""
    ordered = Window.partitionBy(*keys).orderBy("first_line")
    changed = (~F.col("country").eqNullSafe(F.lag("country").over(ordered))).cast("bigint")
    numbered = rows.withColumn("changed", changed).withColumn("run", F.sum("changed").over(ordered))
    return numbered.groupBy(*keys, "run").agg(
        F.min("country").alias("country"), F.min("first_line").alias("first_line"), F.sum("n_lines").alias("n_lines"))


def country_periods(kept: DataFrame, lines_in_block: int = LINES_IN_BLOCK) -> DataFrame:
    """Numbered periods of each customer: (customer_id, version, country, first_line, next_line, n_lines).

    Lines without a country neither start nor end a period.  A customer's lines are first
    joined in blocks of the file, so one with very many lines is spread over many tasks;
    only the runs of the blocks then meet.
    """
    lines = kept.where("country is not null").select(
        "customer_id", "country", F.col("src_line").alias("first_line"), F.lit(1).cast("bigint").alias("n_lines"),
        F.floor(F.col("src_line") / lines_in_block).alias("block"))
    periods = _runs(_runs(lines, ["customer_id", "block"]).drop("run", "block"), ["customer_id"])
    next_line = F.lead("first_line").over(Window.partitionBy("customer_id").orderBy("run"))
    return periods.select(
        "customer_id", F.col("run").alias("version"), "country", "first_line", next_line.alias("next_line"), "n_lines")


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country each customer has had, where the customers table keeps the first."""
    return country_periods(kept_lines(typed_lines(read_table(spark, data_dir, "invoice_rows"))))


def rebuilt_lines(items: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Flat lines put together again from the items and their parents; missing parents give NULL."""
    customers = tables["customers"].join(tables["countries"], "country_id", "left").select(
        "customer_id", F.col("country_name").alias("country"))
    return (
        items.select("item_id", "invoice_no", "stock_code", "quantity", "unit_price")
        .join(tables["products"], "stock_code", "left")
        .join(tables["invoices"].join(customers, "customer_id", "left"), "invoice_no", "left")
    )


def sales_round_trip_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the lines rebuilt from the five sales tables, and list each value that differs from the line's own."""
    kept = materialize(kept_lines(typed_lines(read_table(spark, data_dir, "invoice_rows"))))
    items = with_row_ids(kept, ["src_line"], "item_id")
    countries = build_countries(kept)
    tables = {"countries": countries, "customers": build_customers(kept, countries), "products": build_products(kept),
              "invoices": build_invoices(kept)}
    rebuilt = store_table(rebuilt_lines(items, tables), out_dir or scratch_dir(spark, "rebuilt_sales"), "rebuilt_lines")
    columns = ["description", "invoice_date", "customer_id", "country"]
    original = items.withColumn("invoice_date", format_timestamp("invoice_date")).select(
        "item_id", *[F.col(c).cast("string").alias(f"original_{c}") for c in columns])
    values = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"original_{c}").alias("original_value"),
                 F.col(c).cast("string").alias("rebuilt_value")) for c in columns])).alias("v")
    return original.join(rebuilt, "item_id").select("item_id", values).select("item_id", "v.*").where(
        ~F.col("original_value").eqNullSafe(F.col("rebuilt_value")))
