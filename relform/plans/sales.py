"""Online-shop sales: flat invoice lines to five tables in third normal form.

Flow: read every value as text, deduplicate re-delivered lines by ``src_line``,
null the NA tokens, strip, parse numbers and dates (NULL on failure), drop lines
without a customer, then derive

* ``countries``      -- customer countries numbered in code-point order,
* ``customers``      -- one row per customer, the country of its first line,
* ``products``       -- one row per stock code, its most frequent description,
* ``invoices``       -- one row per invoice, customer and date of its first line,
* ``invoice_items``  -- every kept line, numbered in file order.

The typed staging table is materialized once and every table is derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.functions.text import (
    format_timestamp,
    null_na_tokens,
    parse_integer_trunc,
    parse_number,
    parse_timestamp_mdy_hm,
    strip_ws,
)
from relform.operators.entities import keep_first, most_frequent
from relform.operators.keys import dim_sorted, with_row_ids
from relform.operators.profile import cell_reduction
from relform.operators.relations import fk_lookup
from relform.runtime import materialize, scratch_dir
from relform.sources.sink import store_table, stored_counts, write_table_set
from relform.sources.tables import read_table

TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "quantity", "invoice_date",
                "unit_price", "customer_id", "country")
SALES_TABLES = ("countries", "customers", "products", "invoices", "invoice_items")
TABLE_COLUMNS = {
    "countries": ("country_id", "country_name"),
    "customers": ("customer_id", "country_id"),
    "products": ("stock_code", "description"),
    "invoices": ("invoice_no", "customer_id", "invoice_date"),
    "invoice_items": ("item_id", "invoice_no", "stock_code", "quantity", "unit_price"),
}


# ---------------------------------------------------------------- transforms

def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per ``src_line``: a line delivered twice is the same line."""
    return raw.dropDuplicates(["src_line"])


def cleaned_text(raw: DataFrame) -> DataFrame:
    """NA tokens to NULL, then strip Unicode whitespace; every column stays text."""
    return raw.select(
        "src_line", *[strip_ws(null_na_tokens(c)).alias(c) for c in TEXT_COLUMNS]
    )


def typed_lines(raw: DataFrame) -> DataFrame:
    """Typed staging: one row per src_line, numbers and dates parsed, NULL on failure."""
    t = cleaned_text(distinct_lines(raw))
    return t.select(
        "src_line",
        "invoice_no",
        "stock_code",
        "description",
        parse_integer_trunc("quantity").alias("quantity"),
        parse_timestamp_mdy_hm("invoice_date").alias("invoice_date"),
        parse_number("unit_price").alias("unit_price"),
        parse_integer_trunc("customer_id").alias("customer_id"),
        "country",
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """(src_line, reason) for lines losing their customer or a value during typing."""
    t = cleaned_text(distinct_lines(raw))
    checks = [
        ("no_customer", parse_integer_trunc("customer_id").isNull()),
        ("bad_quantity", F.col("quantity").isNotNull() & parse_integer_trunc("quantity").isNull()),
        ("bad_price", F.col("unit_price").isNotNull() & parse_number("unit_price").isNull()),
        ("bad_date", F.col("invoice_date").isNotNull() & parse_timestamp_mdy_hm("invoice_date").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return t.select("src_line", F.explode(reasons).alias("reason"))


def kept_lines(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("customer_id").isNotNull())


def lines_without_customer(raw: DataFrame) -> DataFrame:
    """The raw lines that no table takes, one per ``src_line``, with their text as delivered."""
    customer = parse_integer_trunc(strip_ws(null_na_tokens("customer_id")))
    return distinct_lines(raw.where(customer.isNull()))


def build_countries(kept: DataFrame) -> DataFrame:
    return dim_sorted(kept, "country", "country_id", "country_name")


def build_customers(kept: DataFrame, countries: DataFrame) -> DataFrame:
    first = keep_first(kept, ["customer_id"], "src_line", ["country"])
    return fk_lookup(first, "country", countries, "country_name", "country_id").select(
        "customer_id", "country_id"
    )


def build_products(kept: DataFrame) -> DataFrame:
    return most_frequent(kept, "stock_code", "description")


def build_invoices(kept: DataFrame) -> DataFrame:
    first = keep_first(
        kept.where(F.col("invoice_no").isNotNull()), ["invoice_no"], "src_line",
        ["customer_id", "invoice_date"],
    )
    return first.select("invoice_no", "customer_id", format_timestamp("invoice_date").alias("invoice_date"))


def build_invoice_items(kept: DataFrame, start: int = 1) -> DataFrame:
    return with_row_ids(kept, ["src_line"], "item_id", start=start).select(*TABLE_COLUMNS["invoice_items"])


def build_sales_tables(kept: DataFrame, stored: bool = False) -> dict[str, DataFrame]:
    """The five tables from kept lines, which are materialized once for all of them.

    Pass ``stored=True`` when ``kept`` already reads a written table or checkpoint:
    its lineage is then fixed and a second copy would only cost a write.
    """
    if not stored:
        kept = materialize(kept)
    countries = build_countries(kept)
    return {
        "countries": countries,
        "customers": build_customers(kept, countries),
        "products": build_products(kept),
        "invoices": build_invoices(kept),
        "invoice_items": build_invoice_items(kept),
    }


def redundancy_report(original: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and cells per table, and the percentage of cells removed.

    ``original`` counts its 8 data columns (src_line is not data).
    """
    projected = {name: tables[name].select(*TABLE_COLUMNS[name]) for name in SALES_TABLES}
    return cell_reduction(original, len(TEXT_COLUMNS), projected, SALES_TABLES)


# ---------------------------------------------------------------- jobs

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_rows")


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_lines(_raw(spark, data_dir))


def sales_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(spark, data_dir)


def sales_rejected_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the lines that are not loaded, with their reasons, and return them as stored."""
    out_dir = out_dir or scratch_dir(spark, "sales_rejected")
    return store_table(rejected_lines(_raw(spark, data_dir)), out_dir, "rejected_lines")


def sales_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_countries(kept_lines(_typed(spark, data_dir)))


def sales_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = kept_lines(_typed(spark, data_dir))
    return build_customers(kept, build_countries(kept))


def sales_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_products(kept_lines(_typed(spark, data_dir)))


def sales_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_invoices(kept_lines(_typed(spark, data_dir)))


def sales_invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_invoice_items(kept_lines(_typed(spark, data_dir)))


def sales_redundancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = materialize(_typed(spark, data_dir))
    return redundancy_report(typed, build_sales_tables(kept_lines(typed), stored=True))


def sales_line_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-normal-form check of the declared (invoice_no, stock_code) key."""
    kept = kept_lines(_typed(spark, data_dir))
    per_key = kept.groupBy("invoice_no", "stock_code").agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("n") > 1).alias("n_repeated_keys"),
    ).select(
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"), "n_keys", "n_repeated_keys"
    )


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose lines name more than one country, with the country kept."""
    kept = kept_lines(_typed(spark, data_dir))
    agg = kept.groupBy("customer_id").agg(
        F.count_distinct("country").alias("n_countries"),
        F.min_by(F.struct("country"), "src_line")["country"].alias("kept_country"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return agg.where(F.col("n_countries") >= 2)


def normalize_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole sales job: stage typed lines, write them and the five tables, count stored rows.

    The share of cells that normalizing removed is stored beside them as ``redundancy_report``.

    Re-running over the same input overwrites the same tables with the same rows.
    """
    out_dir = out_dir or scratch_dir(spark, "sales")
    typed_path = f"{out_dir.rstrip('/')}/typed_lines"
    _typed(spark, data_dir).write.mode("overwrite").parquet(typed_path)
    typed = spark.read.parquet(typed_path)
    tables = build_sales_tables(kept_lines(typed), stored=True)
    paths = {"typed_lines": typed_path, **write_table_set(tables, out_dir, SALES_TABLES)}
    stored = {name: spark.read.parquet(paths[name]) for name in SALES_TABLES}
    redundancy_report(typed, stored).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/redundancy_report")
    return stored_counts(spark, paths, ["typed_lines", *SALES_TABLES])


def load_sales_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{out_dir.rstrip('/')}/{name}") for name in SALES_TABLES}
