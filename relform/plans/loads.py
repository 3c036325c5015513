"""Publishing normalized tables: CSV export, bulk load into the store, and reading
the raw CSV exports the normalization jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.constraints import TableRules, enforce_rules
from relform.plans.catalog import CATALOG_TABLES, FLAT_VIEW, build_catalog, flat_view
from relform.plans.encounters import ENCOUNTER_TABLES, build_encounters
from relform.plans.sales import SALES_TABLES, TABLE_COLUMNS, build_sales_tables, kept_lines, typed_lines
from relform.runtime import materialize, scratch_dir
from relform.sources import store
from relform.sources.bulk import bulk_load_ordered
from relform.sources.csv_io import LATIN_1, read_csv_records, read_csv_typed, read_text_export, write_csv_tables
from relform.sources.tables import INVOICE_ROWS, TITLE_ROWS, read_table


def export_and_load(
    spark: SparkSession, tables: dict[str, DataFrame], order, work_dir: str
) -> dict[str, DataFrame]:
    """Export tables as headed CSV, then bulk-load them (parents first) into a store."""
    fixed = {k: materialize(tables[k]) for k in order}
    paths = write_csv_tables(fixed, f"{work_dir}/csv", order)
    schemas = {k: v.schema for k, v in fixed.items()}
    return bulk_load_ordered(spark, paths, schemas, order, f"{work_dir}/store")


def load_catalog_tables(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the ten catalog tables all-or-nothing, then count each table and the flat view."""
    work_dir = (work_dir or scratch_dir(spark, "catalog_load")).rstrip("/")
    loaded = export_and_load(spark, build_catalog(read_table(spark, data_dir, "title_rows")), CATALOG_TABLES, work_dir)
    return store.count_tables(spark, loaded, CATALOG_TABLES, {FLAT_VIEW: flat_view})


def load_encounter_tables(spark: SparkSession, data_dir: str, work_dir: str | None = None, as_of=None) -> DataFrame:
    """Load the eleven ICU tables in dependency order, ids as written; rows stored per table."""
    work_dir = (work_dir or scratch_dir(spark, "encounters_load")).rstrip("/")
    tables = build_encounters(read_table(spark, data_dir, "icu_rows"), as_of)
    loaded = export_and_load(spark, tables, ENCOUNTER_TABLES, work_dir)
    return store.count_tables(spark, loaded, ENCOUNTER_TABLES).drop("present")


#: The declared schema of the stored sales tables, parents first.  Prices have two decimals and ten digits.
SALES_RULES = {
    "countries": TableRules("country_id", TABLE_COLUMNS["countries"], lengths={"country_name": 100}),
    "customers": TableRules("customer_id", TABLE_COLUMNS["customers"], references={"country_id": "countries"}),
    "products": TableRules("stock_code", ["stock_code"], lengths={"stock_code": 20, "description": 255}),
    "invoices": TableRules("invoice_no", TABLE_COLUMNS["invoices"], lengths={"invoice_no": 20},
                           references={"customer_id": "customers"}),
    "invoice_items": TableRules("item_id", TABLE_COLUMNS["invoice_items"], lengths={"invoice_no": 20, "stock_code": 20},
                                ranges={"unit_price": "abs(unit_price) < 1e8"},
                                references={"invoice_no": "invoices", "stock_code": "products"}),
}


def load_sales(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Load the sales tables into the store under ``root`` as one version, as far as the schema accepts their rows.

    The refused rows are stored in the same version as ``refused_rows`` and returned, one
    row for each rule broken.  Readers see all tables of a version or none.
    """
    spark = tables["invoice_items"].sparkSession
    priced = {**tables, "invoice_items": tables["invoice_items"].withColumn("unit_price", F.round("unit_price", 2))}
    accepted, refused = enforce_rules(priced, SALES_RULES)
    version = store.new_version()
    store.write_version({**accepted, "refused_rows": refused}, root, version, [*SALES_TABLES, "refused_rows"])
    store.publish(spark, root, version)
    return store.read_current(spark, root, ["refused_rows"])["refused_rows"]


def load_sales_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Normalize the invoice lines, load what the declared schema accepts and return what it refuses."""
    tables = build_sales_tables(kept_lines(typed_lines(read_table(spark, data_dir, "invoice_rows"))))
    return load_sales(tables, root or scratch_dir(spark, "sales_load"))


def load_title_export(spark: SparkSession, path: str, root: str) -> dict[str, DataFrame]:
    """Load the title CSV files under ``path`` that the store under ``root`` has not taken in yet.

    Returns ``title_rows`` with the good records, ``damaged_records`` with the others
    (src_line where it could be read, reason, record, file), and ``loaded_files``.
    """
    names = ["title_rows", "damaged_records", "loaded_files"]
    stored = store.read_appended(spark, root, names)
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"))
    if stored:
        files = files.join(stored["loaded_files"], "file", "left_anti")
    files = materialize(files)
    fresh = [r["file"] for r in files.collect()]
    if stored and not fresh:
        return stored
    records = materialize(read_csv_records(spark, fresh, TITLE_ROWS))
    store.append_tables(spark, root, {
        "title_rows": records.where("reason is null").select(*TITLE_ROWS.names),
        "damaged_records": records.where("reason is not null").select("src_line", "reason", "record", "file"),
        "loaded_files": files,
    })
    return store.read_appended(spark, root, names)


def read_title_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Title rows from headed UTF-8 CSV files with the declared schema.

    Without ``multi_line``, no field may hold a line break, and large files are read by many tasks.
    """
    return read_csv_typed(spark, path, TITLE_ROWS, multi_line)


def read_sales_csv_latin1(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Invoice lines from a Latin-1 CSV export: all text, NA tokens to NULL, src_line as bigint.

    ``multi_line`` is as in ``read_title_csv``.
    """
    text_cols = [f.name for f in INVOICE_ROWS.fields if f.name != "src_line"]
    return read_text_export(spark, path, text_cols, ["src_line"], encoding=LATIN_1, multi_line=multi_line)
