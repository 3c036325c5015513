"""The log of sales deliveries tells what each one brought.  The invoice lines are made up for the test."""

from collections import Counter

import pytest

from relform.plans import sales, sales_deliveries
from relform.sources import store
from relform.sources.tables import INVOICE_ROWS, read_table

DATE = "12/1/2023 8:26"
LINES = [
    (1, "1", "A", "red", "6", DATE, "2.5", "10", "France"),
    (2, "1", "B", None, "6", DATE, "2.5", "10", "France"),
    (2, "1", "B", None, "6", DATE, "2.5", "10", "France"),
    (3, "2", "A", "blue", "1", DATE, "2.5", None, "France"),
    (4, None, None, "blue", "1", DATE, "2.5", "11", "Spain"),
    (5, "2", "A", "blue", "1", DATE, "2.5", "11", "Spain"),
    (6, "2", "A", "blue", "1", DATE, "2.5", "11", "Spain"),
    (7, "3", "B", "bowl", "1", DATE, "2.5", "11", "Spain"),
    (8, "3", "B", "bowl", "1", DATE, "2.5", "n/a", "Spain"),
]
CUTS = [(0, 4), (4, 8), (8, 8), (8, 9)]
# delivery, n_lines, n_no_customer, n_items, n_invoices, n_customers, n_products, n_redescribed
LOG = [(1, 3, 1, 2, 1, 1, 2, 0), (2, 4, 0, 4, 2, 1, 0, 2), (3, 0, 0, 0, 0, 0, 0, 0), (4, 1, 1, 0, 0, 0, 0, 0)]


def deliveries(spark):
    return [spark.createDataFrame(LINES[a:b], INVOICE_ROWS) for a, b in CUTS]


def log_of(df):
    return sorted(map(tuple, df.collect()))


def test_log_of_each_delivery(spark, tmp_path):
    root = str(tmp_path)
    assert log_of(sales_deliveries.run_deliveries(spark, root, deliveries(spark))) == LOG
    assert log_of(sales_deliveries.run_deliveries(spark, root, deliveries(spark))) == LOG
    tables = store.read_appended(spark, root, sales_deliveries.DELIVERY_TABLES)
    assert sorted(r["src_line"] for r in tables["lines_without_customer"].collect()) == [3, 8]
    assert {r["stock_code"]: r["description"] for r in tables["products"].collect()} == {"A": "blue", "B": "bowl"}


def test_a_stop_before_publishing_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    root, publish = str(tmp_path), store.publish
    sales_deliveries.run_deliveries(spark, root, deliveries(spark)[:1])

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "publish", stop)
    with pytest.raises(RuntimeError):
        sales_deliveries.run_deliveries(spark, root, deliveries(spark))
    monkeypatch.setattr(store, "publish", publish)
    assert log_of(sales_deliveries.run_deliveries(spark, root, deliveries(spark))) == LOG


def test_deliveries_add_up_to_a_single_run(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "invoice_rows")
    sales_deliveries.run_deliveries(
        spark, str(tmp_path), [raw.where("src_line <= 4000"), raw.where("src_line > 4000 and src_line <= 9000"), raw.where("src_line > 9000")])
    tables = store.read_appended(spark, str(tmp_path), sales_deliveries.DELIVERY_TABLES)
    whole = sales.build_sales_tables(sales.kept_lines(sales.typed_lines(raw)))
    for name in ("customers", "products", "invoices", "invoice_items"):
        columns = [c for c in sales.TABLE_COLUMNS[name] if c != "country_id"]  # countries are numbered by delivery
        got, expected = (Counter(map(tuple, t[name].select(columns).collect())) for t in (tables, whole))
        assert got == expected, name
