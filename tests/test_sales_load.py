"""A load refuses what breaks the declared schema, and children of refused rows.  The sales rows are made up for the test."""

import pytest

from relform.plans import loads
from relform.sources import store

SCHEMAS = {
    "countries": "country_id bigint, country_name string",
    "customers": "customer_id bigint, country_id bigint",
    "products": "stock_code string, description string",
    "invoices": "invoice_no string, customer_id bigint, invoice_date string",
    "invoice_items": "item_id bigint, invoice_no string, stock_code string, quantity bigint, unit_price double",
}
ROWS = {
    "countries": [(1, "Spain"), (2, "x" * 101), (3, "é" * 100)],
    "customers": [(10, 1), (20, 2), (30, None), (40, 3)],
    "products": [("A", None), ("B" * 21, "long code"), ("C", "d" * 256)],
    "invoices": [("i1", 10, "2024-01-01 00:00:00"), ("i2", 20, "2024-01-01 00:00:00"), ("i3", 40, None)],
    "invoice_items": [
        (1, "i1", "A", 1, 2.345), (2, "i2", "A", 1, 1.0), (3, "i1", "B" * 21, 1, 1.0), (4, "i1", "C", None, 99_999_999.994),
        (5, "i1", "A", 1, 99_999_999.995), (6, None, "A", 1, -1e9), (7, "i1", "A", 1, 99_999_999.99),
    ],
}
REFUSED = {
    ("countries", "2", "country_name", "length"),
    ("customers", "20", "country_id", "foreign_key"), ("customers", "30", "country_id", "not_null"),
    ("products", "B" * 21, "stock_code", "length"), ("products", "C", "description", "length"),
    ("invoices", "i2", "customer_id", "foreign_key"), ("invoices", "i3", "invoice_date", "not_null"),
    ("invoice_items", "2", "invoice_no", "foreign_key"),
    ("invoice_items", "3", "stock_code", "length"), ("invoice_items", "3", "stock_code", "foreign_key"),
    ("invoice_items", "4", "quantity", "not_null"), ("invoice_items", "4", "stock_code", "foreign_key"),
    ("invoice_items", "5", "unit_price", "range"),
    ("invoice_items", "6", "invoice_no", "not_null"), ("invoice_items", "6", "unit_price", "range"),
}


def tables_of(spark, rows):
    return {name: spark.createDataFrame(rows[name], schema) for name, schema in SCHEMAS.items()}


def contents(spark, root):
    return {name: sorted(map(tuple, table.collect())) for name, table in store.read_current(spark, root, list(SCHEMAS)).items()}


def test_refusals_reach_the_children(spark, tmp_path):
    root = str(tmp_path)
    for _ in range(2):
        refused = loads.load_sales(tables_of(spark, ROWS), root).collect()
        assert sorted(map(tuple, refused)) == sorted(REFUSED)
        assert contents(spark, root) == {
            "countries": [(1, "Spain"), (3, "é" * 100)], "customers": [(10, 1), (40, 3)], "products": [("A", None)],
            "invoices": [("i1", 10, "2024-01-01 00:00:00")],
            "invoice_items": [(1, "i1", "A", 1, 2.35), (7, "i1", "A", 1, 99_999_999.99)],
        }


def test_a_stop_leaves_the_previous_load(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    loads.load_sales(tables_of(spark, ROWS), root)
    before = contents(spark, root)
    write = store.write_version

    def stops_between_tables(tables, root, version, order):
        write(tables, root, version, order[:3])
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "write_version", stops_between_tables)
    with pytest.raises(RuntimeError, match="stopped"):
        loads.load_sales(tables_of(spark, {**ROWS, "countries": [], "invoice_items": []}), root)
    assert contents(spark, root) == before
