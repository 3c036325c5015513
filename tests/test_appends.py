"""Appends survive reruns and stops.  The invoice lines and patients are made up for the test."""

import pytest
from pyspark.sql import functions as F

from relform.operators.keys import with_row_ids
from relform.plans import appends, sales
from relform.sources import store
from relform.sources.tables import INVOICE_ROWS, read_table

INTAKE = ("intake_id bigint, first_name string, last_name string, birth_date date, gender string, phone string, "
          "email string, insurer_name string, nss string")
FIRST = [
    (1, "536365", "A1", "RED MUG", "6", "12/1/2023 8:26", "2.5", "17850", "France"),
    (2, "536366", "B2", "BLUE MUG", "1", "12/1/2023 8:28", "1.0", "17851", "Spain"),
]
SECOND = [
    (3, "536366", "B2", "BLUE MUG", "2", "12/1/2023 8:28", "1.0", "17851", "Spain"),
    (4, "536367", "C3", "GREEN MUG", "3", "12/2/2023 9:00", "4.0", "17852", "Norway"),
    (4, "536367", "C3", "GREEN MUG", "3", "12/2/2023 9:00", "4.0", "17852", "Norway"),
]


def contents(tables):
    return {name: sorted(map(tuple, table.collect())) for name, table in tables.items()}


def test_sales_append_after_a_stop_and_again(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "sales")
    first, second = (spark.createDataFrame(rows, INVOICE_ROWS) for rows in (FIRST, SECOND))
    before = contents(appends.append_sales(root, first))
    write = store.write_version

    def stops_between_tables(tables, root, version, order):
        write(tables, root, version, order[:2])
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "write_version", stops_between_tables)
    with pytest.raises(RuntimeError, match="stopped"):
        appends.append_sales(root, second)
    assert contents(store.read_appended(spark, root, list(before))) == before

    monkeypatch.setattr(store, "write_version", write)
    after = contents(appends.append_sales(root, second))
    assert after["countries"] == [(1, "France"), (2, "Spain"), (3, "Norway")]
    assert after["customers"] == [(17850, 1), (17851, 2), (17852, 3)]
    assert [row[0] for row in after["invoices"]] == ["536365", "536366", "536367"]
    assert after["item_lines"] == [(1, 1), (2, 2), (3, 3), (4, 4)]
    version = store.current_version(spark, root)
    assert contents(appends.append_sales(root, second)) == after
    assert store.current_version(spark, root) == version


def test_intake_appended_once(spark, tmp_path):
    root = str(tmp_path / "patients")
    insurers = spark.createDataFrame([(1, "Floor")], "id_aseguradora bigint, nombre_aseguradora string")
    intake = spark.createDataFrame(
        [(7, "Ana", "Ruiz", None, "F", None, None, "Floor", None), (9, "Bo", "Lee", None, None, None, None, "floor", None)],
        INTAKE)
    known = appends.insert_intake(
        spark.createDataFrame([], "id_paciente bigint"), insurers, intake.limit(1)).withColumn("intake_id", F.lit(None).cast("bigint"))
    store.append_tables(spark, root, {"pacientes": known})
    for _ in range(2):
        stored = appends.append_intake(root, insurers, intake)
        got = sorted(map(tuple, stored.select("id_paciente", "nombre", "id_aseguradora", "intake_id").collect()))
        assert got == [(1, "Ana", 1, None), (2, "Ana", 1, 7), (3, "Bo", None, 9)]


def test_descriptions_follow_later_lines(spark, tmp_path):
    def line(n, code, description, customer="17850"):
        return (n, "536365", code, description, "1", "12/1/2023 8:26", "2.5", customer, "France")

    batches = [
        [line(1, "A", "RED"), line(2, "B", None), line(3, "C", "OLD"), line(4, "A", "BLUE"), line(5, "A", "RED")],
        [line(6, "A", "BLUE"), line(7, "A", "BLUE"), line(8, "B", "FILLED"), line(9, "D", "x"), line(9, "D", "x"), line(10, "C", "NEW", None)],
        [line(5, "A", "RED"), line(11, "C", "EARLY"), line(12, None, "no code")],
    ]
    expected = [{"A": "RED", "B": None, "C": "OLD"}, {"A": "BLUE", "B": "FILLED", "C": "OLD", "D": "x"},
                {"A": "BLUE", "B": "FILLED", "C": "EARLY", "D": "x"}]
    for batch, products in zip(batches, expected, strict=True):
        for _ in range(2):
            tables = appends.append_sales(str(tmp_path), spark.createDataFrame(batch, INVOICE_ROWS))
            assert sorted(map(tuple, tables["products"].collect())) == sorted(products.items())


@pytest.mark.parametrize("share", [0.05, 0.5, 0.9])
def test_products_do_not_depend_on_the_cut(spark, odd, tmp_path, share):
    raw = read_table(spark, odd, "invoice_rows")
    cut = raw.agg(F.percentile("src_line", share)).first()[0]
    for batch in (raw.where(F.col("src_line") <= cut), raw.where(F.col("src_line") > cut)):
        tables = appends.append_sales(str(tmp_path), batch)
    assert sorted(map(str, tables["products"].collect())) == sorted(map(str, sales.sales_products(spark, odd).collect()))


def test_an_append_of_sales_numbers_its_items_once(spark, tmp_path, monkeypatch):
    numbered = []

    def counted(df, order_by, id_col, start=1):
        numbered.append(id_col)
        return with_row_ids(df, order_by, id_col, start)

    monkeypatch.setattr(appends, "with_row_ids", counted)
    monkeypatch.setattr(sales, "with_row_ids", counted)
    raw = spark.createDataFrame(FIRST + SECOND, INVOICE_ROWS)
    items = appends.append_sales(str(tmp_path), raw)["invoice_items"]
    assert numbered.count("item_id") == 1
    assert sorted((r["item_id"], r["stock_code"], r["quantity"]) for r in items.collect()) == [
        (1, "A1", 6), (2, "B2", 1), (3, "B2", 2), (4, "C3", 3)]
