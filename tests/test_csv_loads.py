"""Bulk loads add to the store, and plain exports are read by many tasks.  All rows are made up for the tests."""

import pytest
from pyspark.sql import types as T

from relform.plans.loads import read_sales_csv_latin1
from relform.sources import store
from relform.sources.bulk import bulk_load_ordered

SCHEMAS = {"parents": T.StructType().add("id", "long").add("name", "string"),
           "children": T.StructType().add("id", "long").add("parent", "long")}


def write(path, text, encoding="utf-8"):
    path.write_text(text, encoding=encoding)
    return str(path)


def test_a_second_load_leaves_stored_files_alone(spark, tmp_path):
    root = str(tmp_path / "store")
    first = {"parents": write(tmp_path / "p1.csv", "\ufeffname,id\nAna,1\n,2\n"), "children": str(tmp_path / "none.csv")}
    with pytest.warns(UserWarning, match="children"):
        tables = bulk_load_ordered(spark, first, SCHEMAS, list(SCHEMAS), root)
    assert set(tables) == {"parents"}
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "store").rglob("*.parquet")}
    second = {"parents": write(tmp_path / "p2.csv", "id,name\n3,Bo\n"), "children": write(tmp_path / "c.csv", "id,parent\n7,3\n")}
    tables = bulk_load_ordered(spark, second, SCHEMAS, list(SCHEMAS), root, multi_line=False)
    assert sorted(map(tuple, tables["parents"].collect())) == [(1, "Ana"), (2, None), (3, "Bo")]
    assert tables["children"].collect() == [(7, 3)]
    assert before.items() <= {f: f.stat().st_mtime_ns for f in (tmp_path / "store").rglob("*.parquet")}.items()


def test_a_failed_load_adds_nothing(spark, tmp_path):
    root = str(tmp_path / "store")
    good = {"parents": write(tmp_path / "p.csv", "id,name\n1,Ana\n"), "children": write(tmp_path / "c.csv", "id,parent\n7,1\n")}
    bulk_load_ordered(spark, good, SCHEMAS, list(SCHEMAS), root)
    bad = {**good, "children": write(tmp_path / "bad.csv", "id,parent\nseven,1\n")}
    with pytest.raises(Exception, match="CAST_INVALID_INPUT|cannot be cast"):
        bulk_load_ordered(spark, bad, SCHEMAS, list(SCHEMAS), root)
    assert {name: t.count() for name, t in store.read_appended(spark, root, list(SCHEMAS)).items()} == {"parents": 1, "children": 1}


def test_one_large_export_is_read_by_many_tasks(spark, tmp_path, monkeypatch):
    header = "src_line,invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country"
    lines = [f'{i},{i},A,"café, red",1,12/1/2023 8:26,1.0,n/a,France' for i in range(2000)]
    path = write(tmp_path / "sales.csv", "\n".join([header, *lines]), "latin-1")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        split, whole = (read_sales_csv_latin1(spark, path, multi_line) for multi_line in (False, True))
        assert split.rdd.getNumPartitions() > 1 == whole.rdd.getNumPartitions()
        assert sorted(map(str, split.collect())) == sorted(map(str, whole.collect()))
        assert split.first()["description"] == "café, red" and split.count() == 2000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
