"""Jobs leave behind what they promise: stored tables, reports and complete versions.

The invoice lines are made up for the test.
"""

import pytest

from relform.plans import catalog_edits, sales
from relform.sources.tables import INVOICE_ROWS


def sales_folder(spark, path, rows):
    lines = [(i, *row) for i, row in enumerate(rows, 1)]
    spark.createDataFrame(lines, INVOICE_ROWS).write.parquet(f"{path}/invoice_rows.parquet")
    return str(path)


GOOD = ("536365", "85123A", "RED\nMUG 'X'", "6", "12/1/2023 8:26", "2.55", "17850", "France")


@pytest.mark.parametrize("job", ["remove_titles_cascade", "compact_title_ids"])
def test_edited_titles_leave_no_orphans(spark, sf001, tmp_path, job):
    getattr(catalog_edits, job)(spark, sf001, str(tmp_path))
    titles = spark.read.parquet(f"{tmp_path}/titulos")
    assert titles.count() > 0
    for bridge in catalog_edits.BRIDGES:
        links = spark.read.parquet(f"{tmp_path}/{bridge}")
        assert links.count() > 0 and links.join(titles, "id_titulo", "left_anti").isEmpty()


def test_renamed_genres_and_credits_are_stored(spark, sf001, tmp_path):
    catalog_edits.rename_genres_cascade(spark, sf001, str(tmp_path))
    genres = spark.read.parquet(f"{tmp_path}/cat_generos")
    assert spark.read.parquet(f"{tmp_path}/titulo_generos").join(genres, "id_genero", "left_anti").isEmpty()
    merged = catalog_edits.apply_manual_credits(spark, sf001, str(tmp_path))
    stored = sum(spark.read.parquet(f"{tmp_path}/{t}").count() for t in ("titulo_directores", "titulo_actores"))
    assert merged.count() == stored > 0


def test_sales_job_stores_its_redundancy_report(spark, sf001, tmp_path):
    counts = {r["table_name"]: r["n_rows"] for r in sales.normalize_sales(spark, sf001, str(tmp_path)).collect()}
    report = {r["table_name"]: r["n_rows"] for r in spark.read.parquet(f"{tmp_path}/redundancy_report").collect()}
    assert all(report[name] == counts[name] for name in sales.SALES_TABLES)
