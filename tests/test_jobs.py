"""Whole jobs over the given tables: invariants, round trips and brute-force checks."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from relform.plans import catalog, catalog_edits, encounters, sales

WS = re.compile(r"[\s\x1c-\x1f]+")


def py_items(cell):
    """Items of a comma list the way the jobs define them, in plain Python."""
    if cell is None:
        return []
    out = []
    for piece in cell.split(","):
        piece = WS.sub(" ", piece).strip()
        if piece:
            out.append(piece)
    return out


def raw_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_round_trip_is_clean(spark, data_dir):
    assert catalog.catalog_round_trip_check(spark, data_dir).count() == 0


def test_ids_are_dense(spark, data_dir):
    t = catalog.catalog_titles(spark, data_dir)
    ids = sorted(r[0] for r in t.select("id_titulo").collect())
    assert ids == list(range(1, len(ids) + 1))
    items = sales.sales_invoice_items(spark, data_dir)
    ids = sorted(r[0] for r in items.select("item_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_title_cast_brute_force(spark, data_dir):
    rows = sorted((r for r in raw_rows(data_dir, "title_rows") if r["show_id"] is not None), key=lambda r: r["src_line"])
    names = sorted({n for r in rows for c in ("director", "cast") for n in py_items(r[c])})
    person = {n: i + 1 for i, n in enumerate(names)}
    expected = Counter()
    for tid, r in enumerate(rows, start=1):
        first = {}
        for pos, n in enumerate(py_items(r["cast"]), start=1):
            first.setdefault(n, pos)
        for n, pos in first.items():
            expected[(tid, person[n], pos)] += 1
    got = Counter(tuple(r) for r in catalog.title_cast(spark, data_dir).collect())
    assert got == expected


def test_title_countries_brute_force(spark, data_dir):
    rows = sorted((r for r in raw_rows(data_dir, "title_rows") if r["show_id"] is not None), key=lambda r: r["src_line"])
    names = sorted({n for r in rows for n in py_items(r["country"])})
    cid = {n: i + 1 for i, n in enumerate(names)}
    expected = Counter()
    for tid, r in enumerate(rows, start=1):
        items = py_items(r["country"])
        for n in dict.fromkeys(items):
            expected[(tid, cid[n], items.index(n) == 0)] += 1
    got = Counter(tuple(r) for r in catalog.title_countries(spark, data_dir).collect())
    assert got == expected


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    first = Counter(tuple(r) for r in sales.sales_invoice_items(spark, data_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = Counter(tuple(r) for r in sales.sales_invoice_items(spark, data_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_remove_then_compact(spark, data_dir):
    counts = {r["table_name"]: (r["n_before"], r["n_after"])
              for r in catalog_edits.remove_titles_cascade(spark, data_dir).collect()}
    assert counts["personas"][0] == counts["personas"][1]
    assert counts["titulos"][1] <= counts["titulos"][0]
    mapping = catalog_edits.compact_title_ids(spark, data_dir).collect()
    assert sorted(r["new_id"] for r in mapping) == list(range(1, counts["titulos"][1] + 1))
    olds = [r["old_id"] for r in sorted(mapping, key=lambda r: r["new_id"])]
    assert olds == sorted(olds)


def test_genre_renames_leave_no_orphans(spark, data_dir):
    cat = catalog.build_catalog(catalog._raw(spark, data_dir))
    from relform.sources.tables import read_table

    genres, tg = catalog_edits.rename_genres(cat["cat_generos"], cat["titulo_generos"],
                                             read_table(spark, data_dir, "genre_renames"))
    assert tg.join(genres, "id_genero", "left_anti").count() == 0
    assert tg.count() == tg.distinct().count()


def test_manual_credits_keep_existing_pairs(spark, data_dir):
    merged = catalog_edits.apply_manual_credits(spark, data_dir)
    directors = catalog.title_directors(spark, data_dir)
    have = merged.where("role = 'director'").select("id_titulo", "id_persona")
    assert directors.exceptAll(have).count() == 0
    assert merged.where("role = 'director' AND orden_credito IS NOT NULL").count() == 0


def test_encounter_children_share_stay_numbers(spark, data_dir):
    n = len(raw_rows(data_dir, "icu_rows"))
    counts = {r["table_name"]: r["n_rows"] for r in encounters.normalize_encounters(spark, data_dir).collect()}
    for t in ("citas_medicas", "ingresos_hospitalarios", "historiales_clinicos", "recetas_medicas", "detalles_recetas"):
        assert counts[t] == n
    assert counts["cat_medicamentos"] == 4


def test_redundancy_total_row(spark, data_dir):
    rows = {r["table_name"]: r for r in sales.sales_redundancy_report(spark, data_dir).collect()}
    total = rows["total"]
    parts = [rows[t] for t in ("countries", "customers", "products", "invoices", "invoice_items")]
    assert total["n_cells"] == sum(p["n_cells"] for p in parts)
    expected = (1 - total["n_cells"] / rows["original"]["n_cells"]) * 100
    assert abs(total["reduction_pct"] - expected) < 1e-9


def test_patient_doctor_pairs_keep_existing_ids(spark, data_dir):
    n_doctors = encounters.enc_doctors(spark, data_dir).count()
    got = encounters.patient_doctor_pairs(
        spark, data_dir, patient_ids=(1, 2, 2, -5), doctor_ids=(1, n_doctors, n_doctors + 1)
    ).collect()
    expected = {(p, d) for p in (1, 2) for d in {1, n_doctors}}
    assert sorted(tuple(r) for r in got) == sorted(expected)
    assert encounters.patient_doctor_pairs(spark, data_dir, patient_ids=(), doctor_ids=(1,)).count() == 0
