"""Tables per ICU stay, exact lookups and CSV line modes, on small rows made up for the test."""

import datetime

import pytest
from pyspark.errors import PySparkException

from relform.operators.relations import scalar_lookup
from relform.plans.encounters import CHILD_TABLES, build_encounters
from relform.sources.csv_io import read_csv_text
from relform.sources.tables import ICU_ROWS


def test_children_of_stays(spark, tmp_path):
    stays = [  # src_line, patient, hospital, unit, body system
        (30, 7, 2, 5, "Cardiac"), (10, 9, 1, None, None), (20, 7, 1, 5, "Sepsis")]
    names = ("src_line", "patient_id", "hospital_id", "icu_id", "apache_3j_bodysystem")
    rows = [dict.fromkeys(ICU_ROWS.fieldNames()) | dict(zip(names, s, strict=True)) for s in stays]
    spark.createDataFrame(rows, ICU_ROWS).write.parquet(f"{tmp_path}/rows")
    tables = build_encounters(spark.read.parquet(f"{tmp_path}/rows"), "2026-01-31T12:00:00")
    got = {name: sorted(tuple(r) for r in tables[name].collect()) for name in CHILD_TABLES}
    at = datetime.datetime(2026, 1, 1, 12)
    system = ["Medicina General", "Sepsis", "Cardiac"]
    patient, doctor, room = [1, 2, 2], [1, 1, 2], [1, 2, 2]
    assert got["citas_medicas"] == [
        (n + 1, patient[n], doctor[n], at, "Evaluación inicial UCI", "Completada") for n in range(3)]
    assert got["ingresos_hospitalarios"] == [(n + 1, patient[n], room[n], at, None, system[n]) for n in range(3)]
    assert got["historiales_clinicos"] == [
        (n + 1, patient[n], doctor[n], at, f"Síntomas de {system[n]}", f"Diagnóstico APACHE: {system[n]}")
        for n in range(3)]
    assert got["recetas_medicas"] == [(n, n, at.date()) for n in (1, 2, 3)]
    assert got["detalles_recetas"] == [(n, n, 1, "500 mg", "Cada 8 horas", 5) for n in (1, 2, 3)]
    # The input is read once; every table comes from what that read stored.
    assert not any(tables[name].inputFiles() for name in tables)


def test_scalar_lookup_wants_one_match(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "id long, name string")
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k long, v string")
    assert sorted((r["k"], r["id"]) for r in scalar_lookup(rows, "v", dim, "name", "id").collect()) == [
        (1, 1), (2, None), (3, None)]
    with pytest.raises(PySparkException, match="several rows have name = b"):
        scalar_lookup(spark.createDataFrame([(1, "b")], "k long, v string"), "v", dim, "name", "id").collect()


def test_csv_lines_and_byte_order_mark(spark, tmp_path):
    (tmp_path / "a.csv").write_text('﻿id,note\n1,"x\ny"\n2,\n', encoding="utf-8")
    assert [tuple(r) for r in read_csv_text(spark, f"{tmp_path}/a.csv").collect()] == [("1", "x\ny"), ("2", None)]
    (tmp_path / "b.csv").write_text('﻿id,note\n1,x\n2,""\n', encoding="utf-8")
    got = read_csv_text(spark, f"{tmp_path}/b.csv", multi_line=False)
    assert got.columns == ["id", "note"] and [tuple(r) for r in got.collect()] == [("1", "x"), ("2", "")]
