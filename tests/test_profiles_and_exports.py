"""Profiles, exports and generated appointments hold the values that a plain count over all rows gives."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from relform.plans import catalog_edits, encounters
from relform.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_published_and_refused_titles_are_all_titles(spark, data_dir, tmp_path):
    published = {r["id_titulo"]: r for r in catalog_edits.publish_valid_titles(spark, data_dir, str(tmp_path)).collect()}
    refused = {r["id_titulo"] for r in spark.read.parquet(f"{tmp_path}/titulos_rechazados").collect()}
    titles = {r["id_titulo"]: r for r in catalog_edits._catalog(spark, data_dir)["titulos"].collect()}
    assert published.keys() | refused == titles.keys() and not published.keys() & refused
    shared = Counter(r["show_id"] for r in titles.values())
    for r in published.values():
        assert None not in (r["show_id"], r["id_tipo"], r["titulo"], r["anio_estreno"]) and shared[r["show_id"]] == 1
        assert 1888 <= r["anio_estreno"] <= 2100 and (r["duracion_valor"] is None or r["duracion_valor"] > 0)


def test_seed_appointments_follow_the_generated_ones(spark, data_dir):
    as_of = "2025-02-01 08:00:00"
    generated = Counter(map(tuple, encounters.enc_appointments(spark, data_dir, as_of).drop("id_cita").collect()))
    both = Counter(map(tuple, encounters.union_seed_appointments(spark, data_dir, as_of).collect()))
    seeds = Counter((p, d, datetime.fromisoformat(at), reason, state) for p, d, at, reason, state in encounters.SEED_APPOINTMENTS)
    assert both == generated + seeds and seeds.total() == 4


def test_drawn_appointments(spark, data_dir):
    drawn = encounters.random_appointment_fields(spark, data_dir).collect()
    assert sorted(map(tuple, drawn)) == sorted(map(tuple, encounters.random_appointment_fields(spark, data_dir).collect()))
    base = datetime(2025, 3, 1, 10)
    assert all(base <= r["fecha_hora"] <= base + timedelta(days=60) for r in drawn)
    # Values in the middle of a list are drawn twice as often as those at its ends.
    for column, values in (("motivo_consulta", encounters.APPOINTMENT_REASONS), ("estado_cita", encounters.APPOINTMENT_STATES)):
        seen = Counter(r[column] for r in drawn)
        for k, value in enumerate(values):
            share = (1 if k in (0, len(values) - 1) else 2) / (2 * len(values) - 2)
            assert seen[value] == pytest.approx(share * len(drawn), rel=0.12)
