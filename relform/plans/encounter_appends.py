"""Appending later batches of ICU stays to all eleven stored encounter tables.

Beside the tables the store keeps which id each patient, hospital, unit and source line
got.  A batch is matched against these maps only: known patients, doctors and rooms
keep their rows, and new ones are numbered on from the largest id.  The first batch is
an append to empty tables.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.keys import new_values, with_row_ids
from relform.plans import encounters as enc
from relform.runtime import materialize
from relform.sources.store import append_tables, read_appended

#: Which id each natural key got.
KEY_MAPS = {
    "patient_ids": "patient_id bigint, id_paciente bigint",
    "doctor_ids": "hospital_id bigint, id_medico bigint",
    "room_ids": "id_habitacion bigint, unit bigint",
    "stay_ids": "src_line bigint, n bigint",
}
_EMPTY = {
    **KEY_MAPS,
    "cat_especialidades": "id_especialidad bigint, nombre_especialidad string",
    "cat_aseguradoras": "id_aseguradora bigint, nombre_aseguradora string, telefono_contacto string",
}


def stored_encounters(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eleven tables and the key maps under ``root``; empty before the first append."""
    return read_appended(spark, root, [*enc.ENCOUNTER_TABLES, *KEY_MAPS])


def _first_seen(existing: DataFrame, stays: DataFrame, value: str, id_col: str, name: str) -> DataFrame:
    seen = stays.groupBy(F.col(value).alias(name)).agg(F.min("src_line").alias("first_line"))
    return materialize(new_values(existing, seen, id_col, name, order_by=["first_line"]))


def _next(ids: DataFrame, id_col: str) -> int:
    return ids.agg(F.coalesce(F.max(id_col), F.lit(0)) + 1).first()[0]


def append_encounters(root: str, raw_batch: DataFrame, as_of: datetime.datetime | str | None = None) -> dict[str, DataFrame]:
    """Append ICU stays to the tables stored under ``root``, creating them if need be; returns all stored tables.

    Stays whose source line was appended before are left out, so a rerun adds nothing.
    ``as_of`` is the run time that dates the new stays.
    """
    spark = raw_batch.sparkSession
    when = enc.run_time(as_of)
    stored = stored_encounters(spark, root)
    state = stored or {name: spark.createDataFrame([], schema) for name, schema in _EMPTY.items()}
    stays = materialize(enc.filled_stays(raw_batch).join(state["stay_ids"].select("src_line"), "src_line", "left_anti"))
    if stored and stays.isEmpty():
        return stored

    specialties = _first_seen(state["cat_especialidades"], stays, "body_system", "id_especialidad", "nombre_especialidad")
    insurers = _first_seen(state["cat_aseguradoras"], stays, "admit_source", "id_aseguradora", "nombre_aseguradora")
    rooms = _first_seen(state["room_ids"], stays, "unit", "id_habitacion", "unit")
    doctors = materialize(enc.build_doctors(
        stays.join(state["doctor_ids"], "hospital_id", "left_anti"),
        state["cat_especialidades"].unionByName(specialties), _next(state["doctor_ids"], "id_medico")))
    patients = materialize(enc.build_patients(
        stays.join(state["patient_ids"], "patient_id", "left_anti"),
        state["cat_aseguradoras"].select(*insurers.columns).unionByName(insurers), _next(state["patient_ids"], "id_paciente")))
    new_keys = {"patient_ids": patients.select("patient_id", "id_paciente"),
                "doctor_ids": doctors.select("hospital_id", "id_medico"), "room_ids": rooms}
    known = {name: state[name].unionByName(added) for name, added in new_keys.items()}
    numbered = with_row_ids(stays, ["src_line"], "n", start=_next(state["stay_ids"], "n"))
    resolved = materialize(enc.resolved_stays(numbered, known["patient_ids"], known["doctor_ids"], known["room_ids"]))
    medications = enc.build_medications(spark)
    append_tables(spark, root, {
        "cat_especialidades": specialties,
        "cat_aseguradoras": enc.with_insurer_phone(insurers),
        "cat_habitaciones": enc.build_rooms(None, rooms),
        "cat_medicamentos": medications.limit(0) if stored else medications,
        "medicos": doctors.select(*enc.DOCTOR_COLUMNS),
        "pacientes": patients.select(*enc.PATIENT_COLUMNS),
        **enc.build_visits(resolved, when),
        "recetas_medicas": enc.prescriptions(resolved, when),
        "detalles_recetas": enc.prescription_details(resolved),
        **new_keys,
        "stay_ids": resolved.select("src_line", "n"),
    })
    return stored_encounters(spark, root)


def stay_links(tables: dict[str, DataFrame]) -> DataFrame:
    """The ids each stored stay leads to: patient and insurer, room, doctor and specialty."""
    visits = tables["citas_medicas"].select(F.col("id_cita").alias("id_ingreso"), "id_medico")
    return (
        tables["ingresos_hospitalarios"].select("id_ingreso", "id_paciente", "id_habitacion")
        .join(visits, "id_ingreso", "left")
        .join(tables["pacientes"].select("id_paciente", "id_aseguradora"), "id_paciente", "left")
        .join(tables["medicos"].select("id_medico", "id_especialidad"), "id_medico", "left")
        .select("id_ingreso", "id_paciente", "id_habitacion", "id_medico", "id_aseguradora", "id_especialidad")
    )
