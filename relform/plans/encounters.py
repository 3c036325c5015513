"""ICU stays: one flat row per stay to eleven tables.

Flow: fill defaults (body system, admission source, unit, age) and recode gender in the
only read of the input, number every stay by ``src_line``, then derive

* four catalogs: specialties, insurers and rooms numbered by first appearance, and
  the fixed medication list,
* ``medicos`` -- one per hospital from its first stay,
* ``pacientes`` -- one per patient from its first stay,
* five per-stay children (appointments, admissions, clinical records,
  prescriptions, prescription details) sharing the stay number as their id.

The run time is a parameter (``as_of``) so output is reproducible.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.functions.text import birth_date_from_age, days_before
from relform.operators.entities import keep_first
from relform.operators.keys import dim_first_seen, with_row_ids
from relform.operators.profile import cell_reduction
from relform.operators.relations import fk_lookup
from relform.plans.tableset import TableSet
from relform.runtime import materialize, scratch_dir
from relform.sources.literal import literal_table
from relform.sources.sink import stored_counts, write_table_set
from relform.sources.tables import ICU_ROWS, read_table

DEFAULT_BODY_SYSTEM = "Medicina General"
DEFAULT_ADMIT_SOURCE = "Particular"
DEFAULT_UNIT = 999
DEFAULT_AGE = 40
BIRTH_YEAR_BASE = 2026
GENDERS = ("M", "F")
OTHER_GENDER = "O"

# The medication catalog: (trade name, active ingredient, presentation), ids 1..4.
MEDICATIONS = [
    ("Paracetamol", "Paracetamol", "Tabletas 500mg"),
    ("Ibuprofeno", "Ibuprofeno", "Cápsulas 400mg"),
    ("Omeprazol", "Omeprazol", "Cápsulas 20mg"),
    ("Amoxicilina", "Amoxicilina", "Suspensión"),
]

CHILD_TABLES = ("citas_medicas", "ingresos_hospitalarios", "historiales_clinicos", "recetas_medicas",
                "detalles_recetas")
ENCOUNTER_TABLES = (
    "cat_especialidades",
    "cat_aseguradoras",
    "cat_habitaciones",
    "cat_medicamentos",
    "medicos",
    "pacientes",
    "citas_medicas",
    "ingresos_hospitalarios",
    "historiales_clinicos",
    "recetas_medicas",
    "detalles_recetas",
)


def run_time(as_of: datetime.datetime | str | None) -> datetime.datetime:
    if as_of is None:
        return datetime.datetime.now()
    if isinstance(as_of, str):
        return datetime.datetime.fromisoformat(as_of)
    return as_of


# ---------------------------------------------------------------- transforms

def filled_stays(raw: DataFrame) -> DataFrame:
    """Defaults filled and gender recoded; no row is dropped."""
    return raw.select(
        "src_line",
        "patient_id",
        "hospital_id",
        "icu_id",
        F.coalesce(F.col("apache_3j_bodysystem"), F.lit(DEFAULT_BODY_SYSTEM)).alias("body_system"),
        F.coalesce(F.col("icu_admit_source"), F.lit(DEFAULT_ADMIT_SOURCE)).alias("admit_source"),
        F.coalesce(F.col("icu_id"), F.lit(DEFAULT_UNIT).cast("bigint")).alias("unit"),
        F.coalesce(F.col("age").try_cast("int"), F.lit(DEFAULT_AGE)).alias("age_years"),
        F.when(F.col("gender").isin(*GENDERS), F.col("gender")).otherwise(F.lit(OTHER_GENDER)).alias("genero"),
    )


def build_specialties(stays: DataFrame) -> DataFrame:
    return dim_first_seen(stays, "body_system", "src_line", "id_especialidad", "nombre_especialidad")


def build_insurers(stays: DataFrame) -> DataFrame:
    return with_insurer_phone(dim_first_seen(stays, "admit_source", "src_line", "id_aseguradora", "nombre_aseguradora"))


def with_insurer_phone(insurers: DataFrame) -> DataFrame:
    return insurers.select("*", F.lit("555-000-0000").alias("telefono_contacto"))


def room_ids(stays: DataFrame) -> DataFrame:
    """(id_habitacion, unit): filled units numbered by first appearance."""
    return dim_first_seen(stays, "unit", "src_line", "id_habitacion", "unit")


def build_rooms(stays: DataFrame | None, rooms_by_unit: DataFrame | None = None) -> DataFrame:
    dim = rooms_by_unit if rooms_by_unit is not None else room_ids(stays)
    return dim.select(
        "id_habitacion",
        F.concat(F.lit("Hab-"), F.col("unit").cast("string")).alias("numero_habitacion"),
        F.lit("UCI").alias("tipo_habitacion"),
        F.lit("Ocupada").alias("estado_habitacion"),
    )


def build_medications(spark: SparkSession) -> DataFrame:
    return literal_table(
        spark, MEDICATIONS, ["nombre_comercial", "componente_activo", "presentacion"], "id_medicamento"
    )


def build_doctors(stays: DataFrame, specialties: DataFrame, start: int = 1) -> DataFrame:
    first = keep_first(stays, ["hospital_id"], "src_line", ["body_system"])
    ided = with_row_ids(first, ["src_line"], "id_medico", start=start)
    h = F.col("hospital_id").cast("string")
    with_spec = fk_lookup(ided, "body_system", specialties, "nombre_especialidad", "id_especialidad")
    return with_spec.select(
        "id_medico",
        F.lit("Médico").alias("nombre"),
        F.concat(F.lit("Hosp_"), h).alias("apellido"),
        F.concat(F.lit("CED-"), h).alias("cedula_profesional"),
        "id_especialidad",
        F.lit("555-123-4567").alias("telefono"),
        F.concat(F.lit("med_"), h, F.lit("@hospital.com")).alias("email"),
        "hospital_id",
    )


def patient_fields(df: DataFrame) -> DataFrame:
    """Patient rows from (id_paciente, patient_id, age_years, genero, id_aseguradora)."""
    p = F.col("patient_id").cast("string")
    return df.select(
        "id_paciente",
        F.lit("Paciente").alias("nombre"),
        F.concat(F.lit("ID_"), p).alias("apellido"),
        birth_date_from_age("age_years", BIRTH_YEAR_BASE).alias("fecha_nacimiento"),
        "genero",
        F.lit("555-987-6543").alias("telefono"),
        F.concat(F.lit("paciente_"), p, F.lit("@mail.com")).alias("email"),
        "id_aseguradora",
        F.concat(F.lit("NSS-"), p).alias("nss_seguro"),
        "patient_id",
    )


def build_patients(stays: DataFrame, insurers: DataFrame, start: int = 1) -> DataFrame:
    """Patients with their natural key ``patient_id`` kept as the last column."""
    first = keep_first(stays, ["patient_id"], "src_line", ["age_years", "genero", "admit_source"])
    ided = with_row_ids(first, ["src_line"], "id_paciente", start=start)
    return patient_fields(fk_lookup(ided, "admit_source", insurers, "nombre_aseguradora", "id_aseguradora"))


PATIENT_COLUMNS = ("id_paciente", "nombre", "apellido", "fecha_nacimiento", "genero", "telefono",
                   "email", "id_aseguradora", "nss_seguro")
DOCTOR_COLUMNS = ("id_medico", "nombre", "apellido", "cedula_profesional", "id_especialidad",
                  "telefono", "email")


def resolved_stays(numbered: DataFrame, patients: DataFrame, doctors: DataFrame, rooms_by_unit: DataFrame) -> DataFrame:
    """Every numbered stay with the ids of its patient, doctor and room."""
    n = numbered.join(patients.select("patient_id", "id_paciente"), "patient_id", "left")
    n = n.join(doctors.select("hospital_id", "id_medico"), "hospital_id", "left")
    return n.join(rooms_by_unit, "unit", "left")


def prescriptions(numbered: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """One prescription per stay, under the clinical record with the same number."""
    return numbered.select(
        F.col("n").alias("id_receta"), F.col("n").alias("id_historial"),
        F.to_date(days_before(as_of, 30)).alias("fecha_emision"),
    )


def prescription_details(numbered: DataFrame) -> DataFrame:
    """One detail per prescription: the first medication with a fixed dose and length."""
    return numbered.select(
        F.col("n").alias("id_detalle"), F.col("n").alias("id_receta"),
        F.lit(1).cast("bigint").alias("id_medicamento"), F.lit("500 mg").alias("dosis"),
        F.lit("Cada 8 horas").alias("frecuencia"), F.lit(5).alias("duracion_dias"),
    )


def build_visits(numbered: DataFrame, as_of: datetime.datetime) -> dict[str, DataFrame]:
    """The three tables per stay that name its patient, doctor or room."""
    base_ts = days_before(as_of, 30)
    return {
        "citas_medicas": numbered.select(
            F.col("n").alias("id_cita"), "id_paciente", "id_medico", base_ts.alias("fecha_hora"),
            F.lit("Evaluación inicial UCI").alias("motivo_consulta"), F.lit("Completada").alias("estado_cita"),
        ),
        "ingresos_hospitalarios": numbered.select(
            F.col("n").alias("id_ingreso"), "id_paciente", "id_habitacion", base_ts.alias("fecha_ingreso"),
            F.lit(None).cast("timestamp_ntz").alias("fecha_alta"), F.col("body_system").alias("motivo_ingreso"),
        ),
        "historiales_clinicos": numbered.select(
            F.col("n").alias("id_historial"), "id_paciente", "id_medico", base_ts.alias("fecha_registro"),
            F.concat(F.lit("Síntomas de "), F.col("body_system")).alias("sintomas"),
            F.concat(F.lit("Diagnóstico APACHE: "), F.col("body_system")).alias("diagnostico"),
        ),
    }


def build_encounters(raw: DataFrame, as_of: datetime.datetime | str | None = None) -> TableSet:
    """All eleven tables from raw ICU rows, each built on first use.

    The filled stays and the stays with their resolved parents are stored once and shared.
    """
    spark = raw.sparkSession
    when = run_time(as_of)
    t: TableSet

    def visits(name: str) -> DataFrame:
        return build_visits(t["__resolved"], when)[name]

    t = TableSet({
        "__stays": lambda: materialize(filled_stays(raw)),
        "__numbered": lambda: with_row_ids(t["__stays"], ["src_line"], "n"),
        "cat_especialidades": lambda: build_specialties(t["__stays"]),
        "cat_aseguradoras": lambda: build_insurers(t["__stays"]),
        "__rooms": lambda: room_ids(t["__stays"]),
        "cat_habitaciones": lambda: build_rooms(t["__stays"], t["__rooms"]),
        "cat_medicamentos": lambda: build_medications(spark),
        "__doctors": lambda: build_doctors(t["__stays"], t["cat_especialidades"]),
        "__patients": lambda: build_patients(t["__stays"], t["cat_aseguradoras"]),
        "medicos": lambda: t["__doctors"].select(*DOCTOR_COLUMNS),
        "pacientes": lambda: t["__patients"].select(*PATIENT_COLUMNS),
        "__resolved": lambda: materialize(
            resolved_stays(t["__numbered"], t["__patients"], t["__doctors"], t["__rooms"])),
        "citas_medicas": lambda: visits("citas_medicas"),
        "ingresos_hospitalarios": lambda: visits("ingresos_hospitalarios"),
        "historiales_clinicos": lambda: visits("historiales_clinicos"),
        "recetas_medicas": lambda: prescriptions(t["__numbered"], when),
        "detalles_recetas": lambda: prescription_details(t["__numbered"]),
    })
    return t


# ---------------------------------------------------------------- jobs

def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return filled_stays(read_table(spark, data_dir, "icu_rows"))


def enc_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_specialties(_stays(spark, data_dir))


def enc_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_insurers(_stays(spark, data_dir))


def enc_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rooms(_stays(spark, data_dir))


def enc_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_medications(spark)


def enc_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    stays = _stays(spark, data_dir)
    return build_doctors(stays, build_specialties(stays)).select(*DOCTOR_COLUMNS)


def enc_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    stays = _stays(spark, data_dir)
    return build_patients(stays, build_insurers(stays)).select(*PATIENT_COLUMNS)


def _child(spark: SparkSession, data_dir: str, name: str, as_of) -> DataFrame:
    return build_encounters(read_table(spark, data_dir, "icu_rows"), as_of)[name]


def enc_appointments(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _child(spark, data_dir, "citas_medicas", as_of)


def enc_admissions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _child(spark, data_dir, "ingresos_hospitalarios", as_of)


def enc_records(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _child(spark, data_dir, "historiales_clinicos", as_of)


def enc_prescriptions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _child(spark, data_dir, "recetas_medicas", as_of)


def enc_prescription_details(spark: SparkSession, data_dir: str) -> DataFrame:
    stays = _stays(spark, data_dir)
    return prescription_details(with_row_ids(stays.select("src_line"), ["src_line"], "n"))


def factorize_icu_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stay with the first-seen code of its ICU unit, NULL counted as one value."""
    from relform.operators.keys import factorize

    raw = read_table(spark, data_dir, "icu_rows").select("src_line", "icu_id")
    return factorize(raw, "icu_id", "src_line", "code").select("src_line", "icu_id", "code")


def first_encounters(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    """The first n stays of the file, unchanged, before any cleaning."""
    from relform.operators.entities import first_n

    return first_n(read_table(spark, data_dir, "icu_rows"), "src_line", n)


def patient_stay_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose stays disagree on cleaned age or gender, with the values kept."""
    stays = _stays(spark, data_dir)
    agg = stays.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.count_distinct("age_years").alias("n_ages"),
        F.count_distinct("genero").alias("n_genders"),
        F.min_by(F.struct("age_years", "genero"), "src_line").alias("__k"),
    )
    return agg.where((F.col("n_ages") > 1) | (F.col("n_genders") > 1)).select(
        "patient_id", "n_stays", "n_ages", "n_genders",
        F.col("__k.age_years").alias("kept_age"), F.col("__k.genero").alias("kept_gender"),
    )


def patient_doctor_pairs(
    spark: SparkSession, data_dir: str, patient_ids=(1,), doctor_ids=(1,)
) -> DataFrame:
    """Chosen patients paired with chosen doctors, keeping pairs whose both ids exist.

    The candidate pairs come from the two id parameters, so their number is fixed
    by the caller, not by the data; two semi-joins then keep the pairs whose patient
    and doctor are present in the built tables.
    """
    stays = _stays(spark, data_dir)
    patients = build_patients(stays, build_insurers(stays)).select("id_paciente")
    doctors = build_doctors(stays, build_specialties(stays)).select("id_medico")
    pairs = spark.createDataFrame(
        [(int(p), int(d)) for p in dict.fromkeys(patient_ids) for d in dict.fromkeys(doctor_ids)],
        "id_paciente bigint, id_medico bigint",
    )
    return pairs.join(patients, "id_paciente", "left_semi").join(doctors, "id_medico", "left_semi").select(
        "id_paciente", "id_medico"
    )


# Seed appointments appended after the generated ones:
# (id_paciente, id_medico, fecha_hora, motivo_consulta, estado_cita).
SEED_APPOINTMENTS = [
    (2, 2, "2025-03-05 11:30:00", "Dolor en pecho", "Completada"),
    (3, 3, "2025-03-10 09:00:00", "Mareos", "Programada"),
    (4, 4, "2025-03-15 08:45:00", "Tos persistente", "Completada"),
    (5, 5, "2025-03-20 12:00:00", "Fiebre", "Cancelada"),
]


def union_seed_appointments(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Generated appointments (without their id) followed by the literal seed rows."""
    gen = enc_appointments(spark, data_dir, as_of).drop("id_cita")
    seeds = spark.createDataFrame(
        SEED_APPOINTMENTS,
        "id_paciente bigint, id_medico bigint, fecha_hora string, motivo_consulta string, estado_cita string",
    ).withColumn("fecha_hora", F.col("fecha_hora").cast("timestamp_ntz"))
    return gen.unionByName(seeds)


# Reasons and states drawn for seeded appointments, in the order their rounded
# index picks them.
APPOINTMENT_REASONS = ["Dolor de cabeza", "Chequeo general", "Dificultad respiratoria"]
APPOINTMENT_STATES = ["Programada", "Completada", "Cancelada", "No Asistió"]


def random_appointment_fields(
    spark: SparkSession, data_dir: str, base: str = "2025-03-01 10:00:00", seed: int = 7
) -> DataFrame:
    """Seed appointments for every patient-doctor pair of the generated appointments.

    Each gets a time within 60 days after ``base`` and a reason and state drawn with
    the uneven weights a rounded ``random() * n`` gives (1:2:1 and 1:2:2:1).  The
    draws come from a hash of the row key and a seed, so retried tasks and reruns
    agree.
    """
    appts = enc_appointments(spark, data_dir)

    def uniform(salt: str) -> F.Column:
        h = F.xxhash64(F.col("id_cita"), F.lit(seed), F.lit(salt))
        return (F.pmod(h, F.lit(1 << 30)) / F.lit(float(1 << 30)))

    reasons = APPOINTMENT_REASONS
    states = APPOINTMENT_STATES
    r_idx = F.bround(uniform("reason") * (len(reasons) - 1)).cast("int")
    s_idx = F.bround(uniform("state") * (len(states) - 1)).cast("int")
    base_ts = F.lit(base).cast("timestamp_ntz")
    seconds = F.round(uniform("time") * 60 * 86400, 6).cast("decimal(18,6)")
    return appts.select(
        "id_cita", "id_paciente", "id_medico",
        (base_ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)).alias("fecha_hora"),
        F.element_at(F.array(*[F.lit(x) for x in reasons]), r_idx + 1).alias("motivo_consulta"),
        F.element_at(F.array(*[F.lit(x) for x in states]), s_idx + 1).alias("estado_cita"),
    )


def encounters_redundancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells in the flat ICU stays versus the eleven encounter tables, and the share removed.

    The flat table counts every stay and its data columns (src_line is not data).
    The generated contact and per-stay columns add cells, so the reduction can be
    negative: the gain here is one fact in one place, not fewer cells.
    """
    raw = read_table(spark, data_dir, "icu_rows")
    tables = build_encounters(raw)
    return cell_reduction(
        raw, len(ICU_ROWS.fields) - 1, {n: tables[n] for n in ENCOUNTER_TABLES}, ENCOUNTER_TABLES
    )


def normalize_encounters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=None
) -> DataFrame:
    """Whole ICU job: build and write the eleven tables with explicit ids, parents first."""
    out_dir = out_dir or scratch_dir(spark, "encounters")
    tables = build_encounters(read_table(spark, data_dir, "icu_rows"), as_of)
    paths = write_table_set(tables, out_dir, ENCOUNTER_TABLES)
    return stored_counts(spark, paths, ENCOUNTER_TABLES)


def enc_medications(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The medication catalog as the ICU job stores it; the same four rows for any stays."""
    out_dir = out_dir or scratch_dir(spark, "encounters")
    normalize_encounters(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out_dir.rstrip('/')}/cat_medicamentos")


def load_encounters(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{out_dir.rstrip('/')}/{name}") for name in ENCOUNTER_TABLES}
