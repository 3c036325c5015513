"""Appending later batches to already normalized tables.

Existing rows and ids never change.  New dimension values get ids after the
current maximum; new rows (titles, items, patients) continue their id sequence
in source order.  The tables live in a growing store: an append writes only its new
rows, and they count once all its tables are written.  Each append also records the
source lines (or intake rows) it consumed, so running it again adds nothing, also
after a stop between two tables.

Product descriptions are the exception: they follow the lines of all batches.  The
store keeps how many lines each description has, so no earlier line is read again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relform.operators.entities import keep_first, most_counted
from relform.operators.keys import new_values, with_row_ids
from relform.operators.relations import fk_lookup, scalar_lookup, union_all
from relform.plans.catalog import CATALOG_TABLES, build_bridges, clean_rows, keyed_rows
from relform.plans.catalog import build_titles as _titles_from_base
from relform.plans.sales import (
    TABLE_COLUMNS,
    build_countries as build_sales_countries,
    build_customers,
    build_invoices,
    kept_lines,
    typed_lines,
)
from relform.plans.encounters import PATIENT_COLUMNS
from relform.functions.labels import RATING_FALLBACK, RATING_LABELS, label_lookup, type_label
from relform.runtime import materialize, scratch_dir
from relform.sources.store import Rewrite, append_tables, read_appended, replace_rows


def _max_id(df: DataFrame, col: str) -> int:
    return df.agg(F.coalesce(F.max(col), F.lit(0))).first()[0]


def _append(
    root: str,
    raw_batch: DataFrame,
    names: Sequence[str],
    lines: str,
    first: Callable[[DataFrame], dict[str, DataFrame | Rewrite]],
    later: Callable[[dict[str, DataFrame], DataFrame], dict[str, DataFrame | Rewrite]],
) -> dict[str, DataFrame]:
    """Store what a batch adds, unless its ``lines`` table shows nothing new; returns all stored tables."""
    spark = raw_batch.sparkSession
    state = read_appended(spark, root, names)
    added = later(state, raw_batch) if state else first(raw_batch)
    if state and added[lines].isEmpty():
        return state
    append_tables(spark, root, added)
    return read_appended(spark, root, names)


# ---------------------------------------------------------------- sales

#: Parts of the stored product table; a batch rewrites those that hold a changed description.
PRODUCT_PARTS = 64
SALES_STATE = (*TABLE_COLUMNS, "item_lines", "description_lines")


def described_products(root: str, known: DataFrame | None, counts: DataFrame) -> Rewrite:
    """New products, and known ones whose most frequent description has changed."""
    products = most_counted(counts, "stock_code", "description", "n_lines")
    if known is not None:
        same = known.select("stock_code", F.struct("description").alias("__known"))
        products = products.join(same, "stock_code", "left").where(
            ~F.struct("description").eqNullSafe(F.col("__known"))).drop("__known")
    products = materialize(products)
    part = F.pmod(F.xxhash64("stock_code"), F.lit(PRODUCT_PARTS))
    return replace_rows(root, "products", products.select("stock_code"), products, part)


def description_lines(kept: DataFrame) -> DataFrame:
    """(stock_code, description, n_lines): how many lines give a product each description."""
    return materialize(kept.where("stock_code is not null").groupBy("stock_code", "description").agg(
        F.count(F.lit(1)).alias("n_lines")))


def numbered_items(kept: DataFrame, start: int = 1) -> dict[str, DataFrame]:
    """The invoice items of kept lines and each item's source line, numbered and sorted once for both."""
    columns = [c for c in TABLE_COLUMNS["invoice_items"] if c != "item_id"]
    items = with_row_ids(kept.select("src_line", *columns), ["src_line"], "item_id", start=start)
    return {"invoice_items": items.select("item_id", *columns), "item_lines": items.select("item_id", "src_line")}


def sales_state(root: str, raw_batch: DataFrame) -> dict[str, DataFrame | Rewrite]:
    """Normalize a first batch; the state also keeps each item's source line and the counts of descriptions."""
    kept = materialize(kept_lines(typed_lines(raw_batch)))
    countries = build_sales_countries(kept)
    lines = description_lines(kept)
    return {
        "countries": countries,
        "customers": build_customers(kept, countries),
        "products": described_products(root, None, lines),
        "invoices": build_invoices(kept),
        **numbered_items(kept),
        "description_lines": lines,
    }


def new_sales_rows(root: str, state: dict[str, DataFrame], raw_batch: DataFrame) -> dict[str, DataFrame | Rewrite]:
    """The rows that a later batch of raw lines adds to each table, parents first."""
    unseen = raw_batch.join(state["item_lines"].select("src_line"), "src_line", "left_anti")
    kept = materialize(kept_lines(typed_lines(unseen)))
    countries = new_values(
        state["countries"], kept.where(F.col("country").isNotNull()).select(F.col("country").alias("country_name")).distinct(),
        "country_id", "country_name",
    )
    new_customers = keep_first(
        kept.join(state["customers"].select("customer_id"), "customer_id", "left_anti"),
        ["customer_id"], "src_line", ["country"],
    )
    customers = fk_lookup(
        new_customers, "country", state["countries"].unionByName(countries), "country_name", "country_id")
    lines = description_lines(kept)
    earlier = state["description_lines"].join(lines.select("stock_code").distinct(), "stock_code", "left_semi")
    counts = earlier.unionByName(lines).groupBy("stock_code", "description").agg(F.sum("n_lines").alias("n_lines"))
    new_invoices = keep_first(
        kept.where(F.col("invoice_no").isNotNull()).join(state["invoices"].select("invoice_no"), "invoice_no", "left_anti"),
        ["invoice_no"], "src_line", ["customer_id", "invoice_date"],
    )
    return {
        "countries": countries,
        "customers": customers.select(*TABLE_COLUMNS["customers"]),
        "products": described_products(root, state["products"], counts),
        "invoices": new_invoices.select(
            "invoice_no", "customer_id", F.date_format("invoice_date", "yyyy-MM-dd HH:mm:ss").alias("invoice_date")),
        **numbered_items(kept, start=_max_id(state["invoice_items"], "item_id") + 1),
        "description_lines": lines,
    }


def append_sales(root: str, raw_batch: DataFrame) -> dict[str, DataFrame]:
    """Append raw lines to the sales tables stored under ``root``; the first batch creates them."""
    return _append(root, raw_batch, SALES_STATE, "item_lines", partial(sales_state, root), partial(new_sales_rows, root))


# ---------------------------------------------------------------- catalog

def catalog_state(raw_batch: DataFrame) -> dict[str, DataFrame]:
    """Normalize a first batch of title rows; the state also maps titles to source lines."""
    from relform.plans.catalog import (
        build_countries,
        build_genres,
        build_people,
        build_ratings,
        build_types,
        numbered_base,
    )

    base = numbered_base(raw_batch)
    types, ratings = build_types(base), build_ratings(base)
    countries, genres, people = build_countries(base), build_genres(base), build_people(base)
    tables = {
        "cat_tipos_contenido": types,
        "cat_clasificaciones": ratings,
        "cat_paises": countries,
        "cat_generos": genres,
        "personas": people,
        "titulos": _titles_from_base(base, types, ratings),
        **build_bridges(base, people, countries, genres),
        "title_lines": base.select("id_titulo", "src_line"),
    }
    return {k: materialize(v) for k, v in tables.items()}


def _new_first_seen(existing: DataFrame, rows: DataFrame, value: str, id_col: str, name_col: str) -> DataFrame:
    firsts = rows.where(F.col(value).isNotNull()).groupBy(F.col(value).alias(name_col)).agg(
        F.min("src_line").alias("__first")
    )
    return new_values(existing, firsts, id_col, name_col, order_by=["__first"])


def new_dimension_rows(state: dict[str, DataFrame], rows: DataFrame) -> dict[str, DataFrame]:
    """Types, ratings, countries, genres and people that cleaned title rows bring, numbered after the stored ones."""

    def items(cols: list[str], name: str) -> DataFrame:
        return union_all([rows.select(F.explode(f"{c}_items").alias(name)) for c in cols]).distinct()

    types = _new_first_seen(state["cat_tipos_contenido"], rows, "type_code", "id_tipo", "nombre_tipo")
    ratings = _new_first_seen(state["cat_clasificaciones"], rows, "rating_code", "id_clasificacion", "codigo")
    return {
        "cat_tipos_contenido": types.select("*", type_label("nombre_tipo").alias("descripcion")),
        "cat_clasificaciones": ratings.select(
            "*", label_lookup("codigo", RATING_LABELS, RATING_FALLBACK).alias("descripcion")),
        "cat_paises": new_values(state["cat_paises"], items(["country"], "nombre"), "id_pais", "nombre"),
        "cat_generos": new_values(state["cat_generos"], items(["listed_in"], "nombre"), "id_genero", "nombre"),
        "personas": new_values(
            state["personas"], items(["director", "cast"], "nombre_completo"), "id_persona", "nombre_completo"),
    }


def new_catalog_rows(state: dict[str, DataFrame], raw_batch: DataFrame) -> dict[str, DataFrame]:
    """The rows that later title rows add to each table: dimensions, then titles (ids continue) and bridges."""
    rows = materialize(
        clean_rows(keyed_rows(raw_batch)).join(state["title_lines"].select("src_line"), "src_line", "left_anti"))
    added = new_dimension_rows(state, rows)
    known = {name: state[name].unionByName(table) for name, table in added.items()}
    base = with_row_ids(rows, ["src_line"], "id_titulo", start=_max_id(state["titulos"], "id_titulo") + 1)
    return {
        **added,
        "titulos": _titles_from_base(base, known["cat_tipos_contenido"], known["cat_clasificaciones"]),
        **build_bridges(base, known["personas"], known["cat_paises"], known["cat_generos"]),
        "title_lines": base.select("id_titulo", "src_line"),
    }


def append_catalog(root: str, raw_batch: DataFrame) -> dict[str, DataFrame]:
    """Append title rows to the catalog tables stored under ``root``; the first batch creates them."""
    return _append(root, raw_batch, [*CATALOG_TABLES, "title_lines"], "title_lines", catalog_state, new_catalog_rows)


# ---------------------------------------------------------------- patients

def insert_intake(
    patients: DataFrame, insurers: DataFrame, intake: DataFrame, consumed: DataFrame | None = None
) -> DataFrame:
    """Rows to append for desk-entered patients: ids continue the current maximum in
    intake_id order; the insurer is resolved by exact name.  ``consumed`` lists the
    intake ids already appended (a rerun adds nothing for them).  Returns the new rows
    with their ``intake_id``.
    """
    fresh = intake if consumed is None else intake.join(consumed.select("intake_id"), "intake_id", "left_anti")
    start = _max_id(patients, "id_paciente") + 1
    ided = with_row_ids(fresh, ["intake_id"], "id_paciente", start=start)
    named = scalar_lookup(ided, "insurer_name", insurers, "nombre_aseguradora", "id_aseguradora")
    return named.select(
        "id_paciente",
        F.col("first_name").alias("nombre"),
        F.col("last_name").alias("apellido"),
        F.col("birth_date").alias("fecha_nacimiento"),
        F.col("gender").alias("genero"),
        F.col("phone").alias("telefono"),
        "email",
        "id_aseguradora",
        F.col("nss").alias("nss_seguro"),
        "intake_id",
    )


def append_intake(root: str, insurers: DataFrame, intake: DataFrame) -> DataFrame:
    """Append desk-entered patients to the patient table stored under ``root``.

    Returns all its rows; ``intake_id`` is NULL for patients from other sources.
    """
    spark = intake.sparkSession
    patients = read_appended(spark, root, ["pacientes"])["pacientes"]
    added = insert_intake(patients, insurers, intake, patients.where("intake_id is not null"))
    if added.isEmpty():
        return patients
    append_tables(spark, root, {"pacientes": added})
    return read_appended(spark, root, ["pacientes"])["pacientes"]


def intake_patient_insert(spark, data_dir: str) -> DataFrame:
    """Desk-entered patients appended after the patients built from the ICU stays."""
    from relform.plans.encounters import build_insurers, build_patients, filled_stays
    from relform.sources.tables import read_table

    stays = filled_stays(read_table(spark, data_dir, "icu_rows"))
    insurers = build_insurers(stays)
    patients = build_patients(stays, insurers).withColumn("intake_id", F.lit(None).cast("bigint"))
    root = scratch_dir(spark, "patients")
    append_tables(spark, root, {"pacientes": patients})
    stored = append_intake(root, insurers, read_table(spark, data_dir, "patient_intake"))
    return stored.where("intake_id is not null").select(*PATIENT_COLUMNS)
