"""Merging catalog exports by show id: a later export corrects the titles stored before.

Of all delivered rows with one show id, the one with the largest ``src_line`` decides the
title and all its links, whatever the order or the cut of the deliveries.  A title keeps
the id it got first.  Titles and bridges are stored in parts of consecutive ids; a merge
rewrites only the parts that hold a corrected or new title, and it counts as a whole
once all tables are written, so a stop or a rerun changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.entities import keep_first
from relform.operators.keys import with_row_ids
from relform.plans.appends import new_dimension_rows
from relform.plans.catalog import BRIDGES, CATALOG_TABLES, TITLE_COLUMNS, build_bridges, build_titles, clean_rows, keyed_rows
from relform.runtime import materialize
from relform.sources.store import append_tables, read_appended, replace_rows

#: Consecutive title ids in one part of the stored tables.
TITLES_IN_PART = 200_000
_EMPTY = {
    "cat_tipos_contenido": "id_tipo bigint, nombre_tipo string, descripcion string",
    "cat_clasificaciones": "id_clasificacion bigint, codigo string, descripcion string",
    "cat_paises": "id_pais bigint, nombre string",
    "cat_generos": "id_genero bigint, nombre string",
    "personas": "id_persona bigint, nombre_completo string",
    "titulos": "id_titulo bigint, show_id string, src_line bigint",
}


def stored_catalog(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The merged catalog under ``root``; ``titulos`` also has the line that decided each title."""
    return read_appended(spark, root, CATALOG_TABLES)


def deciding_rows(raw: DataFrame) -> DataFrame:
    """The last row of every show id, cleaned, and the ``first_line`` on which the id appeared."""
    rows = clean_rows(keyed_rows(raw))
    last = keep_first(rows.withColumn("back", -F.col("src_line")), ["show_id"], "back").drop("back")
    return last.join(rows.groupBy("show_id").agg(F.min("src_line").alias("first_line")), "show_id")


def merge_catalog(root: str, raw_batch: DataFrame, titles_in_part: int = TITLES_IN_PART) -> dict[str, DataFrame]:
    """Merge title rows into the catalog stored under ``root``, creating it if need be; returns its tables.

    Rows without a show id are left out.  Values that no title refers to any more stay in
    their dimension.  ``titles_in_part`` must be the same for all merges into one store.
    """
    spark = raw_batch.sparkSession
    stored = stored_catalog(spark, root)
    state = stored or {name: spark.createDataFrame([], schema) for name, schema in _EMPTY.items()}
    known = state["titulos"].select("show_id", "id_titulo", F.col("src_line").alias("decided_by"))
    rows = materialize(deciding_rows(raw_batch).join(known, "show_id", "left").where(
        "decided_by is null or src_line > decided_by"))
    if stored and rows.isEmpty():
        return stored
    start = state["titulos"].agg(F.coalesce(F.max("id_titulo"), F.lit(0)) + 1).first()[0]
    inserted = with_row_ids(rows.where("id_titulo is null").drop("id_titulo"), ["first_line"], "id_titulo", start=start)
    base = materialize(rows.where("id_titulo is not null").unionByName(inserted))

    added = {name: materialize(table) for name, table in new_dimension_rows(state, base).items()}
    dims = {name: state[name].unionByName(table) for name, table in added.items()}
    titles = build_titles(base, dims["cat_tipos_contenido"], dims["cat_clasificaciones"]).select(*TITLE_COLUMNS)
    changed = {
        "titulos": titles.join(base.select("id_titulo", "src_line"), "id_titulo"),
        **build_bridges(base, dims["personas"], dims["cat_paises"], dims["cat_generos"]),
    }
    part = F.floor((F.col("id_titulo") - 1) / titles_in_part)
    ids = base.select("id_titulo")
    append_tables(spark, root, {
        **added, **{name: replace_rows(root, name, ids, changed[name], part) for name in ("titulos", *BRIDGES)}})
    return stored_catalog(spark, root)
