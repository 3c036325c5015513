"""The editors' whole batch on the catalog: removals, genre renames and entered credits in one step.

The edited catalog and the log of what changed become readable together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.relations import names_joined, union_all
from relform.plans.catalog import CATALOG_TABLES, build_catalog
from relform.plans.catalog_edits import merge_credits, remove_titles, rename_genres, resolve_credits
from relform.runtime import materialize, scratch_dir
from relform.sources import store
from relform.sources.tables import read_table

CHANGES = "title_changes"
_CHANGE = ("id_titulo", "column_name", "old_value", "new_value")
#: The list values an edit can change: their bridge, and the table, id and name of their items.
_EDITED_LISTS = {
    "director": ("titulo_directores", "personas", "id_persona", "nombre_completo"),
    "cast": ("titulo_actores", "personas", "id_persona", "nombre_completo"),
    "listed_in": ("titulo_generos", "cat_generos", "id_genero", "nombre"),
}


def edit_catalog(
    tables: dict[str, DataFrame], removals: DataFrame, renames: DataFrame, credits: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply removals, then renames, then credits; the tables afterwards, and what changed.

    Changes are (id_titulo, column_name, old_value, new_value): one row for each list value
    that reads differently, and one row ``removed`` with the show id for a removed title.
    Only titles that a rename or credit touches are compared.
    """
    kept = remove_titles(tables, removals)
    genres, title_genres = rename_genres(kept["cat_generos"], kept["titulo_generos"], renames)
    merged = materialize(merge_credits(kept, credits))
    edited = {
        **kept,
        "cat_generos": genres,
        "titulo_generos": title_genres,
        "titulo_directores": merged.where("role = 'director'").select("id_titulo", "id_persona"),
        "titulo_actores": merged.where("role = 'cast'").select("id_titulo", "id_persona", "orden_credito"),
    }
    credited = resolve_credits(kept, credits).where("id_titulo is not null").select("id_titulo").distinct()
    renamed = kept["cat_generos"].join(genres, ["id_genero", "nombre"], "left_anti")
    regrouped = kept["titulo_generos"].join(renamed, "id_genero", "left_semi").select("id_titulo").distinct()
    touched = {"director": credited, "cast": credited, "listed_in": regrouped}

    removed = tables["titulos"].join(kept["titulos"], "id_titulo", "left_anti").select(
        "id_titulo", F.lit("removed").alias("column_name"), F.col("show_id").alias("old_value"),
        F.lit(None).cast("string").alias("new_value"))
    changes = [removed]
    for column, (bridge, items, item_id, name) in _EDITED_LISTS.items():
        old, new = (
            names_joined(state[bridge].join(touched[column], "id_titulo", "left_semi"), "id_titulo", state[items],
                         item_id, name, value)
            for state, value in ((kept, "old_value"), (edited, "new_value")))
        both = old.join(new, "id_titulo", "full_outer").withColumn("column_name", F.lit(column))
        changes.append(both.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(*_CHANGE))
    return edited, union_all(changes)


def apply_catalog_edits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the edited catalog with its log of changes as one version, and return the log as published."""
    root = root or scratch_dir(spark, "edited_catalog")
    tables = build_catalog(read_table(spark, data_dir, "title_rows"))
    edited, changes = edit_catalog(
        tables, *(read_table(spark, data_dir, name) for name in ("title_removals", "genre_renames", "manual_credits")))
    version = store.new_version()
    store.write_version({**edited, CHANGES: changes}, root, version, [*CATALOG_TABLES, CHANGES])
    store.publish(spark, root, version)
    return store.read_current(spark, root, [CHANGES])[CHANGES]
