"""Film and TV catalog: one flat row per title to ten tables and a flat view.

Flow: drop rows without a ``show_id``, strip text, split the four comma lists into
arrays once, number the titles by ``src_line`` (one checkpoint), then derive

* ``cat_tipos_contenido`` / ``cat_clasificaciones`` -- first-seen type and rating codes,
* ``cat_paises`` / ``cat_generos`` -- sorted country and genre dimensions,
* ``personas`` -- one sorted numbering over directors and cast together,
* ``titulos`` -- typed titles with dimension ids, parsed date and split duration,
* four bridges: directors, cast (billing order), countries (primary flag), genres.

Every table is computed from the same checkpointed base, so the input is read and
split once however many outputs are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.functions.labels import RATING_FALLBACK, RATING_LABELS, label_lookup, type_label
from relform.functions.text import (
    blank_to_null,
    format_quantity_unit,
    parse_date_multi,
    parse_quantity_unit,
    split_items,
    strip_ws,
)
from relform.operators.keys import dim_first_seen, dim_from_items, with_row_ids
from relform.operators.profile import cell_reduction
from relform.operators.relations import (
    bridge_ordinal,
    bridge_plain,
    bridge_primary,
    explode_positions,
    names_joined,
)
from relform.plans.tableset import TableSet
from relform.runtime import materialize, scratch_dir
from relform.sources.sink import stored_counts, write_table_set
from relform.sources.tables import TITLE_ROWS, read_table

LIST_COLUMNS = ("director", "cast", "country", "listed_in")
CATALOG_TABLES = (
    "cat_tipos_contenido",
    "cat_clasificaciones",
    "cat_paises",
    "cat_generos",
    "personas",
    "titulos",
    "titulo_directores",
    "titulo_actores",
    "titulo_paises",
    "titulo_generos",
)
BRIDGES = ("titulo_directores", "titulo_actores", "titulo_paises", "titulo_generos")
FLAT_VIEW = "v_titulos_planos"
UNTITLED = "Sin título"
TITLE_COLUMNS = (
    "id_titulo", "show_id", "id_tipo", "id_clasificacion", "titulo", "fecha_agregado",
    "anio_estreno", "duracion_valor", "duracion_unidad", "descripcion",
)


# ---------------------------------------------------------------- transforms

def keyed_rows(raw: DataFrame) -> DataFrame:
    """Rows that carry a show_id; the others appear in no table."""
    return raw.where(F.col("show_id").isNotNull())


def clean_rows(raw: DataFrame) -> DataFrame:
    """Stripped scalar fields, list columns as arrays of cleaned items, parsed values."""
    duration = parse_quantity_unit("duration")
    return raw.select(
        "src_line",
        strip_ws("show_id").alias("show_id"),
        blank_to_null(strip_ws("type")).alias("type_code"),
        blank_to_null(strip_ws("rating")).alias("rating_code"),
        F.coalesce(strip_ws("title"), F.lit(UNTITLED)).alias("titulo"),
        parse_date_multi("date_added").alias("fecha_agregado"),
        F.col("release_year").alias("anio_estreno"),
        duration["value"].alias("duracion_valor"),
        duration["unit"].alias("duracion_unidad"),
        strip_ws("description").alias("descripcion"),
        *[split_items(c).alias(f"{c}_items") for c in LIST_COLUMNS],
    )


def numbered_base(raw: DataFrame, start: int = 1) -> DataFrame:
    """Cleaned keyed rows with ``id_titulo`` by src_line; stored first, so the input is read and cleaned once."""
    return with_row_ids(materialize(clean_rows(keyed_rows(raw))), ["src_line"], "id_titulo", start=start)


def build_types(base: DataFrame) -> DataFrame:
    dim = dim_first_seen(base, "type_code", "src_line", "id_tipo", "nombre_tipo")
    return dim.select("id_tipo", "nombre_tipo", type_label("nombre_tipo").alias("descripcion"))


def build_ratings(base: DataFrame) -> DataFrame:
    dim = dim_first_seen(base, "rating_code", "src_line", "id_clasificacion", "codigo")
    return dim.select(
        "id_clasificacion", "codigo", label_lookup("codigo", RATING_LABELS, RATING_FALLBACK).alias("descripcion")
    )


def build_countries(base: DataFrame) -> DataFrame:
    return dim_from_items(base, ["country_items"], "id_pais", "nombre")


def build_genres(base: DataFrame) -> DataFrame:
    return dim_from_items(base, ["listed_in_items"], "id_genero", "nombre")


def build_people(base: DataFrame) -> DataFrame:
    return dim_from_items(base, ["director_items", "cast_items"], "id_persona", "nombre_completo")


def build_titles(base: DataFrame, types: DataFrame, ratings: DataFrame) -> DataFrame:
    t = base.join(
        types.select(F.col("nombre_tipo").alias("type_code"), "id_tipo"), "type_code", "left"
    ).join(
        ratings.select(F.col("codigo").alias("rating_code"), "id_clasificacion"), "rating_code", "left"
    )
    return t.select(*TITLE_COLUMNS)


def list_items(base: DataFrame, list_col: str) -> DataFrame:
    """(id_titulo, pos, item) for one list column."""
    return explode_positions(base, "id_titulo", f"{list_col}_items")


def build_bridges(
    base: DataFrame, people: DataFrame | None, countries: DataFrame | None, genres: DataFrame | None,
    only: str | None = None,
) -> dict[str, DataFrame]:
    """The four bridges (or just ``only``) between numbered titles and their dimensions."""
    makers = {
        "titulo_directores": lambda: bridge_plain(
            list_items(base, "director"), "id_titulo", people, "nombre_completo", "id_persona"),
        "titulo_actores": lambda: bridge_ordinal(
            list_items(base, "cast"), "id_titulo", people, "nombre_completo", "id_persona", "orden_credito"),
        "titulo_paises": lambda: bridge_primary(
            list_items(base, "country"), "id_titulo", countries, "nombre", "id_pais", "es_primario"),
        "titulo_generos": lambda: bridge_plain(
            list_items(base, "listed_in"), "id_titulo", genres, "nombre", "id_genero"),
    }
    names = [only] if only else list(makers)
    return {n: makers[n]() for n in names}


def build_catalog(raw: DataFrame) -> TableSet:
    """All ten catalog tables from raw title rows, each built on first use."""
    t: TableSet
    dims = {"titulo_directores": "personas", "titulo_actores": "personas",
            "titulo_paises": "cat_paises", "titulo_generos": "cat_generos"}

    def bridge(name: str) -> DataFrame:
        dim = t[dims[name]]
        return build_bridges(t["__base"], dim, dim, dim, only=name)[name]

    t = TableSet({
        "__base": lambda: numbered_base(raw),
        "cat_tipos_contenido": lambda: build_types(t["__base"]),
        "cat_clasificaciones": lambda: build_ratings(t["__base"]),
        "cat_paises": lambda: build_countries(t["__base"]),
        "cat_generos": lambda: build_genres(t["__base"]),
        "personas": lambda: build_people(t["__base"]),
        "titulos": lambda: build_titles(t["__base"], t["cat_tipos_contenido"], t["cat_clasificaciones"]),
        **{name: (lambda name=name: bridge(name)) for name in BRIDGES},
    })
    return t


def flat_view(tables: dict[str, DataFrame], keep_id: bool = False, untyped: bool = False) -> DataFrame:
    """One twelve-column row per title with a type; lists rebuilt sorted and distinct.

    With ``untyped``, titles without a type are included.

    Each bridge is aggregated per title before joining, so titles are never
    multiplied by the product of their four lists.
    """
    t = tables["titulos"]
    people = tables["personas"]
    lists = {
        "director": names_joined(tables["titulo_directores"], "id_titulo", people, "id_persona",
                                 "nombre_completo", "director"),
        "cast": names_joined(tables["titulo_actores"], "id_titulo", people, "id_persona",
                             "nombre_completo", "cast"),
        "country": names_joined(tables["titulo_paises"], "id_titulo", tables["cat_paises"], "id_pais",
                                "nombre", "country"),
        "listed_in": names_joined(tables["titulo_generos"], "id_titulo", tables["cat_generos"], "id_genero",
                                  "nombre", "listed_in"),
    }
    v = t.join(tables["cat_tipos_contenido"].select("id_tipo", "nombre_tipo"), "id_tipo", "left" if untyped else "inner").join(
        tables["cat_clasificaciones"].select("id_clasificacion", "codigo"), "id_clasificacion", "left"
    )
    for frame in lists.values():
        v = v.join(frame, "id_titulo", "left")
    cols = [
        F.col("show_id"),
        F.col("nombre_tipo").alias("type"),
        F.col("titulo").alias("title"),
        F.col("director"),
        F.col("cast"),
        F.col("country"),
        F.col("fecha_agregado"),
        F.col("anio_estreno").alias("release_year"),
        F.col("codigo").alias("rating"),
        format_quantity_unit("duracion_valor", "duracion_unidad").alias("duration"),
        F.col("listed_in"),
        F.col("descripcion").alias("description"),
    ]
    return v.select(*(([F.col("id_titulo")] if keep_id else []) + cols))


FLAT_COLUMNS = ("show_id", "type", "title", "director", "cast", "country", "fecha_agregado",
                "release_year", "rating", "duration", "listed_in", "description")


def expected_flat(raw: DataFrame) -> DataFrame:
    """What flattening should give back, computed straight from the raw rows."""
    base = numbered_base(raw)

    def joined(c: str) -> F.Column:
        items = F.array_sort(F.array_distinct(F.col(f"{c}_items")))
        return F.when(F.size(items) > 0, F.array_join(items, ", "))

    return base.where(F.col("type_code").isNotNull()).select(
        "id_titulo",
        F.col("show_id"),
        F.col("type_code").alias("type"),
        F.col("titulo").alias("title"),
        joined("director").alias("director"),
        joined("cast").alias("cast"),
        joined("country").alias("country"),
        F.col("fecha_agregado"),
        F.col("anio_estreno").alias("release_year"),
        F.col("rating_code").alias("rating"),
        format_quantity_unit("duracion_valor", "duracion_unidad").alias("duration"),
        joined("listed_in").alias("listed_in"),
        F.col("descripcion").alias("description"),
    )


def round_trip_differences(flat: DataFrame, expected: DataFrame) -> DataFrame:
    """(id_titulo, column_name) for every value that differs, NULL equal to NULL."""
    a = flat.select("id_titulo", *[F.col(c).alias(f"a_{c}") for c in FLAT_COLUMNS])
    b = expected.select("id_titulo", *[F.col(c).alias(f"b_{c}") for c in FLAT_COLUMNS])
    both = a.join(b, "id_titulo", "full_outer")
    diffs = F.array(*[
        F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in FLAT_COLUMNS
    ])
    return both.select(
        "id_titulo", F.explode(F.filter(diffs, lambda x: x.isNotNull())).alias("column_name")
    )


# ---------------------------------------------------------------- jobs

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_rows")


def _catalog(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return build_catalog(_raw(spark, data_dir))


def _unnumbered(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(keyed_rows(_raw(spark, data_dir)))


def catalog_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_types(_unnumbered(spark, data_dir))


def catalog_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_ratings(_unnumbered(spark, data_dir))


def catalog_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_countries(_unnumbered(spark, data_dir))


def catalog_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_genres(_unnumbered(spark, data_dir))


def catalog_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_people(_unnumbered(spark, data_dir))


def catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _catalog(spark, data_dir)["titulos"]


def title_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _catalog(spark, data_dir)["titulo_directores"]


def title_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _catalog(spark, data_dir)["titulo_actores"]


def title_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _catalog(spark, data_dir)["titulo_paises"]


def title_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return _catalog(spark, data_dir)["titulo_generos"]


def catalog_flat_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_view(_catalog(spark, data_dir))


def catalog_round_trip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return round_trip_differences(flat_view(build_catalog(raw), keep_id=True), expected_flat(raw))


def split_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned item of the four list columns, with its 1-based position."""
    raw = _raw(spark, data_dir)
    parts = [
        raw.select("src_line", F.lit(c).alias("list_name"), F.posexplode(split_items(c)).alias("p", "item"))
        for c in LIST_COLUMNS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("src_line", "list_name", (F.col("p") + 1).cast("int").alias("pos"), "item")


def catalog_redundancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells in the flat title rows versus the ten catalog tables, and the share removed.

    The flat table counts every delivered row and its 12 data columns (src_line is
    not data); each catalog table counts its rows times its columns.  The ``total``
    row sums the ten tables; a negative reduction means normalizing added cells.
    """
    raw = _raw(spark, data_dir)
    tables = build_catalog(raw)
    return cell_reduction(raw, len(TITLE_ROWS.fields) - 1, {n: tables[n] for n in CATALOG_TABLES}, CATALOG_TABLES)


def write_catalog(spark: SparkSession, tables, out_dir: str) -> dict[str, str]:
    """Write the ten tables, parents before children, overwriting earlier output."""
    return write_table_set(tables, out_dir, CATALOG_TABLES)


def load_catalog(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{out_dir.rstrip('/')}/{name}") for name in CATALOG_TABLES}


def normalize_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole catalog job: build and write the ten tables; rows stored per table."""
    out_dir = out_dir or scratch_dir(spark, "catalog")
    paths = write_catalog(spark, _catalog(spark, data_dir), out_dir)
    return stored_counts(spark, paths, CATALOG_TABLES)
