"""Checks and edits on the normalized catalog: constraints, publishing, deletes with
cascade, genre renames and merges, hand-entered credits, renumbering and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.functions.names import simplified_name
from relform.functions.text import split_items, strip_ws
from relform.operators.constraints import (
    cascade_delete,
    cascade_update,
    check_domain,
    check_not_null,
    check_unique,
    delete_blockers,
)
from relform.operators.keys import with_row_ids
from relform.operators.profile import candidate_keys, comma_share, list_columns
from relform.operators.relations import explode_positions, union_all
from relform.plans.catalog import (
    BRIDGES,
    CATALOG_TABLES,
    FLAT_VIEW,
    TITLE_COLUMNS,
    build_catalog,
    flat_view,
    write_catalog,
)
from relform.runtime import materialize, scratch_dir
from relform.sources.sink import row_counts, store_table
from relform.sources.tables import read_table

REQUIRED_TITLE_COLUMNS = ("show_id", "id_tipo", "titulo", "anio_estreno")
DURATION_UNITS = ("min", "Season", "Seasons")


def _catalog(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return build_catalog(read_table(spark, data_dir, "title_rows"))


def title_rules() -> dict[str, F.Column]:
    """Declared value rules of the titles table; each must hold, NULL passes."""
    def small(c: str) -> F.Column:
        return F.col(c).between(-32768, 32767)

    return {
        "year_range": F.col("anio_estreno").between(1888, 2100),
        "duration_positive": F.col("duracion_valor") > 0,
        "duration_unit": F.col("duracion_unidad").isin(*DURATION_UNITS),
        "title_length": F.length("titulo") <= 300,
        "show_id_length": F.length("show_id") <= 20,
        "small_int": small("anio_estreno") & small("duracion_valor"),
    }


def check_not_null_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_not_null(_catalog(spark, data_dir)["titulos"], REQUIRED_TITLE_COLUMNS)


def check_unique_show_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_unique(_catalog(spark, data_dir)["titulos"], ["show_id"])


def check_domain_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_domain(_catalog(spark, data_dir)["titulos"], "id_titulo", title_rules())


def title_failures(titles: DataFrame) -> DataFrame:
    """(id_titulo, reason) for titles that may not be published."""
    nulls = check_domain(
        titles, "id_titulo", {f"null_{c}": F.col(c).isNotNull() for c in REQUIRED_TITLE_COLUMNS}
    )
    domain = check_domain(titles, "id_titulo", title_rules())
    repeated = check_unique(titles, ["show_id"]).select("show_id")
    dup = titles.join(repeated, "show_id", "left_semi").select("id_titulo", F.lit("repeated_show_id").alias("rule"))
    return nulls.unionByName(domain).unionByName(dup).withColumnRenamed("rule", "reason")


def publish_valid(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split the catalog into publishable tables and a quarantine of failing titles."""
    failures = title_failures(tables["titulos"])
    bad = failures.select("id_titulo").distinct()
    published = cascade_delete(tables, "titulos", "id_titulo", bad, BRIDGES)
    quarantine = tables["titulos"].join(
        failures.groupBy("id_titulo").agg(F.array_sort(F.collect_set("reason")).alias("reasons")), "id_titulo"
    )
    return published, quarantine


def publish_quarantine_titles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the catalog and return the titles set aside, with their reasons joined by commas."""
    out_dir = out_dir or scratch_dir(spark, "published_catalog")
    publish_valid_titles(spark, data_dir, out_dir)
    rejected = spark.read.parquet(f"{out_dir.rstrip('/')}/titulos_rechazados")
    return rejected.select(*TITLE_COLUMNS, F.array_join("reasons", ",").alias("reasons"))


def publish_valid_titles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write passing titles and their bridges, and failing titles with reasons to a quarantine."""
    out_dir = out_dir or scratch_dir(spark, "published_catalog")
    published, quarantine = publish_valid(_catalog(spark, data_dir))
    write_catalog(spark, published, out_dir)
    quarantine.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/titulos_rechazados")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/titulos").select(*TITLE_COLUMNS)


def type_delete_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles referencing each type and rating; a referenced row cannot be deleted."""
    cat = _catalog(spark, data_dir)
    titles = cat["titulos"]
    parts = [
        delete_blockers(cat["cat_tipos_contenido"], "id_tipo", titles, "id_tipo")
        .select(F.lit("type").alias("dimension"), F.col("id_tipo").alias("id"), "n_refs"),
        delete_blockers(cat["cat_clasificaciones"], "id_clasificacion", titles, "id_clasificacion")
        .select(F.lit("rating").alias("dimension"), F.col("id_clasificacion").alias("id"), "n_refs"),
    ]
    out = parts[0].unionByName(parts[1])
    return out.select("dimension", "id", F.col("n_refs").alias("n_titles"), (F.col("n_refs") == 0).alias("deletable"))


# ---------------------------------------------------------------- removals

def remove_titles(tables: dict[str, DataFrame], removals: DataFrame) -> dict[str, DataFrame]:
    """Delete titles whose show_id matches a stripped removal request, with their bridge rows."""
    wanted = removals.select(strip_ws("show_id").alias("show_id")).distinct()
    doomed = tables["titulos"].join(wanted, "show_id", "left_semi").select("id_titulo")
    return cascade_delete(tables, "titulos", "id_titulo", doomed, BRIDGES)


def store_edited(tables: dict[str, DataFrame], names: tuple[str, ...], out_dir: str) -> dict[str, DataFrame]:
    """Store the named tables in new folders under ``out_dir``; all tables as they stand afterwards."""
    return {**tables, **{name: store_table(tables[name], out_dir, name) for name in names}}


def remove_titles_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store titles and bridges without the removed titles; rows of every table before and after."""
    before = _catalog(spark, data_dir)
    after = store_edited(remove_titles(before, read_table(spark, data_dir, "title_removals")),
                         ("titulos", *BRIDGES), out_dir or scratch_dir(spark, "removed_titles"))
    b = row_counts(before, CATALOG_TABLES).withColumnRenamed("n_rows", "n_before")
    a = row_counts(after, CATALOG_TABLES).withColumnRenamed("n_rows", "n_after")
    return b.join(a, "table_name").select("table_name", "n_before", "n_after")


def compact_ids(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Renumber titles 1..n by their old id and rewrite every bridge reference."""
    mapping = with_row_ids(
        tables["titulos"].select(F.col("id_titulo").alias("old_id")), ["old_id"], "new_id"
    )
    out = dict(tables)
    m = mapping.select(F.col("old_id"), F.col("new_id"))
    for name in ("titulos", *BRIDGES):
        out[name] = cascade_update(tables[name], "id_titulo", m).select(*tables[name].columns)
    return out, mapping


def compact_title_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store titles and bridges with new ids after the removals; old and new id of every title."""
    cat = _catalog(spark, data_dir)
    compacted, mapping = compact_ids(remove_titles(cat, read_table(spark, data_dir, "title_removals")))
    store_edited(compacted, ("titulos", *BRIDGES), out_dir or scratch_dir(spark, "compacted_titles"))
    return mapping.select("old_id", "new_id")


# ---------------------------------------------------------------- genre renames

def rename_genres(genres: DataFrame, title_genres: DataFrame, renames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply all renames at once against the genres as they were before any rename.

    A new name that is not a genre renames in place (same id); one that is a genre
    merges: title references move to that id and the old genre row goes.
    """
    g_old = genres.select(F.col("id_genero").alias("old_id"), F.col("nombre").alias("old_name"))
    g_new = genres.select(F.col("id_genero").alias("target_id"), F.col("nombre").alias("new_name"))
    r = (
        renames.where(F.col("old_name") != F.col("new_name"))
        .join(g_old, "old_name")
        .join(g_new, "new_name", "left")
        .select("old_id", "new_name", "target_id")
    )
    merges = r.where(F.col("target_id").isNotNull()).select("old_id", "target_id").dropDuplicates(["old_id"])
    in_place = r.where(F.col("target_id").isNull()).groupBy("old_id").agg(F.min("new_name").alias("new_name"))
    new_genres = (
        genres.join(merges.select(F.col("old_id").alias("id_genero")), "id_genero", "left_anti")
        .join(in_place.withColumnRenamed("old_id", "id_genero"), "id_genero", "left")
        .select("id_genero", F.coalesce("new_name", "nombre").alias("nombre"))
    )
    moved = cascade_update(title_genres, "id_genero", merges, "old_id", "target_id")
    return new_genres, moved.select("id_titulo", "id_genero").distinct()


def rename_genres_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the renamed genres and the title references that follow them; the references as stored."""
    cat = _catalog(spark, data_dir)
    genres, links = rename_genres(cat["cat_generos"], cat["titulo_generos"], read_table(spark, data_dir, "genre_renames"))
    stored = store_edited({"cat_generos": genres, "titulo_generos": links}, ("cat_generos", "titulo_generos"),
                          out_dir or scratch_dir(spark, "renamed_genres"))
    return stored["titulo_generos"]


# ---------------------------------------------------------------- manual credits

def resolve_credits(tables: dict[str, DataFrame], credits: DataFrame) -> DataFrame:
    """Credits with their title and person ids; a NULL id means it did not resolve."""
    c = credits.select(
        "credit_id", strip_ws("show_id").alias("show_id"), strip_ws("person_name").alias("nombre_completo"),
        "role", "credit_order",
    )
    titles = tables["titulos"].select("show_id", "id_titulo")
    people = tables["personas"].select("nombre_completo", "id_persona")
    return c.join(titles, "show_id", "left").join(people, "nombre_completo", "left")


def credit_reference_problems(tables: dict[str, DataFrame], credits: DataFrame) -> DataFrame:
    r = resolve_credits(tables, credits)
    per = r.groupBy("credit_id").agg(
        F.count("id_titulo").alias("t"), F.count("id_persona").alias("p")
    )
    missing = (
        F.when((F.col("t") == 0) & (F.col("p") == 0), F.lit("both"))
        .when(F.col("t") == 0, F.lit("title"))
        .when(F.col("p") == 0, F.lit("person"))
    )
    return per.select("credit_id", missing.alias("missing")).where(F.col("missing").isNotNull())


def check_credit_references(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the credits that do not resolve, for review, and return them."""
    problems = credit_reference_problems(_catalog(spark, data_dir), read_table(spark, data_dir, "manual_credits"))
    return store_table(problems, out_dir or scratch_dir(spark, "unresolved_credits"), "unresolved_credits")


def merge_credits(tables: dict[str, DataFrame], credits: DataFrame) -> DataFrame:
    """(role, id_titulo, id_persona, orden_credito) over existing and added credit pairs."""
    r = resolve_credits(tables, credits).where(
        F.col("id_titulo").isNotNull() & F.col("id_persona").isNotNull() & F.col("role").isin("director", "cast")
    )
    added = r.groupBy("role", "id_titulo", "id_persona").agg(
        F.max_by("credit_order", F.when(F.col("credit_order").isNotNull(), F.col("credit_id"))).alias("new_order")
    )
    existing = tables["titulo_directores"].select(
        F.lit("director").alias("role"), "id_titulo", "id_persona", F.lit(None).cast("int").alias("old_order")
    ).unionByName(
        tables["titulo_actores"].select(
            F.lit("cast").alias("role"), "id_titulo", "id_persona", F.col("orden_credito").alias("old_order")
        )
    )
    merged = existing.join(added, ["role", "id_titulo", "id_persona"], "full_outer")
    order = F.when(F.col("role") == "cast", F.coalesce("new_order", "old_order").cast("int"))
    return merged.select("role", "id_titulo", "id_persona", order.alias("orden_credito"))


def apply_manual_credits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store both credit bridges with the entered credits merged in; their rows as stored, under their role."""
    out_dir = out_dir or scratch_dir(spark, "merged_credits")
    merged = materialize(merge_credits(_catalog(spark, data_dir), read_table(spark, data_dir, "manual_credits")))
    directors = store_table(
        merged.where("role = 'director'").select("id_titulo", "id_persona"), out_dir, "titulo_directores")
    cast = store_table(
        merged.where("role = 'cast'").select("id_titulo", "id_persona", "orden_credito"), out_dir, "titulo_actores")
    return directors.select(
        F.lit("director").alias("role"), "*", F.lit(None).cast("int").alias("orden_credito")
    ).unionByName(cast.select(F.lit("cast").alias("role"), "*"))


def match_credits(tables: dict[str, DataFrame], credits: DataFrame) -> DataFrame:
    """One row per credit with how many titles and people it may mean, and their ids where that is one.

    A title matches by its exact show id.  A person matches by the exact name or else, when
    nobody has it, by the name without regard to case and accents.
    """
    entered = credits.select("credit_id", strip_ws("show_id").alias("show_id"), strip_ws("person_name").alias("name"))
    titles = tables["titulos"].groupBy("show_id").agg(F.count("*").alias("n_titles"), F.min("id_titulo").alias("title"))
    people = tables["personas"].select(F.col("nombre_completo").alias("name"), F.col("id_persona").alias("exact"))
    alike = people.groupBy(simplified_name(F.col("name")).alias("simple")).agg(
        F.count("*").alias("n_alike"), F.min("exact").alias("only"))
    names = entered.select("name").distinct().withColumn("simple", simplified_name(F.col("name")))
    known = names.join(people, "name", "left").join(alike, "simple", "left").select(
        "name", F.when(F.col("exact").isNotNull(), 1).otherwise(F.coalesce("n_alike", F.lit(0))).cast("bigint").alias("n_people"),
        F.coalesce("exact", "only").alias("person"))
    return entered.join(titles, "show_id", "left").join(known, "name", "left").select(
        "credit_id", F.coalesce("n_titles", F.lit(0)).cast("bigint").alias("n_titles"),
        F.when(F.col("n_titles") == 1, F.col("title")).alias("id_titulo"),
        F.coalesce("n_people", F.lit(0)).cast("bigint").alias("n_people"),
        F.when(F.col("n_people") == 1, F.col("person")).alias("id_persona"))


def resolve_manual_credits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Match every entered credit, and store those without exactly one title and one person for review."""
    out_dir = out_dir or scratch_dir(spark, "matched_credits")
    matched = store_table(
        match_credits(_catalog(spark, data_dir), read_table(spark, data_dir, "manual_credits")), out_dir, "matched_credits")
    store_table(matched.where("n_titles != 1 or n_people != 1"), out_dir, "credits_for_review")
    return matched


def merge_people(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """People whose names are equal without regard to case and accents become one, with all their credits.

    The one with the most credits keeps its id and name, of equal ones the smallest id.
    Credits that become equal are one, with the earliest billing position.
    """
    credits = union_all([tables[b].select("id_persona") for b in ("titulo_directores", "titulo_actores")])
    people = tables["personas"].join(credits.groupBy("id_persona").agg(F.count("*").alias("n")), "id_persona", "left")
    people = materialize(people.select(
        "id_persona", F.coalesce("n", F.lit(0)).alias("n"), simplified_name(F.col("nombre_completo")).alias("simple")))
    kept = people.groupBy("simple").agg(F.min(F.struct((-F.col("n")).alias("rank"), "id_persona"))["id_persona"].alias("new_id"))
    moved = materialize(people.join(kept, "simple").where("id_persona != new_id").select(
        F.col("id_persona").alias("old_id"), "new_id"))
    directors, cast = (cascade_update(tables[b], "id_persona", moved) for b in ("titulo_directores", "titulo_actores"))
    return {
        **tables,
        "personas": tables["personas"].join(moved, F.col("id_persona") == F.col("old_id"), "left_anti"),
        "titulo_directores": directors.select("id_titulo", "id_persona").distinct(),
        "titulo_actores": cast.groupBy("id_titulo", "id_persona").agg(F.min("orden_credito").alias("orden_credito")),
    }


def store_merged_people(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Store people and credits after ``merge_people``; all credits as stored, with their role and the person's name."""
    stored = store_edited(merge_people(tables), ("personas", "titulo_directores", "titulo_actores"), out_dir)
    directors = stored["titulo_directores"].select(F.lit("director").alias("role"), "*", F.lit(None).cast("int").alias("orden_credito"))
    links = directors.unionByName(stored["titulo_actores"].select(F.lit("cast").alias("role"), "*"))
    return links.join(stored["personas"], "id_persona").select(
        "role", "id_titulo", "id_persona", "nombre_completo", "orden_credito")


# ---------------------------------------------------------------- profiling

def detect_multivalued(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    raw = read_table(spark, data_dir, "title_rows")
    text_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    return comma_share(raw, text_cols, threshold)


def split_detected_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: float = 0.1
) -> DataFrame:
    """Find the list columns of the title rows and store each as a table of its items.

    The rows without these columns are stored as ``base``, the items of a list column as
    (src_line, pos, item) under the column's name.  Returns the shares that decided each
    text column, and the number of its stored items.
    """
    out_dir = out_dir or scratch_dir(spark, "split_lists")
    raw = read_table(spark, data_dir, "title_rows")
    columns = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"]
    found = materialize(list_columns(raw, "src_line", columns, threshold))
    lists = [r["column_name"] for r in found.where("is_list").collect()]
    store_table(raw.drop(*lists), out_dir, "base")
    counts = [spark.createDataFrame([], "column_name string, n_items bigint")]
    for name in lists:
        items = explode_positions(raw.select("src_line", split_items(name).alias("items")), "src_line", "items")
        counts.append(store_table(items, out_dir, name).agg(F.count("*").alias("n_items")).withColumn("column_name", F.lit(name)))
    return found.join(union_all(counts), "column_name", "left")


def violations_of_append(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """(id_titulo, rule) for each rule that titles break after an append and did not break before it.

    Only the appended titles are checked, and the stored ones that share a show id with them.
    """
    last = before["titulos"].agg(F.coalesce(F.max("id_titulo"), F.lit(0))).first()[0]
    appended = materialize(after["titulos"].where(F.col("id_titulo") > last))
    rules = {f"null_{c}": F.col(c).isNotNull() for c in ("id_tipo", "anio_estreno")} | title_rules()
    broken = [check_domain(appended, "id_titulo", rules)]
    for column, dim in (("id_tipo", "cat_tipos_contenido"), ("id_clasificacion", "cat_clasificaciones")):
        orphans = appended.where(F.col(column).isNotNull()).join(after[dim].select(column), column, "left_anti")
        broken.append(orphans.select("id_titulo", F.lit("foreign_key").alias("rule")))
    brought = appended.groupBy("show_id").agg(F.count("*").alias("n_new"))
    stored = before["titulos"].join(brought, "show_id").select("id_titulo", "show_id")
    known = stored.groupBy("show_id").agg(F.count("*").alias("n_old"), F.min("id_titulo").alias("only"))
    repeated = brought.join(known, "show_id", "left").where("n_new > 1 or n_old > 0")
    broken.append(appended.join(repeated, "show_id", "left_semi").select("id_titulo", F.lit("repeated_show_id").alias("rule")))
    broken.append(repeated.where("n_old = 1").select(F.col("only").alias("id_titulo"), F.lit("repeated_show_id").alias("rule")))
    return union_all(broken).distinct()


def discover_candidate_keys(spark: SparkSession, data_dir: str, max_size: int = 3) -> DataFrame:
    titles = _catalog(spark, data_dir)["titulos"].drop("id_titulo")
    keys = candidate_keys(titles, titles.columns, max_size)
    return spark.createDataFrame([(",".join(k),) for k in keys], "key_columns string")


def catalog_integrity_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored rows of each catalog table and of the flat view; missing ones flagged."""
    from relform.sources.store import count_stored

    out_dir = out_dir or scratch_dir(spark, "catalog")
    write_catalog(spark, _catalog(spark, data_dir), out_dir)
    return count_stored(spark, out_dir, CATALOG_TABLES, {FLAT_VIEW: lambda t: flat_view(t)})
