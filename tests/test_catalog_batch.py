"""A batch of edits reports exactly the values that read differently afterwards."""

import pytest

from relform.plans.catalog import BRIDGES, build_catalog, flat_view
from relform.plans.catalog_batch import CHANGES, apply_catalog_edits, edit_catalog
from relform.sources import store
from relform.sources.tables import TITLE_ROWS, read_table


def by_id(tables):
    return {r["id_titulo"]: r for r in flat_view(tables, keep_id=True, untyped=True).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_are_those_between_the_stored_catalogs(spark, data_root, tmp_path, folder):
    data_dir, root = f"{data_root}/{folder}", str(tmp_path)
    got = sorted(map(tuple, apply_catalog_edits(spark, data_dir, root).collect()))
    stored = store.read_current(spark, root, ["cat_tipos_contenido", "cat_clasificaciones", "cat_paises", "cat_generos",
                                              "personas", "titulos", *BRIDGES, CHANGES])
    before, after = by_id(build_catalog(read_table(spark, data_dir, "title_rows"))), by_id(stored)
    expected = [(i, "removed", r["show_id"], None) for i, r in before.items() if i not in after]
    expected += [(i, c, before[i][c], r[c]) for i, r in after.items() for c in r.asDict() if before[i][c] != r[c]]
    assert got == sorted(expected) and {c for _, c, _, _ in got} >= {"removed", "listed_in"}
    for bridge in BRIDGES:
        assert stored[bridge].join(stored["titulos"], "id_titulo", "left_anti").isEmpty()


def test_edits_that_meet_on_one_title(spark):
    """The titles and edits are made up for the test."""
    rows = [
        (1, "s1", "Movie", "One", "Ana", "Bo", None, None, 2019, "PG", "90 min", "Drama, Comedy", None),
        (2, "s2", None, "Two", None, "Bo, Ana", None, None, 2018, "PG", "80 min", "Drama", None),
        (3, "s3", "Movie", "Three", "Bo", None, None, None, 2018, "PG", "80 min", "Crime", None),
    ]
    removals = spark.createDataFrame([(" s1 ",), ("s9",)], "show_id string")
    renames = spark.createDataFrame([("Drama", "Crime"), ("Nothing", "New")], "old_name string, new_name string")
    credits = spark.createDataFrame(
        [(1, "s1", "Bo", "director", None), (2, "s2", "Ana", "director", None), (3, "s2", "Ana", "cast", 1), (4, "s3", "Nobody", "cast", 1)],
        "credit_id bigint, show_id string, person_name string, role string, credit_order int")
    _, changes = edit_catalog(build_catalog(spark.createDataFrame(rows, TITLE_ROWS)), removals, renames, credits)
    assert sorted(map(tuple, changes.collect())) == [
        (1, "removed", "s1", None), (2, "director", None, "Ana"), (2, "listed_in", "Drama", "Crime")]
