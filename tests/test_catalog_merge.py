"""Merged catalogs follow the last row of every show id.  The title rows are made up for the test."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from relform.plans.catalog import BRIDGES, build_catalog, flat_view
from relform.plans.catalog_merge import merge_catalog, stored_catalog
from relform.sources import store
from relform.sources.tables import TITLE_ROWS, read_table

ROWS = [
    (1, "s1", "Movie", "One", "Ana, Bo", "Cy, Ana", "Spain, France", "May 1, 2020", 2019, "PG", "90 min", "Drama", "first"),
    (2, " s2", "Movie", "Two", "Bo", None, "France", None, 2018, "PG", "80 min", "Drama, Comedy", "second"),
    (3, None, "Movie", "no id", "Zed", None, None, None, 2018, None, None, None, None),
    (4, "s3", None, "Three", None, "Di", None, None, 2018, "R", None, "Comedy", None),
    (5, "s1 ", "TV Show", None, "Eve", None, None, None, 2021, None, "2 seasons", "Crime", None),
    (6, "S1", "Movie", "Other case", None, None, None, None, 2021, None, None, None, None),
    (7, "s3", "Movie", "Three again", "Di", None, "Spain", None, 2018, "R", None, None, None),
]


def rows(df):
    return Counter(map(tuple, df.collect()))


def flat(tables):
    return flat_view(tables, keep_id=True, untyped=True)


def test_corrections_replace_the_title_and_its_links(spark, tmp_path):
    root = str(tmp_path)
    merge_catalog(root, spark.createDataFrame(ROWS[:4], TITLE_ROWS), titles_in_part=1)
    before = store._published(spark, root)[1]["titulos"]
    tables = merge_catalog(root, spark.createDataFrame(ROWS[4:], TITLE_ROWS), titles_in_part=1)
    got = {r["id_titulo"]: r for r in flat(tables).collect()}
    assert [got[i]["show_id"] for i in sorted(got)] == ["s1", "s2", "s3", "S1"]
    assert tuple(got[1])[2:] == ("TV Show", "Sin título", "Eve", None, None, None, 2021, None, "2 Seasons", "Crime", None)
    assert (got[2]["director"], got[2]["cast"], got[2]["listed_in"]) == ("Bo", None, "Comedy, Drama")
    assert (got[3]["title"], got[3]["director"], got[3]["cast"], got[3]["country"]) == ("Three again", "Di", None, "Spain")
    for name in BRIDGES:
        assert tables[name].join(tables["titulos"], "id_titulo", "left_anti").isEmpty()
    # Only the title that nothing changed is still read from the first version.
    after = store._published(spark, root)[1]["titulos"]
    assert sorted(map(sorted, after.values())) == [[0, 2, 3], [1]]
    assert set(before) & set(after)


def test_merging_again_or_after_a_stop_changes_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    first, second = (spark.createDataFrame(part, TITLE_ROWS) for part in (ROWS[:4], ROWS[4:]))
    before = rows(flat(merge_catalog(root, first)))
    write = store.write_version

    def stops_between_tables(tables, root, version, order):
        write(tables, root, version, order[:7])
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "write_version", stops_between_tables)
    with pytest.raises(RuntimeError, match="stopped"):
        merge_catalog(root, second)
    assert rows(flat(stored_catalog(spark, root))) == before
    monkeypatch.setattr(store, "write_version", write)
    after = rows(flat(merge_catalog(root, second)))
    version = store.current_version(spark, root)
    for batch in (second, first):
        assert rows(flat(merge_catalog(root, batch))) == after
    assert store.current_version(spark, root) == version


@pytest.mark.parametrize("share", [0.1, 0.5, 1.0])
def test_cuts_do_not_matter(spark, odd, tmp_path, share):
    raw = read_table(spark, odd, "title_rows")
    cut = raw.agg(F.percentile("src_line", share)).first()[0]
    for batch in (raw.where(F.col("src_line") <= cut), raw.where(F.col("src_line") > cut)):
        tables = merge_catalog(str(tmp_path), batch, titles_in_part=100)
    # Built at once from the last row of each show id; ids follow the first row.
    show = F.trim("show_id", F.lit("\t\n\r \x0b\x0c\x85\xa0 　"))
    last = raw.groupBy(show.alias("s")).agg(F.max("src_line").alias("src_line")).where("s is not null")
    expected = flat_view(build_catalog(raw.join(last.select("src_line"), "src_line", "left_semi")), untyped=True)
    got = flat(tables)
    assert rows(got.drop("id_titulo")) == rows(expected)
    order = [r[0] for r in raw.where("show_id is not null").groupBy(show.alias("s")).agg(
        F.min("src_line").alias("l")).orderBy("l").select("s").collect()]
    assert [r["show_id"] for r in got.orderBy("id_titulo").collect()] == order
