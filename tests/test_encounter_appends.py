"""Stays appended in batches give the tables of a single run."""

import pytest
from pyspark.sql import functions as F

from relform.plans.encounter_appends import append_encounters, stay_links, stored_encounters
from relform.plans.encounters import ENCOUNTER_TABLES, build_encounters
from relform.sources import store
from relform.sources.tables import read_table

AS_OF = "2025-03-01 12:00:00"


def contents(tables):
    return {name: sorted(map(str, tables[name].select(*sorted(tables[name].columns)).collect())) for name in ENCOUNTER_TABLES}


@pytest.fixture(scope="module")
def whole(spark, odd):
    return contents(build_encounters(read_table(spark, odd, "icu_rows"), AS_OF))


@pytest.mark.parametrize("shares", [[0.5], [0.02, 0.9]])
def test_equals_a_single_run(spark, odd, tmp_path, whole, shares):
    raw = read_table(spark, odd, "icu_rows")
    cuts = [0, *raw.agg(F.percentile("src_line", shares)).first()[0], 1 << 60]
    for low, high in zip(cuts, cuts[1:]):
        tables = append_encounters(str(tmp_path), raw.where((F.col("src_line") > low) & (F.col("src_line") <= high)), AS_OF)
    assert contents(tables) == whole
    links = stay_links(tables)
    assert links.count() == raw.count() and links.dropna().count() == raw.count()


def test_reruns_and_a_stop_between_two_tables(spark, odd, tmp_path, whole, monkeypatch):
    root, raw = str(tmp_path), read_table(spark, odd, "icu_rows")
    middle = raw.agg(F.percentile("src_line", 0.5)).first()[0]
    first, second = raw.where(F.col("src_line") <= middle), raw.where(F.col("src_line") > middle)
    before = contents(append_encounters(root, first, AS_OF))
    write = store.write_version

    def stops_between_tables(tables, root, version, order):
        write(tables, root, version, order[:6])
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "write_version", stops_between_tables)
    with pytest.raises(RuntimeError, match="stopped"):
        append_encounters(root, second, AS_OF)
    assert contents(stored_encounters(spark, root)) == before
    monkeypatch.setattr(store, "write_version", write)
    for batch in (second, second, first):
        assert contents(append_encounters(root, batch, AS_OF)) == whole
