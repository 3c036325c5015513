"""Operators on small hand-built tables: ids, entities, bridges, checks."""

import random

import pytest
from pyspark.sql import functions as F
from relform.operators.entities import keep_first, most_frequent
from relform.operators.keys import append_new_values, dim_first_seen, dim_sorted, factorize, with_row_ids
from relform.operators.profile import candidate_keys, functional_dependencies, list_columns
from relform.operators.relations import bridge_ordinal, bridge_primary, explode_positions
from relform.functions.text import split_items
from relform.plans.catalog import build_catalog


def test_with_row_ids_matches_a_global_order(spark):
    n = 20000
    df = spark.range(n).select((F.col("id") * 7919 % n).alias("k"), F.lit("x").alias("v")).repartition(13)
    got = with_row_ids(df, ["k"], "rid").select("k", "rid").collect()
    assert sorted((r["k"], r["rid"]) for r in got) == [(k, k + 1) for k in range(n)]


def test_with_row_ids_start_and_partitions(spark):
    df = spark.createDataFrame([(i, f"n{i}") for i in (5, 3, 9, 1)], "k long, v string")
    for parts in (1, 3, 8):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        got = sorted(tuple(r) for r in with_row_ids(df, ["k"], "id", start=11).select("k", "id").collect())
        assert got == [(1, 11), (3, 12), (5, 13), (9, 14)]
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_first_seen_and_sorted_dimensions(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, None)], "ord long, v string")
    first = sorted(tuple(r) for r in dim_first_seen(df, "v", "ord", "id").collect())
    assert first == [(1, "b"), (2, "a")]
    srt = sorted(tuple(r) for r in dim_sorted(df, "v", "id").collect())
    assert srt == [(1, "a"), (2, "b")]


def test_code_point_order(spark):
    df = spark.createDataFrame([("Teen TV Shows",), ("TV Thrillers",), ("a",), ("Z",), ("Á",)], "v string")
    got = [r["v"] for r in dim_sorted(df, "v", "id").orderBy("id").collect()]
    assert got == ["TV Thrillers", "Teen TV Shows", "Z", "a", "Á"]


def test_factorize_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(1, 7), (2, None), (3, 7), (4, 2), (5, None)], "ord long, u long")
    got = sorted(tuple(r) for r in factorize(df, "u", "ord", "code").select("ord", "code").collect())
    assert got == [(1, 1), (2, 2), (3, 1), (4, 3), (5, 2)]


def test_keep_first_keeps_nulls(spark):
    df = spark.createDataFrame([("k", 1, None), ("k", 2, "x"), ("j", 3, "y")], "key string, ord long, v string")
    got = sorted(tuple(r) for r in keep_first(df, ["key"], "ord", ["v"]).collect())
    assert got == [("j", 3, "y"), ("k", 1, None)]


def test_most_frequent(spark):
    vals = ["b", "a", "b", "a", None, None, None]
    rows = [("k", v) for v in vals] + [("n", None)]
    df = spark.createDataFrame(rows, "key string, v string")
    got = sorted(tuple(r) for r in most_frequent(df, "key", "v").collect())
    assert got == [("k", "a"), ("n", None)]


def test_bridges_positions(spark):
    df = spark.createDataFrame([(1, "A,,B,A,C"), (2, ", X, Y, X")], "id long, s string")
    items = explode_positions(df.select("id", split_items("s").alias("l")), "id", "l")
    dim = spark.createDataFrame([("A", 10), ("B", 11), ("C", 12), ("X", 13), ("Y", 14)], "name string, did long")
    order = sorted(tuple(r) for r in bridge_ordinal(items, "id", dim, "name", "did", "pos_out").collect())
    assert order == [(1, 10, 1), (1, 11, 2), (1, 12, 4), (2, 13, 1), (2, 14, 2)]
    prim = sorted(tuple(r) for r in bridge_primary(items, "id", dim, "name", "did", "p").collect())
    assert prim == [(1, 10, True), (1, 11, False), (1, 12, False), (2, 13, True), (2, 14, False)]


def test_append_new_values_is_idempotent(spark):
    dim = spark.createDataFrame([(1, "b"), (2, "d")], "id long, name string")
    cand = spark.createDataFrame([("a",), ("d",), ("c",)], "name string")
    once = append_new_values(dim, cand, "id", "name")
    twice = append_new_values(once, cand, "id", "name")
    expected = [(1, "b"), (2, "d"), (3, "a"), (4, "c")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_profiles_by_brute_force(spark):
    rows = [(1, "x", "p"), (2, "x", "q"), (3, "y", "p"), (4, "y", None)]
    df = spark.createDataFrame(rows, "a long, b string, c string")
    assert candidate_keys(df, ["a", "b", "c"]) == [("a",), ("b", "c")]
    deps = functional_dependencies(df, ["a", "b", "c"], max_lhs=2)
    assert deps == [(("a",), "b"), (("a",), "c"), (("b", "c"), "a")]


@pytest.mark.parametrize("sample_rows", [1, 20, 1000])
def test_discovery_does_not_depend_on_the_sample(spark, sample_rows):
    rng = random.Random(1)
    rows = [(i % 40, i % 8, rng.choice([None, "x", "y"]), float("nan") if i % 40 == 3 else i % 40 / 2, i) for i in range(200)]
    columns = ["a", "b", "c", "d", "e"]
    df = spark.createDataFrame(rows, "a long, b long, c string, d double, e long")
    assert candidate_keys(df, columns, sample_rows=sample_rows) == [("e",)]
    assert functional_dependencies(df, columns, sample_rows=sample_rows) == [
        (("a",), "b"), (("a",), "d"), (("d",), "a"), (("d",), "b"),
        (("e",), "a"), (("e",), "b"), (("e",), "c"), (("e",), "d")]


def test_lists_are_told_from_dates_and_prose(spark):
    genres, months = ["Drama", "Crime", "Comedy"], ["May 1", "June 2", "July 3"]
    rows = [(i, ", ".join(genres[i % 3 :] + genres[: i % 3]), f"{months[i % 3]}, 202{i % 4}", f"In the year {i}, one, or {i + 1}, left",
             None, "x,x" if i == 1 else "plain") for i in range(12)]
    df = spark.createDataFrame(rows, "line long, genre string, added string, prose string, nothing string, once string")
    got = {r["column_name"]: tuple(r)[1:] for r in list_columns(df, "line", df.columns[1:]).collect()}
    assert got["genre"] == (1.0, 1.0, True)
    assert got["added"] == (1.0, 0.0, False) and got["prose"] == (1.0, 0.0, False)
    assert got["nothing"] == (0.0, 0.0, False) and got["once"] == (1 / 12, 0.0, False)


def test_round_trip_counts_compares_multisets(spark):
    from relform.sources.csv_io import round_trip_counts

    schema = "k long, v string, x double"
    a = spark.createDataFrame([(1, "a", 1.5), (1, "a", 1.5), (2, None, None), (3, "", 0.0)], schema)
    same = spark.createDataFrame([(3, "", 0.0), (2, None, None), (1, "a", 1.5), (1, "a", 1.5)], schema)
    fewer = spark.createDataFrame([(1, "a", 1.5), (2, None, None), (3, "", 0.0)], schema)
    other = spark.createDataFrame([(1, "a", 1.5), (1, "a", 1.5), (2, "", None), (3, "", 0.0)], schema)
    empty = spark.createDataFrame([], schema)
    assert tuple(round_trip_counts(a, same).first()) == (4, 4, True)
    assert tuple(round_trip_counts(a, fewer).first()) == (4, 3, False)
    assert tuple(round_trip_counts(a, other).first()) == (4, 4, False)
    assert tuple(round_trip_counts(empty, empty).first()) == (0, 0, True)


def test_with_row_ids_orders_by_several_columns(spark):
    n = 5000
    df = spark.range(n).select((F.col("id") % 7).alias("g"), (F.col("id") * 31 % n).alias("k"), F.lit("x").alias("v"))
    got = with_row_ids(df, ["g", "k"], "rid").select("g", "k", "rid").collect()
    assert [r["rid"] for r in sorted(got)] == list(range(1, n + 1))


def test_with_row_ids_scalar_start(spark):
    df = spark.createDataFrame([(i,) for i in (5, 3, 9)], "k long")
    got = sorted(tuple(r) for r in with_row_ids(df, ["k"], "id", start=F.lit(41)).collect())
    assert got == [(3, 41), (5, 42), (9, 43)]


def test_rows_that_share_a_value_stay_spread_when_it_is_looked_up(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}  # as if Spark took every table for a large one
    before = {name: spark.conf.get(name) for name in settings}
    rows = spark.range(4000).select(
        F.col("id").alias("src_line"), F.concat(F.lit("s"), "id").alias("show_id"), F.lit("Movie").alias("type"),
        F.lit("TV-MA").alias("rating"), F.lit("Spain").alias("country"),
        *[F.lit(None).cast("string").alias(c) for c in ("title", "director", "cast", "date_added", "duration", "listed_in", "description")],
        F.lit(2020).alias("release_year"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tables = build_catalog(rows)
        found = tables["titulos"].where("id_tipo = 1 and id_clasificacion = 1")
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 4000 and max(sizes) < 1000
