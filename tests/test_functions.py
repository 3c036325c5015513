"""Column expressions on small hand-built rows, odd values included."""

import datetime

from relform.functions.labels import RATING_FALLBACK, RATING_LABELS, label_lookup
from relform.functions.text import (
    collapse_ws,
    null_na_tokens,
    parse_date_multi,
    parse_integer_trunc,
    parse_number,
    parse_quantity_unit,
    parse_timestamp_mdy_hm,
    split_items,
    strip_ws,
)


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_split_items(spark):
    df = one_col(spark, [" A ,, B ,A", None, " , ", "x  y,\tz　"])
    got = [r[0] for r in df.select(split_items("s")).collect()]
    assert got == [["A", "B", "A"], [], [], ["x y", "z"]]


def test_strip_and_collapse_cover_unicode_space(spark):
    df = one_col(spark, ["  a  b ", "\x1cq\x1f", "", None])
    rows = df.select(strip_ws("s"), collapse_ws("s")).collect()
    assert [tuple(r) for r in rows] == [("a  b", "a b"), ("q", "q"), ("", ""), (None, None)]


def test_parse_date_multi(spark):
    df = one_col(spark, [" August 4, 2017", "Aug 4, 2017", "2017-8-4", "August  4,  2017",
                         "February 30, 2021", "04/08/2017", None])
    got = [r[0] for r in df.select(parse_date_multi("s")).collect()]
    d = datetime.date(2017, 8, 4)
    assert got == [d, d, d, d, None, None, None]


def test_parse_quantity_unit(spark):
    df = one_col(spark, ["90 MINUTES", "2 seasons", "3 HOURS x", "90", "90min", "1.5 h", "1 Season", None])
    got = [tuple(r[0]) for r in df.select(parse_quantity_unit("s")).collect()]
    assert got == [(90, "min"), (2, "Seasons"), (3, "Hours"), (None, None), (None, None),
                   (None, None), (1, "Season"), (None, None)]


def test_numbers_and_na_tokens(spark):
    df = one_col(spark, ["17850.0", " 12 ", "1d", "abc", "NaN", "3.0", "-2.7", "1,25", "1e3", ""])
    rows = df.select(
        null_na_tokens("s").alias("n"),
        parse_integer_trunc(strip_ws(null_na_tokens("s"))).alias("i"),
        parse_number(strip_ws(null_na_tokens("s"))).alias("d"),
    ).collect()
    assert [r["i"] for r in rows] == [17850, 12, None, None, None, 3, -2, None, 1000, None]
    assert [r["d"] for r in rows] == [17850.0, 12.0, None, None, None, 3.0, -2.7, None, 1000.0, None]
    assert rows[4]["n"] is None and rows[9]["n"] is None


def test_timestamp_parse_is_zone_free(spark):
    df = one_col(spark, ["12/1/2023 8:26", "1/13/2024 14:05", "2024-05-01 10:00", "2/30/2024 1:00", "not a date"])
    got = [r[0] for r in df.select(parse_timestamp_mdy_hm("s")).collect()]
    assert got[:2] == [datetime.datetime(2023, 12, 1, 8, 26), datetime.datetime(2024, 1, 13, 14, 5)]
    assert got[2:] == [None, None, None]


def test_rating_labels(spark):
    df = one_col(spark, ["TV-MA", "74 min", "PG-13"])
    got = [r[0] for r in df.select(label_lookup("s", RATING_LABELS, RATING_FALLBACK)).collect()]
    assert got == ["Mature Audience", "Sin descripción", "Parents Cautioned"]
