"""Whole-column text, number and date cleaning built from Spark expressions.

Every function takes and returns a ``Column`` so it stays inside whole-stage
codegen; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.isspace() sees it: ASCII controls
# \t \n \v \f \r, the separators U+001C..U+001F, space, U+0085, U+00A0,
# U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
# The \x{...} form is read the same way by Java regex and by RE2.
WS_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_WS_RUN = WS_CLASS + "+"
# The same characters listed one by one, for trimming without a regular expression.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Text values that pandas' CSV reader turns into missing values by default.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# A decimal numeral: optional sign, digits with an optional fraction, optional exponent.
NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; inner text is unchanged."""
    return F.trim(_col(c), F.lit(WS_CHARS))


def collapse_ws(c: Column | str) -> Column:
    """Replace every whitespace run with one space, then strip both ends."""
    return F.trim(F.regexp_replace(_col(c), _WS_RUN, " "))


def null_na_tokens(c: Column | str, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """NULL for a value exactly equal to one of the NA tokens; other values unchanged."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def blank_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def split_items(c: Column | str) -> Column:
    """Comma list to array: each piece whitespace-collapsed, empty pieces dropped, order kept.

    NULL and blank cells give an empty array.
    """
    pieces = F.split(F.coalesce(_col(c), F.lit("")), ",")
    cleaned = F.transform(pieces, lambda x: collapse_ws(x))
    return F.filter(cleaned, lambda x: x != "")


def parse_number(c: Column | str) -> Column:
    """Text to double when it is a decimal numeral, else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMERAL), c.try_cast("double"))


def parse_integer_trunc(c: Column | str) -> Column:
    """Text to bigint for a decimal numeral, truncated toward zero ('17850.0' -> 17850).

    Numerals without an exponent keep all their digits, which a double would not.
    """
    c = _col(c)
    exact = F.when(c.rlike(_PLAIN_DECIMAL), F.substring_index(c, ".", 1).try_cast("bigint"))
    return F.coalesce(exact, parse_number(c).try_cast("bigint"))


def parse_timestamp_mdy_hm(c: Column | str) -> Column:
    """Parse 'M/d/yyyy H:mm' to timestamp_ntz; NULL when malformed or not a real time.

    Built from the parsed fields so the result never depends on the session time zone.
    """
    c = _col(c)
    ok = c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$")
    parts = F.split(c, "[/ :]")

    def part(i: int) -> Column:
        return F.get(parts, i).cast("int")

    return F.when(
        ok,
        F.try_make_timestamp_ntz(part(2), part(0), part(1), part(3), part(4), F.lit(0)),
    )


def format_timestamp(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.date_format(_col(c), fmt)


DATE_FORMATS = ("MMMM d, yyyy", "MMM d, yyyy", "yyyy-M-d")


def parse_date_multi(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Collapse whitespace, then try each date format in turn; NULL when none fits."""
    text = collapse_ws(c)
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def parse_quantity_unit(c: Column | str) -> Column:
    """Split '90 min' / '2 Seasons' into struct(value int, unit string).

    Needs at least two space-separated tokens, the first an integer; otherwise both
    fields are NULL.  A unit whose lower case starts with 'min' becomes 'min', any
    other is capitalized.  Extra tokens are ignored.
    """
    tokens = F.split(collapse_ws(c), " ")
    first = F.get(tokens, 0)
    second = F.get(tokens, 1)
    valid = (F.size(tokens) >= 2) & first.rlike(r"^[+-]?[0-9]+$") & first.try_cast("int").isNotNull()
    unit = F.when(F.lower(second).startswith("min"), F.lit("min")).otherwise(F.initcap(second))
    return F.struct(
        F.when(valid, first.try_cast("int")).alias("value"),
        F.when(valid, unit).alias("unit"),
    )


def format_quantity_unit(value: Column | str, unit: Column | str) -> Column:
    """'90 min' from (90, 'min'); NULL when either part is NULL."""
    return F.concat(_col(value).cast("string"), F.lit(" "), _col(unit))


def birth_date_from_age(age_years: Column | str, current_year: int) -> Column:
    """1 January of (current_year - age)."""
    return F.make_date(F.lit(current_year) - _col(age_years), F.lit(1), F.lit(1))


def timestamp_ntz_literal(value: datetime.datetime | str) -> Column:
    """A timestamp_ntz literal from a naive datetime or 'yyyy-MM-dd HH:mm:ss[.ffffff]' text."""
    if isinstance(value, datetime.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def days_before(as_of: datetime.datetime | str, days: int) -> Column:
    """as_of minus a number of days, truncated to the second, as a timestamp_ntz literal."""
    if isinstance(as_of, str):
        as_of = datetime.datetime.fromisoformat(as_of)
    shifted = as_of.replace(tzinfo=None) - datetime.timedelta(days=days)
    return timestamp_ntz_literal(shifted.replace(microsecond=0))
