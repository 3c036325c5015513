"""Comparing names across sources that differ in case and accents."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def without_marks(text: str | None) -> str | None:
    """Canonically decomposed text without its nonspacing marks, such as accents."""
    if text is None or text.isascii():
        return text
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")


def simplified_name(name: Column) -> Column:
    """A name without accents, in lower case; NULL stays NULL.

    Spark has no function for Unicode decomposition, so Arrow batches go through Python.
    Apply it to distinct names.
    """

    @F.pandas_udf("string")
    def simplify(names: pd.Series) -> pd.Series:
        return names.map(lambda n: None if n is None else without_marks(n).lower())

    return simplify(name)
