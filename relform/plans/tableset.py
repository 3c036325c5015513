"""A named set of tables computed on first use.

Jobs that need one table of a pipeline build only that table and its parents;
a table used by several others is built once and shared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame


class TableSet(Mapping[str, DataFrame]):
    """Mapping of table name to DataFrame; each factory runs at most once."""

    def __init__(self, factories: dict[str, Callable[[], DataFrame]]):
        self._factories = dict(factories)
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._factories[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._factories)

    def __len__(self) -> int:
        return len(self._factories)
