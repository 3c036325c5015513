"""Finding passwords, keys and tokens in texts through an inverted index of trigrams.

Each rule is a regular expression.  A Boolean query over trigrams is derived from it,
which every text that matches must satisfy: ``gh[op]_`` needs ``gho`` and ``ho_``, or
``ghp`` and ``hp_``.  The index holds, for each trigram of any query, the texts that
contain it.  Intersecting and uniting these postings gives the candidates of a rule,
and only they are searched with its expression.  A rule without a trigram that all its
matches share searches every text.

The index is cut into segments, one for each batch of rows that a task receives.
Postings and texts stay together, so nothing is shuffled and no common trigram gathers
in one place.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import product
from re import _constants as syntax
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.sources.tables import read_table

#: Most spellings of one part of an expression that are listed one by one.
_SPELLINGS = 64
_CHUNK = 1 << 20


@dataclass(frozen=True)
class Rule:
    """What one kind of secret looks like.

    ``pattern`` follows ASCII rules.  Matches whose ``group`` has fewer than ``least``
    characters are dropped after the search, so the text they cover is not searched again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN (?:[A-Z]{2,10} ){0,2}PRIVATE KEY-----[^-]*-----END (?:[A-Z]{2,10} ){0,2}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abeprs]-[A-Za-z0-9-]{20,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("cloud_api", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,2000}\.eyJ[A-Za-z0-9_-]{10,4000}\.[A-Za-z0-9_-]{20,1000}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,15}://[^\s/:@]{1,100}:[^\s/:@]{3,200}@[A-Za-z0-9]"),
)

#: A trigram, or all or any of several queries.  ``ALL`` of nothing holds for every text.
Query = bytes | tuple[str, tuple["Query", ...]]
ALL, ANY = "all", "any"
EVERY_TEXT: Query = (ALL, ())


def _combine(how: str, queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(queries))
    if how == ANY and EVERY_TEXT in parts:
        return EVERY_TEXT
    if how == ALL:
        parts = tuple(p for p in parts if p != EVERY_TEXT)
    return parts[0] if len(parts) == 1 else (how, parts)


def _needs(spellings: Iterable[bytes]) -> Query:
    return _combine(ANY, (_combine(ALL, (s[i : i + 3] for i in range(len(s) - 2))) for s in sorted(spellings)))


def _joined(parts: Iterable[set[bytes] | None]) -> set[bytes] | None:
    """All ways to write one spelling of each part after the other; None if they are too many."""
    found = {b""}
    for part in parts:
        if part is None or len(found) * len(part) > _SPELLINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def _spellings(kind: object, value: object) -> set[bytes] | None:
    """Every text one element of an expression matches, in lower case; None if there are too many."""
    if kind is syntax.LITERAL:
        return {chr(value).encode().lower()}
    if kind is syntax.AT:
        return {b""}
    if kind is syntax.IN and all(k in (syntax.LITERAL, syntax.RANGE) for k, _ in value):
        ranges = [(v, v) if k is syntax.LITERAL else v for k, v in value]
        if sum(last - first + 1 for first, last in ranges) <= _SPELLINGS // 8:
            return {chr(c).encode().lower() for first, last in ranges for c in range(first, last + 1)}
    if kind is syntax.SUBPATTERN:
        return _joined(_spellings(*item) for item in value[-1])
    if kind is syntax.BRANCH:
        found = [_joined(_spellings(*item) for item in branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind is syntax.MAX_REPEAT and value[1] <= 4:
        once = _joined(_spellings(*item) for item in value[2])
        found = [_joined([once] * times) for times in range(value[0], value[1] + 1)]
        return None if None in found else set().union(*found)
    return None


def _query_inside(kind: object, value: object) -> Query:
    """What an element with too many spellings needs all the same."""
    if kind is syntax.SUBPATTERN:
        return _query_of(value[-1])
    if kind is syntax.BRANCH:
        return _combine(ANY, map(_query_of, value[1]))
    if kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[0] > 0:
        return _query_of(value[2])
    return EVERY_TEXT


def _query_of(items: Iterable[tuple[object, object]]) -> Query:
    needed, known = [], {b""}
    for item in items:
        own = _spellings(*item)
        longer = _joined([known, own])
        if longer is None:
            needed.append(_needs(known))
            longer = own or {b""}
            if own is None:
                needed.append(_query_inside(*item))
        known = longer
    return _combine(ALL, [*needed, _needs(known)])


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that every text matching ``pattern`` contains."""
    return _query_of(parser.parse(pattern, re.ASCII))


def trigrams_in(query: Query) -> set[bytes]:
    return {query} if isinstance(query, bytes) else set().union(*map(trigrams_in, query[1]))


class Segment:
    """Postings of some trigrams over a batch of texts: for each trigram, which texts hold it."""

    def __init__(self, texts: Sequence[bytes], trigrams: Sequence[bytes]):
        self.size = len(texts)
        self.rows = {trigram: k for k, trigram in enumerate(trigrams)}
        self.postings = np.zeros((len(trigrams) + 1, self.size), bool)
        number = _numbers(tuple(trigrams))
        data = b"\n".join(texts).lower()
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
        for at in range(0, len(data), _CHUNK):
            part = np.frombuffer(data, np.uint8, min(_CHUNK + 2, len(data) - at), at).astype(np.uint32)
            found = number[(part[:-2] << 16) | (part[1:-1] << 8) | part[2:]]
            places = np.flatnonzero(found)
            self.postings[found[places] - 1, np.searchsorted(starts, places + at, "right") - 1] = True

    def search(self, query: Query) -> np.ndarray:
        """Which texts satisfy ``query``."""
        if isinstance(query, bytes):
            return self.postings[self.rows[query]]
        how, parts = query
        found = np.full(self.size, how == ALL)
        for part in parts:
            found = found & self.search(part) if how == ALL else found | self.search(part)
        return found


@lru_cache(maxsize=2)
def _numbers(trigrams: tuple[bytes, ...]) -> np.ndarray:
    """Number from 1 of each trigram, at its value as a 24-bit integer; 0 elsewhere."""
    table = np.zeros(1 << 24, np.uint16)
    table[[int.from_bytes(t) for t in trigrams]] = np.arange(1, len(trigrams) + 1)
    return table


def secret_spans(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Array of (kind, start, end) of all secrets of a text, ordered by start and then by rule.

    Places count code points and ``end`` is exclusive.  Matches of one rule do not overlap;
    those of different rules may.  NULL and empty texts give an empty array.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted(set().union(*map(trigrams_in, queries)))
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(batch: pa.Array) -> pa.Array:
        texts = [t or "" for t in batch.to_pylist()]
        segment = Segment([t.encode() for t in texts], trigrams)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
            search = re.compile(rule.pattern, re.ASCII).finditer
            for k in np.flatnonzero(segment.search(query)):
                found[k] += [(m.start(), order, m.end()) for m in search(texts[k])
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return pa.array([[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(own)]
                         for own in found], spans)

    return scan(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every whole document: counts of the base kinds and all spans."""
    spans = F.col("spans")
    kinds = [rule.kind for rule in BASE_RULES]
    counts = [F.size(of_kinds(spans, [kind])).cast("bigint").alias(f"n_{kind}") for kind in kinds]
    return read_table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("spans")).select(
        "doc_id", *counts, F.sha2(listed(of_kinds(spans, kinds)), 256).alias("base_sha256"), listed(spans).alias("spans"))
