"""Asking the whole corpus about values, block by block.

Documents are dealt into blocks of bounded size.  A block asks about each distinct
value once, however many of its documents hold it, and the answers come back to the
block.  A value held by a third of all documents therefore costs one entry per block,
and no task gathers the documents that share it.  Values travel packed in arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 10 << 20
MESSAGE = "block int, bucket int, kind int, keys binary, owners binary"
NO_OWNER = np.iinfo(np.int64).max


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """(block, doc_id, text as bytes) and the number of blocks, about ``block_bytes`` of text each.

    Rows with equal doc_id share a block.  NULL texts become empty, and rows with a
    NULL doc_id are spread by their text.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil((total + 1) / block_bytes)
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return docs.select(
        F.pmod(key, F.lit(blocks)).cast("int").alias("block"), F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")), blocks


def post(block: int, kind: int, hashes: np.ndarray, buckets: int, owners: np.ndarray | None = None) -> pd.DataFrame:
    """Messages of a block: its sorted distinct 64-bit ``hashes``, cut by value into ``buckets`` ranges."""
    ends = np.searchsorted(hashes, _range_starts(buckets)[1:])
    parts = np.split(hashes, ends)
    owned = np.split(owners, ends) if owners is not None else [np.empty(0, np.int64)] * buckets
    rows = [(block, k, kind, p.tobytes(), o.tobytes()) for k, (p, o) in enumerate(zip(parts, owned, strict=True)) if len(p)]
    return pd.DataFrame(rows, columns=["block", "bucket", "kind", "keys", "owners"])


def _range_starts(buckets: int) -> np.ndarray:
    return np.array([(k << 64) // buckets for k in range(buckets)], np.uint64)


def received(messages: pd.DataFrame, kind: int, field: str, dtype: type) -> np.ndarray:
    """The answers of one kind, in the order of the hashes that the block posted."""
    own = messages[messages["kind"] == kind].sort_values("bucket")
    return np.frombuffer(b"".join(own[field]), dtype)


def smallest_owner(group: pd.DataFrame) -> pd.DataFrame:
    """Answer every posted hash with the smallest owner that any block named for it."""
    keys = [np.frombuffer(k, np.uint64) for k in group["keys"]]
    owners = [np.frombuffer(o, np.int64) for o in group["owners"]]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    least = np.full(len(distinct), NO_OWNER)
    np.minimum.at(least, at, np.concatenate(owners))
    ends = np.cumsum([len(k) for k in keys])[:-1]
    return group.assign(keys=b"", owners=[o.tobytes() for o in np.split(least[at], ends)])


def seen_elsewhere(group: pd.DataFrame) -> pd.DataFrame:
    """Answer every posted hash with 1 if another block posted it too, else 0."""
    keys = [np.frombuffer(k, np.uint64) for k in group["keys"]]
    distinct, at, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    ends = np.cumsum([len(k) for k in keys])[:-1]
    return group.assign(keys=[s.tobytes() for s in np.split((count[at] > 1).astype(np.uint8), ends)], owners=b"")


def documents_of(block: pd.DataFrame) -> Iterator[tuple[int, bytes]]:
    """(owner, text) of each document; a NULL doc_id owns nothing, as ``NO_OWNER``."""
    owner = block["doc_id"].astype("Int64").fillna(NO_OWNER).to_numpy(np.int64)
    return zip(owner, block["text"], strict=True)
