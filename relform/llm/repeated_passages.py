"""Removing passages of words that an earlier document already holds.

Only some positions of each document are looked at first: those whose number modulo 7
is 0, 1 or 3.  Every difference modulo 7 occurs between two of these, so two
documents that share 13 words always share a 7-word anchor that starts at such a
position in both.  Anchors seen only once are dropped; around the others the match is
extended to full 13-word windows, and those decide what is removed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm.blocks import (
    MESSAGE,
    NO_OWNER,
    documents_of,
    in_blocks,
    post,
    received,
    seen_elsewhere,
    smallest_owner,
)
from relform.llm.wordhash import distinct, hash_texts, hash_windows
from relform.sources.tables import read_table

PERIOD = 7
COVER = np.isin(np.arange(PERIOD), (0, 1, 3))
_ANCHORS, _WINDOWS = 1, 2


class _Words:
    """Word hashes of a block's documents in one row, with each word's place in its document."""

    def __init__(self, block: pd.DataFrame):
        owners, texts = zip(*documents_of(block), strict=True)
        self.hashes, self.sizes = hash_texts(texts)
        ends = np.cumsum(self.sizes)
        self.owner = np.repeat(np.array(owners, np.int64), self.sizes)
        self.place = np.arange(len(self.hashes)) - np.repeat(ends - self.sizes, self.sizes)
        self.left = np.repeat(ends, self.sizes) - np.arange(len(self.hashes))

    def anchors(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(positions, hashes) of the anchors: ``width`` words from a cover position."""
        at = np.flatnonzero(COVER[self.place % PERIOD] & (self.left >= width))
        return at, hash_windows(self.hashes, width)[at] if len(at) else np.empty(0, np.uint64)

    def windows(self, width: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions, hashes) of the ``width``-word windows that hold a shared anchor."""
        near = np.zeros(len(self.hashes) + 1, bool)
        for back in range(PERIOD):
            at = shared[self.place[shared] >= back] - back
            near[at] = True
        at = np.flatnonzero(near[:-1] & (self.left >= width))
        return at, hash_windows(self.hashes, width)[at] if len(at) else np.empty(0, np.uint64)


def _shared_windows(words: _Words, answers: pd.DataFrame, width: int) -> tuple[np.ndarray, ...]:
    """Windows around anchors that stand elsewhere too: positions, distinct hashes, and which hash each has."""
    at, anchors = words.anchors(width - PERIOD + 1)
    _, which, count = np.unique(anchors, return_inverse=True, return_counts=True)
    elsewhere = received(answers, _ANCHORS, "keys", np.uint8).astype(bool)
    shared = at[(elsewhere | (count > 1))[which]] if len(at) else at
    at, windows = words.windows(width, shared)
    return at, *np.unique(windows, return_inverse=True)


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every document.

    A word is removed when a window of ``width`` words that covers it also starts in
    a document with a smaller doc_id.  Windows are judged on the input, not on what
    is left.  The kept words are joined by single spaces.

    NULL and empty texts have no words.  Repeated rows do not remove each other, as
    their doc_id is not smaller.  A row with a NULL doc_id loses what any document
    with an id holds and removes nothing elsewhere.  Other columns are ignored.
    """
    blocked, blocks = in_blocks(docs)

    def ask_anchors(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        _, anchors = _Words(block).anchors(width - PERIOD + 1)
        return post(key[0], _ANCHORS, distinct(anchors), blocks)

    def ask_windows(key: tuple, block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        words = _Words(block)
        at, windows, which = _shared_windows(words, answers, width)
        owners = np.full(len(windows), NO_OWNER)
        np.minimum.at(owners, which, words.owner[at])
        return post(key[0], _WINDOWS, windows, blocks, owners)

    def remove(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        words = _Words(block)
        at, _, which = _shared_windows(words, answers, width)
        first = received(answers, _WINDOWS, "owners", np.int64)
        late = at[first[which] < words.owner[at]] if len(at) else at
        edge = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edge, late, 1)
        np.add.at(edge, late + width, -1)
        kept = np.cumsum(edge[:-1]) == 0
        out = []
        for text, own in zip(block["text"], np.split(kept, np.cumsum(words.sizes)[:-1]), strict=True):
            out.append((len(own), int(len(own) - own.sum()), b" ".join(compress(text.split(), own.tolist()))))
        frame = pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])
        frame.insert(0, "doc_id", block["doc_id"].astype("Int64").to_numpy())
        return frame

    by_block = blocked.groupBy("block")
    anchors = by_block.applyInPandas(ask_anchors, MESSAGE).groupBy("bucket").applyInPandas(seen_elsewhere, MESSAGE)
    windows = by_block.cogroup(anchors.groupBy("block")).applyInPandas(ask_windows, MESSAGE)
    answers = anchors.union(windows.groupBy("bucket").applyInPandas(smallest_owner, MESSAGE))
    cleaned = by_block.cogroup(answers.groupBy("block")).applyInPandas(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, kept_text binary")
    return cleaned.withColumn("kept_text", F.col("kept_text").cast("string"))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 13-word passages of earlier ones, as counts and a digest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
