"""Removing byte strings that an earlier document already holds, found as maximal repeats.

Only text that can repeat is compared.  Every 50-byte string is represented by the
lowest-hashed 16 bytes inside it, its anchor; equal strings have equal anchors, so a
string whose anchor stands nowhere else is unique.  The text around the remaining
anchors is gathered by anchor, and each gathering is searched with a suffix array: a
stack scan over the common prefixes of neighbours walks the tree of intervals, and an
interval whose members are preceded by different bytes is a maximal repeat.  All its
occurrences are used, not just neighbouring ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm.blocks import MESSAGE, documents_of, in_blocks, post, received, seen_elsewhere
from relform.llm.wordhash import distinct, mix
from relform.sources.tables import read_table

_ANCHOR = 16
_ANCHORS, _PIECES = 1, 2
#: Bytes that are hashed at a time, also inside a long text.
_CHUNK = 1 << 18
#: Pieces that share one suffix array; more only when a single anchor has more.
_BATCH = 3_000
_FACTOR = 0x9E3779B97F4A7C15
_BYTE = np.random.Generator(np.random.PCG64(21)).integers(1, 1 << 63, 256, np.uint64)
_BYTE_32 = (_BYTE >> np.uint64(16)).astype(np.uint32)


def repeat_intervals(common: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(first, last, length) of every maximal repeat of at least ``least`` bytes in a suffix array.

    ``common[i]`` is the length of the prefix that suffix i shares with suffix i - 1,
    and ``before[i]`` the byte before suffix i, or -1 at the start of a text, which
    differs from everything.  ``first`` to ``last`` are all suffixes that begin with
    the repeat.
    """
    stack: list[list[int]] = []  # [length, first suffix, byte before all members or -1 if they differ]
    for i in range(1, len(common) + 1):
        length = int(common[i]) if i < len(common) else 0
        if length < least and not stack:
            continue
        first, byte = i - 1, int(before[i - 1])
        while stack and stack[-1][0] > length:
            deep, first, own = stack.pop()
            byte = byte if byte == own else -1
            if byte < 0:
                yield first, i - 1, deep
        if length >= least:
            if stack and stack[-1][0] == length:
                stack[-1][2] = byte if byte == stack[-1][2] else -1
            else:
                stack.append([length, first, byte])
        elif stack:
            stack.clear()


def covered_by_earlier(pieces: np.ndarray, sizes: np.ndarray, owners: np.ndarray, least: int) -> np.ndarray:
    """Which bytes of each piece lie in a string of ``least`` bytes that a piece with a smaller owner also holds.

    ``pieces`` are zero-padded rows of bytes with the given ``sizes``.
    """
    n, width = pieces.shape
    starts = sizes - least + 1
    row = np.repeat(np.arange(n), starts)
    start = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
    padded = np.concatenate([pieces, np.zeros((n, width), np.uint8)], axis=1)
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)[row, start]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes, row, start = suffixes[order], row[order], start[order]
    left = sizes[row] - start
    differ = np.ones((len(row), width + 1), bool)
    differ[1:, :width] = suffixes[1:] != suffixes[:-1]
    common = differ.argmax(axis=1)
    common[1:] = np.minimum(common[1:], np.minimum(left[1:], left[:-1]))
    before = np.where(start > 0, padded[row, start - 1].astype(np.int64), -1)
    edge = np.zeros((n, width + 1), np.int32)
    owner = owners[row]
    for first, last, length in repeat_intervals(common, before, least):
        own = owner[first : last + 1]
        late = np.flatnonzero(own > own.min()) + first
        if len(late):
            np.add.at(edge, (row[late], start[late]), 1)
            np.add.at(edge, (row[late], start[late] + length), -1)
    return np.cumsum(edge[:, :width], axis=1) > 0


def _cut(data: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, anchor hash): runs of ``least``-byte strings that share an anchor, by where they start.

    ``ends`` are the ends of texts in ``data``; no string crosses them.  Anchors are the
    strings with the lowest hashes, so their keys come from another hash, which spreads them evenly.
    """
    count = len(data) - least + 1
    inside = np.ones(max(0, count), bool)
    for end in ends:
        inside[max(0, end - least + 1) : end] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        return starts, starts, starts.astype(np.uint64)
    hashes, span = _BYTE_32[data], 1
    while span < _ANCHOR:
        hashes = hashes[:-span] * np.uint32(pow(_FACTOR, span, 1 << 32)) + hashes[span:]
        span *= 2
    hashes ^= hashes >> np.uint32(16)
    hashes *= np.uint32(_FACTOR & 0xFFFFFFFF)
    # With the place in the lower half, the smallest value is the first of equal hashes.
    low = hashes.astype(np.uint64) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    span, wide = 1, least - _ANCHOR + 1
    while span < wide:
        step = min(span, wide - span)
        low = np.minimum(low[step:], low[:-step])
        span += step
    anchor = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    halves = np.lib.stride_tricks.sliding_window_view(data, _ANCHOR)[anchor[new]].view(np.uint64)
    keys = mix(mix(halves[:, 0]) * np.uint64(_FACTOR) + halves[:, 1])
    return starts[new], starts[np.append(new[1:], len(starts)) - 1], keys


class _Bytes:
    """A block's texts in one row of bytes, cut into pieces that each belong to one anchor."""

    def __init__(self, block: pd.DataFrame, least: int):
        owners, texts = zip(*documents_of(block), strict=True)
        self.least, self.width = least, 2 * least - _ANCHOR
        self.sizes = np.array([len(t) for t in texts])
        self.data = np.frombuffer(b"".join([*texts, bytes(self.width)]), np.uint8)
        ends = np.cumsum(self.sizes)
        cuts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        bounds = [0]
        for begin, end in zip((ends - self.sizes).tolist(), ends.tolist(), strict=True):
            if end - bounds[-1] > _CHUNK:  # at fixed places of a long text, so that the order of rows has no effect
                bounds += range(begin, end, _CHUNK)
        for start, stop in pairwise([*bounds, int(ends[-1])]):
            stop = min(stop + least - 1, int(ends[-1]))
            inner = ends[np.searchsorted(ends, start, "right") : np.searchsorted(ends, stop)]
            first, last, keys = _cut(self.data[start:stop], inner - start, least)
            cuts.append((first + start, last + start, keys))
        self.first, self.last, self.keys = (np.concatenate(part) for part in zip(*cuts, strict=True))
        self.owner = np.array(owners, np.int64)[np.searchsorted(ends, self.first, "right")]

    def pieces(self, answers: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchors that stand elsewhere too, their distinct pieces in order of anchor, which piece each has).

        A piece stands under the smallest owner that has it in this block.
        """
        _, which, count = np.unique(self.keys, return_inverse=True, return_counts=True)
        elsewhere = received(answers, _ANCHORS, "keys", np.uint8).astype(bool)
        shared = np.flatnonzero((elsewhere | (count > 1))[which]) if len(which) else which
        found = np.zeros(len(shared), _piece(self.width))
        found["key"], found["owner"] = self.keys[shared], self.owner[shared]
        found["size"] = self.last[shared] - self.first[shared] + self.least
        text = np.lib.stride_tricks.sliding_window_view(self.data, self.width)[self.first[shared]]
        found["text"] = np.where(np.arange(self.width) < found["size"][:, None], text, np.uint8(0))
        return shared, *_distinct(found)


def _piece(width: int) -> np.dtype:
    return np.dtype([("key", np.uint64), ("owner", np.int64), ("size", np.int64), ("text", np.uint8, (width,))])


def _distinct(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pieces by key, size and text, each under its smallest owner, and which of them each piece is."""
    digest = pieces["key"] + pieces["size"].astype(np.uint64)
    columns = np.ascontiguousarray(pieces["text"].T)
    for column in columns:
        digest *= np.uint64(_FACTOR)
        digest += _BYTE[column]
    digest = mix(digest)
    order = np.lexsort((pieces["owner"], digest, pieces["key"]))
    new = np.diff(digest[order], prepend=np.uint64(0)) != 0
    new[:1] = True
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return pieces[order[new]], which


def remove_repeated_bytes(docs: DataFrame, least: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_bytes) for every document, its text taken as UTF-8 bytes.

    A byte is removed when a string of ``least`` bytes that covers it also starts in a
    document with a smaller doc_id.  Strings are judged on the input, never cross
    documents, and may overlap.  ``n_spans`` counts the runs of removed bytes; as cuts
    fall between any two bytes, ``kept_bytes`` need not be valid UTF-8.

    NULL texts are empty.  Repeated rows do not remove each other, as their doc_id is
    not smaller.  A row with a NULL doc_id loses what any document with an id holds and
    removes nothing elsewhere.  Other columns are ignored.
    """
    blocked, blocks = in_blocks(docs)
    kind = _piece(2 * least - _ANCHOR)

    def ask_anchors(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return post(key[0], _ANCHORS, distinct(_Bytes(block, least).keys), blocks)

    def ask_pieces(key: tuple, block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        _, pieces, _ = _Bytes(block, least).pieces(answers)
        return post(key[0], _PIECES, pieces["key"], blocks, pieces).assign(keys=b"")  # each piece holds its key

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        posted = [np.frombuffer(o, kind) for o in group["owners"]]
        everything = np.concatenate(posted)
        pieces, which = _distinct(everything)
        _, at, count = np.unique(pieces["key"], return_inverse=True, return_counts=True)
        several = np.flatnonzero(count[at] > 1)
        gone = np.zeros((len(pieces), kind["text"].shape[0]), bool)
        # Equal strings have equal anchors, so batches that end between two anchors miss none.
        ends = np.append(np.flatnonzero(np.diff(pieces["key"][several])) + 1, len(several))
        start = 0
        while start < len(several):
            end = ends[np.searchsorted(ends, min(start + _BATCH, len(several)))]
            own, start = several[start:end], end
            gone[own] = covered_by_earlier(pieces["text"][own], pieces["size"][own], pieces["owner"][own], least)
        late = everything["owner"] > pieces["owner"][which]
        whole = np.arange(gone.shape[1]) < everything["size"][:, None]
        packed = np.packbits(gone[which] | (late[:, None] & whole), axis=1)
        ends = np.cumsum([len(p) for p in posted])[:-1]
        return group.assign(keys=[p.tobytes() for p in np.split(packed, ends)], owners=b"")

    def remove(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        text = _Bytes(block, least)
        shared, pieces, which = text.pieces(answers)
        gone = np.zeros(len(text.data) + 1, bool)
        if len(shared):
            packed = received(answers, _PIECES, "keys", np.uint8).reshape(len(pieces), -1)
            late = text.owner[shared] > pieces["owner"][which]
            touched = np.flatnonzero(late | packed.any(axis=1)[which])
            first, late, which = text.first[shared[touched]], late[touched], which[touched]
            packed, whole = packed[which], np.where(late, pieces["size"][which], 0)
            for column in range(text.width):
                bit = packed[:, column // 8] >> (7 - column % 8) & 1
                gone[first[(bit == 1) | (column < whole)] + column] = True
        out, start = [], 0
        for size in text.sizes:
            own = gone[start : start + size]
            runs = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
            out.append((int(size), int(own.sum()), runs, text.data[start : start + size][~own].tobytes()))
            start += size
        frame = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_bytes"])
        frame.insert(0, "doc_id", block["doc_id"].astype("Int64").to_numpy())
        return frame

    by_block = blocked.groupBy("block")
    anchors = by_block.applyInPandas(ask_anchors, MESSAGE).groupBy("bucket").applyInPandas(seen_elsewhere, MESSAGE)
    pieces = by_block.cogroup(anchors.groupBy("block")).applyInPandas(ask_pieces, MESSAGE)
    answers = anchors.union(pieces.groupBy("bucket").applyInPandas(compare, MESSAGE))
    return by_block.cogroup(answers.groupBy("block")).applyInPandas(
        remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary")


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier ones, as counts and a digest."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
