"""Word and shingle hashing shared by the text operators.

Words are maximal runs of characters outside space and TAB..CR, which is what
``bytes.split()`` returns for UTF-8 text.  Texts are handled as UTF-8 bytes, so no
decoding is needed and code points never split.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_ODD = np.uint64(0xD6E8FEB86659FD93)
_ODD_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A random value for each byte; white space has none, so it adds nothing to a word.
_BYTE = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, np.uint64) * ~_SPACE
_CHUNK = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    return _scramble(values, _ODD)


def unmix(values: np.ndarray) -> np.ndarray:
    """The values that ``mix`` scrambled."""
    return _scramble(values, _ODD_INVERSE)


def _scramble(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    x = values ^ (values >> np.uint64(32))
    x *= factor
    x ^= x >> np.uint64(32)
    x *= factor
    x ^= x >> np.uint64(32)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order; sorting is faster here than the hash table of ``np.unique``."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]


@lru_cache(maxsize=4)
def _powers(bits: int, inverse: bool) -> np.ndarray:
    """The first 2^bits powers of the multiplier or of its inverse, modulo 2^64."""
    base = pow(_MULTIPLIER, -1, 1 << 64) if inverse else _MULTIPLIER
    table = np.ones(1, np.uint64)
    for k in range(bits):
        table = np.concatenate([table, table * np.uint64(pow(base, 1 << k, 1 << 64))])
    return table


def _hash_joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join([b"", *texts]), np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    sizes = np.diff(np.searchsorted(starts, bounds, "right"))
    if not len(starts):
        return np.empty(0, np.uint64), sizes
    bits = max(20, int(len(data)).bit_length())
    sums = np.add.reduceat(_BYTE[data] * _powers(bits, False)[: len(data)], starts)
    return mix(sums * _powers(bits, True)[starts]), sizes


def hash_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hashes of all words of the texts in order, number of words of each text)."""
    hashes, sizes, chunk, held = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [], 0
    for k, text in enumerate(texts):
        chunk.append(text)
        held += len(text)
        if held >= _CHUNK or k == len(texts) - 1:
            found, counts = _hash_joined(chunk)
            hashes.append(found)
            sizes.append(counts)
            chunk, held = [], 0
    return np.concatenate(hashes), np.concatenate(sizes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes; empty when there are fewer."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for k in range(1, width):
        total *= np.uint64(_MULTIPLIER)
        total += hashes[k : k + count]
    return mix(total)


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a text, A-Z lower-cased.

    A text with fewer words is one shingle holding them all; one without words has none.
    """
    words, _ = hash_texts([(text or b"").lower()])
    return distinct(hash_windows(words, min(width, len(words)))) if len(words) else words
