"""Document quality from labelled lines: a linear-chain conditional random field.

Every line of a document is content or boilerplate.  The field scores a labelling by
the features of each line and by which label follows which; Viterbi decoding finds
the best labelling of the whole document, and the share of words in content lines
decides whether it is kept.  Features count for little alone: a short line between
two paragraphs stays content, the same line inside a menu does not.

The field is trained here by maximum likelihood from documents with a quality label:
all lines of a good one are taken as content, all of a bad one as boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.sources.tables import read_table

_SYMBOLS = b"#*$%&|<>"
_NO_SYMBOL = bytes(set(range(256)) - set(_SYMBOLS))
_UPPER = bytes(set(range(256)) - set(range(65, 91)))
_DIGITS = bytes(set(range(256)) - set(range(48, 58)))
_CONTINUATION = bytes(range(128, 192))
_ENDS = re.compile(rb"[.!?:;,\"')\]]$")
FEATURES = ("always", "short", "very_short", "symbol_words", "upper_letters", "digits", "separators",
            "repeats_words", "repeats_line", "short_no_end_mark", "exclaims")
CONTENT, BOILERPLATE = 0, 1


def line_features(words: list[bytes], line: bytes, seen: bool) -> tuple[float, ...]:
    """Values between 0 and 1 of the features in ``FEATURES`` for a line that has words."""
    n, size = len(words), max(1, len(line))
    symbols = len(line.translate(None, _NO_SYMBOL))
    bars = line.count(b" | ") + line.count(b" > ")
    return (
        1.0, float(n < 6), float(n < 3), min(1.0, symbols / n), len(line.translate(None, _UPPER)) / size,
        len(line.translate(None, _DIGITS)) / size, min(1.0, 3 * bars / n),
        sum(map(eq, words, words[1:])) / n, float(seen), float(n < 6 and not _ENDS.search(line.rstrip())),
        min(1.0, line.count(b"!") / n),
    )


def read_lines(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """(features, words per line, repeated lines) over the lines that hold words."""
    seen: set[bytes] = set()
    rows, sizes, repeated = [], [], 0
    for line in text.split(b"\n"):
        words = line.split()
        if words:
            again = line in seen
            repeated += again
            seen.add(line)
            rows.append(line_features(words, line, again))
            sizes.append(len(words))
    return np.array(rows).reshape(-1, len(FEATURES)), np.array(sizes, np.int64), repeated


def viterbi(scores: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The best labelling: ``scores[line, label]`` plus ``follows[label, next label]`` along it; ties take label 0."""
    best, came = scores[0], np.zeros(scores.shape, np.int8)
    b0, b1 = float(best[0]), float(best[1])
    (f00, f01), (f10, f11) = follows.tolist()
    for i, (s0, s1) in enumerate(scores[1:].tolist(), 1):
        came[i, 0], came[i, 1] = b1 + f10 > b0 + f00, b1 + f11 > b0 + f01
        b0, b1 = max(b0 + f00, b1 + f10) + s0, max(b0 + f01, b1 + f11) + s1
    labels = np.empty(len(scores), np.int8)
    labels[-1] = b1 > b0
    for i in range(len(scores) - 1, 0, -1):
        labels[i - 1] = came[i, labels[i]]
    return labels


def _expectations(scores: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each line and expected transitions, by the forward-backward recursions."""
    n = len(scores)
    ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = scores[0]
    for i in range(1, n):
        ahead[i] = scores[i] + np.logaddexp(ahead[i - 1, 0] + follows[0], ahead[i - 1, 1] + follows[1])
    for i in range(n - 2, -1, -1):
        then = scores[i + 1] + behind[i + 1]
        behind[i] = np.logaddexp(follows[:, 0] + then[0], follows[:, 1] + then[1])
    total = np.logaddexp(*ahead[-1])
    moves = np.exp(ahead[:-1, :, None] + follows + (scores[1:] + behind[1:])[:, None, :] - total)
    return np.exp(ahead + behind - total), moves.sum(axis=0)


def train(documents: list[tuple[np.ndarray, int]], steps: int = 60, penalty: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """(line weights [feature, label], transition weights) of the field, by penalised likelihood ascent.

    ``documents`` holds line features and the label of all lines.  Each document
    counts by its mean over lines, so long ones do not outweigh the others.
    """
    weights, follows = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
    square = [np.full_like(weights, 1e-6), np.full_like(follows, 1e-6)]
    for _ in range(steps):
        up, up_follows = -penalty * weights, -penalty * follows
        for features, label in documents:
            chances, moves = _expectations(features @ weights, follows)
            gain = -chances
            gain[:, label] += 1
            up = up + features.T @ gain / (len(features) * len(documents) / 10)
            seen = np.zeros((2, 2))
            seen[label, label] = len(features) - 1
            up_follows = up_follows + (seen - moves) / (len(features) * len(documents) / 10)
        for value, step, total in ((weights, up, square[0]), (follows, up_follows, square[1])):
            total += step**2
            value += 0.5 * step / np.sqrt(total)
    return weights, follows


def fit_line_field(
    docs: DataFrame, labels: DataFrame, most_documents: int = 400, most_lines: int = 1000
) -> tuple[np.ndarray, np.ndarray]:
    """Train on at most ``most_documents`` labelled documents, half of each quality, lowest id hash first.

    Only labels of documents in ``docs`` that hold words count.  Of each document, up to
    ``most_lines`` lines are used, spread evenly over the whole text.  Without documents of
    both qualities the field has no preference and every document counts as content.
    """

    def draw(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = [read_lines(text)[0] for text in batch]
            yield pd.Series([f[np.arange(n) * len(f) // n].tobytes() for f in found for n in [min(len(f), most_lines)]])

    worded = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    rated = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality")).join(worded.select("doc_id"), "doc_id", "left_semi")
    picked = rated.where("quality = 1").orderBy(F.xxhash64("doc_id")).limit(most_documents // 2).union(
        rated.where("quality = 0").orderBy(F.xxhash64("doc_id")).limit(most_documents // 2))
    texts = worded.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    lines = F.pandas_udf(draw, "binary")(F.col("text").cast("binary")).alias("lines")
    sample = [(np.frombuffer(row["lines"]).reshape(-1, len(FEATURES)), CONTENT if row["quality"] else BOILERPLATE)
              for row in sorted(texts.select("doc_id", "quality", lines).collect(), key=lambda r: (r["doc_id"], r["lines"]))]
    if len({label for _, label in sample}) < 2:
        return np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
    return train(sample)


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside ``width``-word windows that occur at least twice in the list."""
    if len(words) <= width:
        return 0
    windows = list(zip(*(words[k:] for k in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    again = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words) + 1, np.int64)
    covered[: len(windows)] += again
    covered[width : width + len(windows)] -= again
    return int((np.cumsum(covered) > 0).sum())


VERDICT = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
           "base_failed boolean, content_share double, kept boolean")


def quality_verdict(text: Column, field: tuple[np.ndarray, np.ndarray], min_content: float = 0.5) -> Column:
    """The ``VERDICT`` struct of a text column; see ``line_quality``."""
    weights, follows = field

    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            out = []
            for text in batch:
                text = text or b""
                words = text.split()
                features, sizes, repeated_lines = read_lines(text)
                share = 0.0
                if words:
                    labels = viterbi(features @ weights, follows)
                    share = float(sizes[labels == CONTENT].sum() / len(words))
                again = repeated_words(words)
                failed = len(words) < 10 or 100 * again > 20 * len(words)
                out.append((len(words), len(b"".join(words).translate(None, _CONTINUATION)),
                            len(text.translate(None, _NO_SYMBOL)), repeated_lines, again, failed, share,
                            not failed and share >= min_content))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in VERDICT.split(", ")])

    return F.pandas_udf(judge, VERDICT)(text.cast("binary"))


def line_quality(docs: DataFrame, field: tuple[np.ndarray, np.ndarray], min_content: float = 0.5) -> DataFrame:
    """One row per document with its text statistics, its content share and the verdict.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under 10 words, or over 20% repeated words), content_share (of the
    words, in lines decoded as content) and kept: not base_failed and a content
    share of at least ``min_content``.  NULL and empty texts have no words, so they
    fail the base rules with a content share of 0.  Rows are judged one by one:
    repeated rows give repeated results, a NULL id is carried through, and other
    columns are ignored.
    """
    verdict = quality_verdict(F.col("text"), field, min_content).alias("verdict")
    return docs.select(F.col("doc_id").cast("bigint"), verdict).select("doc_id", "verdict.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict for every document, with the field trained on the quality labels beside it."""
    docs = read_table(spark, data_dir, "documents")
    return line_quality(docs, fit_line_field(docs, read_table(spark, data_dir, "labels")))
