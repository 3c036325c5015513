"""Scoring texts with a hierarchical Pitman-Yor language model.

The model spells words letter by letter, so words never seen in training get a fair
probability too.  Every context of up to five letters is a restaurant whose customers
are the letters that followed it.  A customer who opens a new table sends a customer to
the restaurant of the next shorter context, which all contexts with that ending share.
How customers sit is sampled by Gibbs sweeps; the predictive probabilities of several
samples are averaged.

Blocks of documents count their distinct letter sequences, the counts meet by
sequence, and the sampled probabilities return to the blocks that asked.  The
restaurants of contexts that end in the same letter form a tree that depends on no
other, so each such tree is sampled by one task; its size is the number of distinct
sequences, not the length of the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.llm.blocks import MESSAGE, documents_of, in_blocks, post, received
from relform.llm.wordhash import hash_texts, mix, unmix
from relform.sources.tables import read_table

DEPTH = 5
#: Larger blocks share more letter sequences, so they ask about fewer in total.
BLOCK_BYTES = 24 << 20
_START = b"\n" * DEPTH
_LETTERS, _TOKENS = 1, 2
_END = np.uint64(1)
_CHUNK = 2_000_000


def held_out(doc_id: pd.Series) -> np.ndarray:
    """True for the tenth of the documents that is never trained on, chosen by the CRC-32 of the id's digits."""
    return np.array([zlib.crc32(b"" if pd.isna(i) else str(int(i)).encode()) % 10 == 0 for i in doc_id], bool)


def _spelled(text: bytes) -> bytes:
    """A text as letters: each word ends in a space, and a word of no letters ends the text."""
    words = text.lower().split()
    return b" ".join([*words, b"", b""]) if words else b" "


def _sequences(texts: list[bytes]) -> np.ndarray:
    """Each letter of spelled texts with the ``DEPTH`` letters before it, packed into 64 bits, oldest first."""
    data = np.frombuffer(b"".join([_START + t for t in texts]), np.uint8)
    packed = np.zeros(len(data), np.uint64)
    for back in range(DEPTH + 1):
        packed[back:] |= data[: len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    sizes = np.array([len(t) for t in texts])
    letter = np.ones(len(data), bool)
    starts = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    letter[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return packed[letter]


def _in_chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= _CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, with an end after each, and the number of tokens of each."""
    words, sizes = hash_texts([text.lower() for text in texts])
    return np.insert(words, np.cumsum(sizes), _END), sizes + 1


def _counted(values: np.ndarray, known: bool) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and how often each occurs; 0 times if they are not ``known`` to training."""
    keys, counts = np.unique(values, return_counts=True)
    return keys, counts * known


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their counts summed over the parts."""
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([c for _, c in parts]), len(keys)).astype(np.int64)


def _summed(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of all messages with summed counts, each posted key's place among them, and the messages' ends."""
    keys = [np.frombuffer(k, np.uint64) for k in group["keys"]]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.bincount(at, np.concatenate([np.frombuffer(o, np.int64) for o in group["owners"]]), len(distinct))
    return distinct, counts.astype(np.int64), at, np.cumsum([len(k) for k in keys])[:-1]


def _look_up(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each wanted key; ``keys`` are sorted hashes and hold all of them.

    The first bits of a hash lead to its neighbourhood, from where it is a few steps.
    """
    shift = np.uint64(64 - max(8, len(keys).bit_length()))
    starts = np.searchsorted(keys, np.arange(1 << int(64 - shift), dtype=np.uint64) << shift)
    at = starts[wanted >> shift]
    missed = np.flatnonzero(keys[at] != wanted)
    while missed.size:
        at[missed] += 1
        missed = missed[keys[at[missed]] != wanted[missed]]
    return values[at]


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken when the customers of each dish sit down one after the other.

    The n-th finds a new table with odds ``pull`` to n - 1 - discount * tables.  From
    the 16th on customers sit down in groups that double, as the odds hardly change.
    """
    tables = np.minimum(customers, 1)
    seated, open_ = 1, np.arange(len(customers))
    while (open_ := open_[customers[open_] > seated]).size:
        step = 1 if seated < 16 else seated
        group = np.minimum(customers[open_] - seated, step)
        busy = seated + (group - 1) / 2 - discount * tables[open_]
        chance = pull[open_] / (pull[open_] + np.maximum(busy, 1e-9))
        tables[open_] += rng.random(len(open_)) < chance if step == 1 else rng.binomial(group, chance)
        seated += step
    return tables


def sample_restaurants(
    sequences: np.ndarray, counts: np.ndarray, discount: float, strength: float, burn_in: int, samples: int, seed: int
) -> np.ndarray:
    """Averaged probability of the last letter of each sequence after the letters before it.

    ``sequences`` are distinct; those with a count of 0 are only asked about.
    """
    rng = np.random.default_rng(seed)
    levels, keys = [], sequences
    for depth in range(DEPTH, 0, -1):
        _, room = np.unique(keys >> np.uint64(8), return_inverse=True)
        shorter, above = np.unique(keys & np.uint64((1 << 8 * depth) - 1), return_inverse=True)
        levels.append([np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64), room, above])
        keys = shorter
    levels[0][0] = counts
    for k, (customers, tables, _, above) in enumerate(levels):
        tables[:] = np.minimum(customers, 1)
        if k + 1 < len(levels):
            levels[k + 1][0] = np.bincount(above, tables, len(levels[k + 1][1])).astype(np.int64)
    average = np.zeros(len(sequences))
    for sweep in range(burn_in + samples):
        inherited, chances = [], np.full(len(keys), 1 / 256)
        for customers, tables, room, above in reversed(levels):
            base = chances[above]
            free = (strength + discount * np.bincount(room, tables))[room]
            inherited.append(free * base)
            chances = (customers - discount * tables + free * base) / (strength + np.bincount(room, customers)[room])
        if sweep >= burn_in:
            average += chances / samples
        for k, pull in enumerate(reversed(inherited)):
            customers, _, _, above = levels[k]
            levels[k][1] = seat(customers, pull, discount, rng)
            if k + 1 < len(levels):
                levels[k + 1][0] = np.bincount(above, levels[k][1], len(levels[k + 1][1])).astype(np.int64)
    return average


def score_texts(
    docs: DataFrame, discount: float = 0.5, strength: float = 1.0, burn_in: int = 2, samples: int = 3, seed: int = 11
) -> DataFrame:
    """One row per document with its log10 probability under the model and under a unigram model.

    Columns: doc_id, held_out (the document was not trained on), n_tokens (words and
    one end), n_known (tokens seen in training), train_tokens, base_score (add-0.1
    unigrams), score (this model), perplexity (10 to the power -score / n_tokens).
    A-Z are lower-cased.

    NULL and empty texts are an end alone.  A NULL doc_id counts as empty digits, which
    is held out.  Repeated rows are trained on and scored each.  Other columns are
    ignored; an empty table gives an empty result.
    """
    blocked, blocks = in_blocks(docs, BLOCK_BYTES)

    def ask(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        out, texts = held_out(block["doc_id"]), [text for _, text in documents_of(block)]
        letters, tokens = [], []
        for known in (False, True):
            own = [text for text, skipped in zip(texts, out, strict=True) if skipped != known]
            for chunk in _in_chunks(own):
                letters.append(_counted(mix(_sequences([_spelled(text) for text in chunk])), known))
                tokens.append(_counted(_tokens(chunk)[0], known))
        letter_keys, letter_counts = _merge(letters)
        token_keys, token_counts = _merge(tokens)
        return pd.concat([post(key[0], _LETTERS, letter_keys, blocks, letter_counts),
                          post(key[0], _TOKENS, token_keys, blocks, token_counts)])

    def answer_tokens(group: pd.DataFrame) -> pd.DataFrame:
        _, counts, at, ends = _summed(group)
        first = np.arange(len(group)) == 0
        return group.assign(owners=[c.tobytes() for c in np.split(counts[at].astype(np.float64), ends)],
                            tokens=first * counts.sum(), types=first * (counts > 0).sum())

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts, _, _ = _summed(group)
        last = (unmix(keys) >> np.uint64(8)) & np.uint64(255)
        bucket = int(group["bucket"].iloc[0])
        rows = [(bucket, int(k), keys[last == k].tobytes(), counts[last == k].tobytes()) for k in np.unique(last)]
        return pd.DataFrame(rows, columns=["bucket", "ending", "keys", "owners"])

    def sample(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts, at, ends = _summed(group)
        chances = sample_restaurants(
            unmix(keys), counts, discount, strength, burn_in, samples, seed + int(group["ending"].iloc[0]))
        return group.assign(owners=[c.tobytes() for c in np.split(np.log10(chances)[at], ends)])

    def answer_letters(group: pd.DataFrame, sampled: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(sampled["keys"]), np.uint64)
        scores = np.frombuffer(b"".join(sampled["owners"]), np.float64)
        order = np.argsort(keys)
        return group.assign(owners=[
            _look_up(np.frombuffer(k, np.uint64), keys[order], scores[order]).tobytes() for k in group["keys"]])

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        letters, tokens = ((received(answers, kind, "keys", np.uint64), received(answers, kind, "owners", np.float64))
                           for kind in (_LETTERS, _TOKENS))
        out = []
        for chunk in _in_chunks([text for _, text in documents_of(block)]):
            spelled = [_spelled(text) for text in chunk]
            ends = np.cumsum([len(text) for text in spelled])[:-1]
            scores = np.add.reduceat(_look_up(mix(_sequences(spelled)), *letters), np.concatenate([[0], ends]).astype(int))
            found, sizes = _tokens(chunk)
            counts, starts = _look_up(found, *tokens), np.cumsum(sizes) - sizes
            out.append(pd.DataFrame({
                "n_tokens": sizes, "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                "counts": np.add.reduceat(np.log10(counts + 0.1), starts), "score": scores}))
        frame = pd.concat(out, ignore_index=True)
        frame.insert(0, "doc_id", block["doc_id"].astype("Int64").to_numpy())
        frame.insert(1, "held_out", held_out(block["doc_id"]))
        return frame

    by_block = blocked.groupBy("block")
    posted = by_block.applyInPandas(ask, MESSAGE)
    tokens = posted.where(F.col("kind") == _TOKENS).groupBy("bucket").applyInPandas(
        answer_tokens, MESSAGE + ", tokens bigint, types bigint")
    letters = posted.where(F.col("kind") == _LETTERS).groupBy("bucket")
    tree = "bucket int, ending int, keys binary, owners binary"
    sampled = letters.applyInPandas(gather, tree).groupBy("ending").applyInPandas(sample, tree)
    answers = letters.cogroup(sampled.groupBy("bucket")).applyInPandas(answer_letters, MESSAGE).union(
        tokens.drop("tokens", "types"))
    scored = by_block.cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, counts double, score double")
    known = tokens.agg(F.struct(F.sum("tokens").alias("tokens"), F.sum("types").alias("types"))).scalar()
    spread = F.log10(F.col("known.tokens") + 0.1 * (F.col("known.types") + 1))
    return scored.withColumn("known", known).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.col("known.tokens").alias("train_tokens"),
        (F.col("counts") - F.col("n_tokens") * spread).alias("base_score"), "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a tenth of the documents is held out of training."""
    return score_texts(read_table(spark, data_dir, "documents"))
