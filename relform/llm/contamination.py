"""Finding benchmark items inside documents by SimHash fingerprints.

Documents are cut into windows of a few words, at most half the item, so that a copied
item holds a whole unchanged window even if words at its ends or a few inside are
altered.  Short items have narrower windows of their own.  Items are fingerprinted at
every offset, which makes up for the fixed cuts.  A 64-bit SimHash lets windows that differ little
differ in few bits; split into one part more than the allowed number of bits, two
such fingerprints always agree on some part, so a plain equality join finds every
pair within the radius.

A match only says where an item may stand.  The document's words at that place, as
many as the item has, are then compared with the item by weighted shingles: a shingle
counts less the more items share it, and a foreign one as much as the item's own do on
average.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relform.operators.relations import union_all
from relform.sources.tables import read_table

PARTS = 4
RADIUS = PARTS - 1
SHINGLE = 5
#: An item of 13 words or more that is altered as far as a similarity of 0.8 allows keeps 11 words in a row.
WINDOW = 6
#: Fingerprint rows of the benchmark up to which they are sent to every executor (about 40 bytes each).
BROADCAST_ROWS = 500_000
_LANES = 0x0101010101010101


def words_of(text: Column) -> Column:
    """Lower-cased words of a text; white space at either end of it leaves an empty word there."""
    return F.split(F.lower(text), r"[\x20\x09-\x0D]+")


def simhash(words: Column, width: int) -> Column:
    """64-bit SimHash of an array of ``width`` words, at most 16.

    A bit is set when it is set in the hashes of more than half of the words.  Eight
    bits are counted at a time, each in a byte of its own.
    """
    total = None
    hashes = [F.xxhash64(F.get(words, F.lit(k))) for k in range(width)]
    for lane in range(8):
        count = sum((F.shiftrightunsigned(h, lane).bitwiseAND(F.lit(_LANES)) for h in hashes[1:]),
                    F.shiftrightunsigned(hashes[0], lane).bitwiseAND(F.lit(_LANES)))
        full = (count + F.lit(_LANES * (15 - width // 2))).bitwiseAND(F.lit(_LANES * 16))
        bits = F.shiftleft(F.shiftrightunsigned(full, 4), lane)
        total = bits if total is None else total.bitwiseOR(bits)
    return total


def _parts(fingerprint: Column) -> Column:
    """The parts of a fingerprint, each with its number."""
    size = 64 // PARTS
    return F.array(*[
        F.shiftrightunsigned(fingerprint, size * k).bitwiseAND(F.lit((1 << size) - 1)) + F.lit(k << size)
        for k in range(PARTS)])


def _windows(words: Column, width: int, step: int) -> Column:
    """(place, words) of every window of ``width`` words, one each ``step`` words."""
    last = F.size(words) - width
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last, F.lit(step)),
        lambda i: F.struct(i.alias("place"), F.slice(words, i + 1, width).alias("words"))))


def _shingles(words: Column) -> Column:
    """Distinct shingles of an array of at least ``SHINGLE`` words."""
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1)), lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, start_word, similarity) for every item found in a document, at its best place.

    ``docs(doc_id, text)`` is searched for ``benchmark(item_id, text)``; an item is
    found where the weighted similarity of shingles reaches ``similarity``.  An item
    is found at any place and in any number of documents.

    Items below 5 words have no shingle and are not searched; NULL and empty texts hold
    and match nothing.  Rows without doc_id or item_id are left out, repeated rows give
    one result, and other columns are ignored.
    """
    trimmed = F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))
    items = benchmark.where("item_id is not null").select("item_id", words_of(trimmed).alias("item")).where(
        F.size("item") >= SHINGLE).distinct()
    # Up to 12 words only an exact copy is similar enough, and holds any window of half its length.
    width = F.least(F.lit(WINDOW), F.floor((F.size("item") + 1) / 2)).cast("int")
    widths = [r[0] for r in items.select(width).distinct().collect()] or [WINDOW]

    listed = items.select("item_id", F.explode(_shingles(F.col("item"))).alias("shingle"))
    shared = listed.groupBy("shingle").agg((1 / F.count_distinct("item_id")).alias("weight"))
    weighed = listed.join(shared, "shingle").groupBy("item_id").agg(
        F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias("weights"))

    texts = docs.where("doc_id is not null").select("doc_id", "text")
    places = union_all([_places(texts, items.where(width == w), w) for w in widths]).groupBy("doc_id").agg(
        F.collect_set(F.struct("item_id", "start_word", "n")).alias("places"))
    # The generator keeps Spark from splitting the text again for each place.
    split = places.join(texts, "doc_id").select("doc_id", "places", F.explode(F.array(words_of(F.col("text")))).alias("words"))
    passages = split.select("doc_id", F.explode(F.transform("places", lambda p: F.struct(
        p["item_id"].alias("item_id"), p["start_word"].alias("start_word"),
        F.slice("words", p["start_word"] + 1, p["n"]).alias("passage")))).alias("p")).select("doc_id", "p.*")

    found = _shingles(F.col("passage"))
    both = F.aggregate(F.filter(found, lambda s: F.map_contains_key("weights", s)), F.lit(0.0),
                       lambda total, s: total + F.try_element_at("weights", s))
    own = F.aggregate(F.map_values("weights"), F.lit(0.0), lambda total, w: total + w)
    other = F.size(F.filter(found, lambda s: ~F.map_contains_key("weights", s)))
    foreign = other * own / F.size("weights")
    return (
        passages.where(F.size("passage") >= SHINGLE).join(weighed, "item_id")
        .select("doc_id", "item_id", "start_word", (both / (own + foreign)).alias("similarity"))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start_word"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("start_word"), "best.similarity")
    )


def _places(texts: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """(doc_id, item_id, n, start_word) wherever a window of a document is within the radius of one of an item."""
    index = items.select(
        "item_id", F.size("item").alias("n"), F.explode(_windows(F.col("item"), width, 1)).alias("w")).select(
        "item_id", "n", F.col("w.place").alias("offset"), simhash(F.col("w.words"), width).alias("item_print")).select(
        "*", F.explode(_parts(F.col("item_print"))).alias("part"))
    if index.count() <= BROADCAST_ROWS:
        index = F.broadcast(index)
    prints = texts.select("doc_id", words_of(F.col("text")).alias("words")).select(
        "doc_id", F.explode(_windows(F.col("words"), width, width)).alias("w")).select(
        "doc_id", F.col("w.place").alias("place"), simhash(F.col("w.words"), width).alias("print")).select(
        "*", F.explode(_parts(F.col("print"))).alias("part"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    return prints.join(index, "part").where(near).select(
        "doc_id", "item_id", "n", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("start_word"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the document table."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
