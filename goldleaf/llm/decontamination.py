"""Benchmark items inside training documents, in Spark's own functions.

A document leaks an item if one of its windows of the item's length is nearly
the item. Every window that shares a 5-word shingle with an item, at the
shingle's place there, gets a SimHash fingerprint. Fingerprints are looked up
by blocks of their bits: with one block more than the radius, two fingerprints
within the radius agree in a block, so none is missed. Candidates are then
compared exactly, shingle by shingle with their counts.

Case and punctuation do not matter. Items of fewer than five words have to occur
whole; null and empty texts hold nothing. Documents are matched by ``doc_id``;
rows without one are left out, and repeated rows count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.storage import stored

SHINGLE = 5
SIMILARITY = 0.8
BITS = 64
# At a similarity of 0.8 fingerprints differ in 10 bits on average; over 20 is rarer than one in 3,000.
RADIUS = 20
BLOCKS = RADIUS + 1
PUNCTUATION = ".,;:!?\"'()[]"


def _shingles(df: DataFrame, length: int = SHINGLE) -> DataFrame:
    """Replace ``text`` by ``hashes``, one for each ``length`` words in a row; shorter texts have none."""
    plain = F.translate(F.lower("text"), "\t\n\x0b\x0c\r" + PUNCTUATION, "     ")
    # Generators keep the optimizer from splitting a text anew for each of its words.
    words = F.transform(F.array_remove(F.split(plain, " "), ""), lambda word: F.xxhash64(word))
    df = df.select("*", F.explode(F.array(words)).alias("words")).drop("text")
    hashes = F.transform(F.sequence(F.lit(0), F.size("words") - length),
                         lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(length)]))
    return df.where(F.size("words") >= length).select("*", F.explode(F.array(hashes)).alias("hashes")).drop("words")


def _short_leaks(texts: DataFrame, benchmark: DataFrame) -> list[DataFrame]:
    """Where items of fewer than ``SHINGLE`` words occur, for each such length that the benchmark has."""
    found = []
    for length in range(1, SHINGLE):
        items = _shingles(benchmark, length).where(F.size("hashes") == 1).select("item_id", F.col("hashes")[0].alias("hash"))
        if not items.isEmpty():
            places = _shingles(texts, length).select("doc_id", F.posexplode("hashes").alias("at", "hash"))
            found.append(places.join(stored(items, "short-items"), "hash").groupBy("doc_id", "item_id").agg(
                F.min("at").alias("first_word"), F.lit(1.0).alias("similarity")))
    return found


def _fingerprint() -> Column:
    """SimHash of a group's ``hash`` values: each bit as most of them, by count, have it."""
    def bit(k: int) -> Column:
        ones = F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(1)))
        return F.when(2 * ones > F.count("hash"), F.shiftleft(F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long"))
    return reduce(Column.bitwiseOR, [bit(k) for k in range(BITS)])


def _blocks(fingerprint: str) -> Column:
    """The fingerprint's bits in ``BLOCKS`` parts, each with its number."""
    edges = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    return F.array(*[
        F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << high - low) - 1)) + F.lit(i << 32)
        for i, (low, high) in enumerate(zip(edges, edges[1:]))])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, first word and similarity of the closest window of each item that a document leaks."""
    items = _shingles(benchmark.select("item_id", "text")).withColumn("n", F.size("hashes"))
    # Stored, so that their true size decides whether they are broadcast.
    parts = stored(items.select("item_id", "n", F.posexplode("hashes").alias("at", "hash")), "benchmark-shingles")
    texts = docs.select("doc_id", "text").where("doc_id is not null")

    # A doc_id may come with several texts; each is searched by itself.
    copy = F.xxhash64("text").alias("copy")
    places = _shingles(texts.select("doc_id", copy, "text")).select("doc_id", "copy", F.posexplode("hashes").alias("at", "hash"))
    starts = places.join(parts.withColumnRenamed("at", "offset"), "hash").select(
        "doc_id", "copy", "n", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "item_id").distinct()
    starts = stored(starts, "window-starts")
    by_doc = starts.groupBy("doc_id", "copy").agg(F.collect_set(F.struct("n", "start")).alias("windows"))
    leaky = texts.select("doc_id", copy, "text").join(stored(by_doc, "windows"), ["doc_id", "copy"]).dropDuplicates(["doc_id", "copy"])
    hashes = _shingles(leaky).select("doc_id", "copy", "hashes", F.inline("windows"))
    rows = stored(hashes.select("doc_id", "copy", "n", "start", F.explode(F.expr("slice(hashes, start + 1, n)")).alias("hash")),
                  "window-shingles")

    window = ["doc_id", "copy", "n", "start"]
    prints = rows.groupBy(*window).agg(_fingerprint().alias("print"), F.count("*").alias("size"))
    known = parts.groupBy("item_id", "n").agg(_fingerprint().alias("item_print"))
    # Only items that share a shingle with the window at its place are looked up.
    near = prints.join(starts, window).withColumn("block", F.explode(_blocks("print"))).join(
        known.withColumn("block", F.explode(_blocks("item_print"))), ["item_id", "n", "block"])
    near = near.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    near = near.select(*window, "size", "item_id").distinct()

    counts = rows.groupBy(*window, "hash").agg(F.count("*").alias("count"))
    item_counts = parts.groupBy("item_id", "hash").agg(F.count("*").alias("item_count"))
    shared = near.join(counts, window).join(item_counts, ["item_id", "hash"])
    shared = shared.groupBy(*window, "size", "item_id").agg(F.sum(F.least("count", "item_count")).alias("shared"))
    found = shared.withColumn("similarity", F.col("shared") / (F.col("size") + F.col("n") - F.col("shared")))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")
    long = found.where(F.col("similarity") >= SIMILARITY).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.similarity")
    return reduce(DataFrame.unionAll, [long, *_short_leaks(texts, benchmark.select("item_id", "text"))])


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that leak no item, with all their columns."""
    leaking = stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)
