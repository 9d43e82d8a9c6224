"""Phrases whose words belong together, from exact counts of all word sequences that occur often enough.

Texts are cut into words once and kept as blocks of word numbers. A phrase can
only be frequent if the phrases within it are, so the search goes from short to
long. Words are counted first. Nearly all pairs and triples of words are rare, so
of these only 32 bits of a hash are sent and counted, packed, to learn which may be
frequent. Where such a pair begins, a pointer to as many of the next four words (a
suffix of its piece of text) as may be frequent together is sent to the task that
its two leading words name. There a three-way quicksort goes from word to word: what
equals the pivot has its size counted and is sorted by the next word, and parts that
are too small to hold a frequent phrase are left as they are.

Everything is counted for each language by itself; a null language is ``und``.
Words are known by a 64-bit hash that includes the language. Filters of fixed size
tell which words, pairs and triples may be frequent; what they let through by mistake
is counted like the rest and then dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.llm.storage import small_batches, stored
from goldleaf.llm.tokens import arrow_rows

LONGEST = 4
LEAST = 30
MOST = 2000
BLOCK_BYTES = 2_000_000
# Rows that the quicksort gets at once, unless one pair of leading words has more.
SORT_ROWS = 200_000
# Hashes of phrases are counted in parts of about as many words of text.
PART_WORDS = 2_000_000
FILTER_BITS = 26
# What Spark's bitmap functions put into one bitmap.
BITMAP_BITS = 32768

PIECE_END = b"."
# Piece ends become one sign, tabs spaces, and letters A to Z lower-case.
LETTERS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"......... abcdefghijklmnopqrstuvwxyz")

WORD = pa.struct([("hash", pa.int64()), ("word", pa.binary()), ("n", pa.int64())])
BLOCK_DDL = "lang string, n_words long, places binary, words array<struct<hash: long, word: binary, n: long>>"
WORDS = [f"w{i + 1}" for i in range(LONGEST)]


def _block(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    """The words of texts as places in a list of distinct words; place 0 ends a piece."""
    data = (PIECE_END.join(texts) + PIECE_END).translate(LETTERS).replace(PIECE_END, b" . ")
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
    offsets = pa.py_buffer(np.append(0, ends).astype(np.int64))
    encoded = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
    distinct = [word[:-1] for word in encoded.dictionary.to_numpy(zero_copy_only=False).tolist()]
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    number, words = np.zeros(len(distinct), np.int32), []
    for i, word in enumerate(distinct):
        if word == PIECE_END:
            number[i] = 0
        elif word:
            words.append(word)
            number[i] = len(words)
        else:
            number[i] = -1
    places = number[encoded.indices.to_numpy()]
    places = places[places >= 0]
    hashes = np.array([xxhash.xxh3_64_intdigest(word, seed) or 1 for word in words], np.uint64)
    counts = np.bincount(places, minlength=len(words) + 1)[1:]
    listed = pa.StructArray.from_arrays([pa.array(hashes.view(np.int64)), pa.array(words, pa.binary()), pa.array(counts)], fields=list(WORD))
    return pa.RecordBatch.from_arrays([
        pa.array([lang]), pa.array([counts.sum()], pa.int64()), pa.array([places.tobytes()]),
        pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), listed)], names=["lang", "n_words", "places", "words"])


def _blocks(batches) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for lang, text in arrow_rows(batches):
        held.setdefault(lang, []).append(text)
        sizes[lang] = sizes.get(lang, 0) + len(text)
        if sizes[lang] >= BLOCK_BYTES:
            yield _block(lang, held.pop(lang))
            del sizes[lang]
    for lang, texts in held.items():
        yield _block(lang, texts)
    pa.default_memory_pool().release_unused()  # the worker process goes on to other tasks


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two hashes in order."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second + np.uint64(0xC2B2AE3D27D4EB4F))
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class HashFilter:
    """Which slots of a fixed number the hashes of a column fall into."""

    def __init__(self, hashes: DataFrame, column: str):
        slot = F.shiftrightunsigned(column, 64 - FILTER_BITS)
        found = hashes.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        bits = np.zeros((2 + (1 << FILTER_BITS) // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
        for part, marked in found.collect():  # at most 8 MB, whatever the input
            bits[part] = np.frombuffer(marked, np.uint8)
        # Spark puts slot 0 into part 0 and begins part 1 with slot 1.
        self.bits = hashes.sparkSession.sparkContext.broadcast(bits)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        part, bit = np.where(slots > 0, 1 + (slots - 1) // BITMAP_BITS, 0), np.where(slots > 0, (slots - 1) % BITMAP_BITS, 0)
        return (self.bits.value[part, bit >> 3] >> (bit & 7) & 1).astype(bool)


def _numbered(blocks: DataFrame) -> DataFrame:
    return blocks.select("places", F.col("words.hash").alias("hashes"))


def _texts(batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of each block, and the hashes that they number; number 0 ends a piece."""
    for batch in batches:
        for places, hashes in zip(batch.column(0), batch.column(1)):
            yield np.frombuffer(places.as_buffer(), np.int32), np.append(0, hashes.values.to_numpy()).view(np.uint64)


def _begins(places: np.ndarray, hashes: np.ndarray, filters: list[HashFilter]) -> tuple[list[np.ndarray], np.ndarray]:
    """Where phrases begin that may be frequent by their parts: of one word, of two, and so on to one more than ``filters``.

    Also the hashes of the longest ones, at the places where they begin.
    """
    words = np.append(hashes[places], np.zeros(len(filters), np.uint64))
    begins, phrases = [places > 0], words[:len(places)]
    for size, frequent in enumerate(filters, 1):
        at = np.flatnonzero(begins[-1])
        begins[-1][at] = frequent.has(phrases[at])
        begins.append(np.append(begins[-1][:-1] & begins[-1][1:], False))
        phrases = _mixed(phrases, words[size:size + len(places)])
    return begins, phrases


def _frequent_hashes(blocks: DataFrame, filters: list[HashFilter], n_parts: int, least: int) -> DataFrame:
    """Hashes of phrases of one word more than ``filters`` that may be frequent: none is missing, few are there by mistake.

    Each block deals its hashes out to parts and sends their upper halves as one packed row for each part.
    """
    def deal(batches) -> Iterator[pa.RecordBatch]:
        for places, hashes in _texts(batches):
            begins, phrases = _begins(places, hashes, filters)
            found, n = np.unique(phrases[begins[-1]], return_counts=True)
            found = np.repeat(found, np.minimum(n, least))  # more make no difference
            part = (found % np.uint64(n_parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            ends = (4 * np.searchsorted(part[order], np.arange(n_parts + 1))).astype(np.int32)
            halves = (found[order] >> np.uint64(32)).astype(np.uint32)
            packed = pa.Array.from_buffers(pa.binary(), n_parts, [None, pa.py_buffer(ends), pa.py_buffer(halves)])
            rows = pa.record_batch([pa.array(np.arange(n_parts, dtype=np.int32)), packed], names=["part", "halves"])
            yield rows.filter(pa.array(np.diff(ends) > 0))

    def count(part: pa.Table) -> pa.Table:
        halves, n = np.unique(np.frombuffer(b"".join(part["halves"].to_pylist()), np.uint32), return_counts=True)
        return pa.table({"hash": (halves[n >= least].astype(np.uint64) << np.uint64(32)).view(np.int64)})

    return _numbered(blocks).mapInArrow(deal, "part int, halves binary").groupBy("part").applyInArrow(count, "hash long")


def _suffixes(blocks: DataFrame, filters: list[HashFilter]) -> DataFrame:
    """The words from each place on, as far as they may make a frequent phrase, with the count of equal ones in a block."""
    def point(batches) -> Iterator[pa.RecordBatch]:
        for places, hashes in _texts(batches):
            (_, pair, third, fourth), _ = _begins(places, hashes, filters)
            at = np.flatnonzero(pair)
            numbers = np.append(places, np.zeros(LONGEST, np.int32)).astype(np.int64)
            keys = np.stack([numbers[at] << 32 | numbers[at + 1],
                             np.where(third[at], numbers[at + 2], 0) << 32 | np.where(fourth[at], numbers[at + 3], 0)], 1)
            order = np.lexsort((keys[:, 1], keys[:, 0]))
            keys = keys[order]
            new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1))[:len(keys)])
            n, keys = np.diff(np.append(new, len(keys))), keys[new]
            parts = [hashes[k] for k in (keys[:, 0] >> 32, keys[:, 0] & 0xFFFFFFFF, keys[:, 1] >> 32, keys[:, 1] & 0xFFFFFFFF)]
            yield pa.record_batch([pa.array(x.view(np.int64)) for x in (*parts, n)], names=[*WORDS, "n"])

    return _numbered(blocks).mapInArrow(point, ", ".join(f"{w} long" for w in [*WORDS, "n"]))


def sorted_phrases(words: np.ndarray, counts: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """A row that begins with each frequent phrase, its length, and its count: a three-way quicksort from word to word.

    ``words`` has a row for each suffix, with zeros after its end.
    """
    found, parts = [], [(np.arange(len(words)), 0)]
    while parts:
        rows, depth = parts.pop()
        column = words[rows, depth]
        pivot = column[len(column) // 2]
        equal = column == pivot
        same = rows[equal]
        if len(same) < len(rows):
            below = column < pivot
            for part in (rows[below], rows[~(below | equal)]):
                if counts[part].sum() >= least:
                    parts.append((part, depth))
        total = int(counts[same].sum())
        if pivot and total >= least:
            found.append((int(same[0]), depth + 1, total))
            if depth + 1 < words.shape[1]:
                parts.append((same, depth + 1))
    return found


def _frequent_phrases(suffixes: DataFrame, least: int) -> DataFrame:
    """All frequent phrases of two words or more with their counts."""
    def sort(batches) -> Iterator[pa.RecordBatch]:
        def done(parts: list[np.ndarray]) -> pa.RecordBatch:
            rows = np.concatenate(parts)
            found = [x for x in sorted_phrases(rows[:, :-1], rows[:, -1], least) if x[1] > 1]
            at, length, n = (np.array(x, np.int64) for x in (zip(*found) if found else ([], [], [])))
            phrases = np.where(np.arange(LONGEST) < length[:, None], rows[at, :-1], 0)
            return pa.record_batch([*(pa.array(phrases[:, i]) for i in range(LONGEST)), pa.array(n)], names=[*WORDS, "n"])

        parts, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([column.to_numpy() for column in batch.columns], 1)
            # Rows of a pair of leading words stay together.
            if size >= SORT_ROWS:
                other = (rows[:, :2] != parts[-1][-1, :2]).any(1)
                if other[-1]:
                    cut = int(np.argmax(other))
                    yield done([*parts, rows[:cut]])
                    rows, parts, size = rows[cut:], [], 0
            parts.append(rows)
            size += len(rows)
        if parts:
            yield done(parts)

    # Equal suffixes of different blocks meet first, so that a hot pair of words sends each of its suffixes once.
    once = suffixes.groupBy(*WORDS).agg(F.sum("n").alias("n"))
    routed = once.repartition("w1", "w2").sortWithinPartitions("w1", "w2")
    return routed.mapInArrow(sort, ", ".join(f"{w} long" for w in [*WORDS, "n"]))


def _key(words: list[Column | None]) -> Column:
    """One number for a phrase; missing words count as 0."""
    return F.xxhash64(*[F.lit(0).cast("long") if w is None else w for w in words + [None] * (LONGEST - len(words))])


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the cut that scores lowest to each phrase (``key``, words, ``size``, ``n``)."""
    words = [F.col(w) for w in WORDS]
    cuts = F.array(*[
        F.when(F.col("size") == size, F.struct(F.lit(k).alias("cut"), F.lit(side).alias("side"), _key(part).alias("part")))
        for size in range(2, LONGEST + 1) for k in range(1, size)
        for side, part in (("l", words[:k]), ("r", words[k:size]))])
    parts = phrases.select("key", F.inline(F.filter(cuts, lambda c: c.isNotNull())))
    known = parts.join(counts.select(F.col("key").alias("part"), F.col("n").alias("m")), "part")
    pairs = known.groupBy("key", "cut").agg(
        F.max(F.when(F.col("side") == "l", F.col("m"))).alias("l"), F.max(F.when(F.col("side") == "r", F.col("m"))).alias("r"))
    scored = pairs.join(phrases, "key").withColumn("score", F.expr(
        "2000000 * cast(n as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)"))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("lowest")
    return scored.groupBy("key", *WORDS, "size", "n").agg(lowest).select("key", *WORDS, "size", "n", "lowest.*")


def _not_inside(phrases: DataFrame) -> DataFrame:
    """Leave out phrases that stand inside a longer one in at least 80% of their places."""
    words = [F.col(w) for w in WORDS]
    inner = F.array(*[
        F.when(F.col("size") == size, _key(words[start:start + length]))
        for size in range(3, LONGEST + 1) for length in range(2, size) for start in range(size - length + 1)])
    held = phrases.select(F.explode(F.filter(inner, lambda k: k.isNotNull())).alias("key"), F.col("n").alias("outer"))
    held = held.groupBy("key").agg(F.max("outer").alias("outer"))
    kept = F.expr("outer is null or 5 * cast(outer as decimal(20, 0)) < 4 * cast(n as decimal(20, 0))")
    return phrases.join(held, "key", "left").where(kept).drop("outer")


def find_collocations(docs: DataFrame, least: int = LEAST, most: int = MOST) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language: ``lang``, ``rank``, ``phrase``, counts and ``score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its parts do, cut where that scores lowest; a score of
    1,000,000 means that neither part occurs without the other. ``n`` counts all words of the language. Words are
    what spaces and tabs separate; phrases do not reach over punctuation or line ends. Null and empty texts have no
    words, and a repeated row counts again.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    with small_batches(docs.sparkSession):  # a row of blocks has megabytes
        blocks = stored(texts.mapInArrow(_blocks, BLOCK_DDL), "word-blocks")
        counted = blocks.select("lang", F.inline("words")).groupBy("lang", "hash", "word").agg(F.sum("n").alias("n"))
        words = stored(counted.where(F.col("n") >= least), "frequent-words")
        total = blocks.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
        n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) + total // PART_WORDS
        filters = [HashFilter(words, "hash")]
        for _ in range(2, LONGEST):
            filters.append(HashFilter(_frequent_hashes(blocks, filters, n_parts, least), "hash"))
        phrases = _frequent_phrases(_suffixes(blocks, filters), least)
        size = F.when(F.col("w3") == 0, 2).when(F.col("w4") == 0, 3).otherwise(4)
        phrases = stored(phrases.select(_key([F.col(w) for w in WORDS]).alias("key"), *WORDS, size.alias("size"), "n"), "frequent-phrases")
    counts = words.select(_key([F.col("hash")]).alias("key"), "n").unionAll(phrases.select("key", "n"))
    langs = words.select(F.col("hash").alias("w1"), "lang")
    scored = stored(_scored(_not_inside(phrases), counts).join(langs, "w1"), "scored-phrases")

    # Ties are settled by the words themselves, which only phrases near the top need.
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"))
    top = scored.withColumn("place", F.rank().over(best)).where(F.col("place") <= most)
    spelled = top.select("key", F.posexplode(F.array(*WORDS)).alias("at", "hash")).where("hash <> 0").join(words.select("hash", "word"), "hash")
    spelled = spelled.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("words"))
    spelled = spelled.select("key", F.array_join("words.word", " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    ranked = top.withColumnRenamed("n", "a").join(spelled, "key").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= most).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
