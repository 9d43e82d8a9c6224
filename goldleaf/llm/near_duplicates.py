"""Groups of documents whose texts are nearly the same.

A text is the multiset of its 5-word shingles. Its signature is a BagMinHash:
each shingle sends out random points at a rate that is its count, and each
component of the signature keeps its earliest point, so that two signatures
agree in a component with the probability of the texts' weighted Jaccard
similarity. Counts are cut into ranges that double (1, 2, 3-4, 5-8, ...), each
with a point process of its own that is thinned to the count, so a shingle that
repeats thousands of times costs little more than one that doesn't.

Texts that agree in a band of components are candidates. The strongest links
that hold a set of candidates together are checked first, by the exact overlap
of the multisets; they settle most groups. As those links are chosen by
estimates, other links may still join what they leave apart: candidates that
hang together by estimates but not by checked links are compared again, every
text with all texts outside its group that could be similar enough.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.components import connected_components
from goldleaf.llm.storage import stored
from goldleaf.llm.tokens import arrow_rows

SHINGLE = 5
SIMILARITY = 0.8
# Texts of 0.8 share a band with a probability of 0.998.
BANDS, ROWS = 28, 7
COMPONENTS = BANDS * ROWS
# Links whose estimate is this far below the limit can't reach it (five standard errors).
SLACK = 0.14
# First links are sought in parts of about this many candidates.
MOST_CANDIDATES = 4000
# Texts to compare again are dealt into parts of about this many characters; each part meets each other.
PART_CHARS = 8_000_000
BATCH_CHARS = 2_000_000

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit number for each number (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all texts in a row, and the text that each belongs to.

    Words are what white space (space, tab, line ends) separates. A text of
    fewer than five words is one shingle, an empty one too.
    """
    data = np.frombuffer("\n".join([*texts, ""]).encode("utf-8", "replace"), np.uint8)
    lengths = np.array([len(t.encode("utf-8", "replace")) + 1 for t in texts])
    gap = (data == 32) | (data >= 9) & (data <= 13)
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    ends = np.flatnonzero(gap & np.concatenate([[False], ~gap[:-1]]))
    places = np.arange(len(data), dtype=np.uint64)
    # A word's hash: the sum of its bytes, each mixed with its place in the word.
    offsets = np.repeat(places[starts], ends - starts)
    sums = np.zeros(len(starts), np.uint64)
    if len(starts):
        inside = ~gap
        letters = _mix((places[inside] - offsets) * np.uint64(256) + data[inside] + GOLDEN)
        sums = np.add.reduceat(letters, np.concatenate([[0], np.cumsum(ends - starts)[:-1]]))
    n_words = np.diff(np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)])))
    first = np.cumsum(n_words) - n_words
    n_shingles = np.maximum(n_words - SHINGLE + 1, 1)
    of = np.repeat(np.arange(len(texts)), n_shingles)
    at = np.arange(len(of)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles)
    hashes = np.full(len(of), GOLDEN)
    for k in range(SHINGLE):
        there = at + k < n_words[of]
        hashes[there] = _mix(hashes[there] * np.uint64(31) + sums[(first[of] + at + k)[there]])
    return hashes, of


def signatures(texts: list[str]) -> np.ndarray:
    """One row of ``COMPONENTS`` earliest points per text."""
    hashes, of = shingle_hashes(texts)
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])])
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(of)))
    totals = np.bincount(of, minlength=len(texts))
    # One process for each shingle and range of its count; range k > 0 holds the counts over 2^(k-1) up to 2^k.
    ranges = np.ceil(np.log2(counts)).astype(np.int64) + 1
    element = np.repeat(np.arange(len(at)), ranges)
    level = np.arange(len(element)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    width = np.where(level > 0, 2.0 ** (level - 1), 1.0)
    within = np.minimum(counts[element] - np.where(level > 0, width, 0), width)  # how much of the range the count covers
    doc = of[at][element]
    seed = _mix(hashes[at][element] + GOLDEN * (level.astype(np.uint64) + np.uint64(1)))
    result = np.full((len(texts), COMPONENTS), np.inf)
    horizon = (np.log(COMPONENTS) + 5) / totals
    while True:
        open_texts = np.isinf(result).any(1)
        if not open_texts.any():
            return result
        live = np.flatnonzero(open_texts[doc])
        time = np.zeros(len(live))
        for turn in range(1 << 62):
            drawn = _mix(seed[live] + np.uint64((turn + 1) * int(GOLDEN) % (1 << 64)))
            time = time - np.log((drawn >> np.uint64(11)).astype(float) * 2.0 ** -53 + 2.0 ** -54) / (COMPONENTS * width[live])
            early = time <= horizon[doc[live]]
            live, time, drawn = live[early], time[early], _mix(drawn[early] + GOLDEN)
            if not len(live):
                break
            covered = (drawn >> np.uint64(40)).astype(float) * 2.0 ** -24 * width[live] < within[live]
            place = doc[live] * COMPONENTS + ((drawn & np.uint64(0xFFFFFFFF)) % np.uint64(COMPONENTS)).astype(np.int64)
            np.minimum.at(result.reshape(-1), place[covered], time[covered])
        horizon = np.where(open_texts, horizon * 2, horizon)


def similarity(a: str, b: str) -> float:
    """Weighted Jaccard similarity of the shingles of two texts."""
    hashes, of = shingle_hashes([a, b])
    x, y = Counter(hashes[of == 0].tolist()), Counter(hashes[of == 1].tolist())
    shared = sum((x & y).values())
    return shared / (len(hashes) - shared)


def _sign(batches) -> Iterator[pa.RecordBatch]:
    def signed(rows: list[tuple]) -> pa.RecordBatch:
        found = signatures([text for _, text in rows]).view(np.uint64)
        bands = np.zeros((len(rows), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            bands = _mix(bands * np.uint64(31) + found[:, k::ROWS])
        sketches = _mix(found).astype(np.uint8)
        words = [b" ".join(text.encode("utf-8", "replace").split()) for _, text in rows]
        copies = [hashlib.blake2b(x, digest_size=16).digest() for x in words]
        return pa.record_batch([
            pa.array([key for key, _ in rows], pa.int64()), pa.array(copies, pa.binary()),
            pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
            pa.array([s.tobytes() for s in sketches], pa.binary())], names=["doc_id", "copy", "bands", "sketch"])

    part, chars = [], 0
    for key, text in arrow_rows(batches):
        part.append((key, text or ""))
        chars += len(text or "")
        if chars >= BATCH_CHARS or len(part) >= 4096:
            yield signed(part)
            part, chars = [], 0
    if part:
        yield signed(part)


def spanning_links(sketches: np.ndarray, least: float = SIMILARITY - SLACK) -> list[tuple[int, int]]:
    """The edges of a maximum spanning tree over the estimated similarities that reach ``least``."""
    n = len(sketches)
    best, partner, outside = np.full(n, -1.0), np.zeros(n, np.int64), np.ones(n, bool)
    links, last = [], 0
    for _ in range(n - 1):
        outside[last] = False
        near = (sketches == sketches[last]).mean(1)
        closer = near > best
        best[closer], partner[closer] = near[closer], last
        last = int(np.argmax(np.where(outside, best, -2.0)))
        if best[last] >= least:
            links.append((last, int(partner[last])))
    return links


def _link(batches) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(arrow_rows(batches), key=lambda row: row[:2]):
        members = list({doc_id: sketch for _, _, doc_id, sketch in rows}.items())
        sketches = np.frombuffer(b"".join(s for _, s in members), np.uint8).reshape(len(members), -1)
        links = [sorted((members[i][0], members[j][0])) for i, j in spanning_links(sketches)]
        yield pa.record_batch([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["u", "v"])


def _candidates(texts: DataFrame) -> DataFrame:
    """Links (u, v) worth checking among different texts.

    They connect all texts that share a band and whose estimate reaches the
    limit. Parts of a large set are held together by links to its first text.
    """
    buckets = texts.select("doc_id", F.explode("bands").alias("band"))
    sets = buckets.groupBy("band").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first"), F.bit_xor(F.xxhash64("doc_id")).alias("members"),
        F.sum(F.shiftright(F.xxhash64("doc_id"), 32)).alias("total")).where("n > 1")  # repeated rows cancel out in the first
    # The same texts mostly meet in many bands; one of them is enough.
    sets = sets.groupBy("members", "total", "n", "first").agg(F.min("band").alias("band"))
    part = F.pmod(F.xxhash64("doc_id", "band"), F.ceil(F.col("n") / MOST_CANDIDATES))
    members = buckets.join(sets, "band").select("band", part.alias("part"), "doc_id")
    ordered = members.join(texts.select("doc_id", "sketch"), "doc_id").select("band", "part", "doc_id", "sketch")
    ordered = ordered.repartition("band", "part").sortWithinPartitions("band", "part")
    large = buckets.join(sets.where(F.col("n") > MOST_CANDIDATES), "band").where("doc_id <> first")
    return ordered.mapInArrow(_link, "u long, v long").unionAll(large.select(F.col("first").alias("u"), F.col("doc_id").alias("v"))).distinct()


def _checked(links: DataFrame, docs: DataFrame) -> DataFrame:
    """The links whose texts are as similar as they must be."""
    ends = links.select("u", "v", F.explode(F.array("u", "v")).alias("doc_id"))
    pairs = ends.join(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id")
    pairs = pairs.groupBy("u", "v").agg(F.collect_list(F.struct("doc_id", "text")).alias("texts"))

    def check(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for u, v, texts in arrow_rows([batch]):
                text = {t["doc_id"]: t["text"] for t in texts}  # repeated rows come more than once
                if similarity(text[u], text[v]) >= SIMILARITY:
                    rows.append((u, v))
            yield pa.record_batch([pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)], names=["u", "v"])

    return pairs.mapInArrow(check, "u long, v long")


def missing_links(texts: list[str], groups: list[int], parts: list[int]) -> list[tuple[int, int]]:
    """Links of at least ``SIMILARITY`` that join all groups which such links connect.

    If there are several parts, only texts of different parts are compared.
    Similar texts share one of their rarest shingles: of those, each text has
    one more than it may lack.
    """
    hashes, of = shingle_hashes(texts)
    order = np.lexsort((hashes, of))
    hashes, of, at = hashes[order], of[order], np.arange(len(of))
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])])
    # Each further copy of a shingle in a text counts as a shingle of its own.
    copy = (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64)
    _, found, counts = np.unique(_mix(hashes + GOLDEN * copy), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    found = rank[found]
    found = found[np.lexsort((found, of))]
    sizes = np.bincount(of, minlength=len(texts))
    starts = np.cumsum(sizes) - sizes
    rarest = sizes - np.ceil(SIMILARITY * sizes - 1e-6).astype(np.int64) + 1
    chosen = at - starts[of] < rarest[of]
    order = np.argsort(found[chosen], kind="stable")
    holders = of[chosen][order]  # the texts that have each shingle among their rarest, shingle by shingle
    bounds = np.searchsorted(found[chosen][order], np.arange(len(counts) + 1))

    group, part = np.unique(groups, return_inverse=True)[1], np.array(parts)
    several, shared, links = len(set(parts)) > 1, np.zeros(len(counts), bool), []
    for i in range(len(texts)):
        own = found[starts[i]:starts[i] + sizes[i]]
        first = own[:rarest[i]]
        first = first[bounds[first + 1] - bounds[first] > 1]
        near = np.zeros(len(texts), bool)
        for low, high in zip(bounds[first].tolist(), bounds[first + 1].tolist()):
            near[holders[low:high]] = True
        near[:i + 1] = False
        near &= (group != group[i]) & (np.minimum(sizes, sizes[i]) >= (SIMILARITY - 1e-6) * np.maximum(sizes, sizes[i]))
        if several:
            near &= part != part[i]
        others = np.flatnonzero(near)
        if not len(others):
            continue
        shared[own] = True
        ends = np.cumsum(sizes[others])
        places = np.arange(ends[-1]) + np.repeat(starts[others] - ends + sizes[others], sizes[others])
        overlap = np.add.reduceat(shared[found[places]].astype(np.int64), ends - sizes[others])
        shared[own] = False
        for j in others[overlap / (sizes[others] + sizes[i] - overlap) >= SIMILARITY].tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def _compare(batches) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(arrow_rows(batches), key=lambda row: row[:3]):
        _, _, _, parts, ids, groups, texts = zip(*rows)
        links = missing_links(list(texts), list(groups), list(parts))
        yield pa.record_batch([pa.array([ids[x[k]] for x in links], pa.int64()) for k in (0, 1)], names=["u", "v"])


def _missing(candidates: DataFrame, roots: DataFrame, docs: DataFrame) -> DataFrame:
    """The links between groups (``node``, ``root``) that the candidates connect, as far as the texts are similar."""
    sets = connected_components(candidates)
    sets = sets.unionAll(sets.select("root", "root").distinct()).toDF("doc_id", "set")
    members = sets.join(roots.withColumnsRenamed({"node": "doc_id"}), "doc_id", "left").select(
        "set", "doc_id", F.coalesce("root", "doc_id").alias("group"))
    apart = members.groupBy("set").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a < b").select("set")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = stored(members.join(apart, "set").join(texts, "doc_id"), "texts-to-compare")
    parts = texts.groupBy("set").agg(F.ceil(F.sum(F.length("text")) / PART_CHARS).alias("n"))
    dealt = texts.join(parts, "set").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.greatest("n", F.lit(1))))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("n", F.lit(1)) - 1)))
    dealt = dealt.select("set", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                         "part", "doc_id", "group", "text")
    dealt = dealt.repartition("set", "low", "high").sortWithinPartitions("set", "low", "high")
    return dealt.mapInArrow(_compare, "u long, v long")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of each document: the smallest ``doc_id`` of its group.

    Groups are what links of at least ``SIMILARITY`` connect; texts of the same
    words always are linked. Null, empty and blank texts count as equal. Repeated rows have the same class; rows
    without ``doc_id`` keep a null class.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(
        _sign, "doc_id long, copy binary, bands array<long>, sketch binary"), "signatures")
    firsts = signed.groupBy("copy").agg(F.min("doc_id").alias("first"))
    texts = signed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    candidates = stored(_candidates(texts), "candidate-links")
    roots = connected_components(_checked(candidates, docs))
    links = roots.toDF("u", "v").unionAll(_missing(candidates, roots, docs))
    roots = connected_components(links).withColumnsRenamed({"node": "first"})
    named = firsts.join(roots, "first", "left").select("copy", F.coalesce("root", "first").alias("class_id"))
    return signed.select("doc_id", "copy").join(named, "copy").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that name their group, with all their columns; rows without ``doc_id`` stay."""
    others = group_near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
