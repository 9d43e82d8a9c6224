"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words in which each word equals the one ``period`` places
before it, at least four times over. Periods are sought by octave: for periods
of P up to 2P - 1, a text is cut into tiles around boundaries that are P words
apart, and every run shows as a long match at some boundary. A tile is solved by
itself: for each period that passes a few probes, a Z-function at the boundary
tells how far the text goes on matching in both directions, up to the tile's
edges. Tiles that a shorter period fills are passed over.

Only these fragments are shuffled, by text and period, and stitched together.
Texts are read once; those with fragments are kept beside them, so that no
other text travels.

A null or empty text has no words and no runs. Rows are told apart by place, not
by ``doc_id``, so repeated rows and rows without one each get a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.llm.storage import stored
from goldleaf.llm.tokens import arrow_rows

TIMES = 4
SHORTEST = 6
BATCH_BYTES = 8_000_000
# Pairs of boundary and period compared at once.
PAIRS = 1 << 21

FRAGMENT = pa.struct([("period", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])
SEARCHED = "doc_id long, joined_sha256 string, text binary, fragments array<struct<period: long, first: long, last: long>>"


def _joined(order: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, begin and end of what is left when ranges that touch within a group become one."""
    by = np.lexsort((firsts, order))
    order, firsts, lasts = order[by], firsts[by], lasts[by]
    shift = order * (int(lasts.max()) + 2)  # keeps the ranges of different groups apart
    reach = np.maximum.accumulate(lasts + shift)
    new = np.concatenate([[True], firsts[1:] + shift[1:] > reach[:-1]])
    at = np.flatnonzero(new)
    return order[at], firsts[at], (reach - shift)[np.append(at[1:], len(order)) - 1]


def _octave(words: np.ndarray, of: np.ndarray, boundaries: np.ndarray, low: int, reach: np.ndarray,
            filled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Periods from ``low`` to ``2 * low - 1`` with the first and last word of stretches that equal what follows a period later."""
    periods, edge = np.arange(low, 2 * low), len(words) - 1
    found = []
    for part in np.array_split(boundaries, len(boundaries) * low // PAIRS + 1):
        ahead = np.minimum(part[:, None] + periods, edge)
        at, shift = np.nonzero((words[ahead] == words[part][:, None]) & (of[ahead] == of[part][:, None])
                               & (ahead - part[:, None] == periods))
        at, shift = part[at], periods[shift]
        # The first boundary in a run's match has a match of two octaves' steps ahead of it.
        for probe in sorted({2 * low, low, low // 2, low + low // 2, 1}):
            same = words[np.minimum(at + probe, edge)] == words[np.minimum(at + probe + shift, edge)]
            at, shift = at[same], shift[same]
        fresh = (reach[at] < at + shift) | (shift % filled[at] > 0)
        found.append((at[fresh], shift[fresh]))
    at, shift = (np.concatenate(x) for x in zip(*found))
    pieces = []
    for i in range(0, len(at), PAIRS // (8 * low) + 1):
        a, q = (x[i:i + PAIRS // (8 * low) + 1, None] for x in (at, shift))

        def matches(steps: np.ndarray) -> np.ndarray:
            """How many steps from the boundary on the words match."""
            there = np.clip(a + steps, 0, edge)
            differ = (words[there] != words[np.minimum(there + q, edge)]) | (of[there] != of[a]) | (a + steps < 0)
            return np.where(differ.any(1), differ.argmax(1), len(steps))

        ahead, back = matches(np.arange(4 * low + 4)), matches(-np.arange(1, low + 4))
        pieces.append((q[:, 0], a[:, 0] - back, a[:, 0] + ahead))
    return tuple(np.concatenate(x) for x in zip(*pieces)) if pieces else (at, at, at)


def find_fragments(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, period, first and last word (in its text, end exclusive) of matching stretches, tile by tile.

    ``words`` holds the word numbers of all texts in a row, each text closed by a number of its own.
    """
    of, begins = np.repeat(np.arange(len(sizes)), sizes + 1), np.cumsum(sizes + 1) - sizes - 1
    reach, filled = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    result, low = [], 1
    while len(sizes) and TIMES * low <= sizes.max():
        boundaries = np.arange(0, len(words), low)
        boundaries = boundaries[sizes[of[boundaries]] >= max(SHORTEST, TIMES * low)]
        periods, firsts, lasts = _octave(words, of, boundaries, low, reach, filled)
        if len(periods):
            result.append((of[firsts], periods, firsts - begins[of[firsts]], lasts - begins[of[firsts]]))
            for q, a, b in zip(*(x.tolist() for x in _joined(periods, firsts, lasts))):
                if b - a + q >= max(SHORTEST, TIMES * q):
                    shorter = reach[a:b + q] < b + q
                    reach[a:b + q][shorter], filled[a:b + q][shorter] = b + q, q
        low *= 2
    return tuple(np.concatenate(x) for x in zip(*result)) if result else (np.zeros(0, np.int64),) * 4


def _search(batches) -> Iterator[pa.RecordBatch]:
    def searched(keys: list, texts: list[bytes]) -> pa.RecordBatch:
        known: dict[bytes, int] = {}
        numbers, sizes, digests = [], [], []
        for i, text in enumerate(texts):
            words = text.split()  # at the white space of ASCII
            numbers += [known.setdefault(word, len(known)) for word in words]
            numbers.append(-1 - i)
            sizes.append(len(words))
            digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
        fragments: dict[int, list[dict]] = {}
        for i, q, a, b in zip(*(x.tolist() for x in find_fragments(np.array(numbers, np.int64), np.array(sizes)))):
            fragments.setdefault(i, []).append({"period": q, "first": a, "last": b})
        return pa.record_batch([
            pa.array(keys, pa.int64()), pa.array(digests, pa.string()),
            pa.array([x if i in fragments else None for i, x in enumerate(texts)], pa.binary()),
            pa.array([fragments.get(i) for i in range(len(texts))], pa.list_(FRAGMENT))],
            names=["doc_id", "joined_sha256", "text", "fragments"])

    keys, texts, size = [], [], 0
    for key, text in arrow_rows(batches):
        keys.append(key)
        texts.append(text or b"")
        size += len(texts[-1])
        if size >= BATCH_BYTES:
            yield searched(keys, texts)
            keys, texts, size = [], [], 0
    if keys:
        yield searched(keys, texts)


def _stitched(fragments: DataFrame) -> DataFrame:
    """Runs (start, length, period) of each ``row`` from the fragments of its tiles."""
    order = Window.partitionBy("row", "period").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = fragments.withColumn("opens", F.when(F.col("first") <= before, 0).otherwise(1))
    numbered = opened.withColumn("stretch", F.sum("opens").over(order))
    whole = numbered.groupBy("row", "period", "stretch").agg(F.min("first").alias("start"), F.max("last").alias("last"))
    whole = whole.withColumn("length", F.col("last") - F.col("start") + F.col("period"))
    whole = whole.where((F.col("length") >= SHORTEST) & (F.col("length") >= TIMES * F.col("period")))
    # A stretch that repeats with some period does so with its multiples too.
    return whole.groupBy("row", "start", "length").agg(F.min("period").alias("period"))


def _collapse(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in arrow_rows([batch.select(["text", "runs"])]):
            words = text.split()
            dropped = np.zeros(len(words) + 1, np.int64)
            for run in runs or ():
                dropped[run["start"] + run["period"]] += 1
                dropped[run["start"] + run["length"]] -= 1
            texts.append(b" ".join([word for word, n in zip(words, np.cumsum(dropped).tolist()) if not n]))
        digests = [hashlib.sha256(text).hexdigest() for text in texts]
        yield pa.record_batch([batch.column("doc_id"), batch.column("runs"), pa.array(digests, pa.string()),
                               pa.array(texts, pa.binary())], names=["doc_id", "runs", "collapsed_sha256", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its runs in order of ``start`` and ``period``, and its words with each run's repeats left out.

    Of a run, the first ``period`` words stay. ``collapsed`` is the text of the words that are kept, joined by single
    spaces, or null where no stretch of the text repeats, so all words are; ``collapsed_sha256`` is its digest in
    either case.
    """
    searched = stored(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(_search, SEARCHED)
                      .withColumn("row", F.monotonically_increasing_id()), "run-fragments")
    runs = _stitched(searched.select("row", F.inline("fragments")))
    runs = runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    runs = runs.select("row", F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"])).alias("runs"))
    repeating = searched.where("fragments is not null").join(runs, "row", "left").select("doc_id", "text", "runs")
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed_sha256 string, collapsed binary"
    found = repeating.mapInArrow(_collapse, schema)
    others = searched.where("fragments is null").select(
        "doc_id", F.lit(None).cast("array<struct<start: long, length: long, period: long>>"), "joined_sha256",
        F.lit(None).cast("binary"))
    return found.unionAll(others).select(
        "doc_id", F.coalesce("runs", F.array()).alias("runs"), "collapsed_sha256", F.col("collapsed").cast("string").alias("collapsed"))


def run_digest(collapsed: DataFrame) -> DataFrame:
    """What ``collapse_runs`` found, in figures: the number of runs, the one that repeats most often, and digests.

    The run with the greatest exact ratio of length to period is shown; among equals, the first, then that of the
    shortest period.
    """
    def before(a, b):
        ahead = b["length"] * a["period"] - a["length"] * b["period"]
        ties = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(F.when(ahead != 0, ahead).otherwise(ties)).cast("int")

    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.get(F.array_sort("runs", before), F.lit(0))
    return collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"), "collapsed_sha256")
