"""Fingerprints of documents that show how much two texts have in common.

A text is seen as all its windows of 64 bytes. How evenly a window's bytes are
spread (its entropy) puts it in one of some 1,000 classes, and the fewer windows
of the corpus are in a class, the more improbable are its windows. The most
improbable window of each neighbourhood is a feature of the text; common
phrases and filler rarely are. Features go into a chain of Bloom filters, a new
one whenever the last is full. Two fingerprints are compared filter by filter:
the bits they share beyond what chance explains, as a part of all they could share.

Which windows are features depends on the bytes around them only, so texts that
share a passage share its features, wherever it stands. Of a short text, and of
one in which no window stands out, all strings of 8 bytes are features; a null text
counts as empty. Classes are counted over all documents; that table has a fixed size.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from goldleaf.llm.tokens import arrow_rows

WINDOW = 64
CLASSES = 1000
# Windows that compete with each other, and how often one has to win.
NEIGHBOURS, WINS = 64, 16
FILTER_BITS, BITS_A_FEATURE, FEATURES_A_FILTER = 2048, 5, 160
FILTER_BYTES = FILTER_BITS // 8
# Texts of fewer bytes have too few windows to choose from.
SHORT = 512
SLICE_BYTES = 1_000_000

# Parts of n * log2(n) for n equal bytes, in whole numbers, so that sums are exact in any order.
SCALE = 1 << 20
_n = np.arange(1, WINDOW + 1)
SPREAD = np.round(np.append(0, _n * np.log2(_n)) * SCALE).astype(np.int64)
HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63,
                   0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """The class of each window of the bytes, from 0 (one byte only) to ``CLASSES`` (all different).

    A window's entropy follows from the last one's: one byte leaves it and one
    enters, and how many of the same kind it holds is counted for both.
    """
    n = len(data) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.int64)
    after, before = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for step in range(1, WINDOW):
        same = data[step:] == data[:-step]
        after[:-step] += same
        before[step:] += same
    gain = SPREAD[1:] - SPREAD[:-1]
    first = SPREAD[np.bincount(data[:WINDOW], minlength=256)].sum()
    change = gain[before[WINDOW:]] - gain[after[:n - 1]]
    sums = first + np.append(0, np.cumsum(change))
    return CLASSES - (sums * CLASSES) // SPREAD[WINDOW]


def _slices(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        part.append((text or "").encode("utf-8", "replace"))
        size += len(part[-1])
        if size >= SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _inside(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The text that each of the joined bytes' ``n`` windows begins in, and whether it ends there too."""
    sizes = np.array([len(t) for t in texts])
    of = np.repeat(np.arange(len(texts)), sizes)[:n]
    return of, np.arange(n) + WINDOW <= np.cumsum(sizes)[of]


def window_ranks(docs: DataFrame) -> list[int]:
    """The rank of each entropy class: 0 for the one that the fewest windows of all documents are in."""
    def count(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES + 1, np.int64)
        for texts in _slices(text for text, in arrow_rows(batches)):
            classes = entropy_classes(np.frombuffer(b"".join(texts), np.uint8))
            total += np.bincount(classes[_inside(texts, len(classes))[1]], minlength=CLASSES + 1)
        yield pa.record_batch([pa.array(np.arange(CLASSES + 1)), pa.array(total)], names=["class", "n"])

    counts = docs.select("text").mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n"))
    found = dict(map(tuple, counts.collect()))  # one row for each class
    order = sorted(range(CLASSES + 1), key=lambda k: (found.get(k, 0), k))
    return np.argsort(order).tolist()


def _features(texts: list[bytes], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of each feature, in order of place."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    classes = entropy_classes(data)
    n = len(classes)
    of, inside = _inside(texts, n)
    # A neighbourhood is won by the lowest rank, the first of them.
    best = np.where(inside, ranks[classes], CLASSES + 1) * (n + 1) + np.arange(n)
    best = np.append(best, np.full(NEIGHBOURS - 1, (CLASSES + 2) * (n + 1)))
    width = 1
    while width < NEIGHBOURS:
        best, width = np.minimum(best[:-width], best[width:]), 2 * width
    at = np.flatnonzero(np.bincount((best % (n + 1))[inside], minlength=n) >= WINS) if n else np.zeros(0, np.int64)
    eights = data[at[:, None] + np.arange(WINDOW)].view("<u8") * HASHES
    return of[at], np.bitwise_xor.reduce(eights ^ (eights >> np.uint64(31)), 1) * HASHES[0] if len(at) else np.zeros(0, np.uint64)


def _grams(text: bytes) -> np.ndarray:
    """The hashes of all 8 bytes in a row of a text; a shorter text is filled up with zeros."""
    data = np.frombuffer(text + bytes(max(8 - len(text), 0)), np.uint8)
    eights = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8")[:, 0] * HASHES[1]
    return (eights ^ (eights >> np.uint64(31))) * HASHES[0]


def fingerprints(texts: list[bytes], ranks: np.ndarray) -> list[str]:
    """The filters of each text, one after the other, as base64 text."""
    of, hashes = _features(texts, ranks)
    sizes = np.array([len(t) for t in texts])
    short = (sizes < SHORT) | (np.bincount(of, minlength=len(texts)) == 0)
    all_grams = [_grams(texts[i]) for i in np.flatnonzero(short).tolist()]
    long = ~short[of]
    hashes = np.concatenate([hashes[long], *all_grams])
    of = np.concatenate([of[long], np.repeat(np.flatnonzero(short), [len(g) for g in all_grams])]).astype(np.int64)
    order, counts = np.argsort(of, kind="stable"), np.bincount(of, minlength=len(texts))
    of, hashes = of[order], hashes[order]
    within = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    chain = -(-counts // FEATURES_A_FILTER)
    filters = np.repeat(np.cumsum(chain) - chain, counts) + within // FEATURES_A_FILTER
    bits = np.zeros((chain.sum(), FILTER_BITS), bool)
    for k in range(BITS_A_FEATURE):
        bits[filters, (hashes >> np.uint64(9 + 11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    packed, ends = np.packbits(bits, axis=1), np.cumsum(chain)
    return [base64.b64encode(packed[a:b].tobytes()).decode() for a, b in zip(ends - chain, ends)]


def likeness(a: str, b: str) -> float:
    """How much of the shorter chain's filters the other one holds, from 0 to 1; equal fingerprints give 1."""
    if a == b:
        return 1.0
    x, y = sorted((np.frombuffer(base64.b64decode(f), np.uint8).reshape(-1, FILTER_BYTES) for f in (a, b)), key=len)
    size_x, size_y = (np.bitwise_count(f).sum(1, dtype=np.int64) for f in (x, y))
    total = 0.0
    for one, size in zip(x, size_x.tolist()):
        shared = np.bitwise_count(y & one).sum(1, dtype=np.int64)
        chance = size * size_y / FILTER_BITS
        # Unrelated filters stay within three standard deviations of what chance gives.
        score = (shared - chance) / np.maximum(np.minimum(size, size_y) - chance, 1)
        total += size * float(np.where(shared > chance + 3 * np.sqrt(chance), score, 0).max())
    return min(total / int(size_x.sum()), 1.0)


def fingerprint(text: str | Column, ranks: list[int]) -> Column:
    """The fingerprint of a text column, by the ranks of ``window_ranks``."""
    table = np.array(ranks)

    @F.pandas_udf(StringType())
    def made(texts: pd.Series) -> pd.Series:
        return pd.Series([x for part in _slices(texts) for x in fingerprints(part, table)], dtype=object)

    return made(text)


@F.pandas_udf(DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """The likeness of two fingerprint columns; null where one is."""
    return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(a, b)], dtype=float)
