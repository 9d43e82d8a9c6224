"""Removal of passages that an earlier document already has, byte for byte.

Every string of ``LENGTH`` bytes is named by the smallest hash among the 16-byte
grams in it (its minimizer), so equal strings have equal names wherever they
occur. Neighbouring strings mostly share their minimizer and travel as one
piece. Only pieces whose minimizer occurs in more than one document can repeat;
a filter of fixed size picks them out, and what meets under one minimizer is
compared by a 64-bit hash of each string, in ascending ``doc_id`` order.

Copies of long passages are settled before that. Texts are cut into chunks at
places that their content decides, so copies have the same chunks. A second
filter knows the first document of each chunk; in any later one the chunk is
removed whole, and the pieces inside it need not travel.

Texts are compared as UTF-8. Null texts count as empty. ``doc_id`` is unique;
rows without one are left out.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.storage import stored
from goldleaf.llm.tokens import arrow_rows

LENGTH = 50
GRAM = 16
# Bits of each of the two filters: 64 MB for every worker, whatever the input.
FILTER_BITS = 29
# Slots travel in blocks of this many bits, and a worker packs so many slots at a time.
BLOCK_BITS = 16
PACKED_SLOTS = 4_000_000
# Chunks are 2^9 bytes long on average.
CHUNK_BITS = 9
BATCH_BYTES = 2_000_000

PRIMES = [np.uint64(p) for p in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                                 0x85EBCA77C2B2AE63, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on."""
    n = len(data) - length + 1
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    total = np.zeros(n, np.uint64)
    for at, prime in zip([*range(0, length - 8, 8), length - 8], PRIMES):
        part = eights[at:at + n] * prime
        total = (total ^ part ^ (part >> np.uint64(29))) * PRIMES[0]
    return total ^ (total >> np.uint64(32))


def _pieces(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """All strings of the texts as pieces: minimizer, text number, first byte in the joined data, number of strings."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return data, np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    low, width, grams = _hashes(data, GRAM), 1, LENGTH - GRAM + 1
    while 2 * width <= grams:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if width < grams:
        low = np.minimum(low[:width - grams], low[grams - width:])
    sizes = np.array([len(t) for t in texts])
    of = np.repeat(np.arange(len(texts)), sizes)[:len(low)]
    inside = np.arange(len(low)) + LENGTH <= np.cumsum(sizes)[of]
    new = np.concatenate([[True], (low[1:] != low[:-1]) | (of[1:] != of[:-1]) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(low)))
    kept = inside[first]
    first, count = first[kept], count[kept]
    return data, low[first], of[first], first, count


def _text_batches(batches) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    keys, texts, size = [], [], 0
    for key, text in arrow_rows(batches):
        keys.append(key)
        texts.append((text or "").encode("utf-8", "replace"))
        size += len(texts[-1])
        if size >= BATCH_BYTES:
            yield np.array(keys), texts
            keys, texts, size = [], [], 0
    if keys:
        yield np.array(keys), texts


def _slots(minimizers: np.ndarray) -> np.ndarray:
    return (minimizers & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)


class SlotFilter:
    """A set of slots as bits, compressed while it travels to the workers."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __getstate__(self) -> bytes:
        return zlib.compress(self.bits, 1)

    def __setstate__(self, state: bytes) -> None:
        self.bits = np.frombuffer(zlib.decompress(state), np.uint8)

    def has(self, slots: np.ndarray) -> np.ndarray:
        return (self.bits[slots >> 3] >> (slots & 7) & 1).astype(bool)


def _packed(slots: np.ndarray) -> pa.RecordBatch:
    """Filter slots by block, each at most twice."""
    slots = np.sort(slots)
    slots = slots[np.append([True, True], slots[2:] != slots[:-2])[:len(slots)]]
    blocks, at = np.unique(slots >> BLOCK_BITS, return_index=True)
    places = np.split((slots & (1 << BLOCK_BITS) - 1).astype("<u2"), at[1:])
    return pa.record_batch([pa.array(blocks, pa.int64()), pa.array([x.tobytes() for x in places[:len(blocks)]], pa.binary())],
                           names=["block", "places"])


def _filter(slots: DataFrame, least: int) -> SlotFilter:
    """The slots that came ``least`` times or more, from packed slots."""

    def mark(batches) -> Iterator[pa.RecordBatch]:
        for block, rows in groupby(arrow_rows(batches), key=lambda row: row[0]):
            seen = np.zeros(1 << BLOCK_BITS, np.int64)
            for some in batched(rows, 1000):
                places = np.frombuffer(b"".join(places for _, places in some), "<u2")
                seen += np.bincount(places, minlength=len(seen))
            bits = np.packbits(seen >= least, bitorder="little").tobytes()
            yield pa.record_batch([pa.array([block], pa.int64()), pa.array([bits], pa.binary())], names=["block", "bits"])

    found = slots.repartition("block").sortWithinPartitions("block").mapInArrow(mark, "block long, bits binary").toArrow()
    bits = np.zeros((1 << FILTER_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)  # all that is collected, whatever the input
    for block, marked in arrow_rows(found.to_batches()):
        bits[block] = np.frombuffer(marked, np.uint8)
    return SlotFilter(bits.reshape(-1))


def _shared_minimizers(docs: DataFrame) -> SlotFilter:
    """The filter of minimizers that two documents or more have."""

    def seen(batches) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for _, texts in _text_batches(batches):
            _, minimizers, of, _, _ = _pieces(texts)
            parts.append(np.unique(of << FILTER_BITS | _slots(minimizers)) & (1 << FILTER_BITS) - 1)  # once for each text
            size += len(parts[-1])
            if size >= PACKED_SLOTS:
                yield _packed(np.concatenate(parts))
                parts, size = [], 0
        if parts:
            yield _packed(np.concatenate(parts))

    return _filter(docs.mapInArrow(seen, "block long, places binary"), 2)


def _chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Chunks of ``LENGTH`` bytes or more: text number, begin and end in the joined data, digest. A text alone decides on its chunks."""
    whole, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
    cuts = ends
    if len(whole) >= 8:
        eights = np.ndarray(len(whole) - 7, "<u8", whole, strides=(1,)).copy()
        inner = np.flatnonzero(eights * PRIMES[0] >> np.uint64(64 - CHUNK_BITS) == 0)
        cuts = np.union1d(ends, inner[inner + 8 <= ends[np.searchsorted(ends, inner, "right")]])
    begin = np.append(0, cuts[:-1])
    long = cuts - begin >= LENGTH
    begin, end = begin[long], cuts[long]
    digests = [hashlib.blake2b(whole[a:b], digest_size=16).digest() for a, b in zip(begin.tolist(), end.tolist())]
    return np.searchsorted(ends, begin, "right"), begin, end, digests


def _chunk_slots(digests: list[bytes], docs: np.ndarray) -> np.ndarray:
    """The filter slot of each pair of chunk and document."""
    halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    mixed = (halves[:, 0] ^ docs.astype(np.int64).view(np.uint64) * PRIMES[0]) * PRIMES[1]
    return (mixed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _first_chunks(docs: DataFrame) -> SlotFilter:
    """The filter of pairs of a chunk and the first document that has it; a pair outside is a later copy for certain."""

    def digests(batches) -> Iterator[pa.RecordBatch]:
        for keys, texts in _text_batches(batches):
            of, _, _, found = _chunks(texts)
            yield pa.record_batch([pa.array(found, pa.binary()), pa.array(keys[of].astype(np.int64))], names=["chunk", "doc_id"])

    def slots(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _packed(_chunk_slots(batch.column(0).to_pylist(), batch.column(1).to_numpy()))

    firsts = docs.mapInArrow(digests, "chunk binary, doc_id long").groupBy("chunk").agg(F.min("doc_id").alias("doc_id"))
    return _filter(firsts.mapInArrow(slots, "block long, places binary"), 1)


def _copied_chunks(keys: np.ndarray, texts: list[bytes], firsts: SlotFilter) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends, in the joined data, of chunks that an earlier document has."""
    of, begin, end, digests = _chunks(texts)
    later = ~firsts.has(_chunk_slots(digests, keys[of]))
    return begin[later], end[later]


def _repeats(batches) -> Iterator[pa.RecordBatch]:
    """Byte ranges that an earlier document has, from pieces sorted by minimizer and document."""
    known = (np.zeros(0, np.uint64), np.zeros(0, np.int64))  # strings of the minimizer that goes on, with their first document
    for batch in batches:
        if not batch.num_rows:
            continue
        minimizers, docs, starts = (batch.column(i).to_numpy() for i in range(3))
        pieces = batch.column(3).to_pylist()
        sizes = np.array([len(p) for p in pieces])
        hashes = _hashes(np.frombuffer(b"".join(pieces), np.uint8), LENGTH)
        begins = np.cumsum(sizes) - sizes
        counts = sizes - LENGTH + 1
        of = np.repeat(np.arange(len(pieces)), counts)
        within = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        strings, owners = hashes[begins[of] + within], docs[of]
        every, first, back = np.unique(np.concatenate([known[0], strings]), return_index=True, return_inverse=True)
        first_docs = np.concatenate([known[1], owners])[first]
        repeated = owners > first_docs[back[len(known[0]):]]
        last = np.unique(back[len(known[0]):][minimizers[of] == minimizers[-1]])
        if minimizers[0] == minimizers[-1]:
            last = np.arange(len(every))
        known = every[last], first_docs[last]
        edge = np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8))
        cut = np.flatnonzero(np.diff(of)) + 1  # a run ends with its piece
        cut = cut[repeated[cut] & repeated[cut - 1]]
        opens, ends = np.sort(np.append(np.flatnonzero(edge == 1), cut)), np.sort(np.append(np.flatnonzero(edge == -1), cut))
        rows = of[opens]
        begin = starts[rows] + within[opens]
        yield pa.record_batch([pa.array(c) for c in (docs[rows], begin, begin + (ends - opens) + LENGTH - 1)],
                              names=["doc_id", "begin", "end"])


def _repeated_pieces(docs: DataFrame, firsts: Broadcast) -> DataFrame:
    """``doc_id``, ``begin`` and ``end`` of byte ranges outside copied chunks whose strings an earlier document has; they may overlap."""
    shared = docs.sparkSession.sparkContext.broadcast(_shared_minimizers(docs))

    def cut(batches) -> Iterator[pa.RecordBatch]:
        for keys, texts in _text_batches(batches):
            data, minimizers, of, first, count = _pieces(texts)
            begin, end = _copied_chunks(keys, texts, firsts.value)
            # The chunk that may hold a piece is the last one to begin before it.
            inside = np.append(0, end)[np.searchsorted(begin, first, "right")] >= first + count + LENGTH - 1
            kept = np.flatnonzero(shared.value.has(_slots(minimizers)) & ~inside)
            whole, begins = data.tobytes(), np.cumsum([0, *map(len, texts)])
            pieces = [whole[a:a + n + LENGTH - 1] for a, n in zip(first[kept].tolist(), count[kept].tolist())]
            yield pa.record_batch([
                pa.array(minimizers[kept].view(np.int64)), pa.array(keys[of[kept]].astype(np.int64)),
                pa.array((first[kept] - begins[of[kept]]).astype(np.int64)), pa.array(pieces, pa.binary())],
                names=["minimizer", "doc_id", "start", "piece"])

    pieces = docs.mapInArrow(cut, "minimizer long, doc_id long, start long, piece binary")
    ordered = pieces.repartition("minimizer").sortWithinPartitions("minimizer", "doc_id")
    return ordered.mapInArrow(_repeats, "doc_id long, begin long, end long")


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """One row per document: its bytes, what is removed in how many runs, and what stays."""
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    firsts = docs.sparkSession.sparkContext.broadcast(_first_chunks(texts))
    ranges = _repeated_pieces(texts, firsts).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]

    def remove(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, ranges in arrow_rows([batch]):
                data, parts, at, spans = (text or "").encode("utf-8", "replace"), [], 0, 0
                copied = zip(*(x.tolist() for x in _copied_chunks(np.array([key]), [data], firsts.value)))
                for begin, end in sorted([*copied, *((r["begin"], r["end"]) for r in ranges or ())]):
                    if begin > at or not spans:
                        parts.append(data[at:begin])
                        spans += 1
                    at = max(at, end)
                kept = b"".join([*parts, data[at:]])
                rows.append((key, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [[]] * 6, kinds)], names=names)

    return texts.join(stored(ranges, "repeated-ranges"), "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
