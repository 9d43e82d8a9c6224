"""Token ids in files that give any token directly.

An id is split into chunks of eight bits, lowest first. The first level holds
the first chunk of every id and a bitmap of the ids that go on; each further
level holds one more chunk of those. To follow an id to its next level, its
place there is the number of set bits before it, which a directory of counts
for every 512 bits makes a matter of one short count. Nothing is decoded on the
way to a token, and frequent (small) ids take one byte and one bit.

A file's rows are blocks of whole documents in ascending ``doc_id`` order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.llm.tokens import ID_TYPE, arrow_rows, encode_rows

CHUNK_BITS = 8
RANK_BYTES = 64
BLOCK_TOKENS = 1 << 20

LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
BLOCK = pa.schema([
    ("part", pa.int64()), ("tokens_before", pa.int64()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("levels", pa.list_(LEVEL))])
BLOCK_DDL = ("part long, tokens_before long, tokens long, doc_ids array<long>, doc_tokens array<long>, "
             "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


def encode_ids(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of ids."""
    levels = []
    while len(ids) or not levels:
        rest = ids >> CHUNK_BITS
        more = np.packbits(rest > 0, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(more), np.arange(0, len(more), RANK_BYTES), dtype="<u4") if len(more) else more
        ranks = np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u4") if len(more) else np.array([], "<u4")
        levels.append({"chunks": ids.astype(np.uint8).tobytes(), "more": more.tobytes(), "ranks": ranks.tobytes()})
        ids = rest[rest > 0]
    return levels


def token_at(levels: list[dict[str, bytes]], i: int) -> int:
    """The id at place ``i``, read from one chunk of each level that it reaches."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][i] << CHUNK_BITS * depth
        byte, bit = divmod(i, 8)
        if not level["more"][byte] >> bit & 1:
            break
        first = byte - byte % RANK_BYTES
        before = int.from_bytes(level["more"][first:byte] + bytes([level["more"][byte] & (1 << bit) - 1]), "little")
        i = int(np.frombuffer(level["ranks"], "<u4", 1, first // RANK_BYTES * 4)[0]) + before.bit_count()
    return value


def decode_ids(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block."""
    ids = np.frombuffer(levels[0]["chunks"], np.uint8).astype(ID_TYPE)
    places = np.arange(len(ids))
    for depth, level in enumerate(levels[:-1], 1):
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(places), bitorder="little")
        places = places[more.astype(bool)]
        ids[places] |= np.frombuffer(levels[depth]["chunks"], np.uint8).astype(ID_TYPE) << CHUNK_BITS * depth
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of all documents, each followed by the end id, in ascending ``doc_id`` order.

    Null and empty texts are their end id alone. Documents with equal ids stay
    next to each other; a null ``doc_id`` comes first.
    """
    def encode(batches) -> Iterator[pa.RecordBatch]:
        part, before, size, held = TaskContext.get().partitionId(), 0, 0, []

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), ID_TYPE)
            row = {"part": part, "tokens_before": before, "tokens": len(ids), "doc_ids": [key for key, _ in held],
                   "doc_tokens": [len(x) // ID_TYPE.itemsize for _, x in held], "levels": encode_ids(ids)}
            return pa.RecordBatch.from_pylist([row], BLOCK)

        for key, ids in encode_rows(arrow_rows(batches), tokenizer_file, end_id):
            held.append((key, ids))
            size += len(ids) // ID_TYPE.itemsize
            if size >= BLOCK_TOKENS:
                yield block()
                before, size, held = before + size, 0, []
        if held:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCK_DDL).write.parquet(path)


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document of the files: its place among all ids, their number and checksum, and its ``ids``."""
    blocks = spark.read.schema(BLOCK_DDL).parquet(path)
    names = ["part", "doc_id", "start_in_part", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def decode(batches) -> Iterator[pa.RecordBatch]:
        for part, before, _, doc_ids, sizes, levels in arrow_rows(batches):
            ids = decode_ids(levels)
            ends = np.cumsum(sizes)
            pieces = [ids[end - n:end].tobytes() for end, n in zip(ends, sizes)]
            yield pa.record_batch([
                pa.array([part] * len(sizes), pa.int64()), pa.array(doc_ids, pa.int64()),
                pa.array(before + ends - sizes, pa.int64()), pa.array(sizes, pa.int64()),
                pa.array([zlib.crc32(x) for x in pieces], pa.int64()), *[pa.array(pieces, pa.binary())] * with_ids], names=names)

    found = blocks.mapInArrow(decode, ", ".join(f"{x} {'binary' if x == 'ids' else 'long'}" for x in names))
    # One row for each written partition.
    totals = blocks.groupBy("part").agg(F.sum("tokens").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = totals.select("part", F.coalesce(earlier, F.lit(0)).alias("first"))
    return found.join(F.broadcast(firsts), "part").select(
        "doc_id", (F.col("first") + F.col("start_in_part")).alias("start"), *names[3:])
