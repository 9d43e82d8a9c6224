"""Training sequences without padding and without crossing documents.

A document's ids are cut into pieces whose lengths are powers of two: as many
of the longest allowed length as fit, then one for each bit of the rest. Each
piece is a sequence of its own, and sequences of equal length form a bucket
that batches can be drawn from.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from goldleaf.llm.tokens import ID_TYPE, arrow_rows, encode_rows

MAX_LENGTH = 2048
ROWS_A_BATCH = 4096

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def binary_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``n``, in falling order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int = MAX_LENGTH,
                   with_ids: bool = True) -> DataFrame:
    """One row per piece, with its ``ids`` as little-endian unsigned 32-bit integers (or only their place and checksum).

    ``sequence_id`` holds the bucket (the power of two) in its top bits, then
    the input partition and a running number, so a repeated task gives the same
    ids and no task waits for another's count. A null or empty text is its end
    id alone; an empty table gives no rows. Repeated rows are packed again.
    """
    width = ID_TYPE.itemsize

    def pack(batches) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        counts = [0] * 64
        rows = []
        for doc_id, ids in encode_rows(arrow_rows(batches), tokenizer_file, end_id):
            start, total = 0, len(ids) // width
            for length in binary_lengths(total, longest):
                bucket = length.bit_length() - 1
                piece = ids[start * width:(start + length) * width]
                sequence = bucket << 58 | partition << 34 | counts[bucket]
                rows.append((doc_id, start, length, zlib.crc32(piece), total, sequence, 0, *[piece][:with_ids]))
                counts[bucket] += 1
                start += length
            if len(rows) >= ROWS_A_BATCH:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(pack, f"{SCHEMA}, ids binary" if with_ids else SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 7 + [pa.binary()]
    names = [field.split()[0] for field in SCHEMA.split(", ")] + ["ids"]
    return pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names[:len(rows[0])])


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet with a folder for each length."""
    sequences.write.partitionBy("length").parquet(path)
