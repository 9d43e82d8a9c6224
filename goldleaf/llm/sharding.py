"""Shards of bounded size by extendible hashing.

Rows are dealt by the leading bits of a hash. A shard that is over the byte
limit is split on its next bit, and only that one, until every shard fits. The
directory of shards thus follows the data, and rows of a shard that fits stay
where they are when others grow.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.storage import stored

MAX_BYTES = 64 << 20
# Bits looked at beyond an even split, so that uneven shards rarely need another pass.
SPARE_BITS = 3
MOST_BITS = 30
# Begins the name of every shard, so that no reader takes the bits for a number or an empty name for NULL.
ROOT = "h"


def _directory(cells: DataFrame, bits: int, max_bytes: int) -> DataFrame:
    """The depth at which each cell's shard ends, and whether even the cell is over the limit.

    A cell is what ``bits`` further hash bits tell apart within a shard; there
    are a few for each shard to come. Sums over all shorter prefixes show which
    of them are over the limit; a cell's shard is one bit longer than the last.
    """
    nodes = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits))))
    nodes = nodes.withColumn("prefix", F.expr(f"cell div cast(power(2, {bits} - depth) as bigint)"))
    full = nodes.groupBy("shard", "depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
    full = full.where((F.col("bytes") > max_bytes) & (F.col("n") > 1)).select("shard", "depth", "prefix")
    last = nodes.join(full, ["shard", "depth", "prefix"]).groupBy("shard", "cell").agg(F.max("depth").alias("last"))
    depth = F.coalesce(F.col("last") + 1, F.lit(0))
    return cells.join(last, ["shard", "cell"], "left").select(
        "shard", "cell", F.least(depth, F.lit(bits)).alias("depth"), (depth > bits).alias("over"))


def assign_shards(docs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """The rows with their text bytes (``n_bytes``) and ``shard``, named by the hash bits that its rows share.

    Only a row that is over the limit by itself makes a shard that is. Null
    texts have no bytes. If rows of equal ``doc_id``, or without one, are over
    the limit, they part by their place in the table. Columns of the table that
    are called ``n_bytes`` or ``shard`` are replaced. An empty table gives no rows.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_bytes", "shard")]).alias("row"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.monotonically_increasing_id().alias("place"), F.lit(ROOT).alias("shard"))
    done = []
    for turn in count():
        largest = rows.groupBy("shard").agg(F.sum("n_bytes").alias("n")).agg(F.max("n")).first()[0] or 0
        bits = min(MOST_BITS, math.ceil(math.log2(largest / max_bytes + 1)) + SPARE_BITS)
        key = F.xxhash64("row.doc_id", "place", F.lit(turn)) if turn else F.xxhash64("row.doc_id")
        rows = rows.withColumn("cell", F.shiftrightunsigned(key, 64 - bits))
        cells = rows.groupBy("shard", "cell").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n"))
        directory = stored(_directory(stored(cells, "shard-cells"), bits, max_bytes), "shard-directory")
        name = F.substring(F.lpad(F.bin("cell"), bits, "0"), F.lit(1), F.col("depth"))
        dealt = rows.join(directory, ["shard", "cell"]).withColumn("shard", F.concat("shard", name))
        done.append(dealt.where("not over").select("row.*", "n_bytes", "shard"))
        if directory.where("over").isEmpty():
            return reduce(DataFrame.unionAll, done)
        # Places are kept from here on, as they tell rows apart.
        rows = stored(dealt.where("over").select("row", "n_bytes", "place", "shard"), "shard-rows")


def write_shards(docs: DataFrame, path: str, max_bytes: int = MAX_BYTES) -> None:
    """Write all rows as Parquet files, with a folder for each shard (``shard=<name>``)."""
    dealt = assign_shards(docs, max_bytes)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Shards are half full or more as a rule, so a task writes about one of them.
    dealt.repartition(1 + 2 * total // max_bytes, "shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all shards with the name of each one's ``shard``; a filter on it reads that shard alone."""
    return spark.read.parquet(path)
