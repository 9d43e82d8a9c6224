"""Column profiles: completeness and approximate cardinality.

Each profile reads its table once: all columns are measured in a single
aggregate (partial per task, merged after one small shuffle), then unpivoted
into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _unpivot(wide: DataFrame, table: str, columns: list[str], fields: list[str]) -> DataFrame:
    """Turn ``{field}__{column}`` aggregates into one row per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{f}__{c}").alias(f) for f in fields])
        for c in columns
    ]
    keep = [c for c in wide.columns if "__" not in c]
    return wide.select(F.lit(table).alias("table_name"), *keep, F.inline(F.array(*structs)))


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs and (for text columns) blank values per column.

    Columns: table_name, column_name, row_count, nulls, blanks. ``blanks``
    counts non-NULL text that is empty once spaces are trimmed, and is NULL
    for non-text columns.
    """
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for field in df.schema.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"nulls__{field.name}"))
        if isinstance(field.dataType, StringType):
            aggs.append(F.count_if(F.trim(c) == F.lit("")).alias(f"blanks__{field.name}"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias(f"blanks__{field.name}"))
    wide = df.agg(*aggs)
    return _unpivot(wide, table, df.columns, ["nulls", "blanks"]).select(
        "table_name", "column_name", "row_count", "nulls", "blanks")


# Sketch size for distinct estimates: 2**14 buckets give a relative standard
# error near 0.8%, so estimates stay within 5% with a wide margin, in about
# 8 KiB per column per task whatever the table's size.
HLL_LG_K = 14


def approx_distinct_profile(df: DataFrame, table: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct non-NULL values per column (HLL sketches).

    Each column is summarised by a mergeable HyperLogLog sketch: tasks build
    sketches over their rows and only the sketches are shuffled and merged.
    Values enter the sketch as their 64-bit hash, which works for every type
    and keeps the empty string a value of its own; NULLs stay out.
    """
    aggs = []
    for name in df.columns:
        c = F.col(name)
        aggs.append(F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), lg_k).alias(f"sketch__{name}"))
    wide = df.agg(*aggs)
    estimates = wide.select(*[F.hll_sketch_estimate(f"sketch__{c}").cast("double").alias(f"distinct_estimate__{c}")
                              for c in df.columns])
    return _unpivot(estimates, table, df.columns, ["distinct_estimate"]).select(
        "table_name", "column_name", "distinct_estimate")
