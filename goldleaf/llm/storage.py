"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from goldleaf.settings import state_root

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Let jobs that run inside send Python workers a few large rows at a time, not 64 MB of them."""
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def new_path(df: DataFrame, name: str) -> str:
    """A path under the shared state folder that nothing has used before."""
    return f"{state_root(df.sparkSession)}/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once and read it from there, so that a lost executor costs no recomputation."""
    path = new_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
