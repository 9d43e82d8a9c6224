"""Streaming upsert of cleaned customers: newest registration per id wins.

Registrations are read as a stream. Each micro-batch is merged into the
current state, which holds the *raw* winning registration of every customer
id (the raw values decide ties, so they are kept rather than the cleaned
ones). The merge applies the batch top-1 rule to state plus batch: a window
that keeps one row per id, with a partial limit before its shuffle.

The state is split into buckets by a hash of the customer id, and a batch
rewrites only the buckets its registrations fall in: each touched bucket gets
a new version, a partition ``(bucket, batch_id)``; other buckets keep their
newest version. A rerun of batch N after a failure reads the versions older
than N again and overwrites its own partitions, so replays are idempotent;
the checkpoint records which batches are done. The cleaned table is the
newest version of every bucket with names trimmed and codes decoded, stamped
with the time its winner was merged.

Older versions are kept; an operator may remove them once newer ones exist.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions import decode_crm_gender, decode_marital_status, trim_spaces
from goldleaf.plans.silver import latest_registration
from goldleaf.schemas import BRONZE_DDL, column_names
from goldleaf.streaming.common import publish_cleaned, read_raw_stream, stream_home

JOB = "customer_upsert_stream"
RAW_COLUMNS = column_names(BRONZE_DDL["crm_cust_info"])
MERGED_AT = "merged_at"
STATE_DDL = f"{BRONZE_DDL['crm_cust_info']}, {MERGED_AT} TIMESTAMP_NTZ, bucket INT, batch_id BIGINT"
DEFAULT_BUCKETS = 64


def bucket_of(customer_id, buckets: int):
    """Bucket of a customer id; NULL ids share one bucket."""
    return F.pmod(F.xxhash64(customer_id), F.lit(buckets)).cast("int")


def _init_state(spark: SparkSession, state: str) -> None:
    """Create an empty state table unless one exists (``ignore`` keeps existing versions)."""
    spark.createDataFrame([], STATE_DDL).write.mode("ignore").partitionBy("bucket", "batch_id").parquet(state)


def newest_versions(spark: SparkSession, state: str, before: int | None = None,
                    buckets: list[int] | None = None) -> DataFrame | None:
    """Rows of each bucket's newest version (older than batch ``before``, in ``buckets``).

    The newest version per bucket is looked up from the partition values:
    at most one (bucket, batch) pair per bucket comes back to the driver, and
    becomes a partition filter so that only those versions are read.
    """
    versions = spark.read.schema(STATE_DDL).parquet(state)
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    if buckets is not None:
        versions = versions.where(F.col("bucket").isin(buckets))
    pairs = versions.groupBy("bucket").agg(F.max("batch_id").alias("v")).collect()
    if not pairs:
        return None
    keep = reduce(lambda a, b: a | b,
                  [(F.col("bucket") == p.bucket) & (F.col("batch_id") == p.v) for p in pairs])
    return versions.where(keep).drop("bucket", "batch_id")


def merge_registrations(current: DataFrame | None, arrived: DataFrame) -> DataFrame:
    """Raw winners after merging ``arrived`` registrations into ``current`` winners."""
    stamped = arrived.select(*RAW_COLUMNS, F.localtimestamp().alias(MERGED_AT))
    candidates = stamped if current is None else current.select(*RAW_COLUMNS, MERGED_AT).unionByName(stamped)
    return latest_registration(candidates)


def cleaned_customers(state: DataFrame) -> DataFrame:
    """The cleaned customer table from raw winners."""
    return state.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
        F.col(MERGED_AT).alias("dwh_create_date"),
    )


def customer_upsert_stream(spark: SparkSession, source_dir: str, state: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                           buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge arriving registrations into the cleaned customer table; return the table.

    Runs until all arrived registrations are merged (``availableNow``).
    ``buckets`` fixes how the state is split; keep it for the life of a state.
    """
    # The state's layout depends on the bucket count, so each count has its own state.
    home = stream_home(spark, f"{JOB}/buckets_{buckets}", f"{source_dir}/crm_cust_info")
    state = state or f"{home}/state"
    checkpoint = checkpoint or f"{home}/checkpoint"

    def merge(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.withColumn("bucket", bucket_of(F.col("cst_id"), buckets))
        touched = [r.bucket for r in arrived.select("bucket").distinct().collect()]  # at most `buckets`
        if not touched:
            return
        current = newest_versions(spark, state, before=batch_id, buckets=touched)
        merged = merge_registrations(current, arrived.drop("bucket"))
        (merged.withColumn("bucket", bucket_of(F.col("cst_id"), buckets)).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch_id").parquet(state))

    _init_state(spark, state)
    stream = read_raw_stream(spark, source_dir, "crm_cust_info", max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    latest = newest_versions(spark, state)
    if latest is None:
        latest = spark.read.schema(STATE_DDL).parquet(state).drop("bucket", "batch_id")
    cleaned = cleaned_customers(latest)
    publish_cleaned(cleaned, "crm_cust_info")
    return cleaned


__all__ = ["cleaned_customers", "customer_upsert_stream", "merge_registrations", "newest_versions"]
