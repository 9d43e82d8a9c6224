"""A SparkSession configured for the warehouse jobs.

Adaptive execution re-plans joins at run time: a dimension that turns out
small after filtering is broadcast, a hot key's partition is split, and tiny
shuffle partitions are coalesced. None of that needs hints in the jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoint files (lineage cuts) are removed once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "goldleaf",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the warehouse defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
