"""Run settings: the reporting cut-off, the load stamp and where state lives.

Results that depend on "now" (future birth dates, the silver load stamp) are
computed from values captured once per run and passed in as literals, so a
rerun reproduces the same tables. By default the run is pinned to the
warehouse's reporting cut-off; set ``goldleaf.asOf`` / ``goldleaf.loadedAt`` in
the session (ISO text) or pass ``RunClock`` explicitly to move it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Reporting cut-off of the warehouse: birth dates after it are entry errors,
# and it is the default load stamp, so that reruns give identical tables.
REPORTING_CUTOFF = dt.date(2025, 1, 1)

AS_OF_KEY = "goldleaf.asOf"
LOADED_AT_KEY = "goldleaf.loadedAt"
BRONZE_DB_KEY = "goldleaf.bronzeDatabase"
SILVER_DB_KEY = "goldleaf.silverDatabase"
GOLD_DB_KEY = "goldleaf.goldDatabase"


@dataclass(frozen=True)
class RunClock:
    """The two times a run depends on, fixed for the whole run."""

    as_of: dt.date = REPORTING_CUTOFF
    loaded_at: dt.datetime = dt.datetime.combine(REPORTING_CUTOFF, dt.time())

    @classmethod
    def from_session(cls, spark: SparkSession) -> "RunClock":
        as_of_text = spark.conf.get(AS_OF_KEY, None)
        loaded_text = spark.conf.get(LOADED_AT_KEY, None)
        as_of = dt.date.fromisoformat(as_of_text) if as_of_text else REPORTING_CUTOFF
        loaded_at = (dt.datetime.fromisoformat(loaded_text) if loaded_text
                     else dt.datetime.combine(as_of, dt.time()))
        return cls(as_of=as_of, loaded_at=loaded_at)


@dataclass(frozen=True)
class Layers:
    """Database names of the three layers in the session catalog."""

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Layers":
        return cls(
            bronze=spark.conf.get(BRONZE_DB_KEY, "bronze"),
            silver=spark.conf.get(SILVER_DB_KEY, "silver"),
            gold=spark.conf.get(GOLD_DB_KEY, "gold"),
        )


def state_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and streaming progress.

    This is the folder the cluster names in ``spark.checkpoint.dir``. When a
    session has none (a bare local session), the catalog's warehouse folder is
    used instead, which on a cluster is shared storage as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_state"
    return root.rstrip("/")
