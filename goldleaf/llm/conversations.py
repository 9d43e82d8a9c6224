"""Chat transcripts from logs that store a conversation anew after every turn.

Such a log holds each conversation many times, as ever longer snapshots. A
rolling hash over the turns so far gives every prefix of every conversation a
fingerprint; a conversation whose whole fingerprint is a prefix of a longer one
is a snapshot and goes. What stays is rendered as training text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.llm.storage import stored

HASHES = ["hash_a", "hash_b"]  # 128 bits together


def _turns(conversations: DataFrame) -> DataFrame:
    """The distinct turns with a running number; null roles and texts count as empty."""
    turns = conversations.select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.withColumn("place", F.row_number().over(order))


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each turn, the fingerprint of its conversation up to there, and whether it is the last."""
    order = Window.partitionBy("conv_id").orderBy("place")
    hashes = [F.bit_xor(F.xxhash64(F.lit(name), "place", "role", "text")).over(order).alias(name) for name in HASHES]
    return turns.select("conv_id", "place", *hashes, F.lead("place").over(order).isNull().alias("last"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id`` of each conversation that no other one continues; of equal ones, the smallest.

    ``n_equal`` counts the equal ones. Rows that repeat exactly count once, and
    turns of the same number follow each other by role and text.
    """
    prefixes = stored(_prefixes(_turns(conversations)), "turn-prefixes")
    whole = prefixes.where("last").groupBy(*HASHES).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_equal"))
    continued = prefixes.where("not last").select(*HASHES).distinct()
    return whole.join(continued, HASHES, "left_anti").select("conv_id", "n_equal")


def render(turns: Column) -> Column:
    """Turns in order, each as its role's header, its text and an end mark."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>\n"))), "")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per maximal conversation: its id, number of turns, equal copies and training text."""
    kept = maximal_conversations(conversations)
    turns = _turns(conversations).join(kept, "conv_id")
    listed = turns.groupBy("conv_id").agg(
        F.first("n_equal").alias("n_equal"), F.count("*").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    return listed.select("conv_id", "n_turns", "n_equal", render(F.col("turns")).alias("chat"))
