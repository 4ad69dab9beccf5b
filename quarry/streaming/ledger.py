"""Consumer positions per topic and partition.

A ledger row says which offsets of one topic partition were consumed:
``from_offset`` (smallest), ``until_offset`` (largest + 1, the next offset to
read) and ``n_messages`` (distinct offsets; gaps are allowed).  Positions are
kept as a small table keyed by ``(topic, partition)``; the table is bounded by
the number of topic partitions, so it is always safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSITION_KEY = ["topic", "partition"]


def offset_ledger(messages: DataFrame) -> DataFrame:
    """The offset range and distinct message count of each topic partition."""
    return messages.groupBy(*POSITION_KEY).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("n_messages"),
    )


def positions_of(ledger: DataFrame) -> DataFrame:
    """Next offset to read per topic partition, the largest recorded."""
    return ledger.groupBy(*POSITION_KEY).agg(F.max("until_offset").alias("next_offset"))


def resume_from_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after the stored position of their partition; all of a partition with no position.

    ``positions`` has ``topic``, ``partition`` and ``next_offset``, at most one
    row per partition.  It is broadcast: its size is bounded by the number of
    topic partitions.
    """
    p = positions.select(*POSITION_KEY, "next_offset")
    joined = messages.join(F.broadcast(p), POSITION_KEY, "left")
    keep = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    return joined.where(keep).drop("next_offset")


def partition_lag(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Consumer lag per topic partition against stored positions.

    Returns ``end_offset`` (newest offset + 1), ``next_offset`` (the stored
    position, or the partition's first offset when none is stored),
    ``lag_offsets`` (offsets between the two, never negative) and
    ``pending_messages`` (distinct offsets at or after the position).
    Positions for partitions with no messages have nothing to report and are
    left out.  ``positions`` is broadcast (bounded by the number of topic
    partitions); the aggregate shuffles one partial row per partition and task.
    """
    p = positions.select(*POSITION_KEY, F.col("next_offset").alias("_pos"))
    joined = messages.select(*POSITION_KEY, "offset").join(F.broadcast(p), POSITION_KEY, "left")
    pending = F.col("_pos").isNull() | (F.col("offset") >= F.col("_pos"))
    agg = joined.groupBy(*POSITION_KEY).agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.coalesce(F.max("_pos"), F.min("offset")).alias("next_offset"),
        F.count_distinct(F.when(pending, F.col("offset"))).alias("pending_messages"),
    )
    lag = F.greatest(F.col("end_offset") - F.col("next_offset"), F.lit(0))
    return agg.select(*POSITION_KEY, "end_offset", "next_offset", lag.alias("lag_offsets"), "pending_messages")


def save_ledger(spark: SparkSession, ledger: DataFrame, path: str, previous: str | None = None) -> None:
    """Write the ledger to ``path``, replacing the positions of the partitions it covers.

    Rows of ``previous`` (an earlier ledger folder) for other partitions are
    carried over.  Writing goes to a new folder, so a failed write leaves the
    earlier ledger intact.
    """
    merged = ledger
    if previous:
        old = spark.read.parquet(previous)
        merged = ledger.unionByName(old.join(ledger.select(*POSITION_KEY), POSITION_KEY, "left_anti"))
    merged.write.mode("errorifexists").parquet(path)
