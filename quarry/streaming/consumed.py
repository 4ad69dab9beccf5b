"""Which messages a stream job has consumed, kept as ranges of offsets beside its output.

The record holds one row per topic, partition and block of ``BLOCK`` offsets with
the ranges consumed in it, so it grows with the offsets' gaps and not with the
messages, and a batch is only compared with the blocks that it touches.  Messages
may arrive again, late or out of order.

Each batch of a job has a number in that record.  A stream that starts with a new
checkpoint goes on with the next number and skips all that the record holds, so
the checkpoint can be lost without losing or repeating a message.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import matching_paths, path_exists

BLOCK = 10_000
BLOCK_KEY = ["topic", "partition", "block"]
# Every so many batches one batch writes the ranges of all blocks, and older ones are no longer read.
FULL_EVERY = 100
SCHEMA = "topic string, partition int, block bigint, ranges array<struct<first:bigint,last:bigint>>, batch_id int"


def _with_block(messages: DataFrame) -> DataFrame:
    return messages.withColumn("block", F.expr(f"offset div {BLOCK}"))


def consumed_before(spark: SparkSession, record: str, batch_id: int) -> DataFrame:
    """The ranges of each block that the batches before ``batch_id`` consumed."""
    if batch_id == 0 or not path_exists(spark, record):
        return spark.createDataFrame([], SCHEMA).drop("batch_id")
    full = (batch_id - 1) // FULL_EVERY * FULL_EVERY
    written = spark.read.schema(SCHEMA).parquet(record).where(F.col("batch_id").between(full, batch_id - 1))
    return written.groupBy(*BLOCK_KEY).agg(F.max_by("ranges", "batch_id").alias("ranges"))


def without_consumed(messages: DataFrame, consumed: DataFrame) -> DataFrame:
    """The messages whose offset lies in no consumed range."""
    seen = F.exists("ranges", lambda r: F.col("offset").between(r["first"], r["last"]))
    joined = _with_block(messages).join(consumed, BLOCK_KEY, "left")
    return joined.where(~F.coalesce(seen, F.lit(False))).select(messages.columns)


def extend(consumed: DataFrame, messages: DataFrame) -> DataFrame:
    """The blocks that hold ``messages``, each with its consumed ranges and those of the messages joined."""
    new = _with_block(messages).groupBy(*BLOCK_KEY).agg(F.collect_set("offset").alias("new"))
    none = F.array().cast("array<struct<first:bigint,last:bigint>>")
    held = F.flatten(F.transform(F.coalesce("ranges", none), lambda r: F.sequence(r["first"], r["last"])))
    every = new.join(consumed, BLOCK_KEY, "left").select(*BLOCK_KEY, F.array_sort(F.array_union(held, "new")).alias("o"))
    firsts = F.expr("filter(o, (x, i) -> i = 0 or o[i - 1] < x - 1)")
    lasts = F.expr("filter(o, (x, i) -> i = size(o) - 1 or get(o, i + 1) > x + 1)")
    return every.select(*BLOCK_KEY, F.arrays_zip(firsts.alias("first"), lasts.alias("last")).cast(
        "array<struct<first:bigint,last:bigint>>").alias("ranges"))


def record_batch(messages: DataFrame, record: str, batch_id: int) -> None:
    """Record ``messages`` as consumed by ``batch_id``; call it last, when the batch's output is written."""
    before = consumed_before(messages.sparkSession, record, batch_id)
    touched = extend(before, messages)
    if batch_id % FULL_EVERY == 0:
        touched = touched.unionByName(before.join(touched.select(*BLOCK_KEY), BLOCK_KEY, "left_anti"))
    touched.write.mode("overwrite").parquet(f"{record}/batch_id={batch_id}")


def first_number(spark: SparkSession, record: str, checkpoint: str) -> int:
    """The number of a stream's first batch; a new checkpoint follows on the last batch recorded in full."""
    kept = f"{checkpoint}/first_batch"
    if path_exists(spark, f"{kept}/_SUCCESS"):
        return spark.read.parquet(kept).head()[0]
    done = [int(p.split("batch_id=")[1].split("/")[0]) for p in matching_paths(spark, f"{record}/batch_id=*/_SUCCESS")]
    first = max(done, default=-1) + 1
    spark.createDataFrame([(first,)], "first int").write.mode("overwrite").parquet(kept)
    return first


def kafka_starting_offsets(positions: DataFrame) -> str:
    """Kafka's ``startingOffsets`` from ``(topic, partition, next_offset)``, a row per topic partition.

    A queue delivers each partition in order, so reading can begin at the stored
    position instead of the start.  Partitions without one must be added by the
    caller, as Kafka wants every partition named.
    """
    out: dict[str, dict[str, int]] = {}
    for row in positions.collect():
        out.setdefault(row.topic, {})[str(row.partition)] = row.next_offset
    return json.dumps(out, sort_keys=True)
