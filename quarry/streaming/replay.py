"""Replay stored bill messages at a steady rate, to put a known load on the stream jobs.

The messages are numbered in the order of their arrival and written once in that
order; the stream then reads them by number.  A batch stands for ``seconds`` of the
replay's own clock, which runs as fast as the batches do unless the trigger of the
stream holds it back.  A trigger sends one batch, or up to ``max_batches`` of them where
the replay need not keep to a real clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.positions import dense_positions, quantile_bucket
from quarry.session import cut_lineage, scratch_path, use_utc
from quarry.sources import bills as B
from quarry.sources.id_tail import tail_stream
from quarry.sources.tables import load

PER_SECOND = 10
SECONDS_PER_BATCH = 600
BATCHES_PER_TRIGGER = 100


def paced_stream(messages: DataFrame, folder: str, per_second: int = PER_SECOND, seconds: int = SECONDS_PER_BATCH,
                 max_batches: int = 1) -> DataFrame:
    """A stream of each message once with ``seq`` and ``send_second``, ``seconds`` times ``per_second`` of them a batch."""
    once = cut_lineage(B.distinct_messages(messages.select(*B.MESSAGE_KEY, "timestamp", "value")).withColumn(
        "arrival", F.unix_micros("timestamp")))
    order = [F.col(c) for c in ("timestamp", *B.MESSAGE_KEY)]
    numbered = dense_positions(once, order, quantile_bucket(once, "arrival"), "seq")
    columns = [*B.MESSAGE_KEY, "seq", "value"]
    numbered.select(columns).repartitionByRange("seq").sortWithinPartitions("seq").write.parquet(folder)
    sent = tail_stream(messages.sparkSession, folder, columns, idColumn="seq", maxRows=per_second * seconds,
                       maxBatches=max_batches)
    return sent.select(*B.MESSAGE_KEY, "seq", F.expr(f"seq div {per_second}").alias("send_second"), "value")


def bill_paced_replay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Send all stored messages at ten a second; return them as they were received."""
    use_utc(spark)
    out_dir = out_dir or scratch_path(spark, "paced_replay")
    stream = paced_stream(load(spark, tables_dir, "bill_messages"), f"{out_dir}/ordered", max_batches=BATCHES_PER_TRIGGER)
    query = stream.writeStream.format("parquet").option("path", f"{out_dir}/received").option(
        "checkpointLocation", f"{out_dir}/checkpoint").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema(stream.schema).parquet(f"{out_dir}/received")


PACED_REPLAY_SQL = """
WITH sent AS (
  SELECT topic, "partition", "offset", value,
         row_number() OVER (ORDER BY "timestamp", topic, "partition", "offset") - 1 AS seq
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM bill_messages)
)
SELECT topic, "partition", "offset", seq, seq // 10 AS send_second, value FROM sent
"""
