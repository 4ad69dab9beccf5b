"""Match refunds with the bills they refund, whichever arrives first.

Each batch of the stream lands its refunds and its other bills in folders of
their own and then records how far it read, so a replayed batch overwrites
itself and a restart goes on from the recorded offsets.  The match joins
everything landed so far, so neither arrival order nor batch borders matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources import bills as B
from quarry.sources.tables import table_path
from quarry.streaming.bills import message_stream, run_to_end, without_copies
from quarry.streaming.ledger import offset_ledger

FILES_PER_BATCH = 16


def land_batch(messages: DataFrame, batch_id: int, out_dir: str) -> None:
    """Save the bills of one batch, refunds apart, and after them the offsets read."""
    messages = messages.persist()
    try:
        bills = B.bills_with_fields(messages, extra=("ref_bill",), dedupe=False).select(
            *B.MESSAGE_KEY, "ts", "bill_no", "account", "currency", "amount", "ref_bill",
            (F.col("txn_type") == "REFUND").alias("refund"))
        bills.write.mode("overwrite").partitionBy("refund").parquet(f"{out_dir}/bills/batch_id={batch_id}")
        offset_ledger(messages).write.mode("overwrite").parquet(f"{out_dir}/ledger/batch_id={batch_id}")
    finally:
        messages.unpersist()


def match_refunds(bills: DataFrame) -> DataFrame:
    """Each refund with the earliest bill of the number it names; nulls where there is none."""
    size = F.abs(B.as_decimal(F.col("amount")))
    first = F.min(F.struct("ts", *B.MESSAGE_KEY, "account", "currency", size.alias("size"))).alias("o")
    originals = bills.where("not refund and bill_no != ''").groupBy(F.col("bill_no").alias("original_no")).agg(first)
    refunds = bills.where("refund").select(
        *B.MESSAGE_KEY, F.col("ref_bill").alias("original_no"), "account", "currency", size.alias("size"))
    return refunds.join(originals, "original_no", "left").select(
        *B.MESSAGE_KEY, "original_no", *[F.col(f"o.{c}").alias(f"original_{c}") for c in B.MESSAGE_KEY],
        (F.col("account") == F.col("o.account")).alias("same_account"),
        (F.col("currency") == F.col("o.currency")).alias("same_currency"),
        (F.col("size") > F.col("o.size")).alias("exceeds"))


def refund_match_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read the bill stream to its present end, and return every refund with its original; safe to run again."""
    out_dir = out_dir or scratch_path(spark, "refund_match")
    stream = message_stream(spark, table_path(tables_dir, "bill_messages"), max_files_per_trigger=files_per_batch)
    run_to_end(without_copies(stream).writeStream.foreachBatch(lambda df, n: land_batch(df, n, out_dir)),
               f"{out_dir}/_checkpoint")
    schema = ("topic string, partition int, offset bigint, ts timestamp, bill_no string, account string, "
              "currency string, amount string, ref_bill string, refund boolean, batch_id bigint")
    return match_refunds(spark.read.schema(schema).parquet(f"{out_dir}/bills"))
