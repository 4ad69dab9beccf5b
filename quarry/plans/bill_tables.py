"""Bill jobs that write tables: split into bills and rejects, partition overwrite, insert into,
and session-registered functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.registered import register
from quarry.plans.bills import bills, messages
from quarry.session import scratch_path
from quarry.sources import bills as B


def split_valid_rejects(msgs: DataFrame, out_path: str) -> None:
    """Scan the messages once and write one dataset partitioned by ``target`` (bills / rejects).

    Bill rows carry their parsed fields; reject rows carry the raw value and
    field count.  Each message lands in exactly one target.
    """
    tagged = B.tag_messages(msgs)
    f = B.field
    out = tagged.select(
        *B.MESSAGE_KEY, F.when(F.col("valid"), "bills").otherwise("rejects").alias("target"), "n_fields",
        F.when(~F.col("valid"), F.col("value")).alias("raw_value"),
        *[F.when(F.col("valid"), f(c)).alias(c) for c in ("bill_no", "amount", "account", "counterparty", "status")],
    )
    out.write.mode("errorifexists").partitionBy("target").parquet(out_path)


def bill_split_valid_rejects(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Where each message landed: the bill table or the rejects table, with its field count."""
    out_path = out_path or scratch_path(spark, "bill_split")
    split_valid_rejects(messages(spark, tables_dir), out_path)
    back = spark.read.schema("topic string, partition int, offset bigint, n_fields int, target string").parquet(out_path)
    return back.select(*B.MESSAGE_KEY, "target", "n_fields")


def bill_status_overwrite(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                          statuses: tuple[str, ...] = ("REVERSED", "FAILED")) -> DataFrame:
    """Rebuild only some status partitions of a status-partitioned bill table (dynamic partition overwrite)."""
    out_path = out_path or scratch_path(spark, "bill_status")
    b = bills(spark, tables_dir, only=("bill_no", "amount", "status"))
    b.write.mode("errorifexists").partitionBy("status").parquet(out_path)
    fresh = b.where(F.col("status").isin(*statuses) & (F.col("amount") != ""))
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("status").parquet(out_path)
    back = spark.read.schema("topic string, partition int, offset bigint, bill_no string, amount string, status string").parquet(out_path)
    # An empty status is stored in the default partition and reads back as null.
    return back.groupBy(F.coalesce("status", F.lit("")).alias("status")).agg(F.count(F.lit(1)).alias("n_rows"))


def bill_table_append(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Create a settlement-day partitioned bill table from the main topic, then INSERT INTO it the adjustment bills."""
    out_path = out_path or scratch_path(spark, "bill_table")
    name = f"bills_by_settle_day_{uuid.uuid4().hex[:8]}"
    b = bills(spark, tables_dir, extra=("settle_day",), only=("bill_no", "amount", "settle_day")).select(
        "topic", "partition", "offset", "bill_no", "amount", F.when(F.col("settle_day") != "", F.col("settle_day")).alias("settle_day"))
    (b.where(F.col("topic") == "flow-bills").write.format("parquet").partitionBy("settle_day")
     .option("path", out_path).saveAsTable(name))
    b.where(F.col("topic") == "flow-bills-adj").write.insertInto(name)
    return spark.table(name).select("topic", "partition", "offset", "bill_no", "amount", F.col("settle_day").cast("string"))


# Offsets of one topic partition whose amounts are collected together.
OFFSETS_TOGETHER = 10_000


def masked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked account codes and the sum of squared amounts through session-registered functions.

    The aggregate runs per account and block of offsets, so a dominant account is
    split over many groups of bounded size; the partial sums of squares are then added.
    """
    register(spark)
    b = bills(spark, tables_dir, only=("account", "amount")).withColumn("_block", F.expr(f"offset div {OFFSETS_TOGETHER}"))
    part = b.groupBy("account", "topic", "partition", "_block").agg(F.expr("sum_squares(collect_list(amount))").alias("_sq"))
    return part.groupBy("account").agg(F.sum("_sq").alias("sq_sum")).select(
        "account", F.expr("mask_code(account)").alias("masked"), "sq_sum")
