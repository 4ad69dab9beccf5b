"""Archive the bills of each settlement day once, when the day is over.

The archive has one partition per settlement day.  A day is written at its end with
the bills that had arrived by then and is never touched again; its other bills go
to a table of late ones.  The files of a run are moved into place when all of them
are written, so a run that breaks off before that can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.bills import bills
from quarry.plans.bills_sql import BILLS_CTE
from quarry.session import cut_lineage, path_exists, scratch_path
from quarry.sources import bills as B

COLUMNS = "topic string, partition int, offset bigint, ts timestamp, bill_no string, account string, amount string, settle_day date"


def archive_days(rows: DataFrame, out_dir: str, now: str | None = None) -> None:
    """Archive every day that is over at ``now`` (by default all) and not archived yet, and keep late bills apart.

    ``rows`` has the columns of the archive.  Bills of an archived day that are not
    in it are late, whenever they turn up.
    """
    spark = rows.sparkSession
    archive, late = f"{out_dir}/archive", f"{out_dir}/late"
    day_end = F.date_add("settle_day", 1).cast("timestamp")
    due = rows.where(day_end <= F.lit(now).cast("timestamp")) if now else rows
    held = read_bills(spark, archive)
    days = cut_lineage(held.select("settle_day").distinct())
    fresh = due.join(F.broadcast(days), "settle_day", "left_anti").where(F.col("ts") < day_end)
    # One range of files per day and hour keeps a busy day from being a single task.
    fresh.repartition("settle_day", F.hour("ts")).write.mode("append").partitionBy("settle_day").parquet(archive)
    missed = due.join(read_bills(spark, archive).select(*B.MESSAGE_KEY), B.MESSAGE_KEY, "left_anti").join(
        read_bills(spark, late).select(*B.MESSAGE_KEY), B.MESSAGE_KEY, "left_anti")
    cut_lineage(missed).write.mode("append").partitionBy("settle_day").parquet(late)


def read_bills(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], COLUMNS)
    return spark.read.schema(COLUMNS).parquet(path)


def settlement_day_archive_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all settlement days; per day, the archived bills, their total and the late bills."""
    out_dir = out_dir or scratch_path(spark, "settlement_archive")
    day = F.when(F.col("settle_day").rlike("^[0-9]{8}$"), F.to_date(F.try_to_timestamp("settle_day", F.lit("yyyyMMdd"))))
    rows = bills(spark, tables_dir, extra=("settle_day",), only=("ts", "bill_no", "account", "amount", "settle_day"))
    archive_days(rows.withColumn("settle_day", day).where("settle_day is not null"), out_dir)
    archived = read_bills(spark, f"{out_dir}/archive").groupBy("settle_day").agg(
        F.count(F.lit(1)).alias("n_archived"), F.sum(B.as_decimal(F.col("amount"))).cast("decimal(20,2)").alias("total"))
    late = read_bills(spark, f"{out_dir}/late").groupBy("settle_day").agg(F.count(F.lit(1)).alias("n_late"))
    none = F.lit(0).cast("bigint")
    return archived.join(late, "settle_day", "full").select(
        "settle_day", F.coalesce("n_archived", none).alias("n_archived"), "total", F.coalesce("n_late", none).alias("n_late"))


SETTLEMENT_ARCHIVE_SQL = BILLS_CTE + """
, days AS (
  SELECT CAST(try_strptime(settle_day, '%Y%m%d') AS DATE) AS day, ts, amt FROM bills WHERE regexp_full_match(settle_day, '[0-9]{8}')
), timed AS (
  SELECT *, CAST(ts AS TIMESTAMP) < CAST(day + 1 AS TIMESTAMP) AS in_time FROM days WHERE day IS NOT NULL
)
SELECT day AS settle_day, count(*) FILTER (WHERE in_time) AS n_archived,
       CAST(sum(amt) FILTER (WHERE in_time) AS DECIMAL(20,2)) AS total, count(*) FILTER (WHERE NOT in_time) AS n_late
FROM timed GROUP BY day
"""
