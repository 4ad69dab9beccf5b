"""Tailing a sharded table whose rows can become visible out of the order of their ids.

A transaction numbers its rows when it inserts them and shows them when it
commits, so a reader that remembers only the greatest id loses the rows of slow
transactions.  This tail polls every ten minutes and remembers the time of the
last poll instead: a poll delivers what became visible since the one before.  One
run makes all polls that are due, appends their rows to the target table and then
records how far it came with the greatest id it delivered per shard.  A run that
breaks off has recorded nothing and is repeated into the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import path_exists, scratch_path, use_utc
from quarry.sources.tables import load

POLL_MICROS = 600_000_000


def poll_time(visible: str = "visibleTime"):
    """The first full ten minutes at or after ``visible``."""
    return F.expr(f"timestamp_micros(-floor(-unix_micros({visible}) / {POLL_MICROS}) * {POLL_MICROS})")


def deliver_due(rows: DataFrame, out_dir: str, until: str | None = None) -> None:
    """Make every poll that is due, up to the time ``until`` (by default until all rows are delivered).

    Rows are appended to ``out_dir/rows``.  ``overtaken`` marks those below an id
    of their shard that an earlier poll delivered.  The greatest id is gathered
    per shard and poll first, so a shard with half of all rows is no single group.
    """
    spark = rows.sparkSession
    polled = rows.withColumn("polled_at", poll_time())
    if until:
        polled = polled.where(F.col("polled_at") <= F.lit(until).cast("timestamp"))
    run, before = 0, spark.createDataFrame([], "shard bigint, polled_at timestamp, top bigint")
    if path_exists(spark, f"{out_dir}/progress"):
        progress = spark.read.parquet(f"{out_dir}/progress")
        last = progress.agg(F.max("run"), F.max("polled_at")).head()
        run = last[0] + 1
        polled = polled.where(F.col("polled_at") > F.lit(last[1]))
        before = progress.where(F.col("run") == last[0]).select("shard", "polled_at", "top")
    tops = polled.groupBy("shard", "polled_at").agg(F.max("id").alias("top")).unionByName(before)
    earlier = Window.partitionBy("shard").orderBy("polled_at").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.withColumn("earlier_top", F.max("top").over(earlier))
    marked = polled.join(tops.select("shard", "polled_at", "earlier_top"), ["shard", "polled_at"]).select(
        "id", "shard", "name", "creatTime", "polled_at",
        F.coalesce(F.col("id") < F.col("earlier_top"), F.lit(False)).alias("overtaken"))
    marked.write.mode("overwrite").parquet(f"{out_dir}/rows/run={run}")
    reached = tops.groupBy("shard").agg(F.max("polled_at").alias("polled_at"), F.max("top").alias("top"))
    reached.write.mode("overwrite").parquet(f"{out_dir}/progress/run={run}")


def late_commit_tail_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every row of the committed table with the poll that delivered it, and whether a greater id came first."""
    use_utc(spark)
    out_dir = out_dir or scratch_path(spark, "late_commits")
    deliver_due(load(spark, tables_dir, "commit_rows"), out_dir)
    return spark.read.parquet(f"{out_dir}/rows").drop("run")


LATE_COMMIT_TAIL_SQL = """
WITH polls AS (
  SELECT *, make_timestamp(CAST(ceil(epoch_us(visibleTime) / 600000000) AS BIGINT) * 600000000) AS polled_at
  FROM commit_rows
)
SELECT id, shard, name, creatTime, polled_at,
       coalesce(id < max(id) OVER (PARTITION BY shard ORDER BY polled_at
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING), false) AS overtaken
FROM polls
"""
