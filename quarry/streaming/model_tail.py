"""Tailing the append-only model table in capped micro-batches.

The stream reads the table in increasing ``id`` order, at most ``max_rows`` rows per
batch, and keeps the names of each creation time in its state.  Of every batch, only
the creation times that it touched go to the changelog, each with all its names up to
that batch, under the ``batch_no``.  Batches that are there already share a trigger of
the stream, up to ``BATCHES_PER_TRIGGER`` of them.  A replayed trigger overwrites its own
folder, and so the rows of its batches.  After a stop the stream goes on from its
checkpoint.  Updates and deletes of rows already read are not captured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.models import TAIL_BATCH_ROWS, names_text
from quarry.session import path_exists, use_utc
from quarry.sources.id_tail import tail_stream

BATCHES_PER_TRIGGER = 1_000


def names_by_batch(changed: DataFrame) -> DataFrame:
    """``(batch_no, creatTime, names)`` for each new batch that touched a creation time, with the names up to that batch."""
    new = F.array_distinct(F.transform(F.filter("items", lambda x: x["batch_no"] >= F.col("since")), lambda x: x["batch_no"]))
    return changed.select("creatTime", "items", F.explode(new).alias("batch_no")).select(
        "batch_no", "creatTime", names_text(F.filter("items", lambda x: x["batch_no"] <= F.col("batch_no"))).alias("names"))


def tail_model_table(spark: SparkSession, path: str, out_dir: str, max_rows: int = TAIL_BATCH_ROWS,
                     max_batches: int = BATCHES_PER_TRIGGER) -> str:
    """Tail the table at ``path`` to its present end; return the changelog's path below ``out_dir``."""
    changelog = f"{out_dir}/changelog"
    use_utc(spark)
    rows = tail_stream(spark, path, ["id", "name", "creatTime"], maxRows=max_rows, maxBatches=max_batches, numbered=True)
    groups = rows.groupBy("creatTime").agg(
        F.collect_list(F.struct("id", "name", "batch_no")).alias("items"), F.max("first_batch_no").alias("since"))

    def append(changed: DataFrame, trigger_no: int) -> None:
        names_by_batch(changed).write.mode("overwrite").parquet(f"{changelog}/trigger_no={trigger_no}")

    # A trigger is small, so the stream keeps its state in one partition per core, not in the session's usual number.
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    try:
        query = groups.writeStream.outputMode("update").foreachBatch(append).option(
            "checkpointLocation", f"{out_dir}/checkpoint").start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return changelog


def _read_changelog(spark: SparkSession, changelog: str) -> DataFrame:
    if not path_exists(spark, changelog):  # an empty table leaves no batch
        return spark.createDataFrame([], "batch_no bigint, creatTime timestamp, names string")
    return spark.read.parquet(changelog)


def latest_names(spark: SparkSession, changelog: str) -> DataFrame:
    """The final list of names of each creation time: its row from the latest batch that touched it."""
    c = _read_changelog(spark, changelog)
    return c.groupBy("creatTime").agg(F.max_by("names", "batch_no").alias("names"))


def changelog_rows(spark: SparkSession, changelog: str) -> DataFrame:
    return _read_changelog(spark, changelog).select("batch_no", "creatTime", "names")
