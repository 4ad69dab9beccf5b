"""Bounded samples of a table to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def draw(rows: DataFrame, limit: int, group: str | None = None) -> DataFrame:
    """At most ``limit`` different rows, with equal shares for all values of ``group``; the same ones at every run.

    Rows are taken by the lowest hashes of their content.  A bound on the hash
    that a few more than needed fall below is applied while reading, so what is
    shuffled depends on ``limit`` alone.  A group with fewer rows than its share
    gives all of them.  At most ``limit`` groups, the largest ones, can have a row;
    rows of a null group have none.
    """
    own = rows.columns
    rows = rows.withColumns({"_group": F.col(group) if group else F.lit(0), "_order": F.xxhash64(*own)})
    sizes = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("_size")).orderBy(F.desc("_size"), "_group").limit(limit)
    sizes = sizes.sparkSession.createDataFrame(sizes.toArrow())
    share = max(1, limit // max(1, sizes.count()))
    bound = (F.least(F.lit(1.0), 1.2 * share / F.col("_size")) - 0.5) * 2.0 ** 64
    low = rows.join(F.broadcast(sizes), "_group").where(F.col("_order") <= bound).drop("_size").distinct()
    place = F.row_number().over(Window.partitionBy("_group").orderBy("_order"))
    return low.withColumn("_place", place).where(F.col("_place") <= share).select(own)
