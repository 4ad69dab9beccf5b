"""Per-key ordered windows split by time bucket, so a dominant key is not one task.

A window partitioned by key alone sends all rows of a key to one task.  Here
rows are windowed per ``(key, bucket)``, where the bucket (the hour of the
event time, the first order column) never decreases along the order.  Values
that cross a bucket boundary come from a small per-bucket summary, windowed
per key over its buckets only, and joined back on ``(key, bucket)`` -- the
keys the row windows are already partitioned by.

* ``neighbours``: previous and next value, seconds since the previous row,
  and the key's first value.
* ``rolling_sums``: running sum, sum of the current and ``n - 1`` previous
  rows, and sum over a trailing time range of at most one bucket.

Sums skip nulls and are null when every summed value is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def _with_bucket(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn("_sec", F.unix_seconds(F.col(ts))).withColumn(
        "_b", F.floor(F.col("_sec") / BUCKET_SECONDS).cast("bigint"))


def _order(ts: str, tie: list[str]) -> list[Column]:
    return [F.col(ts)] + [F.col(c) for c in tie]


def neighbours(df: DataFrame, key: str, ts: str, tie: list[str], value: str) -> DataFrame:
    """Adds ``prev_value``, ``next_value``, ``gap_seconds`` and ``first_value`` in (ts, *tie) order per key."""
    order = _order(ts, tie)
    b = _with_bucket(df, ts)
    w = Window.partitionBy(key, "_b").orderBy(*order)
    whole = Window.partitionBy(key, "_b")
    rows = b.select(
        "*", F.lag(value).over(w).alias("_pv"), F.lag("_sec").over(w).alias("_ps"), F.lead(value).over(w).alias("_nv"),
        F.row_number().over(w).alias("_pos"), F.count(F.lit(1)).over(whole).alias("_cnt"))
    point = F.struct(F.col(value).alias("v"), F.col("_sec").alias("s"))
    summ = b.groupBy(key, "_b").agg(F.min_by(point, F.struct(*order)).alias("_first"),
                                    F.max_by(point, F.struct(*order)).alias("_last"))
    kw = Window.partitionBy(key).orderBy("_b")
    summ = summ.select(
        key, "_b", F.lag("_last").over(kw).alias("_before"), F.lead("_first").over(kw).alias("_after"),
        F.first("_first").over(kw.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_start"))
    j = rows.join(summ, [key, "_b"])
    first_in = F.col("_pos") == 1
    last_in = F.col("_pos") == F.col("_cnt")
    prev_sec = F.when(first_in, F.col("_before.s")).otherwise(F.col("_ps"))
    out = j.withColumn("prev_value", F.when(first_in, F.col("_before.v")).otherwise(F.col("_pv"))) \
        .withColumn("next_value", F.when(last_in, F.col("_after.v")).otherwise(F.col("_nv"))) \
        .withColumn("gap_seconds", F.col("_sec") - prev_sec) \
        .withColumn("first_value", F.col("_start.v"))
    return out.drop("_sec", "_b", "_pv", "_ps", "_nv", "_pos", "_cnt", "_before", "_after", "_start")


def _sum_or_null(parts: list[tuple[Column, Column]]) -> Column:
    """Sum of partial sums, null when no part saw a non-null value (each part is (sum, count))."""
    total = None
    seen = None
    for s, c in parts:
        total = F.coalesce(s, F.lit(0)) if total is None else total + F.coalesce(s, F.lit(0))
        seen = F.coalesce(c, F.lit(0)) if seen is None else seen + F.coalesce(c, F.lit(0))
    return F.when(seen > 0, total)


def rolling_sums(df: DataFrame, key: str, ts: str, tie: list[str], value: str, n_rows: int = 5,
                 range_seconds: int = 3600, sum_type: str = "decimal(38,2)") -> DataFrame:
    """Adds ``running``, ``last_n`` (this and ``n_rows - 1`` previous rows) and ``last_range`` sums per key."""
    if range_seconds > BUCKET_SECONDS:
        raise ValueError("the trailing range may span at most one bucket")
    order = _order(ts, tie)
    v = F.col(value).cast(sum_type)
    b = _with_bucket(df.withColumn(value, v), ts).withColumn("_ctx", F.lit(False))
    # The trailing range reaches into the previous bucket: copy each row there as context.
    ctx = b.withColumn("_b", F.col("_b") + 1).withColumn("_ctx", F.lit(True))
    hw = Window.partitionBy(key, "_b").orderBy("_sec").rangeBetween(-range_seconds, 0)
    rows = b.unionByName(ctx).select(
        "*", F.sum(value).over(hw).alias("_hs"), F.count(value).over(hw).alias("_hc")).where(~F.col("_ctx"))
    w = Window.partitionBy(key, "_b").orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    lastn = w.rowsBetween(-(n_rows - 1), 0)
    rows = rows.select(
        "*", F.row_number().over(w).alias("_pos"), F.count(F.lit(1)).over(Window.partitionBy(key, "_b")).alias("_cnt"),
        F.sum(value).over(run).alias("_rs"), F.count(value).over(run).alias("_rc"),
        F.sum(value).over(lastn).alias("_ls"), F.count(value).over(lastn).alias("_lc"))
    # Per bucket: totals, and its last n - 1 values for the rows of later buckets.
    tail = rows.where(F.col("_pos") > F.col("_cnt") - (n_rows - 1)).groupBy(key, "_b").agg(
        F.sort_array(F.collect_list(F.struct(F.col("_pos").alias("p"), F.col(value).alias("v")))).alias("_tail"))
    summ = rows.groupBy(key, "_b").agg(F.sum(value).alias("_ts"), F.count(value).alias("_tc")).join(tail, [key, "_b"])
    kw = Window.partitionBy(key).orderBy("_b")
    before = kw.rowsBetween(Window.unboundedPreceding, -1)
    recent = kw.rowsBetween(-(n_rows - 1), -1)
    summ = summ.select(
        key, "_b", F.sum("_ts").over(before).alias("_ps"), F.sum("_tc").over(before).alias("_pc"),
        F.flatten(F.collect_list(F.transform("_tail", lambda x: x["v"])).over(recent)).alias("_carry"))
    j = rows.join(summ, [key, "_b"])
    need = F.greatest(F.lit(n_rows) - F.col("_pos"), F.lit(0))
    have = F.coalesce(F.size("_carry"), F.lit(0))
    take = F.least(need, have)
    carried = F.when(take > 0, F.slice("_carry", have - take + 1, take)).otherwise(F.array().cast(f"array<{sum_type}>"))
    carry_sum = F.aggregate(carried, F.lit(0).cast(sum_type), lambda acc, x: (acc + F.coalesce(x, F.lit(0))).cast(sum_type))
    carry_cnt = F.size(F.filter(carried, lambda x: x.isNotNull()))
    out = j.withColumn("running", _sum_or_null([(F.col("_rs"), F.col("_rc")), (F.col("_ps"), F.col("_pc"))])) \
        .withColumn("last_n", _sum_or_null([(F.col("_ls"), F.col("_lc")), (carry_sum, carry_cnt)])) \
        .withColumn("last_range", F.when(F.col("_hc") > 0, F.col("_hs")))
    return out.drop("_sec", "_b", "_ctx", "_hs", "_hc", "_pos", "_cnt", "_rs", "_rc", "_ls", "_lc", "_ps", "_pc", "_carry")
