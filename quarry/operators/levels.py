"""How many intervals are open at each moment, without sorting a key in one task.

An interval counts from its start up to, but not including, its end.  Steps at
the same moment are summed first, so one span of ``SPAN_MS`` milliseconds holds
at most that many rows however many intervals there are.  Each span is windowed
by its own task; what crosses a span's border comes from one summary row per
span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN_MS = 3_600_000


def floor_div(value: Column, width: int) -> Column:
    """Integer quotient rounded down, exact for all 64-bit values."""
    whole = F.call_function("div", value, F.lit(width))
    return F.when(value % width < 0, whole - 1).otherwise(whole)


def steps(intervals: DataFrame, keys: list[str], start: str, end: str, counts: dict[str, Column]) -> DataFrame:
    """One row per key and moment with, for each count, the intervals that begin there less those that end."""
    both = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("d")),
                             F.struct(F.col(end).alias("at"), F.lit(-1).alias("d")))).alias("_e")
    moved = intervals.select(*keys, *[c.cast("int").alias(n) for n, c in counts.items()], both)
    return moved.groupBy(*keys, F.col("_e.at").alias("at")).agg(
        *[F.sum(F.col(n) * F.col("_e.d")).alias(n) for n in counts])


def running_totals(rows: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Add ``<name>_open`` per name: its sum over the key's rows up to ``at``, which is unique per key."""
    spans = rows.withColumn("_span", floor_div(F.col("at"), SPAN_MS))
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    borders = spans.groupBy(*keys, "_span").agg(*[F.sum(n).alias(f"_{n}") for n in names]).select(
        *keys, "_span", *[F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}") for n in names])
    inside = Window.partitionBy(*keys, "_span").orderBy("at")
    return spans.join(borders, [*keys, "_span"]).select(
        *rows.columns, *[(F.col(f"_{n}") + F.sum(n).over(inside)).alias(f"{n}_open") for n in names])


def with_next(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``until``: the ``at`` of the key's next row, null for its last."""
    spans = rows.withColumn("_span", floor_div(F.col("at"), SPAN_MS))
    following = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_span"))
    borders = spans.groupBy(*keys, "_span").agg(F.min("at").alias("_first")).select(
        *keys, "_span", following.alias("_following"))
    inside = Window.partitionBy(*keys, "_span").orderBy("at")
    return spans.join(borders, [*keys, "_span"]).select(
        *rows.columns, F.coalesce(F.lead("at").over(inside), "_following").alias("until"))
