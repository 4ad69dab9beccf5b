"""Ordered per-key lists, built in two steps so one hot key does not sort in one task.

``group_transpose`` turns the rows of each key into aligned lists, one list per
value column, ordered by the given columns.  The rows of a key are first
collected and sorted per ``(key, split)`` where ``split`` is a prefix of the
order (for bills, the message topic and partition).  The second step only
orders the split pieces by that prefix and concatenates them, so the sorting
of a key that holds a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_transpose(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: dict[str, str],
    split: list[str] | None = None,
    count_name: str | None = None,
) -> DataFrame:
    """One row per key with ``values`` (output name -> input column) as aligned lists in ``order``.

    ``split`` must be a prefix of ``order``; it defaults to all but the last
    order column.  Duplicates and empty strings are kept.
    """
    split = list(order[:-1]) if split is None else list(split)
    if order[: len(split)] != split:
        raise ValueError("split columns must be a prefix of the order columns")
    rest = [c for c in order if c not in split]
    item = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(rest)],
                    *[F.col(src).alias(out) for out, src in values.items()])
    part = df.groupBy(*keys, *split).agg(F.sort_array(F.collect_list(item)).alias("_part"))
    piece = F.struct(*[F.col(c).alias(f"s{i}") for i, c in enumerate(split)], F.col("_part").alias("part"))
    merged = part.groupBy(*keys).agg(F.sort_array(F.collect_list(piece)).alias("_pieces"))
    items = F.flatten(F.transform(F.col("_pieces"), lambda p: p["part"]))
    out = merged.withColumn("_items", items)
    cols = [F.col(k) for k in keys]
    if count_name:
        cols.append(F.size("_items").cast("bigint").alias(count_name))
    for out_name in values:
        cols.append(F.transform(F.col("_items"), _getter(out_name)).alias(out_name))
    return out.select(*cols)


def _getter(name: str):
    return lambda x: x.getField(name)
