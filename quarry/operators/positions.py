"""Dense 0-based positions of rows in a total order, without a single-task sort.

A global ``row_number()`` moves every row into one task.  Here the rows are cut
into buckets that respect the order (a bucket function that never decreases
along it), each bucket is numbered by its own window task, and the bucket's
starting position comes from a small table of bucket sizes.  Only that table,
bounded by the bucket count, is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of a 64-bit hash used to bucket a hash order (2**16 buckets).
HASH_BUCKET_BITS = 16


def hash_bucket(hash_col: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Top ``bits`` bits of a signed 64-bit hash; never decreases as the hash grows."""
    return F.shiftright(hash_col, 64 - bits)


def quantile_bucket(df: DataFrame, col: str, n_buckets: int = 256, rel_error: float = 0.001) -> Column:
    """Bucket index of ``col`` from approximate quantile edges; never decreases as ``col`` grows.

    Only ``n_buckets`` edge values reach the driver.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = sorted(set(e for e in df.approxQuantile(col, probs, rel_error) if e is not None))
    if not edges:
        return F.lit(0)
    arr = F.array(*[F.lit(e) for e in edges])
    return F.size(F.filter(arr, lambda e: e <= F.col(col)))


def dense_positions(df: DataFrame, order: list[Column], bucket: Column, name: str = "pos") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``bucket`` must never decrease along ``order``; rows are ranked within
    their bucket and shifted by the sizes of all earlier buckets.
    """
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, subset=["_start"])
    ranked = b.withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    return (
        ranked.join(F.broadcast(starts), "_bucket")
        .withColumn(name, (F.col("_start") + F.col("_rank") - 1).cast("bigint"))
        .drop("_bucket", "_rank", "_start")
    )
