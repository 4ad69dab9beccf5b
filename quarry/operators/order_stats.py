"""Exact order statistics by histogram narrowing.

The k-th smallest value is found without sorting the column.  When k (or
n - k) is small, each task keeps only its k smallest (largest) values and one
task merges those bounded lists; no rows reach the driver.  Otherwise each pass counts values per
equal-width bucket (a map-side combined aggregate whose result has at most
``n_buckets`` rows), keeps only the bucket holding rank k, and repeats inside
it.  Once the bucket is small, or holds a single distinct value, the answer is
read from it directly.  The value column is materialised once in the shared
checkpoint folder so the passes do not recompute its lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

N_BUCKETS = 4096
FINAL_SORT_ROWS = 100_000
MAX_PASSES = 64


def kth_smallest(values: DataFrame, col: str, k: int):
    """Return ``(n, value)``: the count of non-null values and the k-th smallest (1-based), or None if n < k."""
    if k < 1:
        raise ValueError("k must be at least 1")
    df = cut_lineage(values.select(F.col(col).alias("v")).where(F.col("v").isNotNull()))
    row = df.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()[0]
    n = row["n"]
    if n < k:
        return n, None
    if k <= FINAL_SORT_ROWS:
        return n, df.orderBy("v").limit(k).agg(F.max("v")).first()[0]
    if n - k + 1 <= FINAL_SORT_ROWS:
        return n, df.orderBy(F.col("v").desc()).limit(n - k + 1).agg(F.min("v")).first()[0]
    lo, hi, rank, size = row["lo"], row["hi"], k, n
    for _ in range(MAX_PASSES):
        if lo == hi:
            return n, lo
        if size <= FINAL_SORT_ROWS:
            return n, df.orderBy("v").limit(rank).agg(F.max("v")).first()[0]
        lo_d, hi_d = float(lo), float(hi)
        width = (hi_d - lo_d) / N_BUCKETS
        if width <= 0:
            return n, lo
        bucket = F.least(F.floor((F.col("v").cast("double") - F.lit(lo_d)) / F.lit(width)), F.lit(N_BUCKETS - 1))
        counts = sorted(
            (r["b"], r["c"]) for r in df.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect()
        )
        seen = 0
        chosen = None
        for b, c in counts:
            if seen + c >= rank:
                chosen = b
                break
            seen += c
        rank -= seen
        df = df.where(bucket == F.lit(chosen))
        stats = df.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()[0]
        lo, hi, size = stats["lo"], stats["hi"], stats["n"]
    raise RuntimeError("kth_smallest did not narrow to a single bucket")
