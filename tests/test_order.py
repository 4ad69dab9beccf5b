import random

from pyspark.sql import functions as F

from quarry.operators import order_stats
from quarry.operators.order_stats import kth_smallest
from quarry.operators.positions import dense_positions, hash_bucket, quantile_bucket


def test_kth_smallest_narrows_exactly(spark, monkeypatch):
    monkeypatch.setattr(order_stats, "FINAL_SORT_ROWS", 50)
    rnd = random.Random(2)
    vals = [rnd.choice([rnd.randint(-1000, 1000), 7, 7, 7]) for _ in range(3000)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in vals], "v int")
    s = sorted(v for v in vals if v is not None)
    for k in (1, 2, 500, 1500, 2999, len(s)):
        assert kth_smallest(df, "v", k) == (len(s), s[k - 1])
    assert kth_smallest(df, "v", len(s) + 1) == (len(s), None)


def test_permutation_of_sorted_input(spark):
    perm = list(range(1000))
    random.Random(1).shuffle(perm)
    df = spark.createDataFrame([(v,) for v in perm], "v int")
    assert kth_smallest(df, "v", 500) == (1000, 499)


def test_dense_positions(spark):
    ids = random.Random(3).sample(range(10_000), 700)
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = dense_positions(df, [F.col("id")], quantile_bucket(df, "id", 16)).collect()
    assert {r.id: r.pos for r in got} == {v: i for i, v in enumerate(sorted(ids))}
    h = df.withColumn("h", F.xxhash64("id"))
    got = dense_positions(h, [F.col("h"), F.col("id")], hash_bucket(F.col("h"), 4)).collect()
    assert sorted(r.pos for r in got) == list(range(700))
    assert [r.id for r in sorted(got, key=lambda r: r.pos)] == [r.id for r in sorted(got, key=lambda r: (r.h, r.id))]


def _brute_segment(xs):
    best, bs, be = 0, None, None
    for j in range(len(xs)):
        for i in range(j + 1):
            s = sum(xs[i:j + 1])
            if s > best:
                best, bs, be = s, i, j
    return best, bs, be
