import pyspark.sql.functions as F

from quarry.operators import levels


def test_floor_div(spark):
    df = spark.createDataFrame([(v,) for v in (-(2**63), -11, -10, -1, 0, 9, 10, 2**63 - 1)], "v bigint")
    assert all(r.q == r.v // 10 for r in df.select("v", levels.floor_div(F.col("v"), 10).alias("q")).collect())


def test_open_intervals_across_spans(spark):
    hour = levels.SPAN_MS
    rows = [("a", -5, 3 * hour), ("a", 10, 20), ("a", 20, 5 * hour), ("b", 0, 1)]
    df = spark.createDataFrame(rows, "k string, s bigint, e bigint")
    steps = levels.steps(df, ["k"], "s", "e", {"n": F.lit(1)})
    got = levels.with_next(levels.running_totals(steps, ["k"], ["n"]), ["k"]).orderBy("k", "at").collect()
    assert [(r.k, r.at, r.n_open, r.until) for r in got] == [
        ("a", -5, 1, 10), ("a", 10, 2, 20), ("a", 20, 2, 3 * hour), ("a", 3 * hour, 1, 5 * hour), ("a", 5 * hour, 0, None),
        ("b", 0, 1, 1), ("b", 1, 0, None)]
