"""Suffix arrays of texts too long for one task, by prefix doubling over Spark tables.

Every suffix is a row.  Its rank is the number of suffixes that sort before all
suffixes with the same first characters, so suffixes share a rank as long as they
cannot be told apart.  Each round doubles the characters compared: a suffix that
still shares its rank is placed by the rank of the suffix that begins where the
compared characters end.  Rounds go on only with such suffixes and stop when none
is left.  Common prefixes are then read off the ranks of the rounds, from the
longest to the shortest.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage, keep_round

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters compared before the first round, and those that cut the first ranking into ranges.
FIRST_CHARS = 8
RANGE_CHARS = 3
ROWS_AT_ONCE = 1 << 16


def _first_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(text_no, pos, key)`` of every suffix; the key is its first characters, four bytes each, so that bytes sort as they do."""
    for batch in batches:
        for text_no, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            codes = text.encode("utf-32-be")
            for lo in range(0, len(codes) // 4, ROWS_AT_ONCE):
                pos = range(lo, min(lo + ROWS_AT_ONCE, len(codes) // 4))
                keys = [codes[4 * i:4 * (i + FIRST_CHARS)] for i in pos]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([text_no] * len(pos), pa.int64()), pa.array(pos, pa.int64()), pa.array(keys, pa.binary())],
                    names=["text_no", "pos", "key"])


def _first_ranks(keys: DataFrame) -> DataFrame:
    """``(text_no, pos, rank, shared)`` by the first characters, numbered within ranges that begin alike."""
    sizes = keys.groupBy("text_no", "key").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "range", F.expr(f"substring(key, 1, {4 * RANGE_CHARS})"))
    starts = sizes.groupBy("text_no", "range").agg(F.sum("n").alias("n")).select("text_no", "range", F.coalesce(
        F.sum("n").over(Window.partitionBy("text_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("start"))
    inside = F.coalesce(F.sum("n").over(
        Window.partitionBy("text_no", "range").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = sizes.withColumn("inside", inside).join(starts, ["text_no", "range"]).select(
        "text_no", "key", (F.col("start") + F.col("inside")).alias("rank"), (F.col("n") > 1).alias("shared"))
    return keys.join(ranks, ["text_no", "key"]).select("text_no", "pos", "rank", "shared")


def _double(ranks: DataFrame, length: int) -> DataFrame:
    """Ranks by twice ``length`` characters from ranks by ``length``."""
    following = ranks.select("text_no", (F.col("pos") - length).alias("pos"), F.col("rank").alias("second"))
    open_rows = ranks.where("shared").select("text_no", "pos", "rank").join(following, ["text_no", "pos"], "left").withColumn(
        "second", F.coalesce("second", F.lit(-1)))
    pairs = open_rows.groupBy("text_no", "rank", "second").agg(F.count(F.lit(1)).alias("n"))
    smaller = Window.partitionBy("text_no", "rank").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    placed = pairs.select("text_no", "rank", "second", (F.col("n") > 1).alias("shared"),
                          (F.col("rank") + F.coalesce(F.sum("n").over(smaller), F.lit(0))).alias("new_rank"))
    moved = open_rows.join(placed, ["text_no", "rank", "second"]).select(
        "text_no", "pos", F.col("new_rank").alias("rank"), "shared")
    return ranks.where("not shared").unionByName(moved)


def _common_prefixes(ranks: DataFrame, levels: list[tuple[int, DataFrame]], keys: DataFrame) -> DataFrame:
    """``(text_no, rank, pos, lcp)``: compare each suffix with the one ranked before it, in ever shorter steps."""
    before = ranks.select("text_no", (F.col("rank") + 1).alias("rank"), F.col("pos").alias("other"))
    pairs = ranks.select("text_no", "rank", "pos").join(before, ["text_no", "rank"], "left").withColumn("lcp", F.lit(0).cast("long"))
    for length, level in reversed(levels):
        a = level.select("text_no", F.col("pos").alias("at_a"), F.col("rank").alias("rank_a"))
        b = level.select("text_no", F.col("pos").alias("at_b"), F.col("rank").alias("rank_b"))
        pairs = keep_round(
            pairs.withColumn("at_a", F.col("pos") + F.col("lcp")).withColumn("at_b", F.col("other") + F.col("lcp"))
            .join(a, ["text_no", "at_a"], "left").join(b, ["text_no", "at_b"], "left")
            .withColumn("lcp", F.col("lcp") + F.when(F.col("rank_a") == F.col("rank_b"), length).otherwise(0))
            .select("text_no", "rank", "pos", "other", "lcp"))
    a = keys.select("text_no", F.col("pos").alias("at_a"), F.col("key").alias("key_a"))
    b = keys.select("text_no", F.col("pos").alias("at_b"), F.col("key").alias("key_b"))
    equal = " + ".join(
        f"if(octet_length(key_a) >= {4 * i} and substring(key_a, 1, {4 * i}) = substring(key_b, 1, {4 * i}), 1, 0)"
        for i in range(1, FIRST_CHARS + 1))
    return pairs.withColumn("at_a", F.col("pos") + F.col("lcp")).withColumn("at_b", F.col("other") + F.col("lcp")).join(
        a, ["text_no", "at_a"], "left").join(b, ["text_no", "at_b"], "left").select(
        "text_no", "rank", "pos", (F.col("lcp") + F.coalesce(F.expr(equal), F.lit(0))).alias("lcp"))


def long_suffix_arrays(texts: DataFrame) -> DataFrame:
    """``(text_no, rank, pos, lcp)`` for every suffix of every text in ``(text_no, text)``; no text may be null."""
    keys = cut_lineage(texts.select("text_no", "text").mapInArrow(_first_keys, "text_no long, pos long, key binary"))
    ranks, length, levels = cut_lineage(_first_ranks(keys)), FIRST_CHARS, []
    while not ranks.where("shared").isEmpty():
        levels.append((length, ranks.where("shared").select("text_no", "pos", "rank")))
        ranks = keep_round(_double(ranks, length))
        length *= 2
    return _common_prefixes(ranks, levels, keys)
