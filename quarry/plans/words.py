"""Word-ladder jobs over the ``ladder_words`` list and suffix-array jobs over ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as X
from quarry.sources.tables import load, spread

HIGH_DEGREE = 15


def dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.clean_words(load(spark, tables_dir, "ladder_words"))


def word_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered pair of cleaned dictionary words of equal length differing at one position."""
    return X.word_neighbors(dictionary(spark, tables_dir))


def word_degree(spark: SparkSession, tables_dir: str, min_neighbours: int = HIGH_DEGREE) -> DataFrame:
    """Words with at least ``min_neighbours`` one-letter neighbours."""
    c = X.neighbour_counts(word_neighbors(spark, tables_dir))
    return c.where(F.col("n_neighbours") >= min_neighbours)


def word_most_changeable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All words tied for the largest neighbour count."""
    c = X.neighbour_counts(word_neighbors(spark, tables_dir))
    top = c.agg(F.max("n_neighbours").alias("m"))
    return c.join(F.broadcast(top), c["n_neighbours"] == top["m"]).select("word", "n_neighbours")


def shortest_chain(spark: SparkSession, tables_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """A fewest-hop chain of one-letter changes between two dictionary words.

    Without explicit words the chain runs from the smallest word that has a
    neighbour to the largest word of its connected group of the same length.
    """
    nb = word_neighbors(spark, tables_dir)
    if first is None or second is None:
        from quarry.operators.graph import connected_components

        ids = nb.select("word").distinct().withColumn("wid", F.xxhash64("word"))
        edges = nb.join(ids, "word").select(F.col("wid").alias("src"), "neighbour").join(
            ids.select(F.col("word").alias("neighbour"), F.col("wid").alias("dst")), "neighbour").select("src", "dst")
        comp = connected_components(edges).join(ids, F.col("node") == F.col("wid"))
        start = comp.orderBy("word").first()
        end = comp.where(F.col("component") == start["component"]).agg(F.max("word")).collect()[0][0]
        first, second = start["word"], end
    return X.shortest_chain(nb, first, second)


def suffix_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its suffixes in sorted order with the common prefix length to the previous one."""
    return X.suffix_arrays(spread(load(spark, tables_dir, "documents").select("doc_id", "text")))


def longest_repeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-empty document, the longest passage occurring at least twice."""
    return X.longest_repeats(spread(load(spark, tables_dir, "documents").select("doc_id", "text")))
