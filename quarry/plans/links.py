"""Jobs over the weighted directed link table ``link_edges (src, dst, weight)``.

A row with a null weight is no link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.sources.tables import load


def links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "link_edges").where(F.col("weight").isNotNull())


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each linked node with the smallest id of its connected group (links taken in both directions)."""
    return G.connected_components(links(spark, tables_dir))


def all_pairs_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shortest weighted distances between all reachable pairs, next hops and negative-cycle flags."""
    return G.shortest_paths(links(spark, tables_dir))


def two_hop_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The link matrix squared: summed weight products over all two-step routes."""
    a = links(spark, tables_dir).groupBy(F.col("src").alias("i"), F.col("dst").alias("j")).agg(F.sum("weight").alias("v"))
    return G.matrix_square(a).select("i", "k", F.col("v").cast("bigint").alias("v"))


HUB_COUNT = 5
HUB_HOPS = 3


def most_linked(e: DataFrame, n_hubs: int, name: str) -> DataFrame:
    """The nodes with most distinct incoming links from others, ties to the smaller id."""
    deg = e.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))
    return deg.orderBy(F.col("in_degree").desc(), F.col("node")).limit(n_hubs).select(F.col("node").alias(name))


def distinct_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links(spark, tables_dir).where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def hub_reach_counts(spark: SparkSession, tables_dir: str, n_hubs: int = HUB_COUNT, hops: int = HUB_HOPS) -> DataFrame:
    """For the most linked-to nodes, the distinct nodes reached within 1, 2 and 3 directed steps."""
    e = distinct_links(spark, tables_dir)
    r = G.reach_counts(e, most_linked(e, n_hubs, "source"), hops)
    return r.select(F.col("source").alias("hub"), "hops", "reached")


def hub_routes(spark: SparkSession, tables_dir: str, n_hubs: int = HUB_COUNT) -> DataFrame:
    """The cheapest route from every node to each of the most linked nodes, stop by stop."""
    hubs = most_linked(distinct_links(spark, tables_dir), n_hubs, "target")
    return G.routes_to(links(spark, tables_dir), hubs).where("node != target").select(
        F.col("target").alias("hub"), "node", "dist", "unbounded", "route")
