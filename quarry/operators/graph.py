"""Graph jobs on edge tables ``(src, dst[, weight])`` as iterated joins and aggregates.

Iterative jobs write the result of every round to the shared folder, read it back
and stop on convergence.  Paths double their length
each round, so a route of n steps takes about log2(n) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import keep_round as _cut

MAX_ROUNDS = 200


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(node, component)``: each node labelled with the smallest id of its connected component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn
    every component into a star around its smallest node.  Each round is one
    neighbour-minimum aggregate and one join; a hub's neighbourhood is
    aggregated with map-side partial minima.
    """
    pairs = _cut(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct())
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
    e = pairs.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    e = _cut(e)
    for _ in range(max_rounds):
        before = e
        # Large star: each node's larger neighbours attach to the smallest of its closed neighbourhood.
        both = e.select("u", "v").union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where(F.col("u") != F.col("v")).distinct()
        # Small star: each node and its smaller neighbours attach to the smallest of them.
        m2 = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(m2, "u").select(F.col("v").alias("x"), "m", "u")
        small = small.select(F.col("x").alias("a"), F.col("m").alias("b")).union(
            small.select(F.col("u").alias("a"), F.col("m").alias("b")))
        e = small.where(F.col("a") != F.col("b")).select(
            F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
        e = _cut(e)
        if e.exceptAll(before).isEmpty() and before.exceptAll(e).isEmpty():
            label = e.groupBy("u").agg(F.min("v").alias("component"))
            return nodes.join(label, nodes["node"] == label["u"], "left").select(
                "node", F.coalesce("component", "node").alias("component"))
    raise RuntimeError(f"connected_components did not converge in {max_rounds} rounds")


def matrix_square(entries: DataFrame, i: str = "i", j: str = "j", v: str = "v") -> DataFrame:
    """``C = A x A`` for a sparse matrix of ``(i, j, v)`` entries: join on the inner index, sum products."""
    a = entries.select(F.col(i).alias("i"), F.col(j).alias("j"), F.col(v).alias("a"))
    b = entries.select(F.col(i).alias("j"), F.col(j).alias("k"), F.col(v).alias("b"))
    return a.join(b, "j").groupBy("i", "k").agg(F.sum(F.col("a") * F.col("b")).alias("v"))


def reach_counts(edges: DataFrame, sources: DataFrame, hops: int) -> DataFrame:
    """``(source, hops, reached)``: distinct nodes other than the source within 1..hops directed steps."""
    e = edges.select("src", "dst").distinct()
    frontier = sources.select(F.col("source"), F.col("source").alias("node"))
    seen = frontier
    out = []
    for h in range(1, hops + 1):
        step = frontier.join(e, frontier["node"] == e["src"]).select("source", F.col("dst").alias("node")).distinct()
        frontier = step.join(seen, ["source", "node"], "left_anti")
        seen = _cut(seen.unionByName(frontier).distinct())
        frontier = _cut(frontier)
        out.append(seen.where(F.col("node") != F.col("source")).groupBy("source").agg(
            F.count(F.lit(1)).alias("reached")).withColumn("hops", F.lit(h)))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    grid = sources.select("source").crossJoin(
        sources.sparkSession.range(1, hops + 1).select(F.col("id").cast("int").alias("hops")))
    return grid.join(result, ["source", "hops"], "left").select(
        "source", "hops", F.coalesce("reached", F.lit(0)).cast("bigint").alias("reached"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """All-pairs shortest walks ``(src, dst, dist, unbounded, next_hop)`` on weighted directed edges.

    1. Reachability by doubling paths; strongly connected components from
       mutual reachability.
    2. A component holds a negative cycle when a Bellman-Ford potential over
       its own edges still improves after as many rounds as it has nodes; all
       its nodes are marked.
    3. A pair is unbounded when its source reaches a marked node that reaches
       its target.  Every walk of a bounded pair avoids marked nodes, so its
       distance comes from min-plus relaxation over the unmarked graph, run
       from every source at once and only from pairs that changed.
    """
    e = edges.groupBy("src", "dst").agg(F.min("weight").alias("w"))
    nodes = e.select(F.col("src").alias("n")).union(e.select(F.col("dst").alias("n"))).distinct()
    reach = _closure(e.select("src", "dst"))
    mutual = reach.alias("a").join(reach.alias("b"), (F.col("a.src") == F.col("b.dst")) & (F.col("a.dst") == F.col("b.src")))
    comp = mutual.groupBy(F.col("a.src").alias("n")).agg(F.min("a.dst").alias("c"))
    comp = nodes.join(comp, "n", "left").select("n", F.least(F.coalesce("c", "n"), F.col("n")).alias("c"))
    comp = _cut(comp)
    sizes = comp.groupBy("c").agg(F.count(F.lit(1)).alias("size"))
    inner = (e.join(comp.withColumnRenamed("n", "src").withColumnRenamed("c", "cs"), "src")
             .join(comp.withColumnRenamed("n", "dst").withColumnRenamed("c", "cd"), "dst")
             .where(F.col("cs") == F.col("cd")).select("src", "dst", "w", F.col("cs").alias("c")))
    inner = _cut(inner)
    h = comp.select("n", "c", F.lit(0).cast("bigint").alias("h"))
    changed = h
    negative = comp.limit(0).select("c")
    max_size = sizes.agg(F.max("size")).collect()[0][0] or 0
    for r in range(1, max_size + 2):
        cand = changed.select("n", "h").join(inner.withColumnRenamed("c", "ic"), F.col("n") == F.col("src")).select(
            F.col("dst").alias("n"), F.col("ic").alias("c"), (F.col("h") + F.col("w")).alias("h")).join(
            negative, "c", "left_anti")
        cand = cand.groupBy("n", "c").agg(F.min("h").alias("h"))
        improved = cand.join(h.select("n", F.col("h").alias("old")), "n").where(F.col("h") < F.col("old")).select("n", "c", "h")
        improved = _cut(improved)
        if improved.isEmpty():
            break
        late = improved.join(sizes, "c").where(F.lit(r) >= F.col("size")).select("c").distinct()
        negative = _cut(negative.union(late).distinct())
        h = _cut(h.join(improved.select("n", F.col("h").alias("new")), "n", "left").select(
            "n", "c", F.coalesce("new", "h").alias("h")))
        changed = improved
    bad = comp.join(negative, "c").select("n")
    bad = _cut(bad)
    closure_self = _cut(reach.unionByName(nodes.select(F.col("n").alias("src"), F.col("n").alias("dst"))).distinct())
    through = closure_self.join(bad, closure_self["dst"] == bad["n"]).select("src", F.col("n").alias("mid"))
    unb = through.join(closure_self.withColumnRenamed("src", "mid").withColumnRenamed("dst", "to"), "mid").select(
        "src", F.col("to").alias("dst")).distinct().withColumn("unbounded", F.lit(True))
    good = e.join(bad.withColumnRenamed("n", "src"), "src", "left_anti").join(bad.withColumnRenamed("n", "dst"), "dst", "left_anti")
    good = _cut(good)
    dist = _relax(good, nodes)
    out = closure_self.join(dist, ["src", "dst"], "left").join(unb, ["src", "dst"], "left")
    u = F.coalesce("unbounded", F.lit(False))
    return out.select("src", "dst", F.when(~u, F.col("dist")).cast("bigint").alias("dist"), u.alias("unbounded"),
                      F.when(~u, F.col("hop")).cast("bigint").alias("next_hop"))


def routes_to(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Cheapest walks ``(target, node, dist, unbounded, route)`` from every node that reaches one of ``targets.target``.

    Distances spread backwards from the targets, and each round extends only the
    walks that the last one improved, so the work grows with the targets and not
    with all pairs of nodes.  A walk that gets cheaper by meeting a node again has
    gone round a negative cycle: the node is unbounded for that target, and so is
    every node that reaches it.  Such rows have no ``dist`` and ``route``.
    """
    e = _cut(edges.groupBy("src", "dst").agg(F.min("weight").alias("w")))
    known = _cut(targets.select(
        "target", F.col("target").alias("node"), F.lit(0).cast("bigint").alias("dist"), F.lit(False).alias("unbounded"),
        F.array("target").alias("route")).distinct())
    changed = known
    while not changed.isEmpty():
        longer = changed.join(e, F.col("node") == F.col("dst")).select(
            "target", F.col("src").alias("node"), (F.col("dist") + F.col("w")).alias("new_dist"),
            F.col("unbounded").alias("new_unbounded"), "route", F.array_contains("route", F.col("src")).alias("again"))
        before = known.select("target", "node", "dist", "unbounded")
        better = longer.join(before, ["target", "node"], "left").where(
            F.col("unbounded").isNull() | ~F.col("unbounded") & (F.col("new_unbounded") | (F.col("new_dist") < F.col("dist"))))
        endless = F.col("new_unbounded") | F.col("again")
        best = F.min(F.struct((~endless).alias("bounded"), F.when(~endless, F.col("new_dist")).alias("dist"), F.when(
            ~endless, F.concat(F.array("node"), "route")).alias("route"))).alias("b")
        changed = _cut(better.groupBy("target", "node").agg(best).select(
            "target", "node", "b.dist", (~F.col("b.bounded")).alias("unbounded"), "b.route"))
        known = _cut(known.join(changed, ["target", "node"], "left_anti").unionByName(changed))
    return known


def _relax(e: DataFrame, nodes: DataFrame) -> DataFrame:
    """Shortest distances over a graph without negative cycles, and the second node of a shortest path.

    Of equally long paths the one with fewest steps counts, so following the
    next hops always arrives, cycles of weight zero included.
    """
    paths = _cut(e.where(F.col("src") != F.col("dst")).select(
        "src", "dst", F.col("w").alias("dist"), F.lit(1).alias("steps"), F.col("dst").alias("hop")))
    changed = paths
    while True:
        rest = paths.select(F.col("src").alias("mid"), F.col("dst").alias("to"), F.col("dist").alias("more"),
                            F.col("steps").alias("more_steps"))
        longer = _best(changed.join(rest, F.col("dst") == F.col("mid")).where(F.col("src") != F.col("to")).select(
            "src", F.col("to").alias("dst"), (F.col("dist") + F.col("more")).alias("dist"),
            (F.col("steps") + F.col("more_steps")).alias("steps"), "hop"))
        known = paths.select("src", "dst", F.struct("dist", "steps").alias("known"))
        changed = _cut(longer.join(known, ["src", "dst"], "left").where(
            F.col("known").isNull() | (F.struct("dist", "steps") < F.col("known"))).drop("known"))
        if changed.isEmpty():
            break
        paths = _cut(_best(paths.unionByName(changed)))
    selfs = nodes.select(F.col("n").alias("src"), F.col("n").alias("dst"), F.lit(0).cast("bigint").alias("dist"),
                         F.lit(None).cast("bigint").alias("hop"))
    return paths.drop("steps").unionByName(selfs)


def _best(paths: DataFrame) -> DataFrame:
    return paths.groupBy("src", "dst").agg(F.min(F.struct("dist", "steps", "hop")).alias("_b")).select("src", "dst", "_b.*")


def _closure(e: DataFrame) -> DataFrame:
    """Transitive closure ``(src, dst)`` of directed edges; new pairs are extended by all known ones each round."""
    reach = _cut(e.distinct())
    new = reach
    while True:
        rest = reach.select(F.col("src").alias("mid"), F.col("dst").alias("to"))
        longer = new.join(rest, F.col("dst") == F.col("mid")).select("src", F.col("to").alias("dst")).distinct()
        new = _cut(longer.join(reach, ["src", "dst"], "left_anti"))
        if new.isEmpty():
            return reach
        reach = _cut(reach.unionByName(new))
