"""Group points into places: points within a radius of each other belong together, also through a chain of others.

The points lie in square cells so small that any two in one cell are within the
radius; a cell is therefore one node, however dense it is.  Two cells within reach
are linked if some point of one is near a point of the other.  Bounding boxes
settle most pairs of cells: a point within the radius of the far corner of the
other box links them, and one farther than the radius from the near side cannot.
Only what is left is compared point by point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.operators.spatial import valid_points
from quarry.session import cut_lineage

# The diagonal of a cell of this share of the radius is shorter than the radius.
CELL_SHARE = 0.7
BOX = ("x0", "x1", "y0", "y1")


def _corner(x: Column, y: Column, box: str, near: bool) -> Column:
    """Squared distance from a point to the nearest or farthest spot of the box named ``box``."""
    out = []
    for c, low, high in ((x, f"{box}.x0", f"{box}.x1"), (y, f"{box}.y0", f"{box}.y1")):
        if near:
            out.append(F.greatest(F.col(low) - c, c - F.col(high), F.lit(0.0)))
        else:
            out.append(F.greatest(F.abs(F.col(low) - c), F.abs(F.col(high) - c)))
    return out[0] * out[0] + out[1] * out[1]


def group_into_places(points: DataFrame, point_id: str, xy: tuple[str, str], radius: float) -> DataFrame:
    """``(point_id, place, n_points)``: the smallest id of each valid point's place, and how many points that has.

    Two points are near if their squared distance is at most ``radius`` squared.
    """
    limit, side = float(radius) ** 2, radius * CELL_SHARE
    x, y = F.col(xy[0]), F.col(xy[1])
    placed = cut_lineage(valid_points(points, *xy).select(
        F.col(point_id).alias("id"), x.alias("x"), y.alias("y"), F.floor(x / side).alias("cx"), F.floor(y / side).alias("cy")))
    cells = cut_lineage(placed.groupBy("cx", "cy").agg(
        F.min("id").alias("cell"), F.count(F.lit(1)).alias("n"),
        F.struct(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")).alias("box")))
    # Each pair of cells in reach once: those to the right, and those straight above.
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(3) for j in range(-2, 3) if i or j > 0])
    a = cells.select("cx", "cy", F.col("cell").alias("a"), F.col("box").alias("box_a"), F.explode(steps).alias("step"))
    b = cells.select(F.col("cx").alias("ox"), F.col("cy").alias("oy"), F.col("cell").alias("b"), F.col("box").alias("box_b"))
    pairs = cut_lineage(a.join(b, (F.col("cx") + F.col("step.i") == F.col("ox")) & (F.col("cy") + F.col("step.j") == F.col("oy"))))

    def facing(own: str, other: str, at: tuple[str, str]) -> DataFrame:
        """The points of one cell of each pair that can have a near point in the other, and whether all of it is near."""
        cell = placed.select("id", "x", "y", F.col("cx").alias(at[0]), F.col("cy").alias(at[1]))
        rows = pairs.join(cell, list(at)).where(_corner(F.col("x"), F.col("y"), f"box_{other}", True) <= limit)
        return rows.select("a", "b", F.col("x").alias(f"x_{own}"), F.col("y").alias(f"y_{own}"), (
            _corner(F.col("x"), F.col("y"), f"box_{other}", False) <= limit).alias("sure"))

    left = cut_lineage(facing("a", "b", ("cx", "cy")))
    right = cut_lineage(facing("b", "a", ("ox", "oy")))
    sure = cut_lineage(left.where("sure").select("a", "b").union(right.where("sure").select("a", "b")).distinct())
    open_left, open_right = (f.drop("sure").distinct().join(sure, ["a", "b"], "left_anti") for f in (left, right))
    dx, dy = F.col("x_a") - F.col("x_b"), F.col("y_a") - F.col("y_b")
    found = open_left.join(open_right, ["a", "b"]).where(dx * dx + dy * dy <= limit).select("a", "b").distinct()
    joined = connected_components(sure.union(found), "a", "b").withColumnRenamed("node", "cell")
    named = cut_lineage(cells.join(joined, "cell", "left").select(
        "cx", "cy", "n", F.coalesce("component", "cell").alias("place")))
    sizes = named.groupBy("place").agg(F.sum("n").alias("n_points"))
    return placed.join(named.drop("n").join(sizes, "place"), ["cx", "cy"]).select(F.col("id").alias(point_id), "place", "n_points")
