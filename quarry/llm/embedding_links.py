"""Near-duplicate embeddings through an inverted multi-index.

Each half of a unit vector has its own codebook, and the two nearest codewords
name the vector's cell in a grid.  A search visits the cells in order of their
summed distance to the query, as many as partners at exactly the wanted cosine
need to be met with the target recall, and every meeting is verified with
double-precision products.  Cells are cut into blocks, so a crowded cell is
compared by many tasks.

Vectors with equal components are handled as one.  Vectors of different lengths
have no cosine, so each length has an index of its own.  Null and zero vectors
and those holding null or non-finite components link with nothing.  Rows without a ``vec_id`` take no part.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.session import cut_lineage
from quarry.sources.tables import load

COSINE = 0.9
TARGET_RECALL = 0.99
# Vectors that the codebooks are fitted on; all vectors are indexed.
SAMPLE = 20_000
CELL_SIZE = 256
MOST_CODEWORDS = 1024
BLOCK = 2048
# A task holds one block of resident vectors and so many blocks of searching ones.
SEARCHES = 4


def unit_rows(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of length one, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    x = flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)
    x = x / np.maximum(np.abs(x).max(1, keepdims=True), 1e-300) if len(x) else x
    return x / np.linalg.norm(x, axis=1, keepdims=True) if len(x) else x


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1)


def codebook(x: np.ndarray, n: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """``n`` codewords by k-means."""
    centres = x[rng.choice(len(x), n, replace=len(x) < n)]
    for _ in range(rounds):
        near = distances(x, centres).argmin(1)
        sums = np.stack([np.bincount(near, weights=x[:, j], minlength=n) for j in range(x.shape[1])], 1)
        count = np.bincount(near, minlength=n)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


class MultiIndex:
    """Two codebooks and the number of cells that a search visits."""

    def __init__(self, sample: np.ndarray, n_vectors: int, cosine: float, recall: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.half = max(1, sample.shape[1] // 2)
        n = int(np.clip(round((n_vectors / CELL_SIZE) ** 0.5), 2, MOST_CODEWORDS))
        self.books = [codebook(part, n, rng) for part in self.halves(sample)]
        x = sample[rng.choice(len(sample), min(1000, len(sample)), replace=False)]
        side = rng.normal(size=x.shape)
        side -= (side * x).sum(1, keepdims=True) * x
        side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-12)
        home = self.cells(cosine * x + (1 - cosine ** 2) ** 0.5 * side)
        a, b = (distances(part, book) for part, book in zip(self.halves(x), self.books))
        far = a[np.arange(len(x)), home // n] + b[np.arange(len(x)), home % n]
        before = [int((a[i][:, None] + b[i][None, :] < far[i]).sum()) for i in range(len(x))]
        # So few vectors tell little about recall, and searching every cell costs little.
        self.visits = n * n if n_vectors <= CELL_SIZE else min(n * n, int(np.quantile(before, recall)) + 1)

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (x[:, :self.half], x[:, self.half:]) if x.shape[1] > 1 else (x, x)

    def cells(self, x: np.ndarray) -> np.ndarray:
        a, b = (distances(part, book).argmin(1) for part, book in zip(self.halves(x), self.books))
        return a * len(self.books[1]) + b

    def nearest_cells(self, x: np.ndarray) -> np.ndarray:
        """The cells each row visits, nearest first.

        The cell of the i-th and j-th nearest codewords has ``(i + 1) * (j + 1)`` cells no
        farther than itself, so only those where that is at most ``visits`` are ordered.
        """
        ranked = [distances(part, book) for part, book in zip(self.halves(x), self.books)]
        order = [r.argsort(1) for r in ranked]
        a, b = (np.take_along_axis(r, o, 1) for r, o in zip(ranked, order))
        n = a.shape[1]
        i, j = np.nonzero(np.outer(np.arange(1, n + 1), np.arange(1, n + 1)) <= self.visits)
        chosen = (a[:, i] + b[:, j]).argsort(1, kind="stable")[:, :self.visits]
        return (order[0][:, i] * n + order[1][:, j])[np.arange(len(x))[:, None], chosen]


def link_group(ids: np.ndarray, x: np.ndarray, copies: np.ndarray, home: np.ndarray, origin: np.ndarray,
               visited: np.ndarray, cosine: float) -> pa.Table:
    """Links between the searching and the resident vectors of one cell block.

    ``origin`` is the cell each vector lives in, and ``visited`` has the cells
    that each resident searches itself.  Each searching vector gets its number
    of partners; a resident is told of a partner here only if it does not search
    that partner's cell, so every link counts once for both.  Every linked
    vector gets the smallest id that links of this block reach.
    """
    rows, residents = np.flatnonzero(~home), np.flatnonzero(home)
    root, counts = ids.copy(), np.zeros(len(ids), np.int64)
    linked = x[rows] @ x[residents].T >= cosine
    linked &= ids[rows][:, None] != ids[residents][None, :]
    counts[rows] = linked @ copies[residents]
    cells, at = np.unique(origin[rows], return_inverse=True)
    if len(cells) and len(residents):
        place = np.minimum(np.searchsorted(cells, visited), len(cells) - 1)
        who, which = np.nonzero(cells[place] == visited)
        searched = np.zeros((len(cells), len(residents)), bool)
        searched[place[who, which], who] = True
        counts[residents] = copies[rows] @ (linked & ~searched[at])
    a, b = np.nonzero(linked)
    a, b = rows[a], residents[b]
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (before == root).all():
            break
    told = (counts > 0) | (root != ids)
    return pa.table({"vec_id": ids[told], "links": counts[told], "root": root[told]})


def links_of_length(vectors: DataFrame, count: int, cosine: float, recall: float) -> DataFrame:
    """``(vec_id, links, root)`` from each compared block of ``count`` different vectors of one length."""
    spark = vectors.sparkSession
    # The lowest hashes are drawn; a bound that a few more fall below keeps the rest out of the sort.
    share = min(1.0, 1.2 * SAMPLE / count)
    low = vectors.where(F.xxhash64("first") <= F.lit(int(share * 2 ** 64) - 2 ** 63 - 1))
    sample = low.select("first", "embedding").orderBy(F.xxhash64("first")).limit(SAMPLE).toArrow()
    index = MultiIndex(unit_rows(sample["embedding"]), count, cosine, recall)
    books, visits, half = index.books, index.visits, index.half
    shipped = spark.sparkContext.broadcast((books, visits, half))

    def assign(batches):
        own = MultiIndex.__new__(MultiIndex)
        own.books, own.visits, own.half = shipped.value
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK):
                part = batch.slice(lo, BLOCK)
                x = unit_rows(part.column(1))
                near = own.nearest_cells(x)
                lists = pa.ListArray.from_arrays(
                    np.arange(0, near.size + 1, near.shape[1], dtype=np.int32), pa.array(near.ravel().astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(own.cells(x).astype(np.int64)), lists],
                    ["first", "embedding", "copies", "home", "visits"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = cut_lineage(vectors.select("first", "embedding", "copies").mapInArrow(
        assign, f"first long, embedding {kind}, copies long, home long, visits array<long>"))
    # One row per cell of the grid, of which there are at most MOST_CODEWORDS squared.
    residents = placed.groupBy(F.col("home").alias("cell")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    searches = placed.select(F.explode("visits").alias("cell")).groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / (SEARCHES * BLOCK)).cast("int").alias("wide"))
    cells = residents.join(searches, "cell")
    vector = ["first", "embedding", "copies", F.col("home").alias("origin")]
    searching = placed.select(*vector, F.lit(None).cast("array<long>").alias("visited"), F.explode("visits").alias("cell"),
                              F.lit(False).alias("home"))
    resident = placed.select(*vector, F.col("visits").alias("visited"), F.col("home").alias("cell"), F.lit(True).alias("home"))
    # A crowded cell sends its vectors to search the cells around it too, so searches are counted apart from residents.
    rows = searching.unionByName(resident).join(cells, "cell")
    own_block = F.pmod(F.xxhash64("first"), F.when(F.col("home"), F.col("blocks")).otherwise(F.col("wide"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("home"), F.col("wide")).otherwise(F.col("blocks")) - 1)
    rows = rows.withColumn("own", own_block).withColumn("other", F.explode(others)).select(
        "first", "embedding", "copies", "origin", "visited", "home", "cell",
        F.when(F.col("home"), F.col("own")).otherwise(F.col("other")).alias("resident_block"),
        F.when(F.col("home"), F.col("other")).otherwise(F.col("own")).alias("search_block"))

    def compare(group: pa.Table) -> pa.Table:
        home = group["home"].to_numpy()
        visited = group["visited"].filter(group["home"]).combine_chunks().flatten().to_numpy()
        return link_group(group["first"].to_numpy(), unit_rows(group["embedding"]), group["copies"].to_numpy(), home,
                          group["origin"].to_numpy(), visited.reshape(max(1, int(home.sum())), -1), cosine)

    return cut_lineage(rows.groupBy("cell", "resident_block", "search_block").applyInArrow(
        compare, "vec_id long, links long, root long"))


def near_vectors(vectors: DataFrame, cosine: float = COSINE, recall: float = TARGET_RECALL) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding)``."""
    e = F.col("embedding")
    sound = F.coalesce(
        F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(e, lambda v: v != 0),
        F.lit(False)) & F.col("vec_id").isNotNull()
    keyed = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", sound.alias("sound")).withColumns({
        "key_a": F.when(F.col("sound"), F.xxhash64("embedding")),
        "key_b": F.when(F.col("sound"), F.xxhash64(F.lit(1), "embedding"))})
    first = cut_lineage(keyed.where("sound").groupBy("key_a", "key_b").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("embedding")))
    lengths = first.groupBy(F.size("embedding").alias("n")).count().orderBy("n").collect()
    alone = keyed.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not lengths:
        return alone.withColumn("kept", F.lit(True))
    found = reduce(DataFrame.unionByName, [
        links_of_length(first.where(F.size("embedding") == r["n"]), r["count"], cosine, recall) for r in lengths])
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    reached = connected_components(found.where("vec_id != root").select(
        F.col("vec_id").alias("src"), F.col("root").alias("dst")))
    of_key = first.select("key_a", "key_b", "first", "copies").join(
        links.withColumnRenamed("vec_id", "first"), "first", "left").join(
        reached.withColumnRenamed("node", "first"), "first", "left").select(
        "key_a", "key_b", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("of_links"),
        F.coalesce("component", "first").alias("of_component"))
    return keyed.drop("embedding").join(of_key, ["key_a", "key_b"], "left").select(
        "vec_id", F.coalesce("of_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("of_component", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings at cosine 0.9 or more."""
    return near_vectors(load(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
