"""Near-duplicate documents by circulant MinHash and exact Jaccard verification.

Two permutations make every signature coordinate: the first scatters a text's
shingles, the second is applied again and again after shifting the result by
one more place.  Documents that agree on a band of coordinates become
candidates; joined candidates form families, and inside a family full shingle
sets are compared in blocks, so links are exact and a large family is spread
over many tasks that grow with it.

Texts with equal shingle sets are handled as one, which keeps thousands of
exact copies from being compared with each other.

Null and empty texts have an empty set and link with nothing.  Rows without a
``doc_id`` take no part: their component is null and they are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import wordhash as H
from quarry.operators.graph import connected_components
from quarry.session import cut_lineage, set_aside
from quarry.sources.tables import load

BANDS = 32
ROWS = 6  # a pair at similarity 0.8 misses all bands once in 17,000 times
BLOCK = 512
COLUMNS_AT_ONCE = 4096


def shingle_sets(data: np.ndarray, offs: np.ndarray, size: int, table: H.Powers) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as ``(hashes, text index)``, ordered by text and hash.

    Letters A to Z count as lower case.  A text with fewer than ``size`` words has one shingle, all its words.
    """
    data = H.LOWER[data]
    starts, ends, doc = H.runs(~H.SPACE[data], offs)
    words = H.span_hashes(data, starts, ends, table)
    h, at = H.window_hashes(words, doc, size)
    hashes, docs = [h], [doc[at]]
    n_words = np.bincount(doc, minlength=len(offs) - 1)
    for short in range(1, size):
        own = n_words[doc] == short
        h, at = H.window_hashes(words[own], doc[own], short)
        hashes.append(h)
        docs.append(doc[own][at])
    h, d = np.concatenate(hashes), np.concatenate(docs)
    order = np.lexsort((h, d))
    h, d = h[order], d[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
    return h[new], d[new]


def signatures(shingles: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash coordinates for each run of shingles beginning at ``starts``."""
    scattered = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), n), np.uint32)
    x, y = np.empty_like(scattered), np.empty_like(scattered)
    for k in range(n):
        np.add(scattered, np.uint32(k), out=x)  # the circular shift
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):  # the second permutation
            np.right_shift(x, np.uint32(shift), out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, np.uint32(factor), out=x)
        out[:, k] = np.minimum.reduceat(x, starts)
    return out


def sketch(docs: DataFrame, size: int, text: str = "text") -> DataFrame:
    """``(doc_id, text_key, n_shingles, set_a, set_b, bands)`` per document; equal sets have equal ``set_a, set_b``."""

    def run(batches):
        table = H.Powers()
        for batch in batches:
            for lo, hi, data, offs in H.pieces(batch.column(1)):
                shingles, doc = shingle_sets(data, offs, size, table)
                n = np.bincount(doc, minlength=hi - lo)
                full = np.flatnonzero(n)
                bands = np.zeros((hi - lo, BANDS), np.uint64)
                sums = np.zeros((2, hi - lo), np.uint64)
                if len(full):
                    starts = (np.cumsum(n) - n)[full]
                    sums[0, full] = np.add.reduceat(shingles, starts)
                    sums[1, full] = np.add.reduceat(H.mix(shingles), starts)
                    rows = signatures(shingles, starts, BANDS * ROWS).reshape(len(full), BANDS, ROWS)
                    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), BANDS))
                    for r in range(ROWS):
                        key = H.mix(key * np.uint64(31) + rows[:, :, r])
                    bands[full] = key
                flat = pa.array(bands.view(np.int64).ravel())
                lists = pa.ListArray.from_arrays(np.arange(0, len(bands) * BANDS + 1, BANDS, dtype=np.int32), flat)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], batch.column(2)[lo:hi], pa.array(n.astype(np.int64)),
                     *map(pa.array, sums.view(np.int64)), lists],
                    ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), text, F.xxhash64(text)).mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>")


def _linked(shingles: np.ndarray, doc: np.ndarray, n: int, percent: int) -> np.ndarray:
    """Matrix of the text pairs whose shared shingles are at least ``percent`` of all their shingles."""
    sizes = np.bincount(doc, minlength=n)
    values, column, seen = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(seen > 1)
    place = np.full(len(values), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    order = np.argsort(column, kind="stable")
    column, row = column[order], doc[order]
    both = np.zeros((n, n), np.float32)
    for lo in range(0, len(shared), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, (lo, lo + COLUMNS_AT_ONCE))
        part = np.zeros((n, min(COLUMNS_AT_ONCE, len(shared) - lo)), np.float32)
        part[row[a:b], column[a:b] - lo] = 1
        both += part @ part.T
    return 100 * both.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - both.astype(np.int64))


def _roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row of a link matrix reaches."""
    root = ids
    while True:
        low = np.where(linked, root[None, :], np.iinfo(np.int64).max).min(1)
        low = np.minimum(root, low)
        if (low == root).all():
            return root
        root = low


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table of known size, so that a join with texts need not shuffle them while the table is small."""
    return rows.sparkSession.read.parquet(set_aside(rows, name))


def compare_groups(docs: DataFrame, placed: DataFrame, size: int, percent: int, text: str = "text") -> DataFrame:
    """``(src, dst)`` links within each task of ``(node, component, task)``, verified on full shingle sets.

    They connect exactly the documents of a component that linked pairs in this task connect.
    """

    def compare(group: pa.Table) -> pa.Table:
        table = H.Powers()
        group = group.combine_chunks().sort_by("component")
        ids = group["node"].to_numpy()
        family = group["component"].to_numpy()
        edges = np.flatnonzero(np.append(True, family[1:] != family[:-1]))
        src, dst = [], []
        for lo, hi in zip(edges, np.append(edges[1:], len(ids))):
            column = group["text"].slice(lo, hi - lo).combine_chunks()
            data, offs = H.text_buffers(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)
            shingles, doc = shingle_sets(data[offs[0]:offs[-1]], offs - offs[0], size, table)
            src.append(ids[lo:hi])
            dst.append(_roots(_linked(shingles, doc, hi - lo, percent), ids[lo:hi]))
        src, dst = np.concatenate(src), np.concatenate(dst)
        return pa.table({"src": src[src != dst], "dst": dst[src != dst]})

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col(text).alias("text"))
    return texts.join(_written(placed, "compared"), "node").groupBy("task").applyInArrow(compare, "src long, dst long")


def verified_links(docs: DataFrame, families: DataFrame, size: int, percent: int, text: str = "text",
                   block: int = BLOCK) -> DataFrame:
    """``(src, dst)`` links that connect exactly those documents of a family that verified pairs connect.

    A family is cut into blocks of about ``block`` documents.  First each block
    is compared within itself and with the family's smallest document, which
    settles small families and joins nearly all of a large one.  Then only the
    documents outside a family's largest connected part meet its other blocks,
    so the work grows with the family and not with its square.
    """
    sizes = families.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    n_tasks = max(1, families.count() // block)
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    everywhere = F.sequence(F.lit(0), blocks - 1)
    sized = families.join(sizes, "component")
    placed = sized.withColumn(
        "block", F.explode(F.when(F.col("node") == F.col("component"), everywhere).otherwise(F.array(own)))).select(
        "node", "component", F.when(blocks > 1, F.xxhash64("component", "block"))
        .otherwise(F.pmod(F.xxhash64("component"), F.lit(n_tasks))).alias("task"))
    near = cut_lineage(compare_groups(docs, placed, size, percent, text))

    large = sized.where(F.col("members") > block).select("node", "component")
    parts = connected_components(near).select("node", F.col("component").alias("part"))
    parted = cut_lineage(large.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node")))
    biggest = parted.groupBy("component", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("component").agg(
        F.max_by("part", F.struct("n", "part")).alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n_all"))
    # The blocks outside the largest part are numbered first; every one of them meets all blocks.
    outer = F.ceil((F.col("n_all") - F.col("n_main")) / block).cast("int")
    inner = F.ceil(F.col("n_main") / block).cast("int")
    outside = F.col("part") != F.col("main")
    rest = parted.join(biggest.where("n_main < n_all"), "component").select(
        "node", "component", outer.alias("outer"), F.when(outside, outer + inner).otherwise(outer).alias("met"),
        F.when(outside, F.pmod(F.xxhash64("node"), outer)).otherwise(
            outer + F.pmod(F.xxhash64("node"), inner)).cast("int").alias("block"))
    crossed = rest.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("met") - 1))).select(
        "node", "component", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("task"))
    return near.union(compare_groups(docs, crossed, size, percent, text))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text",
                    block: int = BLOCK) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept, text_key)``: each document with the smallest id it reaches by links.

    Two documents are linked when they share at least ``percent`` of the
    shingles of ``size`` words that either has.  ``text_key`` is a hash of the text.
    """
    drawn = cut_lineage(sketch(docs, size, text))
    live = drawn.where("n_shingles > 0 and doc_id is not null")
    first = cut_lineage(live.groupBy("set_a", "set_b", "n_shingles").agg(
        F.min("doc_id").alias("first"), F.any_value("bands").alias("bands")))
    keys = first.select("first", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("first").alias("lowest"), F.max("first").alias("highest")).where(
        "lowest < highest")
    star = keys.join(shared, "band").where("first > lowest").select(
        F.col("first").alias("src"), F.col("lowest").alias("dst"))
    families = cut_lineage(connected_components(star))
    links = cut_lineage(verified_links(docs, families, size, percent, text, block))
    reached = connected_components(links).withColumnRenamed("node", "first")
    of_set = first.drop("bands").join(reached, "first", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first").alias("component"))
    joined = drawn.drop("bands").join(of_set, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(
        F.col("doc_id") == component, F.lit(True)).alias("kept"), "text_key")


def keep_first(docs: DataFrame) -> DataFrame:
    """The documents without those that have a near duplicate of smaller id in their component.

    Of rows with the same ``doc_id`` and text, one stays.
    """
    judged = _written(near_duplicates(docs).where("n_shingles > 0 and doc_id is not null").groupBy(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text")).agg(
        F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_times")).where("not _kept or _times > 1"), "near_copies")
    same = (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_text"))
    once = docs.join(judged, same, "left_anti")
    repeated = docs.join(judged.where("_kept"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return once.union(repeated).select([F.col(f"`{c}`") for c in docs.columns])


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents by two-word shingles."""
    return near_duplicates(load(spark, tables_dir, "documents"), size=2).drop("text_key")
