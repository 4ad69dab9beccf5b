"""Exact duplicates by sorting contents.

Spark samples splitters, deals the rows out in ranges of one total order and
sorts each range externally, so equal texts end up next to each other and the row
to keep comes first.  One pass over each range then compares every text with the
one before it, in full.  The order begins with the text's first characters and
its digest, which keeps the splitters short, and ends with the row, so a text that
a third of all rows share is cut over many ranges like any other.  Groups that
cross a border are joined through the first and last group of each range.

Texts are equal when they are so without their white space (space, tab, line
feed, vertical tab, form feed, carriage return).  Of equal texts the row with the
most characters stays, then the smallest ``doc_id``; a null one comes last.  A null
text counts as empty.  Of rows that agree in all of this, exactly one stays.  An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage
from quarry.sources.tables import load

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Characters of a text that take part in a splitter.
HEAD_CHARS = 32


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the sorted texts by ``(range_no, run, starts)``: rows with equal texts are one run of their range."""
    range_no, run, last = TaskContext.get().partitionId(), -1, None
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("content")
        differs = np.ones(len(texts), bool)
        differs[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        differs[0] = last is None or texts[0].as_py() != last
        runs = run + np.cumsum(differs)
        run, last = int(runs[-1]), texts[-1].as_py()
        rest = batch.drop_columns(["content"])
        yield pa.RecordBatch.from_arrays(
            [*rest.columns, pa.array(np.full(len(runs), range_no, np.int32)), pa.array(runs), pa.array(differs)],
            names=[*rest.schema.names, "range_no", "run", "starts"])


def sorted_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_sha256, range_no, run, starts)``: every row with the run of equal texts it lies in."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.char_length(text).alias("n_chars"), F.regexp_replace(text, WHITE_SPACE, "").alias("content"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256)).withColumn("head", F.substring("content", 1, HEAD_CHARS))
    row = [F.desc("n_chars"), F.asc_nulls_last("doc_id")]
    dealt = rows.repartitionByRange("head", "text_sha256", *row)
    ordered = dealt.sortWithinPartitions("head", "text_sha256", "content", *row).select("doc_id", "text_sha256", "content")
    return ordered.mapInArrow(_runs, "doc_id long, text_sha256 string, range_no int, run long, starts boolean")


def joined_runs(runs: DataFrame) -> DataFrame:
    """Give every run the ``keep_id`` and ``group_size`` of its whole group, over all ranges that the group covers.

    ``runs`` holds ``(range_no, run, text_sha256, first_id, n)``.  Only the first
    and the last run of a range can go on in another, so two rows per range are
    put in one order.
    """
    last = runs.groupBy("range_no").agg(F.max("run").alias("last"))
    marked = runs.join(F.broadcast(last), "range_no")
    at_border = (F.col("run") == 0) | (F.col("run") == F.col("last"))
    order = Window.orderBy("range_no", "run")
    new = F.coalesce(F.col("text_sha256") != F.lag("text_sha256").over(order), F.lit(True))
    border = marked.where(at_border).withColumn("group", F.sum(new.cast("int")).over(order))
    group = Window.partitionBy("group")
    border = border.select(
        "range_no", "run", F.first("first_id").over(group.orderBy("range_no", "run")).alias("keep_id"),
        F.sum("n").over(group).alias("group_size"),
        (F.row_number().over(group.orderBy("range_no", "run")) == 1).alias("opens"))
    inside = marked.where(~at_border).select(
        "range_no", "run", F.col("first_id").alias("keep_id"), F.col("n").alias("group_size"), F.lit(True).alias("opens"))
    return inside.unionByName(border)


def exact_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``."""
    rows = cut_lineage(sorted_runs(docs))
    runs = rows.groupBy("range_no", "run").agg(
        F.first("text_sha256").alias("text_sha256"), F.max(F.when(F.col("starts"), F.col("doc_id"))).alias("first_id"),
        F.count(F.lit(1)).alias("n"))
    return rows.join(joined_runs(runs), ["range_no", "run"]).select(
        "doc_id", "keep_id", "group_size", (F.col("starts") & F.col("opens")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether it is the one to keep."""
    return exact_copies(load(spark, tables_dir, "documents"))
