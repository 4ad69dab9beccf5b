"""How text filters interact: what each one removes at every place of every order.

Each document gets a bit mask of the filters that it fails.  Documents with the
same mask are one cell, so the orders are tried on a few cells per part and never
on documents.  A recursive query extends prefixes of filters by each letter not
yet used and carries the bits applied so far; each level yields the figures of
its step.

A null text counts as empty, a null language as the part named by the empty
string.  Rows that share a ``doc_id``, or have none, are no copies of each other;
a row without one neither is a copy nor has any.  Repeated labels of a document
count once, and any of them can mark it.  An empty table has no parts and gives
no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage
from quarry.sources.tables import load

# When a text fails, over its words, its distinct words and the text itself.
TEXT_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * regexp_count(text, '[A-Z]') > 3 * char_length(text)",
    "D": "text rlike '[#$%&*|]'",
}
COPY_FILTER = "E"


def failed_filters(docs: DataFrame, filters: dict[str, str]) -> DataFrame:
    """``(doc_id, part, digest, mask)``: bit i of the mask is set if the text fails the i-th filter."""
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    mask = " | ".join(f"if({failure}, {1 << i}, 0)" for i, failure in enumerate(filters.values())) or "0"
    return docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("words", words).select(
        "doc_id", "part", "text", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
    ).select("doc_id", "part", F.sha2("text", 256).alias("digest"), F.expr(mask).alias("mask"))


def mask_cells(failed: DataFrame, labels: DataFrame, copy_bit: int) -> DataFrame:
    """``(part, mask, n, good, toxic)``: documents per part and mask, with ``copy_bit`` set for later copies of a text.

    Equal texts are counted before they meet, so a text that a third of all
    documents share is a few rows when its smallest ``doc_id`` is looked up.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["digest", "part", "mask", "good", "toxic"]
    rows = failed.join(marks, "doc_id", "left").groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    kinds = rows.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.expr("min(struct(doc_id, n)) filter (where doc_id is not null)").alias("first"),
        F.expr("coalesce(sum(n) filter (where doc_id is null), 0)").alias("unnamed"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    first = F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0) + F.col("unnamed")
    split = kinds.withColumn("originals", first).select("part", "good", "toxic", F.expr(
        f"inline(array(struct(mask, originals as n), struct(mask | {copy_bit} as mask, n - originals as n)))"))
    return split.where("n > 0").groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.expr("coalesce(sum(n) filter (where good), 0)").alias("good"),
        F.expr("coalesce(sum(n) filter (where toxic), 0)").alias("toxic"))


def _total(field: str, condition: str) -> str:
    return f"aggregate(filter(c.cells, x -> {condition}), 0L, (sum, x) -> sum + x.{field})"


PREFIXES = f"""
with recursive prefixes as (
    select part, '' as filter_order, 0 as applied, 0 as step, 0L as kept, 0L as removed, 0L as redundant,
        0L as unique_fails, 0L as good_lost, 0L as toxic_lost
    from {{cells}}
    union all
    select p.part, concat(p.filter_order, f.letter), p.applied | f.bit, p.step + 1,
        {_total("n", "x.mask & (p.applied | f.bit) = 0")},
        {_total("n", "x.mask & f.bit > 0 and x.mask & p.applied = 0")},
        {_total("n", "x.mask & f.bit > 0 and x.mask & p.applied > 0")},
        {_total("n", "x.mask = f.bit")},
        {_total("good", "x.mask & f.bit > 0 and x.mask & p.applied = 0")},
        {_total("toxic", "x.mask & f.bit > 0 and x.mask & p.applied = 0")}
    from prefixes p join {{filters}} f on p.applied & f.bit = 0 join {{cells}} c on c.part = p.part
)
select * from prefixes where step > 0 limit all
"""


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """The figures of every step of every order of the filters, per part.

    ``cells`` holds ``(part, mask, n, good, toxic)``; the i-th of ``letters`` names
    the filter of bit i.  Orders share their prefixes, so five filters take 325
    rows per part instead of 600.
    """
    spark = cells.sparkSession
    per_part = cut_lineage(cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")))
    filters = spark.createDataFrame([(c, 1 << i) for i, c in enumerate(letters)], "letter string, bit int")
    prefixes = cut_lineage(spark.sql(PREFIXES, cells=per_part, filters=filters))
    steps = prefixes.where(F.col("step") == len(letters)).select(
        "part", "filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    figures = prefixes.drop("applied", "step").withColumnRenamed("filter_order", "prefix")
    own = Window.partitionBy("part", F.substring("prefix", -1, 1))
    return steps.withColumn("prefix", F.expr("substring(filter_order, 1, step)")).join(figures, ["part", "prefix"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(own).alias("shapley"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five filters on all documents: length, variety, capitals, symbols and copies, in all 120 orders per language."""
    failed = failed_filters(load(spark, tables_dir, "documents"), TEXT_FILTERS)
    cells = mask_cells(failed, load(spark, tables_dir, "labels"), 1 << len(TEXT_FILTERS))
    return audit_orders(cells, "".join(TEXT_FILTERS) + COPY_FILTER)
