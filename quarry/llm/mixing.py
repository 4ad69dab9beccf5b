"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, and its clock runs
at its target: a document finishes at the words of its source up to its end,
divided by the source's target.  Sorted by finish time over all sources, any
beginning of the stream holds the sources in the wanted proportions.  The
stream is sorted over ranges and truncated where its words reach the total
budget.  Long documents are served in packets, so one of them cannot hold up
its queue, and a source is read again from its start, up to ``max_passes`` times.

A null source is a source of its own and comes last.  Texts without words take
no words.  Equal rows are separate documents.  The order depends only on
``doc_id``, the text size and ``seed``, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage
from quarry.sources.tables import load

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_PASSES = 2
# Each source is cut into so many slices of its shuffled order, which are summed in parallel.
SLICES = 1024
# A packet is at most this part of its source, which bounds how far a source can end from its target.
PACKETS = 1 << 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, budget_share: float = BUDGET_SHARE, max_passes: int = MAX_PASSES,
                   weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``(source, source_size, target)`` from one row ``(source, source_size)`` per source.

    Sources in code-point order take the weights in turn.  The budget is shared
    by weight; no source gets more than ``max_passes`` times its size, and what
    it cannot take is shared again.  Sorted by how early a source fills up, the
    full ones are a beginning of the list, which running sums find at once.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight.cast("double")).withColumn(
        "most", F.col("source_size") * F.lit(float(max_passes)))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * F.lit(budget_share)
    left = budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / weight_left).withColumn(
        "full", F.col("most") <= F.col("level") * F.col("weight"))
    final = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * final)
    return level.select("source", "source_size", target.alias("target"))


def packets(max_passes: int) -> Column:
    """All packets of a queued document: its place ``at`` in the stream, finish time first, and its ``words``."""
    most = F.greatest(F.lit(1), F.ceil(F.col("source_size") / PACKETS)).cast("long")
    n = F.greatest(F.lit(1), F.ceil(F.col("size") / most)).cast("long")

    def packet(k: Column) -> Column:
        begin = k % n * most
        words = F.least(most, F.col("size") - begin)
        served = F.floor(k / n) * F.col("source_size") + F.col("start") + begin + words
        finish = served / F.greatest("target", F.lit(1.0))
        return F.struct(F.struct(finish.alias("finish"), "order", "row", k.alias("k")).alias("at"), words.alias("words"))

    return F.transform(F.sequence(F.lit(0).cast("long"), n * max_passes - 1), packet)


def truncation(stream: DataFrame, budget: int) -> tuple[Column, int] | None:
    """Where the sorted stream reaches the budget: the place of that packet and its words beyond the budget.

    Only the sums of the sorted ranges reach the driver, and only the range that holds the cut is summed packet by
    packet.  None if the whole stream stays below the budget.
    """
    place = ["finish", "order", "row", "k"]
    ranges = cut_lineage(stream.select("at.*", "words").repartitionByRange(*place).withColumn("range", F.spark_partition_id()))
    for r in ranges.groupBy("range").agg(F.sum("words").alias("words")).orderBy("range").collect():
        if r["words"] >= budget:
            total = F.sum("words").over(Window.partitionBy("range").orderBy(*place))
            last = ranges.where(F.col("range") == r["range"]).withColumn("total", total).where(
                F.col("total") >= budget).orderBy(*place).first()
            return F.struct(*[F.lit(last[c]).cast(ranges.schema[c].dataType).alias(c) for c in place]), last["total"] - budget
        budget -= r["words"]
    return None


def mix(docs: DataFrame, seed: int = 0, text: str = "text", max_passes: int = MAX_PASSES, **shares) -> DataFrame:
    """``(doc_id, source, size, source_size, target, finish, taken)``, sorted by first finish time.

    ``taken`` is the number of words the mix takes from the document, repeats counted.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col(text)).alias("size")).withColumns({
        "order": order, "slice": F.pmod(F.shiftright(order, 40), F.lit(SLICES)), "row": F.monotonically_increasing_id()}))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = cut_lineage(source_targets(sources, max_passes=max_passes, **shares).withColumnRenamed("source", "of"))
    starts = starts.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("slice").alias("part"), "slice_start", "source_size", "target")
    within = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size", "row").rowsBetween(
        Window.unboundedPreceding, 0)
    queued = cut_lineage(sized.withColumn("end", F.sum("size").over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part"))).select(
        "doc_id", "source", "size", "source_size", "target", "order", "row",
        (F.col("slice_start") + F.col("end") - F.col("size")).alias("start")))
    budget = round(targets.agg(F.sum("target")).first()[0] or 0)
    cut = truncation(queued.select(F.explode(packets(max_passes)).alias("packet")).select("packet.*"), budget)

    def within_budget(total: Column, packet: Column) -> Column:
        if cut is None:
            return total + packet["words"]
        place, beyond = cut
        return total + F.when(packet["at"] < place, packet["words"]).when(
            packet["at"] == place, packet["words"] - beyond).otherwise(0)

    taken = F.aggregate(packets(max_passes), F.lit(0).cast("long"), within_budget)
    first = (F.col("start") + F.col("size")) / F.greatest("target", F.lit(1.0))
    return queued.select("doc_id", "source", "size", "source_size", "target", first.alias("finish"), taken.alias("taken"),
                         "order").orderBy("finish", "order").drop("order")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with their own columns, each as often as its taken words round to whole texts.

    Rows of one source that share a ``doc_id``, or have none, are repeated alike.  Texts without words are left out.
    """
    times = F.round(F.avg(F.col("taken") / F.col("size"))).cast("int")
    chosen = mix(docs).where("size > 0").groupBy(F.col("doc_id").alias("_doc"), F.col("source").alias("_source")).agg(
        times.alias("_times")).where("_times > 0")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_source"))
    copies = docs.join(chosen, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return copies.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select([F.col(f"`{c}`") for c in docs.columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    return mix(load(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "finish")
