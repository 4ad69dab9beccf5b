"""Jobs over the append-only model table tailed by its increasing ``id``.

The tail reads rows in id order in batches of at most ``max_rows`` (100).  In
batch form the batch of a row is its 0-based position in id order divided by
the cap; positions come from ``dense_positions``, which never sorts the whole
table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.levels import floor_div
from quarry.operators.positions import dense_positions, quantile_bucket
from quarry.session import use_utc
from quarry.session import set_aside
from quarry.sources.tables import load, table_path

TAIL_BATCH_ROWS = 100


def model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, tables_dir, "model_rows")


def model_table_read(spark: SparkSession, tables_dir: str, view: str = "model_rows") -> DataFrame:
    """The model table registered as a view, read by name under an alias, rows unchanged."""
    model_rows(spark, tables_dir).createOrReplaceTempView(view)
    return spark.table(view).alias("m").select("m.id", "m.name", "m.creatTime", "m.modifyTime")


def with_tail_batch(rows: DataFrame, max_rows: int = TAIL_BATCH_ROWS) -> DataFrame:
    """Adds ``batch_no``: the id-order position of each row divided by ``max_rows``."""
    pos = dense_positions(rows, [F.col("id")], quantile_bucket(rows, "id"), name="_pos")
    return pos.withColumn("batch_no", F.floor(F.col("_pos") / max_rows).cast("bigint")).drop("_pos")


def model_tail_batches(spark: SparkSession, tables_dir: str, max_rows: int = TAIL_BATCH_ROWS) -> DataFrame:
    """The batches a rate-limited tail reads: first and last id and row count of each."""
    b = with_tail_batch(model_rows(spark, tables_dir).select("id"), max_rows)
    return b.groupBy("batch_no").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("n_rows")
    )


SLICE_IDS = 10_000


def id_slices(spark: SparkSession, tables_dir: str, width: int = SLICE_IDS) -> DataFrame:
    """Read the table in fixed slices of ``width`` ids: first and last id and row count of each slice that has rows.

    Slice i starts at id ``width * i``, so slices stay put as the table grows.
    Raises when the slices do not add up to the table.
    """
    rows = model_rows(spark, tables_dir).select("id")
    slices = rows.groupBy(floor_div(F.col("id"), width).alias("slice_no")).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("n_rows"))
    read = spark.read.parquet(set_aside(slices, "id_slices"))
    in_slices, in_table = read.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0], rows.count()
    if in_slices != in_table:
        raise RuntimeError(f"slices hold {in_slices} rows, the table {in_table}")
    return read


def names_text(items: Column) -> Column:
    """``'[a, b]'`` from an array of (id, name) structs: non-null names in id order."""
    names = F.transform(F.array_sort(F.filter(items, lambda x: x["name"].isNotNull())), lambda x: x["name"])
    return F.concat(F.lit("["), F.array_join(names, ", "), F.lit("]"))


def names_text_by_time(rows: DataFrame) -> DataFrame:
    """Per creation time, its non-null names in id order as ``'[a, b]'``."""
    g = rows.groupBy("creatTime").agg(F.collect_list(F.struct("id", "name")).alias("_items"))
    return g.select("creatTime", names_text(F.col("_items")).alias("names"))


def model_tail_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-creation-time name lists once every row has been read (batch form)."""
    return names_text_by_time(model_rows(spark, tables_dir))


def model_changelog_sink(spark: SparkSession, tables_dir: str, max_rows: int = TAIL_BATCH_ROWS) -> DataFrame:
    """The rows an update-mode tail appends: per batch, each creation time it touched with its names so far."""
    r = with_tail_batch(model_rows(spark, tables_dir).select("id", "name", "creatTime"), max_rows)
    per = r.groupBy("creatTime", "batch_no").agg(F.collect_list(F.struct("id", "name")).alias("_items"))
    w = Window.partitionBy("creatTime").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    cum = per.withColumn("_all", F.flatten(F.collect_list("_items").over(w)))
    return cum.select("batch_no", "creatTime", names_text(F.col("_all")).alias("names"))


def latest_by_name(rows: DataFrame) -> DataFrame:
    """One row per non-null name: greatest modifyTime (null counts as creatTime), ties to the greatest id.

    A max_by aggregate is associative, so merging batches in any order, or
    merging an earlier result with new rows, gives the same table.
    """
    eff = F.coalesce("modifyTime", "creatTime")
    pick = F.max_by(F.struct("id", "name", "creatTime", "modifyTime"), F.struct(eff, F.col("id")))
    g = rows.where(F.col("name").isNotNull()).groupBy("name").agg(pick.alias("_r"))
    return g.select("name", "_r.id", "_r.creatTime", "_r.modifyTime")


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a latest-by-name table ``current``; keyed by name."""
    cols = ["id", "name", "creatTime", "modifyTime"]
    return latest_by_name(current.select(*cols).unionByName(updates.select(*cols)))


def model_latest_by_name(spark: SparkSession, tables_dir: str, current: str | None = None,
                         target: str | None = None) -> DataFrame:
    """Upsert the model rows into the table of current rows per name at ``current``; return it as written to ``target``."""
    rows = model_rows(spark, tables_dir)
    merged = merge_latest(spark.read.parquet(current), rows) if current else latest_by_name(rows)
    return spark.read.parquet(set_aside(merged, "model_latest", target))


def model_tail_names_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per creation time, the names list once the streaming tail has read every row."""
    from quarry.session import scratch_path
    from quarry.streaming.model_tail import latest_names, tail_model_table

    out_dir = out_dir or scratch_path(spark, "model_tail")
    return latest_names(spark, tail_model_table(spark, table_path(tables_dir, "model_rows"), out_dir))


def model_changelog_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The table the streaming tail appends to: per batch, each creation time it touched with its names so far."""
    from quarry.session import scratch_path
    from quarry.streaming.model_tail import changelog_rows, tail_model_table

    out_dir = out_dir or scratch_path(spark, "model_changelog")
    return changelog_rows(spark, tail_model_table(spark, table_path(tables_dir, "model_rows"), out_dir))
