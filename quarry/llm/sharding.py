"""Sharding by fixed virtual slots and a versioned slot-to-shard map.

A record's text decides its slot, one of ``SLOTS`` for ever, so equal texts stay
together.  Only the map from slots to shards changes: it is built from the bytes
each slot holds, kept as one table version per edit, and rebalancing moves as
few slots as it can.  Every slot is also cut into ``GRAINS`` by ``doc_id``; the
map keeps the grains of a slot together unless the slot alone outweighs a fair
shard, as a text copied into a third of all records would.

Null texts count as empty.  Rows with a null ``doc_id`` are placed like others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage, scratch_path
from quarry.sources.tables import load

SLOTS = 4096
GRAINS = 16
SHARDS = 8
# Rows are numbered inside a shard in so many runs at once.
RUNS = 512


def sized_records(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, virtual_slot, grain)``; the size is the text's UTF-8 bytes plus one."""
    t = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(t) + 1).cast("long").alias("size"), F.crc32(t).alias("text_crc32"),
        F.pmod(F.xxhash64(t), F.lit(SLOTS)).cast("int").alias("virtual_slot"),
        F.pmod(F.xxhash64("doc_id"), F.lit(GRAINS)).cast("int").alias("grain"))


def slot_bytes(records: DataFrame) -> np.ndarray:
    """Bytes of every grain of every slot: an array of ``SLOTS`` by ``GRAINS``, whatever the input."""
    sums = records.groupBy("virtual_slot", "grain").agg(F.sum("size").alias("bytes")).toPandas()
    out = np.zeros((SLOTS, GRAINS), np.int64)
    out[sums["virtual_slot"], sums["grain"]] = sums["bytes"]
    return out


def balance(held: np.ndarray, shards: int, current: np.ndarray | None = None) -> np.ndarray:
    """The shard of every grain, as an array like ``held``.

    Without a current map, slots go from the largest to the smallest to the
    emptiest shard.  With one, slots leave shards that hold more than a fair
    share, or that no longer exist, until none can give one without falling
    below the fair share; all others stay.
    """
    fair = held.sum() / shards
    split = held.sum(1) > fair
    parts = [(int(held[s].sum()), s, slice(None)) for s in np.flatnonzero(~split)]
    parts += [(int(held[s, g]), s, slice(g, g + 1)) for s in np.flatnonzero(split) for g in range(GRAINS)]
    parts.sort(key=lambda p: (-p[0], p[1], p[2].start or 0))
    out = np.full(held.shape, -1)
    load_of = [0] * shards
    waiting = parts
    if current is not None:
        np.copyto(out, current)
        for size, s, g in parts:
            if 0 <= out[s, g][0] < shards:
                load_of[out[s, g][0]] += size
        waiting = []
        for size, s, g in parts:
            shard = out[s, g][0]
            if not 0 <= shard < shards:
                waiting.append((size, s, g))
            elif size and load_of[shard] - size >= fair:
                load_of[shard] -= size
                waiting.append((size, s, g))
    heap = [(size, shard) for shard, size in enumerate(load_of)]
    heapq.heapify(heap)
    for size, s, g in waiting:
        least, shard = heapq.heappop(heap)
        out[s, g] = shard
        heapq.heappush(heap, (least + max(size, 1), shard))
    return out


def save_map(spark: SparkSession, shard_of: np.ndarray, folder: str, version: int) -> DataFrame:
    """Write one version of the map below ``folder`` and read it back; earlier versions stay."""
    slot, grain = np.indices(shard_of.shape)
    rows = pd.DataFrame({"virtual_slot": slot.ravel(), "grain": grain.ravel(), "shard": shard_of.ravel()}).astype("int32")
    path = f"{folder}/version={version}"
    spark.createDataFrame(rows).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, counted from 0 without gaps.

    The map has ``SLOTS * GRAINS`` rows, so it is broadcast.
    """
    put = records.join(F.broadcast(slot_map), ["virtual_slot", "grain"]).withColumn(
        "run", F.pmod(F.xxhash64("doc_id", F.lit("run")), F.lit(RUNS)))
    runs = put.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("shard", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    own = Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32", "size")
    return put.withColumn("place", F.row_number().over(own) - 1).join(F.broadcast(starts), ["shard", "run"]).withColumn(
        "slot", (F.col("start") + F.col("place")).cast("long")).drop("run", "place", "start")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and the place in it of every document, shards near equal in bytes."""
    records = cut_lineage(sized_records(load(spark, tables_dir, "documents")))
    slot_map = save_map(spark, balance(slot_bytes(records), SHARDS), scratch_path(spark, "slot_map"), 1)
    return place(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
