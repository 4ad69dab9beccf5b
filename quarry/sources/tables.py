"""Loading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (one Parquet file or folder per table)."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's default parallelism when the scan gives fewer tasks.

    A table stored in a few large row groups is read by a few tasks; per-row
    work on it (parsing, per-document operators) then uses only those cores.
    On inputs already split into at least as many partitions as cores, the
    plan is left alone and no shuffle is added.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to partitions (Spark Connect) keep the plan as it is.
        return df
    return df.repartition(cores) if parts < cores else df
