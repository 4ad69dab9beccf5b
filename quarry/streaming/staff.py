"""Watching a folder of headerless staff files.

Each new file is read once, at most ``files_per_trigger`` per micro-batch, and
parsed like ``quarry.sources.records`` (same trimming, decoding and
rejection).  The file stream source records the files it has seen in the
checkpoint, so after a restart read files are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import records as R


def staff_file_stream(spark: SparkSession, folder: str, out_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Load each staff file under ``folder`` once; return the accepted rows with their file path relative to it."""
    lines = (spark.readStream.format("text").option("maxFilesPerTrigger", files_per_trigger)
             .option("recursiveFileLookup", "true").load(folder))
    base = folder.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("_metadata.file_path"), r"^.*?" + _escape(base), "")
    lines = lines.select(rel.alias("src_file"), "value")
    rows, _ = R.parse_record_lines(lines, keep=("src_file",))
    q = (rows.writeStream.format("parquet").option("path", f"{out_dir}/rows")
         .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    schema = "src_file string, id int, name string, gender string, salary bigint, expenses bigint"
    return spark.read.schema(schema).parquet(f"{out_dir}/rows")


def _escape(text: str) -> str:
    import re

    return re.escape(text)
