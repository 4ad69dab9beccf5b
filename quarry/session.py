"""Session helpers: building a session, UTC time, and a shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "quarry", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All jobs read and render times in UTC, as the bill and log data are stamped."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present.  Only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "quarry", f"{name}-{uuid.uuid4().hex[:12]}")


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system that Spark can read."""
    files, place = _file_system(spark, path)
    return files.exists(place)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """All paths that match a glob pattern."""
    files, place = _file_system(spark, pattern)
    return [str(found.getPath()) for found in files.globStatus(place) or []]


def is_folder(spark: SparkSession, path: str) -> bool:
    files, place = _file_system(spark, path)
    return files.getFileStatus(place).isDirectory()


def set_aside(rows, name: str, path: str | None = None) -> str:
    """Write rows that a job does not return to ``path``, or to a new folder of the shared one; return where."""
    path = path or scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return path


@contextmanager
def _shuffle_files_dropped(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of frames made in this block as soon as each is worked out."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it with a fresh, short plan.

    The shuffle files behind it are deleted as soon as it is written, so a chain
    of steps never holds more of them than its largest step.
    """
    shared_dir(df.sparkSession)
    with _shuffle_files_dropped(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # a frame takes the setting over when it is made


def keep_round(df):
    """Write ``df`` to the shared folder and read it back, for jobs that join their own results round after round.

    A checkpoint keeps the planner's guess of its size, and a join multiplies the guesses of
    its sides.  Over many rounds they grow to numbers of many megabytes, which the driver has
    to hold.  A table that is read back has the size of its files.
    """
    with _shuffle_files_dropped(df.sparkSession):
        return df.sparkSession.read.schema(df.schema).parquet(set_aside(df.select("*"), "round"))
