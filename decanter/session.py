"""Session settings the jobs are designed for, and the shared work folder.

The operators never change session settings themselves (only writers of partitioned
tables set one, for as long as they write); `build_session` is a
convenience for scripts and tests. On a cluster the same settings belong in the
cluster's Spark configuration.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Adaptive execution re-plans at runtime from measured shuffle sizes:
    # coalesces small partitions and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "decanter", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """The folder that all executors share (``spark.checkpoint.dir``).

    Jobs keep progress, state and intermediate tables below it, so that a lost
    executor or a restarted job finds them again. Where the setting is missing, a
    local session gets a new temporary folder; a cluster must name one.
    """
    context = spark.sparkContext
    directory = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        directory = tempfile.mkdtemp(prefix="decanter-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(directory)
    return directory.rstrip("/")


_stored_here: ContextVar[list[str] | None] = ContextVar("stored_here", default=None)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in the same run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that `stored` makes inside the block when it ends.

    For jobs that write their results before the block ends and run again and again, such as
    the batches of a stream.
    """
    paths: list[str] = []
    before = _stored_here.set(paths)
    try:
        yield
    finally:
        _stored_here.reset(before)
        for path in paths:
            remove_folder(spark, path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This cuts the lineage without tying the rows to an executor, and Spark knows the
    table's real size when it plans later joins.
    """
    path = f"{shared_work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    paths = _stored_here.get()
    if paths is not None:
        paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
