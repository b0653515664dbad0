"""Session-level helpers: where jobs keep durable intermediate files, and the disk that finished queries hold."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in `spark.checkpoint.dir`.

    On a cluster the folder must be set by the deployment (it has to be visible to all
    executors). Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            # Named only in the session's settings: make DataFrame.checkpoint() use it too.
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    root = tempfile.mkdtemp(prefix="wardstat-")
    sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of job `name`."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session's setting `name` has this value while queries run in here."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark remove the shuffle files of each query run in here as soon as it ends.

    For queries whose result is stored or collected at once: their shuffle files would else stay until
    the driver happens to collect garbage.
    """
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def settled(df: DataFrame) -> DataFrame:
    """`df` computed now and stored below the checkpoint root, in compressed columns.

    For results that a plan reads more than once: Spark would otherwise compute each
    use from the source tables again. The shuffle files behind it are removed at once.
    """
    path = work_folder(df.sparkSession, "settled")
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
