"""What lies in a folder, on whichever filesystem its path names."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop filesystem that holds ``path``, and the path as it names it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


@contextmanager
def quick_listing(spark: SparkSession) -> Iterator[None]:
    """Spark lists folders and files in a few tasks per core while this is open.

    Otherwise it starts a task per path, up to 10,000, which takes far longer than the listing.
    Readers list their files when they are made, tables when they are created.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a committed table (a folder with a ``_SUCCESS`` marker) is at ``path``."""
    fs, hpath = filesystem(spark, path.rstrip("/") + "/_SUCCESS")
    return fs.exists(hpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))
