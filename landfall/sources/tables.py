"""Parquet readers for the landing area's tables.

Every table lives at ``<folder>/<name>.parquet``. Readers are lazy, so column pruning and
filter pushdown reach the parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from landfall.session import scratch_path

GROUPS_IN_MEMORY = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"

TABLES = (
    "landing_messages", "landing_objects", "object_lines", "job_events",
    "routing_rules", "rule_changes", "catalog_tables", "catalog_columns",
    "output_files", "publishes", "publish_tables",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return it as read back.

    Later steps read these rows instead of computing them again, also after the loss of an executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def unsorted_aggregates(spark: SparkSession) -> Iterator[None]:
    """Tasks keep the sketches of up to 4,096 groups in memory while this is open.

    Otherwise a task that meets more than 128 groups sorts all its remaining rows. A sketch of
    16 KB for each group takes 64 MB at most.
    """
    before = spark.conf.get(GROUPS_IN_MEMORY)
    spark.conf.set(GROUPS_IN_MEMORY, max(int(before), 4096))
    try:
        yield
    finally:
        spark.conf.set(GROUPS_IN_MEMORY, before)
