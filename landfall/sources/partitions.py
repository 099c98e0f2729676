"""Tables with a partition per file, however many files there are.

Spark's writer renames every partition on the driver, one after the other, when a job ends. With
one partition per file that takes longer than all other work. On a mounted filesystem each task
therefore puts the files it has written in place itself. Object stores and HDFS keep Spark's writer.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.sources.folders import filesystem

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_UNSAFE = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def partition_folder(key: str, value: str | None) -> str:
    """The folder of a partition, named so that Spark reads the value back."""
    return f"{key}=" + (_UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", value) if value else NO_VALUE)


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Cut sorted batches where a key changes: the keys' values and the rows that have them."""
    for batch in batches:
        start = 0
        for end in sorted({e for k in keys for e in pc.run_end_encode(batch[k]).run_ends.to_pylist()}):
            yield tuple(batch[k][start].as_py() for k in keys), batch.slice(start, end - start).drop_columns(keys)
            start = end


def _save_text(out: BinaryIO, parts: Iterator[pa.RecordBatch]) -> None:
    for rows in parts:
        out.write(b"".join((line or b"") + b"\n" for line in rows["value"].to_pylist()))


def _save_parquet(out: BinaryIO, parts: Iterator[pa.RecordBatch]) -> None:
    first = next(parts)
    with pq.ParquetWriter(out, first.schema) as writer:
        writer.write_batch(first)
        for rows in parts:
            writer.write_batch(rows)


def _write_files(rows: DataFrame, root: str, keys: list[str], name: str,
                 save: Callable[[BinaryIO, Iterator[pa.RecordBatch]], None]) -> None:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, parts in groupby(_runs(batches, keys), itemgetter(0)):
            folder = os.path.join(root, *map(partition_folder, keys, values))
            os.makedirs(folder, exist_ok=True)
            # readers skip names with a dot; a repeated task replaces the file by an equal one
            unfinished = f"{folder}/.{uuid.uuid4().hex}"
            try:
                with open(unfinished, "wb") as out:
                    save(out, map(itemgetter(1), parts))
                os.replace(unfinished, f"{folder}/{name}")
            except BaseException:
                os.remove(unfinished)
                raise
        yield from ()

    rows.mapInArrow(write, "written int").write.format("noop").mode("overwrite").save()


def write_partitions(rows: DataFrame, path: str, keys: list[str], order: str, kind: str) -> None:
    """Write a file per distinct values of the text columns ``keys``, its rows sorted by ``order``.

    ``kind`` is 'parquet', or 'text' for the lines in a column ``value``. A partition written
    again is replaced and every other one stays in place.
    """
    text = kind == "text"
    # an empty key shares the partition of a null one
    rows = rows.withColumns({k: F.nullif(k, F.lit("")) for k in keys}).repartition(*keys).sortWithinPartitions(*keys, order)
    if text:
        rows = rows.select(*keys, "value")
    fs, folder = filesystem(rows.sparkSession, path)
    root = fs.makeQualified(folder)
    if root.toUri().getScheme() != "file":
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).format(kind).save(path)
    elif text:
        _write_files(rows.withColumn("value", F.col("value").cast("binary")), root.toUri().getPath(), keys, "lines.txt", _save_text)
    else:
        _write_files(rows, root.toUri().getPath(), keys, "rows.parquet", _save_parquet)
