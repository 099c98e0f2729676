"""Shared steps of the corpus operators: intermediate tables and per-text Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.session import scratch_path

ROWS_AT_ONCE = 256


def stored(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return it as read back.

    Cuts lineage: a later loss of an executor repeats reads of these files, not the work.
    """
    path = scratch_path(df.sparkSession, name)
    (df.write.mode("overwrite").option("compression", codec).option("parquet.compression.codec.zstd.level", 1)
     .parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, keep: Sequence[str], result: str,
              start: Callable[[], Callable[[list[str]], list]], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row with the columns ``result`` computed from its text.

    ``start`` runs once in each task and returns a function that takes a list of texts (a
    null text arrives as an empty one) and returns one Arrow array or list per column of
    ``result`` (a DDL string, fields parted by ", "). Texts pass in small slices, so a task
    holds few at a time. A kept column named like a result is replaced by it.
    """
    names = [field.split()[0] for field in result.split(", ")]
    keep = [c for c in keep if c not in names]
    types = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in keep), result])
    at_text = keep.index(text) if text in keep else len(keep)
    rows = docs.select(*(docs[f"`{c}`"] for c in keep), *([] if text in keep else [docs[text]]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = [t or "" for t in part.column(at_text).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)], *(c if isinstance(c, pa.Array) else pa.array(c)
                                                  for c in compute(texts))], [*keep, *names])

    return rows.mapInArrow(run, schema)
