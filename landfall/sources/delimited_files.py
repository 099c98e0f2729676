"""Reading and writing delimited files whose headers differ from file to file.

Spark's CSV writer takes one schema per write. Cleaned files of one type can each carry
their own header, so they are written as text instead: every value goes through
``to_csv`` (Spark's own CSV writer, so trimming, quoting and escaping are exactly the
writer's) and the values are joined with the separator. Each input file becomes one
partition directory holding a single part file: its header line first, then its records.

All files are written by one distributed job: rows are hash-partitioned by file so a file
never spans two tasks, and sorted within the task so its header comes first.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.delimited import COMMA, MAX_COLUMNS, TAB, has_text, strip_cr
from landfall.operators.delimited import named_headers
from landfall.sources.folders import list_children, quick_listing
from landfall.sources.partitions import write_partitions


def _written(v: Column, sep: str) -> Column:
    return F.when(v.isNull(), F.lit("")).otherwise(F.to_csv(F.struct(v), {"sep": sep}))


def format_line(values: Column, sep: Column) -> Column:
    """One output line from an array of values, in the dialect given per row."""
    def joined(s: str) -> Column:
        return F.array_join(F.transform(values, lambda v: _written(v, s)), s)
    return F.when(sep == COMMA, joined(COMMA)).otherwise(joined(TAB))


def file_lines(hdrs: DataFrame, recs: DataFrame, keys: list[str]) -> DataFrame:
    """Header line (a null ord, which sorts first) and record lines (ord = line_no) of every file.

    ``hdrs`` has ``keys``, version_id, sep and columns; ``recs`` has version_id, line_no and
    fields. The result has ``keys``, file_id (the version id), ord and value.
    """
    first = F.lit(None).cast(recs.schema["line_no"].dataType)
    h = hdrs.select(*keys, "version_id", "sep", first.alias("ord"),
                    format_line(F.col("columns"), F.col("sep")).alias("value"))
    r = (recs.select("version_id", "line_no", "fields")
         .join(hdrs.select(*keys, "version_id", "sep"), "version_id")
         .select(*keys, "version_id", "sep", F.col("line_no").alias("ord"),
                 format_line(F.col("fields"), F.col("sep")).alias("value")))
    return h.unionByName(r).withColumnRenamed("version_id", "file_id").drop("sep")


def write_partitioned(lines: DataFrame, path: str, keys: list[str]) -> None:
    """Write one part file per (keys, file_id) partition, header first.

    A rerun or a redelivered file rewrites its own partition and leaves every other one in place.
    """
    write_partitions(lines, path, [*keys, "file_id"], "ord", "text")


def literal_path(path: str) -> str:
    """A path in which brackets, stars and the like stand for themselves, not for a pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def _decoded(name: Column) -> Column:
    """Undo the %XX escapes of a path or of a partition folder's name."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def file_path() -> Column:
    """The path of the file that a row was read from, as it is written on the storage."""
    return _decoded(F.col("_metadata.file_path"))


def _place() -> Column:
    """Where a row stands in its file. Only rows of one scan compare."""
    return F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))


def read_text_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of files and folders: version_id (the file's path), line_no (its place) and line.

    Only a line feed ends a line; one carriage return before it is dropped.
    """
    with quick_listing(spark):
        text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
                .text([literal_path(p) for p in paths]))
    return text.select(file_path().alias("version_id"), _place().alias("line_no"), strip_cr(F.col("value")).alias("line"))


def read_headers(spark: SparkSession, paths: list[str], sep: str) -> DataFrame:
    """One row per file with text: version_id (its path), sep, header, columns and header_fields."""
    lines = read_text_lines(spark, paths).where(has_text(F.col("line")))
    return named_headers(lines.groupBy("version_id").agg(F.min_by("line", "line_no").alias("header"))
                         .select("version_id", F.lit(sep).alias("sep"), "header"))


def read_records(spark: SparkSession, paths: list[str], hdrs: DataFrame, sep: str) -> DataFrame:
    """The records of files whose headers may all differ: version_id, line_no, columns, fields.

    One scan reads all files by position, as wide as the widest of ``hdrs``
    (:func:`read_headers`); each record is then cut to the columns of its own file.
    """
    width = hdrs.agg(F.max("header_fields")).first()[0] or 0
    # one column more than any header tells whether a record goes on after its last column
    names = [f"c{i}" for i in range(width + 1)]
    with quick_listing(spark):
        found = (spark.read.schema(", ".join(f"{n} string" for n in names))
                 .options(header=True, sep=sep, lineSep="\n", recursiveFileLookup=True, maxColumns=MAX_COLUMNS)
                 .csv([literal_path(p) for p in paths]))
    rows = (found.select(file_path().alias("version_id"), _place().alias("line_no"), F.array(*names).alias("_v"))
            .join(hdrs.select("version_id", "columns", "header_fields"), "version_id"))
    n = F.col("header_fields")
    last = F.get(F.col("_v"), n - 1)
    # the carriage return of a line's end is read as part of its last field
    bare = F.when(F.get(F.col("_v"), n).isNull(), strip_cr(last)).otherwise(last)
    fields = F.concat(F.slice("_v", F.lit(1), n - 1), F.array(F.when(bare != "", bare)))
    return rows.select("version_id", "line_no", "columns", fields.alias("fields"))


def written_partitions(spark: SparkSession, path: str) -> DataFrame:
    """file_id and extension of every partition under ``path``, from the listing of its files alone."""
    if not any(name.startswith("extension=") for name in list_children(spark, path)):
        return spark.createDataFrame([], "file_id string, extension string")
    with quick_listing(spark):
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(literal_path(path)).select("path")
    return found.select(*(_decoded(F.regexp_extract("path", f"/{k}=([^/]*)/", 1)).alias(k)
                          for k in ("file_id", "extension"))).distinct()


def read_partitioned(spark: SparkSession, path: str, seps: dict[str, str]) -> DataFrame:
    """Read what :func:`write_partitioned` wrote by extension back as the CSV reader would.

    ``seps`` gives the separator of every extension. Columns: extension, file_id, columns, fields.
    """
    folders: dict[str, list[str]] = {}
    for name in list_children(spark, path):
        if name.startswith("extension="):
            folders.setdefault(seps[unquote(name.removeprefix("extension="))], []).append(f"{path.rstrip('/')}/{name}")
    out = spark.createDataFrame([], "extension string, file_id string, columns array<string>, fields array<string>")
    for sep, found in folders.items():
        recs = read_records(spark, found, read_headers(spark, found, sep), sep)
        value = {k: _decoded(F.regexp_extract("version_id", f"/{k}=([^/]*)/", 1)) for k in ("extension", "file_id")}
        out = out.union(recs.select(value["extension"], value["file_id"], "columns", "fields"))
    return out
