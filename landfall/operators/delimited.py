"""Delimited files from captured lines: headers, records, cleaning and line-level reports.

Captured objects arrive as one row per physical line (``version_id, object_key, line_no,
line``). A file's header is its first non-empty line; every later non-empty line is one
record, parsed by Spark's CSV parser (:mod:`landfall.functions.delimited`). The headers are
found with one aggregation keyed by ``version_id`` (a few bytes per file after map-side
combine) and stored, one row per file, since their widths decide how lines are parsed. No file
is ever gathered into one task or onto the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.delimited import (
    COMMA, TAB, field_count, has_null, has_text, line_fields, quote_count, safe_column_names, strip_cr, width_class,
)
from landfall.functions.keys import file_extension, folder
from landfall.sources.tables import stored

# key suffixes the default readers take, and their separators
CSV_SUFFIXES = (".csv", ".CSV", ".txt")
TSV_SUFFIXES = (".tsv", ".dat")
NULL_LIKE = ("NULL", "null", "NaN", "n/a", "-")


def dialect_by_suffix(key: Column) -> Column:
    """',' for comma-separated keys, a tab for tab-separated ones, null otherwise."""
    def ends(sfx):
        cond = None
        for s in sfx:
            c = key.endswith(s)
            cond = c if cond is None else cond | c
        return cond
    return F.when(ends(CSV_SUFFIXES), F.lit(COMMA)).when(ends(TSV_SUFFIXES), F.lit(TAB))


def widths_of(rows: DataFrame, size: str) -> list[int]:
    """The width classes among the field counts in column ``size``."""
    return [r[0] for r in rows.where(F.col(size) > 0).select(width_class(F.col(size))).distinct().collect()]


def delimited_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Lines of the files to read, with ``sep`` and the CR-stripped text ``l``.

    Without ``files`` the separator follows the key's suffix; otherwise ``files`` gives
    (version_id, sep) and only those versions are read.
    """
    if files is None:
        out = lines.withColumn("sep", dialect_by_suffix(F.col("object_key"))).where(F.col("sep").isNotNull())
    else:
        out = lines.join(files.select("version_id", "sep"), "version_id")
    return out.withColumn("l", strip_cr(F.col("line")))


def headers(dlines: DataFrame) -> DataFrame:
    """One row per file with a non-empty line: its header line and column names.

    Columns: version_id, bucket, object_key, sep, header_line_no, header, raw_names,
    columns, header_fields.
    """
    # only numbers are aggregated, so no line is sorted
    first = stored(dlines.where(has_text(F.col("line"))).groupBy("version_id").agg(F.min("line_no").alias("line_no")), "first_lines")
    # headers stand at the top of their files: lines below the lowest header need not be moved to join them
    lowest = first.agg(F.max("line_no")).first()[0]
    return named_headers(dlines.where(F.col("line_no") <= F.lit(lowest)).join(first, ["version_id", "line_no"])
                         .select("version_id", "bucket", "object_key", "sep",
                                 F.col("line_no").alias("header_line_no"), F.col("l").alias("header")))


def named_headers(heads: DataFrame) -> DataFrame:
    """Store header lines (``header``, ``sep``) and add raw_names, columns and header_fields."""
    heads = stored(heads.withColumn("header_fields", field_count(F.col("header"), F.col("sep"))), "headers")
    names = line_fields(F.col("header"), F.col("sep"), F.col("header_fields"), widths_of(heads, "header_fields"))
    return heads.withColumn("raw_names", names).withColumn("columns", safe_column_names(F.col("raw_names")))


def file_headers(hdrs: DataFrame) -> DataFrame:
    """One row per header field: ordinal, the field as read and the reader's column name."""
    return (hdrs.select("version_id", "object_key",
                        F.posexplode(F.arrays_zip(F.col("raw_names").alias("raw_name"),
                                                  F.col("columns").alias("column_name"))))
            .select("version_id", "object_key", (F.col("pos") + 1).cast("int").alias("ordinal"),
                    F.col("col.raw_name").alias("raw_name"), F.col("col.column_name").alias("column_name")))


def records(dlines: DataFrame, hdrs: DataFrame) -> DataFrame:
    """Every record of every file: the non-empty lines after its header.

    Columns: version_id, bucket, object_key, sep, line_no, line, l (without a trailing CR),
    fields (fitted to the header), raw_fields, header_fields, columns.
    """
    h = hdrs.select("version_id", "header_line_no", "header_fields", "columns")
    recs = (dlines.where(has_text(F.col("line")))
            .join(h, "version_id")
            .where(F.col("line_no") > F.col("header_line_no")))
    l, sep = F.col("l"), F.col("sep")
    return recs.select("version_id", "bucket", "object_key", "sep", "line_no", "line", "l", "header_fields", "columns",
                       field_count(l, sep).alias("raw_fields"),
                       line_fields(l, sep, F.col("header_fields"), widths_of(hdrs, "header_fields")).alias("fields"))


def scan(lines: DataFrame, files: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(headers, records) of the delimited files among ``lines``."""
    dl = delimited_lines(lines, files)
    h = headers(dl)
    return h, records(dl, h)


def scan_result(lines: DataFrame, sep: str) -> DataFrame:
    """The reader's view of one dialect: version, key, line number, fields, raw field count."""
    _, recs = scan(lines.where(dialect_by_suffix(F.col("object_key")) == sep))
    return recs.select("version_id", "object_key", F.col("line_no").cast("int").alias("line_no"),
                       "fields", F.col("raw_fields").cast("int").alias("raw_fields"))


def drop_null_records(recs: DataFrame) -> DataFrame:
    """The cleaning step: keep a record only when none of its fields is null; repeats are kept.

    A plain filter would be pushed below the tokenising and repeat it; unpacking an array of
    the fields, empty if one is null, tokenises each line once.
    """
    kept = F.explode(F.filter(F.array("fields"), lambda f: ~has_null(f)))
    return recs.withColumn("_kept", kept).withColumn("fields", F.col("_kept")).drop("_kept")


def readable_versions(lines: DataFrame) -> DataFrame:
    """Versions with at least one non-empty line: the files a cleaning job can read."""
    return (lines.where(has_text(F.col("line")))
            .select("version_id").distinct())


# --------------------------------------------------------------------------- line-level reports


def file_quality_report(dlines: DataFrame, recs: DataFrame) -> DataFrame:
    # text can't be aggregated without sorting, so the key is picked from what is left of each file's lines
    per_file = (dlines.groupBy("version_id", "object_key")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count(F.when(F.col("l") == "", 1)).alias("blank_lines"),
                     F.bool_and(F.col("line").endswith("\r")).alias("crlf"))
                .groupBy("version_id")
                .agg(F.first("object_key").alias("object_key"), F.sum("lines").alias("lines"),
                     F.sum("blank_lines").alias("blank_lines"), F.bool_and("crlf").alias("crlf")))
    per_rec = (recs.groupBy("version_id")
               .agg(F.count(F.lit(1)).alias("records"),
                    F.count(F.when(~has_null(F.col("fields")), 1)).alias("kept"),
                    F.count(F.when(F.col("raw_fields") < F.col("header_fields"), 1)).alias("short_records"),
                    F.count(F.when(F.col("raw_fields") > F.col("header_fields"), 1)).alias("wide_records")))
    z = F.lit(0).cast("bigint")
    j = per_file.join(per_rec, "version_id", "left")
    return j.select("version_id", "object_key", "lines", "blank_lines",
                    F.coalesce("records", z).alias("records"), F.coalesce("kept", z).alias("kept"),
                    (F.coalesce("records", z) - F.coalesce("kept", z)).alias("dropped"),
                    F.coalesce("short_records", z).alias("short_records"),
                    F.coalesce("wide_records", z).alias("wide_records"), "crlf")


def quarantined_rows(recs: DataFrame) -> DataFrame:
    """Records cleaning drops, with the raw line, the reason and the null columns."""
    null_cols = F.filter(
        F.transform(F.sequence(F.lit(0), F.col("header_fields") - 1),
                    lambda i: F.when(F.get(F.col("fields"), i).isNull(), F.get(F.col("columns"), i))),
        lambda c: c.isNotNull())
    return (recs.where(has_null(F.col("fields")))
            .select("version_id", F.col("line_no").cast("int").alias("line_no"), "line",
                    F.when(F.col("raw_fields") < F.col("header_fields"), F.lit("too_few_fields"))
                    .otherwise(F.lit("empty_field")).alias("reason"),
                    null_cols.alias("null_columns")))


def truncated_records(recs: DataFrame) -> DataFrame:
    """Records with more fields than their header, and the values the reader discards."""
    wide = stored(recs.where(F.col("raw_fields") > F.col("header_fields")), "wide_records")
    n, size = F.col("header_fields"), F.col("raw_fields")
    values = line_fields(F.col("l"), F.col("sep"), size, widths_of(wide, "raw_fields"))
    return wide.select("version_id", F.col("line_no").cast("int").alias("line_no"),
                       n.cast("int").alias("header_fields"), size.cast("int").alias("raw_fields"),
                       (~has_null(F.col("fields"))).alias("kept"),
                       F.slice(values, n + 1, size - n).alias("extra"))


def cells(recs: DataFrame, keep: tuple[str, ...] = ("version_id", "object_key", "line_no")) -> DataFrame:
    """Records as one row per (record, column): the columns to ``keep``, column_name and value."""
    z = F.arrays_zip(F.col("columns").alias("column_name"), F.col("fields").alias("value"))
    return (recs.select(*keep, F.explode(z).alias("c"))
            .select(*keep, F.col("c.column_name").alias("column_name"), F.col("c.value").alias("value")))


def column_null_profile(recs: DataFrame) -> DataFrame:
    v = F.col("value")
    return (cells(recs).withColumn("extension", file_extension(F.col("object_key")))
            .groupBy("extension", "column_name")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(v.isNull(), 1)).alias("nulls"),
                 F.count(F.when(v.rlike(r"^\s+$"), 1)).alias("blanks"),
                 F.count(F.when(v.isin(*NULL_LIKE), 1)).alias("null_like")))


def header_drift(hdrs: DataFrame, objects: DataFrame) -> DataFrame:
    """Headers each (bucket, folder) has delivered, with when they were first and last seen."""
    obj = objects.select("version_id", "last_modified")
    per = (hdrs.select("version_id", "bucket", folder(F.col("object_key")).alias("folder"), "header")
           .join(obj, "version_id", "left")
           .groupBy("bucket", "folder", "header")
           .agg(F.count(F.lit(1)).alias("files"),
                F.min("last_modified").alias("first_seen"),
                F.max("last_modified").alias("last_seen")))
    w = Window.partitionBy("bucket", "folder")
    return per.withColumn("headers_in_folder", F.count(F.lit(1)).over(w))


def duplicate_lines_within_file(lines: DataFrame) -> DataFrame:
    l = strip_cr(F.col("line"))
    return (lines.where((F.col("line_no") > 1) & (l != ""))
            .groupBy("version_id", l.alias("line"))
            .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line_no"))
            .where(F.col("occurrences") > 1)
            .select("version_id", "line", "occurrences", F.col("first_line_no").cast("int").alias("first_line_no")))


def repeated_header_lines(dlines: DataFrame) -> DataFrame:
    """Later lines equal to a file's line 1 (both without their trailing CR)."""
    first = dlines.where(F.col("line_no") == 1).select("version_id", F.col("l").alias("_h"))
    return (dlines.where(F.col("line_no") > 1).join(first, "version_id")
            .where(F.col("l") == F.col("_h"))
            .select("version_id", F.col("line_no").cast("int").alias("line_no")))


def broken_quoted_records(dlines: DataFrame) -> DataFrame:
    """Lines with an odd number of unescaped quotes, and whether the next line pairs with them."""
    odd = (dlines.where(F.pmod(quote_count(F.col("l")), F.lit(2)) == 1)
           .select("version_id", "line_no"))
    nxt = odd.select("version_id", (F.col("line_no") - 1).alias("line_no"), F.lit(True).alias("_n"))
    return (odd.join(nxt, ["version_id", "line_no"], "left")
            .select("version_id", F.col("line_no").cast("int").alias("line_no"),
                    F.coalesce("_n", F.lit(False)).alias("pairs_with_next")))


def version_line_diff(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Lines added, removed and unchanged by each version of a key against the one before.

    Lines are compared as multisets. Each version's line counts are joined to the counts of
    its predecessor, re-keyed to the successor, on (version, line); no version is ever held
    in one task beside another.
    """
    counts = lines.groupBy("version_id", "line").agg(F.count(F.lit(1)).alias("n"))
    vers = (lines.select("version_id", "bucket", "object_key").distinct()
            .join(objects.select("version_id", "last_modified"), "version_id"))
    w = Window.partitionBy("bucket", "object_key").orderBy("last_modified", "version_id")
    seq = (vers.withColumn("previous_version_id", F.lag("version_id").over(w))
           .withColumn("next_version_id", F.lead("version_id").over(w)))
    cur = counts.join(seq.where(F.col("previous_version_id").isNotNull())
                      .select("version_id"), "version_id")
    prev = (counts.join(seq.where(F.col("next_version_id").isNotNull())
                        .select("version_id", "next_version_id"), "version_id")
            .select(F.col("next_version_id").alias("version_id"), "line", F.col("n").alias("m")))
    j = cur.join(prev, ["version_id", "line"], "full_outer")
    n, m = F.coalesce("n", F.lit(0)), F.coalesce("m", F.lit(0))
    agg = (j.groupBy("version_id")
           .agg(F.sum(F.greatest(n - m, F.lit(0))).alias("lines_added"),
                F.sum(F.greatest(m - n, F.lit(0))).alias("lines_removed"),
                F.sum(F.least(n, m)).alias("unchanged")))
    return (seq.where(F.col("previous_version_id").isNotNull())
            .select("bucket", "object_key", "version_id", "previous_version_id")
            .join(agg, "version_id", "left")
            .select("bucket", "object_key", "version_id", "previous_version_id",
                    F.coalesce("lines_added", F.lit(0)).cast("bigint").alias("lines_added"),
                    F.coalesce("lines_removed", F.lit(0)).cast("bigint").alias("lines_removed"),
                    F.coalesce("unchanged", F.lit(0)).cast("bigint").alias("unchanged")))


def distinct_records(recs: DataFrame, objects: DataFrame) -> DataFrame:
    """One copy of every record, however many files hold it, in whatever order its columns stand.

    ``recs`` has extension, version_id, line_no, columns and fields. The copy kept is that of
    the file stored first; copies are counted per file before they meet.
    """
    stored = objects.select("version_id", "last_modified")
    # where each of the sorted cells stood goes along, so that names and values travel once
    cells = F.array_sort(F.arrays_zip("columns", "fields", F.transform("columns", lambda _, i: i).alias("i")))
    place = F.struct(F.col("last_modified").isNull().alias("unlisted"), "last_modified", "version_id", "line_no",
                     F.col("_sorted.i").alias("i"))
    per_file = (recs.join(stored, "version_id", "left").withColumn("_sorted", cells)
                .withColumn("_cells", F.transform("_sorted", lambda c: F.struct(c["columns"].alias("columns"), c["fields"].alias("fields"))))
                .groupBy("extension", "_cells", "version_id").agg(F.count("*").alias("n"), F.min(place).alias("p")))
    record = F.array_sort(F.arrays_zip(F.col("p.i").alias("i"), F.col("_cells").alias("c")))["c"]
    return (per_file.groupBy("extension", "_cells")
            .agg(F.min("p").alias("p"), F.sum("n").alias("copies"), F.count("*").alias("files"))
            .select("extension", F.col("p.version_id").alias("first_version_id"), F.col("p.line_no").alias("first_line_no"),
                    record["columns"].alias("columns"), record["fields"].alias("fields"), "copies", "files"))


def stored_again(hdrs: DataFrame, objects: DataFrame) -> DataFrame:
    """The readable versions of every key that has several, numbered by time.

    Columns: version_id, bucket, object_key, last_modified, no, next (when the following version was
    stored), columns and same_columns (whether the version before had the same ones).
    """
    key = Window.partitionBy("bucket", "object_key")
    by_time = key.orderBy("last_modified", "version_id")
    return (objects.select("version_id", "bucket", "object_key", "last_modified")
            .join(hdrs.select("version_id", "columns").dropDuplicates(["version_id"]), "version_id")
            .withColumn("_n", F.count("*").over(key)).where("_n > 1").drop("_n")
            .withColumns({"no": F.row_number().over(by_time), "next": F.lead("last_modified").over(by_time),
                          "same_columns": F.lag("columns").over(by_time).eqNullSafe(F.col("columns"))}))


def extract_row_history(recs: DataFrame, hdrs: DataFrame, objects: DataFrame) -> DataFrame:
    """What each row of a repeatedly uploaded extract said, from when until when.

    A row is known by its first field. One result row per run of consecutive versions in which
    a row stays the same; a row that disappears and returns starts a new run. ``recs`` needs no
    records but those of :func:`stored_again`.
    """
    versions = stored_again(hdrs, objects)
    row = ["bucket", "object_key", "row_id"]
    # rows are dealt out before they are compared, so that no task sorts all it has read; the columns'
    # names, which can be longer than the row, are compared once per version
    rows = (recs.select("version_id", "line_no", "fields", F.col("fields")[0].alias("row_id")).where("row_id is not null")
            .join(versions.drop("columns"), "version_id").repartition(*row)
            .groupBy(*row, "no", "version_id", "last_modified", "next", "same_columns")
            .agg(F.max_by("fields", "line_no").alias("fields")))
    w = Window.partitionBy(*row).orderBy("no")
    same = (F.lag("no").over(w) == F.col("no") - 1) & F.col("same_columns") & F.lag("fields").over(w).eqNullSafe(F.col("fields"))
    return (rows.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(w))
            .groupBy(*row, "_run")
            .agg(F.min(F.struct("no", "version_id", "last_modified")).alias("a"),
                 F.max(F.struct("no", "next")).alias("z"), F.first("fields").alias("fields"))
            .select(*row, F.col("a.version_id").alias("from_version_id"), F.col("a.last_modified").alias("valid_from"),
                    F.col("z.next").alias("valid_to"), "fields")
            .join(versions.select(F.col("version_id").alias("from_version_id"), "columns").distinct(), "from_version_id")
            .select(*row, "from_version_id", "valid_from", "valid_to", "columns", "fields"))
