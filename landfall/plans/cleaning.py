"""The cleaning jobs: read routed files, drop incomplete records, write the rest.

A rule names a job and the job fixes the dialect: ``clean_csv`` reads and writes commas,
``clean_tsv`` tabs. Each routed file version is cleaned once however often it was
announced, all files of a batch in one distributed pass. A file that cannot be read (no
non-empty line: zero-byte, deleted or blank) fails on its own and yields a FAILED run
event; the other files of the batch are still written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.delimited import COMMA, TAB, written_value
from landfall.operators import delimited as dl
from landfall.operators.notifications import with_json
from landfall.operators.routing import ROUTED
from landfall.sources.delimited_files import file_lines, read_partitioned, write_partitioned
from landfall.sources.tables import stored

JOB_SEPARATORS = {"clean_csv": COMMA, "clean_tsv": TAB}


@dataclass(frozen=True)
class Job:
    """What a rule's job does with its files: the separator they have and a change to their records.

    With a separator, ``change`` gets the records as read (version_id, line_no, columns,
    fields); without one, the captured lines (version_id, line_no, line). What it returns is
    written under the file's header, so it decides which records stay and what they say.
    """

    sep: str | None
    change: Callable[[DataFrame], DataFrame]


def json_objects(lines: DataFrame) -> DataFrame:
    """Keep the lines that are one JSON object."""
    return with_json(lines, "line", "_v").where(F.trim("line").startswith("{") & F.col("_v").isNotNull()).drop("_v")


JOBS = {"clean_csv": Job(COMMA, dl.drop_null_records), "clean_tsv": Job(TAB, dl.drop_null_records),
        "load_json": Job(None, json_objects)}


class CleaningError(RuntimeError):
    """A file could not be cleaned."""


def job_separators(spark: SparkSession, jobs: dict[str, str] | None = None) -> DataFrame:
    jobs = jobs or JOB_SEPARATORS
    return spark.createDataFrame(sorted(jobs.items()), "job_name string, sep string")


def cleaning_files(routed: DataFrame, jobs: dict[str, str] | None = None) -> DataFrame:
    """Distinct routed versions of the cleaning jobs, each with its first arrival's extension.

    ``routed`` is route_arrivals with record columns kept. Columns: version_id, job_name,
    extension, object_key (as announced), arrived (received_at, message_id, pos) and sep.
    """
    seps = F.broadcast(job_separators(routed.sparkSession, jobs))
    first = F.min(F.struct("received_at", "message_id", "pos", "extension", "job_name", "object_key"))
    return (routed.where((F.col("decision") == ROUTED) & F.col("version_id").isNotNull())
            .join(seps, "job_name")
            .groupBy("version_id")
            .agg(first.alias("a"))
            .select("version_id", F.col("a.job_name").alias("job_name"),
                    F.col("a.extension").alias("extension"), F.col("a.object_key").alias("object_key"),
                    F.struct("a.received_at", "a.message_id", "a.pos").alias("arrived"))
            .join(seps, "job_name"))


def clean_records(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, kept records) of ``files`` (version_id, sep, ...) read from ``lines``."""
    hdrs, recs = dl.scan(lines, files.select("version_id", "sep"))
    return hdrs, dl.drop_null_records(recs)


def job_result(kept: DataFrame) -> DataFrame:
    return kept.select("version_id", "object_key", F.col("line_no").cast("int").alias("line_no"), "fields")


def isolation(files: DataFrame, hdrs: DataFrame, kept: DataFrame) -> DataFrame:
    """Per routed file: 'failed' when it has no header, else 'succeeded' and its kept count.

    A file has a header exactly when it has a non-empty line, so the headers of the scan
    tell which files a cleaning job can read; no second pass over the lines is needed.
    """
    readable = hdrs.select("version_id").withColumn("_readable", F.lit(True))
    counts = kept.groupBy("version_id").agg(F.count(F.lit(1)).alias("_kept"))
    ok = F.coalesce(F.col("_readable"), F.lit(False))
    return (files.join(readable, "version_id", "left").join(counts, "version_id", "left")
            .select("version_id", "object_key", "job_name",
                    F.when(ok, F.lit("succeeded")).otherwise(F.lit("failed")).alias("status"),
                    F.when(ok, F.coalesce(F.col("_kept"), F.lit(0))).cast("bigint").alias("rows_kept")))


def isolate_failing_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per routed file: 'failed' when it has no non-empty line, else 'succeeded' and its kept count."""
    hdrs, kept = clean_records(lines, files)
    return isolation(files, hdrs, kept)


def run_events(isolation: DataFrame, when: datetime | None = None) -> DataFrame:
    """One job state event per file run, in the shape of the job event stream."""
    when = when or datetime.now(timezone.utc)
    ok = F.col("status") == "succeeded"
    # ids follow from the run, so a repeated run reports the same events again, not new ones
    run = F.sha2(F.concat_ws("/", "job_name", "version_id", F.lit(when.isoformat())), 256)
    detail = F.struct(
        F.col("job_name").alias("jobName"),
        F.concat(F.lit("jr_"), run.substr(1, 32)).alias("jobRunId"),
        F.when(ok, F.lit("SUCCEEDED")).otherwise(F.lit("FAILED")).alias("state"),
        F.when(ok, F.lit("INFO")).otherwise(F.lit("ERROR")).alias("severity"),
        F.when(ok, F.lit("Job run succeeded"))
        .otherwise(F.concat(F.lit("cannot read "), F.col("version_id"))).alias("message"))
    return isolation.select(
        F.concat(F.lit("ev_"), run.substr(33, 32)).alias("event_id"), F.lit(when).cast("timestamp").alias("event_time"),
        F.lit("etl.jobs").alias("source"), F.lit("Job State Change").alias("detail_type"),
        detail.alias("detail"), "version_id")


# --------------------------------------------------------------------------- one file


def clean_file(spark: SparkSession, lines: DataFrame, version_id: str, sep: str, output_path: str) -> DataFrame:
    """The cleaning job's entry point for one landed file.

    Reads the version's lines as the CSV reader does with ``sep``, drops every record with
    a null field and replaces ``output_path`` with the rest, header first, in the same
    dialect. A header-only file writes a header-only output. A file with no non-empty line
    raises :class:`CleaningError` and leaves ``output_path`` untouched.
    """
    files = spark.createDataFrame([(version_id, sep)], "version_id string, sep string")
    hdrs, kept = clean_records(lines, files)
    header = hdrs.select("columns").limit(1).collect()
    if not header:
        raise CleaningError(f"cannot read file version {version_id}: no non-empty line")
    names = header[0]["columns"]
    out = kept.select(*[F.col("fields")[i].alias(n) for i, n in enumerate(names)])
    out.write.mode("overwrite").option("header", True).option("sep", sep).csv(output_path)
    return job_result(kept)


# --------------------------------------------------------------------------- many files


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the stored table.

    Later steps read the stored rows instead of re-tokenising the lines, and a lost
    executor re-reads them instead of recomputing the scan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# the columns' names stand in the headers, once per file: see named_records
STAGED_RECORD_COLUMNS = ["version_id", "object_key", "line_no", "fields"]


def clean_files(lines: DataFrame, files: DataFrame, output_root: str,
                stage_root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Clean a batch of files in one pass and write one partition per file.

    ``files`` has version_id, sep and extension. Output goes to
    ``output_root/extension=<ext>/file_id=<version>/``; rewriting a file replaces only its
    own partition. Returns (headers, kept records).

    With ``stage_root`` the headers and kept records are stored there first, so the lines
    are tokenised once and the written files, the returned records and any counts made
    from them all read the stored rows.
    """
    if stage_root is None:
        hdrs, kept = clean_records(lines, files)
    else:
        files = stage(files, f"{stage_root}/files")
        dlines = dl.delimited_lines(lines, files.select("version_id", "sep"))
        hdrs = stage(dl.headers(dlines), f"{stage_root}/headers")
        kept = stage(dl.drop_null_records(dl.records(dlines, hdrs)).select(*STAGED_RECORD_COLUMNS),
                     f"{stage_root}/kept")
    tagged = hdrs.join(files.select("version_id", "extension"), "version_id")
    write_partitioned(file_lines(tagged, kept, ["extension"]), output_root, ["extension"])
    return hdrs, kept


def named_records(hdrs: DataFrame, kept: DataFrame, files: DataFrame) -> DataFrame:
    """The kept records of :func:`clean_files` with their file's extension and column names."""
    names = hdrs.select("version_id", "columns").dropDuplicates(["version_id"])
    return (kept.select("version_id", "line_no", "fields")
            .join(files.select("version_id", "extension").join(names, "version_id"), "version_id")
            .select("extension", "version_id", F.col("line_no").cast("int").alias("line_no"), "columns", "fields"))


def roundtrip(spark: SparkSession, lines: DataFrame, files: DataFrame, output_root: str) -> DataFrame:
    """Write the cleaned files and read them back: version_id, columns, fields as re-read."""
    files = stored(files, "roundtrip_files")
    clean_files(lines, files, output_root)
    seps = dict(files.select("extension", "sep").distinct().collect())  # one row per output directory
    back = read_partitioned(spark, output_root, seps)
    return back.select(F.col("file_id").alias("version_id"), "columns", "fields")


def clean_until_stable(lines: DataFrame, files: DataFrame) -> DataFrame:
    """How many passes of cleaning, writing and re-reading each file takes until none drops a record.

    Writing trims every value, so a value of white space reads back as null and the second
    pass drops its record. Trimming twice changes nothing, so no later pass can drop more:
    both passes' records are counted in one read.
    """
    _, recs = dl.scan(lines, files.select("version_id", "sep"))
    counts = (recs.select("version_id", (~dl.has_null(F.col("fields"))).alias("first"),
                          (~F.exists("fields", lambda v: written_value(v).isNull())).alias("final"))
              .groupBy("version_id").agg(F.count("*").alias("rows_read"), F.count_if("first").alias("rows_first"),
                                         F.count_if("final").alias("rows_final")))
    of = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("rows_read", "rows_first", "rows_final")}
    passes = 1 + (of["rows_first"] < of["rows_read"]).cast("int") + (of["rows_final"] < of["rows_first"]).cast("int")
    return (files.select("version_id").join(dl.readable_versions(lines), "version_id")
            .join(counts, "version_id", "left")
            .select("version_id", passes.alias("passes"), *(c.alias(n) for n, c in of.items())))


def write_kept(hdrs: DataFrame, kept: DataFrame, output_root: str) -> None:
    """Write the records a job kept, one partition per file under its extension.

    ``hdrs`` has version_id, extension and, for delimited files, sep and columns. A file without
    a kept record still replaces its partition: by its header, or else by a blank line.
    """
    if "columns" in hdrs.columns:
        rows = file_lines(hdrs, kept, ["extension"])
    else:
        rows = (hdrs.join(kept, "version_id", "left")
                .select("extension", F.col("version_id").alias("file_id"), F.col("line_no").alias("ord"),
                        F.coalesce("line", F.lit("")).alias("value")))
    write_partitioned(rows, output_root, ["extension"])


def kept_counts(hdrs: DataFrame, kept: DataFrame) -> DataFrame:
    """version_id and records of every readable file, 0 where nothing was kept."""
    counts = kept.groupBy("version_id").agg(F.count("*").alias("records"))
    return (hdrs.select("version_id").join(counts, "version_id", "left")
            .select("version_id", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def run_named_jobs(lines: DataFrame, routed: DataFrame, output_root: str,
                   jobs: dict[str, Job] | None = None) -> DataFrame:
    """Run the job that each routed file's rule names; version_id, job_name, status and records.

    Every registered job reads all its files in one pass and writes the records it keeps under
    ``output_root``, partitioned by extension and file. A job name that is not registered gives
    'unknown_job', a file without text 'failed'; neither stops the others or touches their output.
    """
    jobs = JOBS if jobs is None else jobs
    runs = stored(routed.where((F.col("decision") == ROUTED) & F.col("version_id").isNotNull())
                  .groupBy("version_id", "job_name").agg(F.min("extension").alias("extension")), "runs")
    counts = runs.select("version_id", "job_name", F.lit(0).cast("bigint").alias("records")).limit(0)
    for name, job in jobs.items():
        files = runs.where(F.col("job_name") == name).select("version_id", "extension")
        if job.sep is None:
            source = (lines.join(files.select("version_id"), "version_id")
                      .select("version_id", "line_no", dl.strip_cr(F.col("line")).alias("line")))
            hdrs = stored(files.join(dl.readable_versions(source), "version_id"), "readable")
        else:
            hdrs, source = dl.scan(lines, files.select("version_id", F.lit(job.sep).alias("sep")))
            hdrs = hdrs.join(files, "version_id")
            source = source.select("version_id", "line_no", "columns", "fields")
        # the columns' names stand in the headers, once per file
        kept = stored(job.change(source).select("version_id", "line_no", "line" if job.sep is None else "fields"), "kept")
        write_kept(hdrs, kept, output_root)
        counts = counts.unionByName(kept_counts(hdrs, kept).withColumn("job_name", F.lit(name)))
    known = F.coalesce(F.col("job_name").isin(*jobs), F.lit(False)) if jobs else F.lit(False)
    status = F.when(~known, "unknown_job").when(F.col("records").isNull(), "failed").otherwise("succeeded")
    return (runs.join(counts, ["version_id", "job_name"], "left")
            .select("version_id", "job_name", status.alias("status"), "records"))
