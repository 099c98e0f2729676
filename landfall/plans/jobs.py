"""Runnable batch jobs over a landing area folder.

Each job takes a session and the folder holding the landing tables and returns a
DataFrame; jobs that a data team would schedule (routing, cleaning, publishing) also write
their side outputs (manifests, rejects, cleaned files, alerts) to the folder named by
``output``, or to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.delimited import COMMA, TAB
from landfall.operators import catalog as cat
from landfall.operators import delimited as dl
from landfall.operators import jobs as ev
from landfall.operators import landing
from landfall.operators import notifications as nt
from landfall.operators import routing as rt
from landfall.plans import cleaning
from landfall.plans.area import LandingArea
from landfall.sources.tables import stored, unsorted_aggregates


def _area(spark: SparkSession, folder: str) -> LandingArea:
    return LandingArea(spark, folder)


# --------------------------------------------------------------------------- notifications


def parse_notifications(spark: SparkSession, folder: str) -> DataFrame:
    return nt.parse_notifications(_area(spark, folder).messages)


def unnest_notifications(spark: SparkSession, folder: str) -> DataFrame:
    return _area(spark, folder).arrivals


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    return nt.redelivered_messages(_area(spark, folder).messages)


def stale_first_deliveries(spark: SparkSession, folder: str, horizon: int = 600) -> DataFrame:
    a = _area(spark, folder)
    return nt.stale_first_deliveries(a.messages, a.table("queue_messages"), horizon)


# --------------------------------------------------------------------------- routing


ROUTE_COLUMNS = ["message_id", "pos", "received_at", "bucket", "object_key", "size_bytes",
                 "extension", "size_mb", "job_name", "decision"]


def route_arrivals(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Decide every announced file; write the rejects table and the job manifest."""
    a = _area(spark, folder)
    routed = a.routed
    out = output or a.scratch("route_arrivals")
    rt.rejected_arrivals(routed).write.mode("overwrite").parquet(f"{out}/rejected_arrivals")
    rt.job_manifest(routed).write.mode("overwrite").parquet(f"{out}/job_manifest")
    return routed.select(*ROUTE_COLUMNS)


def rejected_arrivals(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    a = _area(spark, folder)
    out = output or a.scratch("rejected_arrivals")
    rt.rejected_arrivals(a.routed).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def job_manifest(spark: SparkSession, folder: str, uri_prefix: str = "s3://",
                 output_root: str = "cleaned") -> DataFrame:
    return rt.job_manifest(_area(spark, folder).routed, uri_prefix, output_root)


def arrival_decision_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rt.arrival_decision_counts(_area(spark, folder).routed)


def daily_routed_volume(spark: SparkSession, folder: str) -> DataFrame:
    return rt.daily_routed_volume(_area(spark, folder).routed)


def case_variant_extensions(spark: SparkSession, folder: str) -> DataFrame:
    a = _area(spark, folder)
    return rt.case_variant_extensions(a.routed, a.rules)


def last_write_wins(spark: SparkSession, folder: str) -> DataFrame:
    return rt.last_write_wins(_area(spark, folder).routed)


def rules_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Apply later rule writes and persist the resulting rule table (duplicates refused)."""
    a = _area(spark, folder)
    out = output or a.scratch("rules")
    return rt.write_rules(rt.rules_upsert(a.rules, a.rule_changes), out)


def validate_rules(spark: SparkSession, folder: str) -> DataFrame:
    a = _area(spark, folder)
    return rt.validate_rules(a.rules, a.rule_changes)


def route_with_rule_history(spark: SparkSession, folder: str) -> DataFrame:
    a = _area(spark, folder)
    return rt.route_with_rule_history(a.messages, a.rules, a.rule_changes)


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    a = _area(spark, folder)
    return rt.rule_change_impact(rt.route_with_rule_history(a.messages, a.rules, a.rule_changes, keep_record=True))


def skipped_record_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return rt.skipped_record_backfill(_area(spark, folder).routed)


def rule_overlap_by_case(spark: SparkSession, folder: str) -> DataFrame:
    a = _area(spark, folder)
    return rt.rule_overlap_by_case(a.routed, a.current_rules)


def landed_file_status(spark: SparkSession, folder: str) -> DataFrame:
    a = _area(spark, folder)
    history = rt.route_with_rule_history(a.messages, a.rules, a.rule_changes, keep_record=True)
    return landing.landed_file_status(a.objects, history, a.table("output_files"), a.table("publishes"))


def unruled_extension_volume(spark: SparkSession, folder: str) -> DataFrame:
    a = _area(spark, folder)
    return rt.unruled_extension_volume(a.objects, a.rules, a.rule_changes)


def output_partition_audit(spark: SparkSession, folder: str) -> DataFrame:
    a = _area(spark, folder)
    return rt.output_partition_audit(a.routed_now, a.objects, a.table("output_files"))


# --------------------------------------------------------------------------- listing and announcements


def reuploaded_keys(spark: SparkSession, folder: str) -> DataFrame:
    return landing.reuploaded_keys(_area(spark, folder).objects)


def top_prefixes_by_bytes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return landing.top_prefixes_by_bytes(_area(spark, folder).objects, k)


def size_histogram_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return landing.size_histogram_by_type(_area(spark, folder).objects)


def approx_distinct_keys_daily(spark: SparkSession, folder: str) -> DataFrame:
    return landing.approx_distinct_keys_daily(_area(spark, folder).objects)


def notification_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    return landing.notification_delay_stats(_area(spark, folder).arrivals)


def late_notifications(spark: SparkSession, folder: str, threshold: int = 3600) -> DataFrame:
    return landing.late_notifications(_area(spark, folder).arrivals, threshold)


def hourly_arrivals_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return landing.hourly_arrivals_by_bucket(_area(spark, folder).arrivals)


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return landing.approx_delay_quantiles(_area(spark, folder).arrivals)


def upload_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return landing.upload_bursts(_area(spark, folder).arrivals)


def notification_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    a = _area(spark, folder)
    return landing.notification_reconciliation(a.arrivals, a.objects)


# --------------------------------------------------------------------------- captured files


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return dl.scan_result(_area(spark, folder).lines, COMMA)


def tsv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return dl.scan_result(_area(spark, folder).lines, TAB)


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    return dl.file_headers(_area(spark, folder).scanned[0])


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    a = _area(spark, folder)
    return dl.file_quality_report(dl.delimited_lines(a.lines), a.scanned[1])


def quarantined_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Records cleaning drops, written as a quarantine table and returned from it."""
    a = _area(spark, folder)
    out = output or a.scratch("quarantine")
    dl.quarantined_rows(a.scanned[1]).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def truncated_records(spark: SparkSession, folder: str) -> DataFrame:
    return dl.truncated_records(_area(spark, folder).scanned[1])


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return dl.column_null_profile(_area(spark, folder).scanned[1])


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    a = _area(spark, folder)
    return dl.header_drift(a.scanned[0], a.objects)


def version_line_diff(spark: SparkSession, folder: str) -> DataFrame:
    a = _area(spark, folder)
    return dl.version_line_diff(a.lines, a.objects)


def duplicate_lines_within_file(spark: SparkSession, folder: str) -> DataFrame:
    return dl.duplicate_lines_within_file(_area(spark, folder).lines)


def repeated_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    return dl.repeated_header_lines(dl.delimited_lines(_area(spark, folder).lines))


def broken_quoted_records(spark: SparkSession, folder: str) -> DataFrame:
    return dl.broken_quoted_records(dl.delimited_lines(_area(spark, folder).lines))


# --------------------------------------------------------------------------- cleaning jobs


def clean_file(spark: SparkSession, folder: str, version_id: str | None = None, sep: str = COMMA,
               output: str | None = None) -> DataFrame:
    """The cleaning job's entry point: drop one landed file's records that lack a value, write the rest.

    ``output`` is replaced by the kept records under their header, in the dialect given by
    ``sep``. A file without text raises :class:`~landfall.plans.cleaning.CleaningError` and
    leaves ``output`` as it was. Without ``version_id`` every captured delimited file is
    cleaned, in the dialect of its key's suffix and to a partition of its own; files without
    text give no rows.
    """
    a = _area(spark, folder)
    out = output or a.scratch("clean_file")
    if version_id is not None:
        return cleaning.clean_file(spark, a.lines, version_id, sep, out).drop("object_key")
    files = (dl.delimited_lines(a.lines).select("version_id", "sep", "object_key").distinct()
             .withColumn("extension", F.substring_index("object_key", ".", -1)))
    _, kept = cleaning.clean_files(a.lines, files, out, a.scratch("clean_file_stage"))
    return cleaning.job_result(kept).drop("object_key")


def _clean_job(spark: SparkSession, folder: str, job: str, output: str | None) -> DataFrame:
    a = _area(spark, folder)
    files = a.cleaning_files.where(F.col("job_name") == job)
    out = output or a.scratch(job)
    hdrs, kept = cleaning.clean_files(a.lines, files, f"{out}/data", f"{out}/stage")
    files = spark.read.parquet(f"{out}/stage/files")
    cleaning.run_events(cleaning.isolation(files, hdrs, kept)).write.mode("append").parquet(f"{out}/events")
    return cleaning.job_result(kept)


def clean_csv_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return _clean_job(spark, folder, "clean_csv", output)


def clean_tsv_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return _clean_job(spark, folder, "clean_tsv", output)


def isolate_failing_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Per routed file, whether it fails on its own; failure events are written per failed file."""
    a = _area(spark, folder)
    iso = cleaning.isolate_failing_files(a.lines, a.cleaning_files)
    out = output or a.scratch("isolate")
    iso.write.mode("overwrite").parquet(f"{out}/status")
    res = spark.read.parquet(f"{out}/status")
    cleaning.run_events(res).write.mode("append").parquet(f"{out}/events")
    return res


def cleaned_output_all(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every routed file's kept records, one partition per file under its extension."""
    a = _area(spark, folder)
    out = output or a.scratch("cleaned_all")
    stage = a.scratch("cleaned_all_stage")
    hdrs, kept = cleaning.clean_files(a.lines, a.cleaning_files, out, stage)
    return cleaning.named_records(hdrs, kept, spark.read.parquet(f"{stage}/files"))


def cleaned_table_merge(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge every routed file's kept records into one table per extension, matched by column name.

    Tables and their column order stay under ``output``, where later runs add to them; each
    file's run is reported in ``output/events``.
    """
    from landfall.plans.merge import merge_tables
    a = _area(spark, folder)
    out = output or a.scratch("merged")
    files = stored(a.cleaning_files, "merge_files")
    hdrs, kept = cleaning.clean_records(a.lines, files)
    kept = stored(kept, "merge_kept")
    cleaning.run_events(cleaning.isolation(files, hdrs, kept)).write.mode("append").parquet(f"{out}/events")
    return merge_tables(kept, hdrs.join(files.select("version_id", "extension", "arrived"), "version_id"), out)


def merged_table_compaction(spark: SparkSession, folder: str, output: str | None = None,
                            database: str = "merged_tables") -> DataFrame:
    """Merge every routed file as :func:`cleaned_table_merge` does, then compact and register the tables.

    Returns all rows that the registered tables have, with those of earlier runs in ``output``.
    """
    from landfall.plans.merge import compact_tables
    out = output or _area(spark, folder).scratch("merged")
    cleaned_table_merge(spark, folder, out)
    return compact_tables(spark, out, database)


def cleaned_cells_long(spark: SparkSession, folder: str) -> DataFrame:
    a = _area(spark, folder)
    _, kept = a.cleaned
    return dl.cells(kept).select("version_id", F.col("line_no").cast("int").alias("line_no"),
                                 "column_name", "value")


def approx_distinct_values_per_column(spark: SparkSession, folder: str) -> DataFrame:
    c = dl.cells(_area(spark, folder).cleaned_tagged(), ("extension",))
    with unsorted_aggregates(spark):
        return stored(c.groupBy("extension", "column_name")
                      .agg(F.count(F.lit(1)).alias("cells"),
                           F.hll_sketch_estimate(F.hll_sketch_agg("value", 14)).cast("double").alias("distinct_values")),
                      "distinct_values")


def _sink_roundtrip(spark: SparkSession, folder: str, job: str, output: str | None) -> DataFrame:
    a = _area(spark, folder)
    files = a.cleaning_files.where(F.col("job_name") == job)
    out = output or a.scratch(f"{job}_sink")
    back = cleaning.roundtrip(spark, a.lines, files, out)
    return back.select("version_id", "fields")


def csv_sink_roundtrip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return _sink_roundtrip(spark, folder, "clean_csv", output)


def tsv_sink_roundtrip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return _sink_roundtrip(spark, folder, "clean_tsv", output)


def clean_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    a = _area(spark, folder)
    return cleaning.clean_until_stable(a.lines, a.cleaning_files)


def _clean_backlog(a: LandingArea, routed: DataFrame, output: str) -> DataFrame:
    """Clean the files of ``routed`` arrivals to partitions of their own and report every run."""
    stage = a.scratch("backlog_stage")
    hdrs, kept = cleaning.clean_files(a.lines, cleaning.cleaning_files(routed), output, stage)
    files = a.spark.read.parquet(f"{stage}/files")
    cleaning.run_events(cleaning.isolation(files, hdrs, kept)).write.mode("append").parquet(f"{output}_events")
    return cleaning.named_records(hdrs, kept, files)


def clean_new_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean only the routed files that have no output yet in their directory; earlier output stays.

    Finished files are those of ``output_files`` and, on a rerun, the partitions in ``output``.
    """
    from landfall.sources.delimited_files import written_partitions
    a = _area(spark, folder)
    out = output or a.scratch("new_files")
    done = (a.table("output_files").select("version_id", F.col("output_dir").alias("extension"))
            .union(written_partitions(spark, out)))
    return _clean_backlog(a, a.routed_now.join(done, ["version_id", "extension"], "left_anti"), out)


def reprocess_rejected_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean the files that the rules of their day turned away but today's rules admit."""
    a = _area(spark, folder)
    history = rt.route_with_rule_history(a.messages, a.rules, a.rule_changes, keep_record=True)
    before = history.where(F.col("decision") == rt.ROUTED).select("version_id")
    return _clean_backlog(a, a.routed_now.join(before, "version_id", "left_anti"), output or a.scratch("reprocessed"))


def run_named_jobs(spark: SparkSession, folder: str, output: str | None = None,
                   jobs: dict[str, cleaning.Job] | None = None) -> DataFrame:
    """Run whatever registered job each file's current rule names, and tell how each run went."""
    a = _area(spark, folder)
    return cleaning.run_named_jobs(a.lines, a.routed_now, output or a.scratch("named_jobs"), jobs)


def redrive_dead_letters(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Handle the messages again that the queue gave up on, by the current rules.

    One row per arrival, with what became of it; a dead letter without a stored body gives 'no_body'.
    """
    a = _area(spark, folder)
    dead = a.table("queue_messages").where("dead_lettered_at is not null").select("message_id")
    routed = stored(rt.route_arrivals(a.messages.join(dead, "message_id", "left_semi"), a.current_rules,
                                      keep_record=True), "redriven")
    runs = cleaning.run_named_jobs(a.lines, routed, output or a.scratch("redriven_output"))
    started = F.col("decision") == rt.ROUTED
    status = (F.when(F.col("decision").isNull(), "no_body").when(~started, F.col("decision"))
              .otherwise(F.coalesce("_status", F.lit("failed"))))
    # a job name can be null, for a rule that names none
    ran = runs.select(F.col("version_id").alias("_version"), F.col("job_name").alias("_job"),
                      F.col("status").alias("_status"), "records")
    return (dead.join(routed, "message_id", "left")
            .join(ran, started & (F.col("version_id") == F.col("_version")) & F.col("job_name").eqNullSafe(F.col("_job")),
                  "left")
            .select("message_id", "pos", "version_id", "job_name", status.alias("status"), "records"))


def distinct_cleaned_records(spark: SparkSession, folder: str) -> DataFrame:
    return dl.distinct_records(cleaned_output_all(spark, folder), _area(spark, folder).objects)


def extract_row_history(spark: SparkSession, folder: str) -> DataFrame:
    a = _area(spark, folder)
    lines = dl.delimited_lines(a.lines)
    hdrs = dl.headers(lines)
    # files stored once have no history, so their lines aren't parsed
    again = stored(dl.stored_again(hdrs, a.objects).select("version_id").distinct(), "stored_again")
    hdrs = hdrs.join(again, "version_id", "left_semi")
    return dl.extract_row_history(dl.records(lines, hdrs), hdrs, a.objects)


# --------------------------------------------------------------------------- job events


def job_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return ev.job_outcomes(_area(spark, folder).events)


def failure_alerts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Alerts for failed cleaning runs, appended to an alerts table (new event ids only)."""
    a = _area(spark, folder)
    out = output or a.scratch("alerts")
    alerts = ev.failure_alerts(a.events)
    from landfall.streaming.sinks import append_new_keys
    append_new_keys(spark, alerts, out, ["event_id"])
    return spark.read.parquet(out)


def final_state_per_run(spark: SparkSession, folder: str) -> DataFrame:
    return ev.final_state_per_run(_area(spark, folder).events)


def duplicate_job_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.duplicate_job_events(_area(spark, folder).events)


def run_outcomes_daily(spark: SparkSession, folder: str) -> DataFrame:
    return ev.run_outcomes_daily(ev.job_outcomes(_area(spark, folder).events))


def job_failure_rate_rolling(spark: SparkSession, folder: str) -> DataFrame:
    return ev.job_failure_rate_rolling(run_outcomes_daily(spark, folder))


# --------------------------------------------------------------------------- catalog


def latest_table(spark: SparkSession, folder: str) -> DataFrame:
    return cat.latest_table(_area(spark, folder).catalog_tables)


def view_target_health(spark: SparkSession, folder: str) -> DataFrame:
    a = _area(spark, folder)
    return cat.view_target_health(a.table("publishes"), a.table("publish_tables"))


# --------------------------------------------------------------------------- latest output and publish


def _physical_root(a: LandingArea, output_root: str, name: str) -> str:
    """Where ``output_root`` lives: itself when absolute or a URI, else a fresh run folder."""
    if output_root.startswith("/") or "://" in output_root:
        return output_root
    return f"{a.scratch(name)}/{output_root}"


def latest_outputs(a: LandingArea, output_root: str):
    """Write each extension's newest readable routed file: the files, their records, their directories."""
    from landfall.plans import publish as pb
    files, recs = pb.latest_records(a.routed, a.lines)
    stage = a.scratch("latest_stage")
    files = cleaning.stage(files, f"{stage}/files")
    # stored by extension, so each directory is written from its own records and no line is read again
    recs.write.partitionBy("extension").parquet(f"{stage}/records")
    recs = a.spark.read.schema(recs.schema).parquet(f"{stage}/records").select(*recs.columns)
    dirs = pb.write_latest_outputs(files, recs, output_root, _physical_root(a, output_root, "latest"))
    return files, recs, dirs


def cleaned_output_latest(spark: SparkSession, folder: str, output_root: str = "cleaned") -> DataFrame:
    """Write each extension's newest readable routed file to ``output_root/<extension>``.

    Returns the kept records of those files, one row per record.
    """
    _, recs, _ = latest_outputs(_area(spark, folder), output_root)
    return recs


def discover_tables(spark: SparkSession, folder: str, output_root: str = "cleaned",
                    database: str = "landing_catalog") -> DataFrame:
    """Crawl the latest output and register one external table per directory."""
    from landfall.plans import publish as pb
    _, _, dirs = latest_outputs(_area(spark, folder), output_root)
    found = pb.discover_tables(spark, dirs)
    pb.register_tables(spark, database, dirs)
    return found


def infer_table_schema(spark: SparkSession, folder: str, output_root: str = "cleaned") -> DataFrame:
    """Columns and types of each directory of the latest output, from its written files."""
    from landfall.plans import publish as pb
    _, _, dirs = latest_outputs(_area(spark, folder), output_root)
    return pb.infer_table_schema(spark, dirs)


def _catalogued(a: LandingArea, catalog: str, name: str) -> DataFrame:
    """A catalog table as the last crawl left it under ``catalog``, or else as the folder has it."""
    from landfall.streaming.sinks import list_children, read_latest_snapshot
    first = a.table(f"catalog_{name}")
    if not list_children(a.spark, f"{catalog}/{name}"):
        return first
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in first.schema)
    return read_latest_snapshot(a.spark, f"{catalog}/{name}", schema)


def _store_catalogued(a: LandingArea, catalog: str, name: str, rows: DataFrame) -> None:
    from landfall.streaming.sinks import list_children, write_snapshot
    write_snapshot(rows, f"{catalog}/{name}", len(list_children(a.spark, f"{catalog}/{name}")))


def schema_changes(spark: SparkSession, folder: str, output_root: str = "cleaned",
                   database: str = "landing_catalog", catalog: str | None = None) -> DataFrame:
    """Column differences between the catalog and a re-crawl.

    The columns found replace the catalogued ones under ``catalog``, so a second crawl of the
    same output reports nothing.
    """
    from landfall.plans import publish as pb
    a = _area(spark, folder)
    catalog = catalog or a.scratch("catalog")
    _, _, dirs = latest_outputs(a, output_root)
    old, new = _catalogued(a, catalog, "columns"), pb.infer_table_schema(spark, dirs)
    changes = cleaning.stage(cat.schema_changes(old, new), a.scratch("schema_changes"))
    pb.register_tables(spark, database, dirs)
    _store_catalogued(a, catalog, "columns", cat.replaced_columns(old, new))
    return changes


def deprecate_missing_tables(spark: SparkSession, folder: str, output_root: str = "cleaned",
                             catalog: str | None = None) -> DataFrame:
    """Mark tables without a data directory as deprecated in the catalog under ``catalog``.

    No table is dropped, and one whose data returns is live again.
    """
    from landfall.plans import publish as pb
    a = _area(spark, folder)
    catalog = catalog or a.scratch("catalog")
    _, _, dirs = latest_outputs(a, output_root)
    old = _catalogued(a, catalog, "tables")
    marks = cleaning.stage(cat.deprecate_missing(old, pb.discover_tables(spark, dirs)), a.scratch("deprecations"))
    marked = (old.drop("deprecated").join(marks.select("table_name", "deprecated"), "table_name")
              .select(*old.columns))
    _store_catalogued(a, catalog, "tables", marked)
    return marks


def publish_on_success(spark: SparkSession, folder: str, output_root: str = "cleaned",
                       database: str = "landing_catalog") -> DataFrame:
    """Publish once for all successful cleaning runs; returns the resulting catalog state."""
    from landfall.plans import publish as pb
    a = _area(spark, folder)
    when = pb.success_time(a.events)
    if when is None:
        return pb.unpublished_state(a.catalog_tables)
    _, _, dirs = latest_outputs(a, output_root)
    return pb.publish(spark, database, a.catalog_tables, a.catalog_columns, dirs, when,
                      output_root, a.scratch("catalog_state"))


def published_view_rows(spark: SparkSession, folder: str, output_root: str = "cleaned",
                        database: str = "landing_catalog") -> DataFrame:
    """Every row and column of the published view, or no row when nothing was published."""
    from landfall.plans import publish as pb
    state = publish_on_success(spark, folder, output_root, database)
    target = state.where("view_target").select("table_name").collect()
    if not target:
        return spark.createDataFrame([], "table_name string, columns array<string>, fields array<string>")
    return pb.view_rows(spark, database, target[0]["table_name"])


def ingest_end_to_end(spark: SparkSession, folder: str, output_root: str = "cleaned",
                      database: str = "landing_catalog", output: str | None = None) -> DataFrame:
    """The whole flow: route, clean, report rejects and failures, publish, read the view.

    Side tables under ``output``: ``rejected_arrivals``, ``run_events`` (one state event
    per cleaned file), ``alerts`` (one per failed run, from the event table and these runs)
    and ``catalog_state``. Returns the published view's rows.
    """
    from landfall.plans import publish as pb
    from landfall.streaming.sinks import append_new_keys
    a = _area(spark, folder)
    out = output or a.scratch("ingest")
    routed = a.routed
    rt.rejected_arrivals(routed).write.mode("overwrite").parquet(f"{out}/rejected_arrivals")
    _, _, dirs = latest_outputs(a, output_root)
    run_at = routed.agg(F.max("received_at").alias("t")).collect()[0]["t"]
    iso = cleaning.isolate_failing_files(a.lines, a.cleaning_files)
    cleaning.run_events(iso, run_at).drop("version_id").write.mode("overwrite").parquet(f"{out}/run_events")
    events = a.events.unionByName(spark.read.parquet(f"{out}/run_events"))
    append_new_keys(spark, ev.failure_alerts(events), f"{out}/alerts", ["event_id"])
    when = pb.success_time(events)
    if when is None or not dirs:
        return spark.createDataFrame([], "table_name string, columns array<string>, fields array<string>")
    state = pb.publish(spark, database, a.catalog_tables, a.catalog_columns, dirs, when,
                       output_root, f"{out}/catalog_state")
    target = state.where("view_target").select("table_name").collect()[0]["table_name"]
    return pb.view_rows(spark, database, target)
