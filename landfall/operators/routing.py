"""Routing: rule tables, arrival decisions, job requests and their reports.

A file is routed by the rule whose ``file_type`` equals its extension exactly; the rule's
inclusive MiB range admits or rejects it. Over a table of arrivals this is one equi-join
with a range residual against a small dimension, so the rule side is broadcast once its
row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.keys import file_extension, input_path, output_path, size_mb
from landfall.functions.timeutil import utc_date
from landfall.operators.notifications import ARRIVAL_FIELD_CTES_SQL, VALID, body_arrivals

ROUTED = "routed"
NO_RULE = "no_rule"
INVALID_RULE = "invalid_rule"
OUT_OF_BOUNDS = "out_of_bounds"
MISSING_FIELD = "missing_field"

# the most rule rows we are willing to ship to every executor
MAX_BROADCAST_RULES = 100_000

RULE_COLUMNS = ("file_type", "min_size_mb", "max_size_mb", "job_name")


# Reference SQL (DuckDB, tables registered as views under their names) stating what the
# router decides for every announced file; the tests compare route_arrivals with it.
_ROUTE_DECISIONS_SQL = ARRIVAL_FIELD_CTES_SQL + """, decided AS (
    SELECT f.*, regexp_extract(f.object_key, '[^.]*$') AS extension,
           f.size_bytes / 1048576.0 AS size_mb
    FROM fields f
)
SELECT d.message_id, d.pos, d.received_at, d.bucket, d.object_key, d.size_bytes, d.extension,
       d.size_mb, r.job_name,
       CASE WHEN d.bucket IS NULL OR d.object_key IS NULL OR d.size_bytes IS NULL THEN 'missing_field'
            WHEN r.file_type IS NULL THEN 'no_rule'
            WHEN r.min_size_mb IS NULL OR r.max_size_mb IS NULL THEN 'invalid_rule'
            WHEN d.size_mb BETWEEN r.min_size_mb AND r.max_size_mb THEN 'routed'
            ELSE 'out_of_bounds' END AS decision,
       r.min_size_mb, r.max_size_mb
FROM decided d LEFT JOIN routing_rules r ON r.file_type = d.extension
UNION ALL
SELECT message_id, CAST(NULL AS INTEGER), received_at, NULL, NULL, CAST(NULL AS BIGINT), NULL,
       CAST(NULL AS DOUBLE), NULL, status, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM judged
WHERE status <> 'valid'
"""

ROUTE_ARRIVALS_SQL = f"""
SELECT message_id, pos, received_at, bucket, object_key, size_bytes, extension, size_mb,
       job_name, decision
FROM ({_ROUTE_DECISIONS_SQL}) d
"""

REJECTED_ARRIVALS_SQL = f"""
SELECT message_id, pos, received_at, bucket, object_key, size_bytes, extension, decision,
       CASE WHEN decision IN ('out_of_bounds', 'invalid_rule') THEN min_size_mb END AS min_size_mb,
       CASE WHEN decision IN ('out_of_bounds', 'invalid_rule') THEN max_size_mb END AS max_size_mb
FROM ({_ROUTE_DECISIONS_SQL}) d
WHERE decision <> 'routed'
"""

JOB_MANIFEST_SQL = f"""
SELECT message_id, pos, job_name, 's3://' || bucket || '/' || object_key AS input_path,
       'cleaned/' || extension AS output_path, size_mb AS file_size, extension AS file_extension
FROM ({_ROUTE_DECISIONS_SQL}) d
WHERE decision = 'routed'
"""


ARRIVAL_DECISION_COUNTS_SQL = f"""
SELECT extension, decision, count(*) AS arrivals, coalesce(sum(size_mb), 0) AS mib
FROM ({ROUTE_ARRIVALS_SQL}) a
GROUP BY extension, decision
"""

DAILY_ROUTED_VOLUME_SQL = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, job_name,
       count(*) AS files, sum(size_mb) AS mib,
       count(DISTINCT (bucket, object_key)) AS distinct_objects
FROM ({ROUTE_ARRIVALS_SQL}) a
WHERE decision = 'routed'
GROUP BY 1, 2
"""


class DuplicateRuleError(ValueError):
    """A rule table would hold two rules for one file_type."""


def broadcast_dimension(df: DataFrame, max_rows: int = MAX_BROADCAST_RULES) -> DataFrame:
    """Broadcast a dimension only after checking its size; otherwise leave the join to the planner."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def assert_unique_rules(rules: DataFrame) -> DataFrame:
    """Refuse a rule table with two rows for one file_type (they would multiply the join)."""
    dup = rules.groupBy("file_type").count().where(F.col("count") > 1).limit(5).collect()
    if dup:
        raise DuplicateRuleError(f"duplicate rules for file types {[r.file_type for r in dup]}")
    return rules


# --------------------------------------------------------------------------- rules


def rules_upsert(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply later writes to seeded rules: the last change per file_type wins.

    Changes are ordered by (changed_at, change_id). A 'put' replaces the whole rule, null
    fields included; a 'delete' removes it. ``last_change_id`` names the put that set a
    rule, null for an unchanged seed rule.
    """
    last = (changes.groupBy("file_type")
            .agg(F.max(F.struct("changed_at", "change_id", "op", "min_size_mb", "max_size_mb",
                                "job_name")).alias("c")))
    seeds = rules.select(*RULE_COLUMNS)
    joined = seeds.join(last, "file_type", "full_outer")
    changed = F.col("c").isNotNull()
    out = (joined
           .where(~changed | (F.col("c.op") == "put"))
           .select("file_type",
                   F.when(changed, F.col("c.min_size_mb")).otherwise(F.col("min_size_mb")).alias("min_size_mb"),
                   F.when(changed, F.col("c.max_size_mb")).otherwise(F.col("max_size_mb")).alias("max_size_mb"),
                   F.when(changed, F.col("c.job_name")).otherwise(F.col("job_name")).alias("job_name"),
                   F.when(changed, F.col("c.change_id")).alias("last_change_id")))
    return out


def write_rules(rules: DataFrame, path: str) -> DataFrame:
    """Persist a rule table after refusing duplicate file types."""
    assert_unique_rules(rules)
    rules.write.mode("overwrite").parquet(path)
    return rules.sparkSession.read.parquet(path)


def validate_rules(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per rule version and problem; seed versions have a null change_id."""
    seed_counts = rules.groupBy("file_type").agg(F.count(F.lit(1)).alias("_n"))
    seeds = (rules.join(seed_counts, "file_type")
             .select("file_type", F.lit(None).cast("bigint").alias("change_id"),
                     "min_size_mb", "max_size_mb", "job_name", (F.col("_n") > 1).alias("_dup")))
    puts = (changes.where(F.col("op") == "put")
            .select("file_type", "change_id", "min_size_mb", "max_size_mb", "job_name",
                    F.lit(False).alias("_dup")))
    versions = seeds.unionByName(puts)
    lo, hi = F.col("min_size_mb"), F.col("max_size_mb")
    problems = F.array(
        F.when(lo.isNull() | hi.isNull(), F.lit("null_bound")),
        F.when(lo.isNotNull() & hi.isNotNull() & (lo > hi), F.lit("min_above_max")),
        F.when((lo < 0) | (hi < 0), F.lit("negative_bound")),
        F.when(F.col("job_name").isNull(), F.lit("null_job")),
        F.when(F.col("_dup"), F.lit("duplicate_type")))
    return (versions.select("file_type", "change_id", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull())
            .distinct())


def rule_versions(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state a rule passes through, as validity intervals [valid_from, valid_to).

    The seed rule holds from the beginning of time until the first change of its type;
    each change holds until the next one. Deletes are intervals with no rule.
    Columns: file_type, valid_from, valid_to (null = open), has_rule, min_size_mb,
    max_size_mb, job_name, rule_change_id.
    """
    seeds = rules.select(*RULE_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"),
                         F.lit(None).cast("bigint").alias("rule_change_id"),
                         F.lit(-1).cast("bigint").alias("_order"),
                         F.lit(True).alias("has_rule"))
    ch = changes.select("file_type", "min_size_mb", "max_size_mb", "job_name",
                        F.col("changed_at").alias("valid_from"),
                        F.when(F.col("op") == "put", F.col("change_id")).alias("rule_change_id"),
                        F.col("change_id").alias("_order"),
                        (F.col("op") == "put").alias("has_rule"))
    allv = seeds.unionByName(ch)
    w = Window.partitionBy("file_type").orderBy(F.col("valid_from").asc_nulls_first(), "_order")
    return (allv.withColumn("valid_to", F.lead("valid_from").over(w))
            .drop("_order"))


# --------------------------------------------------------------------------- routing


def _decision(rule_present: Column) -> Column:
    lo, hi, mb = F.col("min_size_mb"), F.col("max_size_mb"), F.col("size_mb")
    return (F.when(F.col("status") != VALID, F.col("status"))
            .when(F.col("bucket").isNull() | F.col("object_key").isNull()
                  | F.col("size_bytes").isNull(), F.lit(MISSING_FIELD))
            .when(~rule_present, F.lit(NO_RULE))
            .when(lo.isNull() | hi.isNull(), F.lit(INVALID_RULE))
            .when((lo <= mb) & (mb <= hi), F.lit(ROUTED))
            .otherwise(F.lit(OUT_OF_BOUNDS)))


def arrivals_with_keys(messages: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Body-level rows and records of the earliest deliveries, with extension and size_mb."""
    return (body_arrivals(messages, deduplicated)
            .withColumn("extension", file_extension(F.col("object_key")))
            .withColumn("size_mb", size_mb(F.col("size_bytes"))))


def route_arrivals(messages: DataFrame, rules: DataFrame, *, keep_bounds: bool = False,
                   keep_record: bool = False, deduplicated: bool = False, first_only: bool = False) -> DataFrame:
    """Decide every announced file: routed, no_rule, invalid_rule, out_of_bounds, missing_field,
    or a body-level malformed_json / no_records row.

    ``first_only`` reads only the first record of each message.

    The rule check comes before the size check. ``keep_bounds`` adds the rule's bounds and
    ``keep_record`` the remaining record fields (version id, event time...).
    """
    arrivals = arrivals_with_keys(messages, deduplicated)
    if first_only:
        arrivals = arrivals.where("pos is null or pos = 0")
    r = broadcast_dimension(rules.select(*RULE_COLUMNS).withColumn("_rule", F.lit(True)))
    joined = arrivals.join(r, arrivals["extension"] == r["file_type"], "left")
    routed = joined.withColumn("decision", _decision(F.col("_rule").isNotNull()))
    cols = ["message_id", "pos", "received_at", "bucket", "object_key", "size_bytes",
            "extension", "size_mb", "job_name", "decision"]
    if keep_bounds:
        cols += ["min_size_mb", "max_size_mb"]
    if keep_record:
        cols += ["version_id", "event_time", "event_name", "sequencer"]
    return routed.select(*cols)


def route_objects(objects: DataFrame, rules: DataFrame, keep_job: bool = False) -> DataFrame:
    """Route listed object versions (no message): the same extension, rule and size checks.

    Columns: version_id, bucket, object_key, size_bytes, last_modified, extension,
    size_mb, decision and, with ``keep_job``, the rule's job_name.
    """
    r = broadcast_dimension(rules.select(*RULE_COLUMNS).withColumn("_rule", F.lit(True)))
    o = (objects.select("version_id", "bucket", "object_key", "size_bytes", "last_modified")
         .withColumn("extension", file_extension(F.col("object_key")))
         .withColumn("size_mb", size_mb(F.col("size_bytes")))
         .withColumn("status", F.lit(VALID)))
    j = o.join(r, o["extension"] == r["file_type"], "left")
    return j.select("version_id", "bucket", "object_key", "size_bytes", "last_modified", "extension",
                    "size_mb", _decision(F.col("_rule").isNotNull()).alias("decision"),
                    *(["job_name"] if keep_job else []))


def route_with_rule_history(messages: DataFrame, rules: DataFrame, changes: DataFrame, *,
                            keep_record: bool = False) -> DataFrame:
    """Route each arrival with the rule in force when its message was first received.

    ``keep_record`` adds version_id and has_rule, whether any rule was in force.
    """
    arrivals = arrivals_with_keys(messages)
    versions = broadcast_dimension(rule_versions(rules, changes))
    t = arrivals["received_at"]
    cond = ((arrivals["extension"] == versions["file_type"])
            & (versions["valid_from"].isNull() | (versions["valid_from"] <= t))
            & (versions["valid_to"].isNull() | (t < versions["valid_to"])))
    joined = arrivals.join(versions, cond, "left")
    in_force = F.coalesce(F.col("has_rule"), F.lit(False))
    decided = joined.select(
        "message_id", "pos", "received_at", "object_key", "extension", "size_mb",
        F.when(in_force, F.col("job_name")).alias("job_name"),
        F.when(in_force, F.col("rule_change_id")).alias("rule_change_id"),
        F.when(in_force, F.col("min_size_mb")).alias("min_size_mb"),
        F.when(in_force, F.col("max_size_mb")).alias("max_size_mb"),
        "status", "bucket", "size_bytes", "version_id", in_force.alias("has_rule"))
    return decided.select(
        "message_id", "pos", "received_at", "object_key", "extension", "size_mb", "job_name",
        "rule_change_id", _decision(F.col("has_rule")).alias("decision"),
        *(["version_id", "has_rule"] if keep_record else []))


def rule_change_impact(history: DataFrame) -> DataFrame:
    """Arrivals for which each rule version was in force, by decision.

    ``history`` is :func:`route_with_rule_history` with ``keep_record``. An arrival that lacks
    a field counts among the arrivals of its rule, though none of the decisions is its.
    """
    d = F.col("decision")
    return (history.where("has_rule")
            .groupBy("extension", "rule_change_id")
            .agg(F.count(F.lit(1)).alias("arrivals"),
                 F.count(F.when(d == ROUTED, 1)).alias("routed"),
                 F.count(F.when(d == OUT_OF_BOUNDS, 1)).alias("out_of_bounds"),
                 F.count(F.when(d == INVALID_RULE, 1)).alias("invalid_rule"),
                 F.coalesce(F.sum(F.when(d == ROUTED, F.col("size_mb"))), F.lit(0.0)).alias("routed_mib")))


# --------------------------------------------------------------------------- outputs of routing


def job_manifest(routed: DataFrame, uri_prefix: str = "s3://", output_root: str = "cleaned") -> DataFrame:
    """The job request of every routed arrival."""
    return (routed.where(F.col("decision") == ROUTED)
            .select("message_id", "pos", "job_name",
                    input_path(F.col("bucket"), F.col("object_key"), uri_prefix).alias("input_path"),
                    output_path(F.col("extension"), output_root).alias("output_path"),
                    F.col("size_mb").alias("file_size"),
                    F.col("extension").alias("file_extension")))


def rejected_arrivals(routed_with_bounds: DataFrame) -> DataFrame:
    """Every arrival that starts no job, with its reason; bounds only where a rule judged it."""
    d = F.col("decision")
    judged = d.isin(OUT_OF_BOUNDS, INVALID_RULE)
    return (routed_with_bounds.where(d != ROUTED)
            .select("message_id", "pos", "received_at", "bucket", "object_key", "size_bytes",
                    "extension", "decision",
                    F.when(judged, F.col("min_size_mb")).alias("min_size_mb"),
                    F.when(judged, F.col("max_size_mb")).alias("max_size_mb")))


def arrival_decision_counts(routed: DataFrame) -> DataFrame:
    return (routed.groupBy("extension", "decision")
            .agg(F.count(F.lit(1)).alias("arrivals"),
                 F.coalesce(F.sum("size_mb"), F.lit(0.0)).alias("mib")))


def daily_routed_volume(routed: DataFrame) -> DataFrame:
    return (routed.where(F.col("decision") == ROUTED)
            .groupBy(utc_date(F.col("received_at")).alias("day"), "job_name")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.sum("size_mb").alias("mib"),
                 F.count_distinct("bucket", "object_key").alias("distinct_objects")))


def case_variant_extensions(routed: DataFrame, rules: DataFrame) -> DataFrame:
    """No-rule arrivals whose extension matches a rule when both are lower-cased."""
    r = broadcast_dimension(rules.select(F.col("file_type").alias("rule_file_type"),
                                         F.lower("file_type").alias("_lt")))
    nr = (routed.where((F.col("decision") == NO_RULE) & F.col("extension").isNotNull())
          .groupBy("extension")
          .agg(F.count(F.lit(1)).alias("arrivals"), F.sum("size_bytes").alias("bytes")))
    return (nr.join(r, F.lower(nr["extension"]) == r["_lt"])
            .select("extension", "rule_file_type", "arrivals", "bytes"))


def last_write_wins(routed: DataFrame) -> DataFrame:
    """The routed arrival whose result survives in each extension's output directory."""
    order = F.struct("received_at", "message_id", "pos")
    return (routed.where(F.col("decision") == ROUTED)
            .groupBy("extension")
            .agg(F.max_by(F.struct("message_id", "pos", "bucket", "object_key", "received_at"), order).alias("w"),
                 F.count(F.lit(1)).alias("files"))
            .select("extension", "w.message_id", "w.pos", "w.bucket", "w.object_key",
                    "w.received_at", "files"))


def skipped_record_backfill(routed: DataFrame) -> DataFrame:
    """Job requests for files that a router reading only first records would never start.

    ``routed`` has the record columns. One row per version routed from later records alone,
    described by its earliest arrival.
    """
    first = F.min(F.struct("received_at", "message_id", "pos", "job_name", "bucket", "object_key", "size_mb",
                           "extension"))
    return (routed.where((F.col("decision") == ROUTED) & F.col("version_id").isNotNull())
            .groupBy("version_id").agg(F.min("pos").alias("_least"), first.alias("a")).where("_least > 0")
            .select("version_id", "a.message_id", "a.pos", "a.job_name",
                    input_path(F.col("a.bucket"), F.col("a.object_key")).alias("input_path"),
                    output_path(F.col("a.extension")).alias("output_path"),
                    F.col("a.size_mb").alias("file_size"), F.col("a.extension").alias("file_extension")))


def rule_overlap_by_case(routed: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules whose file types differ only in case, with the arrivals each one takes."""
    alike = rules.groupBy(F.lower("file_type").alias("folded_type")).agg(F.count_distinct("file_type").alias("n"))
    overlapping = (rules.withColumn("folded_type", F.lower("file_type"))
                   .join(alike.where("n > 1").drop("n"), "folded_type")
                   .select("file_type", "folded_type", "job_name", "min_size_mb", "max_size_mb"))
    arrivals = routed.where(F.col("decision") != MISSING_FIELD).select("extension", "size_mb", "size_bytes")
    fits = (F.col("min_size_mb") <= F.col("size_mb")) & (F.col("size_mb") <= F.col("max_size_mb"))
    # arrivals meet the broadcast rules and are summed before the shuffle, so a common extension fills no task
    taken = (arrivals.join(broadcast_dimension(overlapping.select("file_type", "min_size_mb", "max_size_mb")),
                           F.col("extension") == F.col("file_type"))
             .groupBy("file_type").agg(F.count("*").alias("arrivals"), F.count_if(fits).alias("routed"),
                                       F.sum("size_bytes").alias("bytes")))
    return (overlapping.join(taken, "file_type", "left")
            .select("file_type", "folded_type", "job_name",
                    *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("arrivals", "routed", "bytes"))))


def unruled_extension_volume(objects: DataFrame, rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Files and bytes per extension, bucket and day that no rule covered when they were stored."""
    versions = broadcast_dimension(rule_versions(rules, changes).where("has_rule")
                                   .select("file_type", "valid_from", "valid_to"))
    now = rules_upsert(rules, changes).select(F.col("file_type").alias("extension"), F.lit(True).alias("_now"))
    files = objects.select("bucket", "size_bytes", "last_modified", file_extension(F.col("object_key")).alias("extension"))
    t = F.col("last_modified")
    in_force = ((F.col("extension") == F.col("file_type")) & (F.col("valid_from").isNull() | (F.col("valid_from") <= t))
                & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    return (files.join(versions, in_force, "left_anti")
            .groupBy("extension", "bucket", utc_date(t).alias("day"))
            .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
            .join(now, "extension", "left")
            .select("extension", "bucket", "day", "files", "bytes",
                    F.coalesce("_now", F.lit(False)).alias("covered_now")))


def output_partition_audit(routed: DataFrame, objects: DataFrame, output_files: DataFrame,
                           jobs: tuple[str, ...] = ("clean_csv", "clean_tsv")) -> DataFrame:
    """Output partitions whose file was deleted or is no longer routed to their directory.

    ``routed`` is routed by today's rules, with the record columns.
    """
    partitions = (output_files.where("version_id is not null").groupBy("output_dir", "version_id")
                  .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"),
                       F.max("written_at").alias("last_written")))
    routes = (routed.where((F.col("decision") == ROUTED) & F.col("job_name").isin(*jobs))
              .groupBy("version_id").agg(F.collect_set("extension").alias("_dirs")))
    stored = objects.select("version_id", F.lit(True).alias("_stored"))
    reason = (F.when(F.col("_stored").isNull(), "deleted").when(F.col("_dirs").isNull(), "not_routed")
              .when(~F.array_contains("_dirs", F.col("output_dir")), "moved"))
    return (partitions.join(stored, "version_id", "left").join(routes, "version_id", "left")
            .select("output_dir", "version_id", reason.alias("reason"), "files", "size_bytes", "last_written")
            .where("reason is not null"))
