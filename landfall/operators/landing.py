"""Reports over the object listing and over announced records: versions, prefixes, sizes,
delays, bursts and reconciliation between announcements and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.keys import decode_key, file_extension, size_class, top_prefix
from landfall.functions.timeutil import seconds_between, utc_date, utc_hour
from landfall.operators.notifications import ARRIVAL_FIELDS_SQL

LATE_AFTER_SECONDS = 3600

# Reference SQL (DuckDB, tables registered as views under their names) stating what the
# listing reports return; the tests compare each report with it.
REUPLOADED_KEYS_SQL = """
SELECT o.bucket, o.object_key,
       count(*) AS versions,
       min(o.last_modified) AS first_modified,
       max(o.last_modified) AS last_modified,
       sum(o.size_bytes) AS total_bytes,
       arg_max(o.version_id, (o.last_modified, o.version_id)) AS latest_version_id
FROM landing_objects o
GROUP BY o.bucket, o.object_key
HAVING count(*) > 1
"""

TOP_PREFIXES_BY_BYTES_SQL = """
WITH per_prefix AS (
    SELECT split_part(object_key, '/', 1) AS prefix, count(*) AS objects, sum(size_bytes) AS bytes
    FROM landing_objects
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY bytes DESC, prefix ASC) AS INTEGER) AS rank,
       prefix, objects, bytes
FROM per_prefix
ORDER BY rank
LIMIT 10
"""

SIZE_HISTOGRAM_BY_TYPE_SQL = """
SELECT regexp_extract(object_key, '[^.]*$') AS extension,
       CAST(CASE WHEN size_bytes = 0 THEN -1 ELSE length(bin(size_bytes)) - 1 END AS INTEGER) AS size_class,
       count(*) AS objects,
       sum(size_bytes) AS bytes
FROM landing_objects
GROUP BY 1, 2
"""

HOURLY_ARRIVALS_BY_BUCKET_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour, bucket,
       count(*) AS arrivals, coalesce(sum(size_bytes), 0) AS bytes
FROM ({ARRIVAL_FIELDS_SQL}) a
WHERE bucket IS NOT NULL
GROUP BY 1, 2
"""


def reuploaded_keys(objects: DataFrame) -> DataFrame:
    latest = F.max_by("version_id", F.struct("last_modified", "version_id"))
    return (objects.groupBy("bucket", "object_key")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("last_modified").alias("first_modified"),
                 F.max("last_modified").alias("last_modified"),
                 F.sum("size_bytes").alias("total_bytes"),
                 latest.alias("latest_version_id"))
            .where(F.col("versions") > 1))


def top_prefixes_by_bytes(objects: DataFrame, k: int = 10) -> DataFrame:
    """The k top-level prefixes holding the most bytes (a top-k report: the limit is the feature)."""
    per = (objects.groupBy(top_prefix(F.col("object_key")).alias("prefix"))
           .agg(F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes")))
    w = Window.orderBy(F.col("bytes").desc(), F.col("prefix").asc())
    return (per.orderBy(F.col("bytes").desc(), F.col("prefix").asc()).limit(k)
            .select(F.row_number().over(w).cast("int").alias("rank"), "prefix", "objects", "bytes"))


def size_histogram_by_type(objects: DataFrame) -> DataFrame:
    return (objects.groupBy(file_extension(F.col("object_key")).alias("extension"),
                            size_class(F.col("size_bytes")).alias("size_class"))
            .agg(F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes")))


def approx_distinct_keys_daily(objects: DataFrame, register_bits: int = 14) -> DataFrame:
    """Sketched number of distinct keys per bucket and UTC day; exact row counts.

    The sketch lists the values' hashes while they are few, so groups of up to some hundred
    keys are counted exactly; beyond that the usual error at 2^14 registers is under 1%.
    """
    return (objects.groupBy("bucket", utc_date(F.col("last_modified")).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("object_key", register_bits)).cast("double").alias("distinct_keys"),
                 F.count(F.lit(1)).alias("versions")))


def with_delay(arrivals: DataFrame) -> DataFrame:
    return arrivals.withColumn("delay", seconds_between(F.col("received_at"), F.col("event_time")))


def notification_delay_stats(arrivals: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    d = F.col("delay")
    return (with_delay(arrivals.where(F.col("event_time").isNotNull()))
            .groupBy(utc_date(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), F.min(d).alias("min_delay"),
                 F.avg(d).alias("avg_delay"), F.max(d).alias("max_delay"),
                 F.count(F.when(d > late_after, 1)).alias("late")))


def late_notifications(arrivals: DataFrame, threshold: int = LATE_AFTER_SECONDS) -> DataFrame:
    return (with_delay(arrivals.where(F.col("event_time").isNotNull()))
            .where(F.col("delay") > threshold)
            .select("message_id", "pos", "bucket", "object_key", "event_time", "received_at",
                    F.col("delay").alias("delay_seconds")))


def hourly_arrivals_by_bucket(arrivals: DataFrame) -> DataFrame:
    return (arrivals.where(F.col("bucket").isNotNull())
            .groupBy(utc_hour(F.col("received_at")).alias("hour"), "bucket")
            .agg(F.count(F.lit(1)).alias("arrivals"),
                 F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes")))


def approx_delay_quantiles(arrivals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 announcement delay per extension (Greenwald-Khanna sketch).

    ``percentile_approx`` returns an observed value whose rank error is at most 1/accuracy
    of the group size, well inside 1%.
    """
    d = (with_delay(arrivals.where(F.col("object_key").isNotNull() & F.col("event_time").isNotNull()))
         .withColumn("extension", file_extension(F.col("object_key"))))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("extension").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
            .select("extension", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def upload_bursts(arrivals: DataFrame, gap_seconds: int = 60, slice_seconds: int = 3600) -> DataFrame:
    """Maximal runs of same-extension records, each within ``gap_seconds`` of the previous.

    Records are ordered within time slices, so an extension that has nearly all of them is
    spread over many tasks. One row per slice then tells when the slice before it ended and
    how many runs began earlier, which joins runs that cross an edge.
    """
    d = (arrivals.where(F.col("object_key").isNotNull() & F.col("event_time").isNotNull())
         .select(file_extension(F.col("object_key")).alias("extension"), "event_time", "bucket", "size_bytes",
                 F.floor(F.unix_seconds("event_time") / slice_seconds).alias("_slice")))
    by_slice = Window.partitionBy("extension").orderBy("_slice")
    last = (d.groupBy("extension", "_slice").agg(F.max("event_time").alias("_end"))
            .withColumn("_before", F.lag("_end").over(by_slice)).drop("_end"))
    w = Window.partitionBy("extension", "_slice").orderBy("event_time")
    gap = seconds_between(F.col("event_time"), F.coalesce(F.lag("event_time").over(w), F.col("_before")))
    starts = (d.join(last, ["extension", "_slice"])
              .withColumn("_new", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0))
              .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    part = (starts.groupBy("extension", "_slice", "_run")
            .agg(F.min("event_time").alias("burst_start"), F.max("event_time").alias("burst_end"),
                 F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"),
                 F.collect_set("bucket").alias("_buckets")))
    earlier = (starts.groupBy("extension", "_slice").agg(F.sum("_new").alias("_n"))
               .withColumn("_runs", F.coalesce(F.sum("_n").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0))).drop("_n"))
    return (part.join(earlier, ["extension", "_slice"])
            .groupBy("extension", (F.col("_runs") + F.col("_run")).alias("_run"))
            .agg(F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
                 F.sum("files").alias("files"), F.sum("bytes").alias("bytes"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("_buckets")))).cast("bigint").alias("buckets"))
            .where(F.col("files") >= 2)
            .select("extension", "burst_start", "burst_end", "files", "bytes", "buckets"))


def notification_reconciliation(arrivals: DataFrame, objects: DataFrame) -> DataFrame:
    """Announced versions against listed versions: presence, message counts, key and size matches."""
    ann = (arrivals.where(F.col("version_id").isNotNull())
           .select("version_id", "message_id", "bucket", decode_key(F.col("object_key")).alias("dkey"),
                   "size_bytes"))
    lst = objects.select("version_id", F.col("bucket").alias("l_bucket"),
                         F.col("object_key").alias("l_key"), F.col("size_bytes").alias("l_size"))
    j = ann.join(lst, "version_id", "full_outer")
    both = F.col("message_id").isNotNull() & F.col("l_key").isNotNull()
    return (j.groupBy("version_id")
            .agg(F.bool_or(F.col("message_id").isNotNull()).alias("announced"),
                 F.bool_or(F.col("l_key").isNotNull()).alias("listed"),
                 F.count_distinct("message_id").alias("messages"),
                 F.bool_or(F.when(both, F.coalesce((F.col("bucket") == F.col("l_bucket"))
                                                   & (F.col("dkey") == F.col("l_key")), F.lit(False))))
                 .alias("_km"),
                 F.bool_or(F.when(both, F.coalesce(F.col("size_bytes") == F.col("l_size"), F.lit(False))))
                 .alias("_sm"))
            .select("version_id", "announced", "listed", "messages",
                    F.when(F.col("announced") & F.col("listed"), F.col("_km")).alias("key_matches"),
                    F.when(F.col("announced") & F.col("listed"), F.col("_sm")).alias("size_matches")))


def landed_file_status(objects: DataFrame, history: DataFrame, output_files: DataFrame,
                       publishes: DataFrame) -> DataFrame:
    """How far every stored file got: not_announced, rejected, not_cleaned or cleaned, and whether the view shows it.

    ``history`` is route_with_rule_history with its record columns.
    """
    latest = F.max_by("decision", F.struct("received_at", "message_id", "pos"))
    arrivals = (history.where("version_id is not null").groupBy("version_id")
                .agg(F.when(F.bool_or(F.col("decision") == "routed"), "routed").otherwise(latest).alias("decision")))
    outputs = (output_files.where("version_id is not null")
               .groupBy("version_id", F.col("output_dir").alias("_extension"))
               .agg(F.min("written_at").alias("cleaned_at")))
    shown = (publishes.where("view_table is not null")
             .agg(F.max_by("view_table", F.struct("published_at", "publish_id"))).first()[0])
    cleaned = F.col("cleaned_at").isNotNull()
    stage = (F.when(cleaned, "cleaned").when(F.col("decision") == "routed", "not_cleaned")
             .when(F.col("decision").isNotNull(), "rejected").otherwise("not_announced"))
    in_view = cleaned & F.coalesce(F.col("_extension") == F.lit(shown), F.lit(False))
    return (objects.select("version_id", "bucket", "object_key", file_extension(F.col("object_key")).alias("_extension"))
            .join(arrivals, "version_id", "left").join(outputs, ["version_id", "_extension"], "left")
            .select("version_id", "bucket", "object_key", stage.alias("stage"), "decision", "cleaned_at",
                    in_view.alias("in_view")))
