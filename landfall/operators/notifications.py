"""Queue messages: first deliveries, body validation and record flattening.

A message can be delivered many times (redeliveries carry a later ``received_at``; some rows
are exact repeats). Every downstream job works from the earliest delivery of each message
id, found with one partial-then-final aggregation keyed by ``message_id``.

Bodies are parsed once into a VARIANT with ``try_parse_json``: null means malformed JSON,
and the typed extraction tells a JSON integer size apart from a string or decimal one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MALFORMED_JSON = "malformed_json"
NO_RECORDS = "no_records"
VALID = "valid"

# Reference SQL (DuckDB, tables registered as views under their names) stating what the
# message reports return; the tests compare each report with it.
REDELIVERED_MESSAGES_SQL = """
WITH per_message AS (
    SELECT message_id, count(*) AS deliveries,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at,
           max(receive_count) AS max_receive_count, count(DISTINCT body) > 1 AS bodies_differ
    FROM landing_messages
    GROUP BY message_id
    HAVING count(*) > 1
), distinct_rows AS (
    SELECT message_id, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM landing_messages)
    GROUP BY message_id
)
SELECT p.message_id, p.deliveries, p.deliveries - d.distinct_rows AS exact_copies,
       p.first_received_at, p.last_received_at, p.max_receive_count, p.bodies_differ
FROM per_message p JOIN distinct_rows d USING (message_id)
"""

# the common table expressions that flatten first deliveries into record fields
ARRIVAL_FIELD_CTES_SQL = """
WITH firsts AS (
    SELECT message_id, arg_min(received_at, (received_at, receive_count, body)) AS received_at,
           arg_min(body, (received_at, receive_count, body)) AS body
    FROM landing_messages
    GROUP BY message_id
), judged AS (
    SELECT *,
           CASE WHEN NOT json_valid(body) THEN 'malformed_json'
                WHEN coalesce(json_type(body, '$.Records'), '') <> 'ARRAY'
                     OR json_array_length(body, '$.Records') = 0 THEN 'no_records'
                ELSE 'valid' END AS status
    FROM firsts
), positions AS (
    SELECT message_id, received_at, body,
           unnest(range(CAST(json_array_length(body, '$.Records') AS BIGINT))) AS pos
    FROM judged
    WHERE status = 'valid'
), records AS (
    SELECT message_id, received_at, pos, json_extract(body, '$.Records[' || pos || ']') AS r
    FROM positions
), fields AS (
    SELECT message_id, CAST(pos AS INTEGER) AS pos, received_at,
           json_extract_string(r, '$.s3.bucket.name') AS bucket,
           json_extract_string(r, '$.s3.object.key') AS object_key,
           CASE WHEN json_type(r, '$.s3.object.size') = 'BIGINT'
                     OR (json_type(r, '$.s3.object.size') = 'UBIGINT'
                         AND CAST(json_extract(r, '$.s3.object.size') AS UBIGINT) <= 9223372036854775807)
                THEN CAST(json_extract(r, '$.s3.object.size') AS BIGINT) END AS size_bytes
    FROM records
)"""

# one row per record of a valid body: message_id, pos, received_at, bucket, object_key, size_bytes
ARRIVAL_FIELDS_SQL = ARRIVAL_FIELD_CTES_SQL + "\nSELECT * FROM fields\n"

PARSE_NOTIFICATIONS_SQL = """
WITH firsts AS (
    SELECT message_id, count(*) AS deliveries,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at,
           arg_min(body, (received_at, receive_count, body)) AS body
    FROM landing_messages
    GROUP BY message_id
), judged AS (
    SELECT *,
           CASE WHEN NOT json_valid(body) THEN 'malformed_json'
                WHEN coalesce(json_type(body, '$.Records'), '') <> 'ARRAY'
                     OR json_array_length(body, '$.Records') = 0 THEN 'no_records'
                ELSE 'valid' END AS status
    FROM firsts
), records AS (
    SELECT message_id, unnest(CAST(json_extract(body, '$.Records') AS JSON[])) AS r
    FROM judged
    WHERE status = 'valid'
), per_message AS (
    SELECT message_id, count(*) AS record_count,
           count(*) FILTER (WHERE json_extract_string(r, '$.s3.bucket.name') IS NULL
                               OR json_extract_string(r, '$.s3.object.key') IS NULL
                               OR NOT (coalesce(json_type(r, '$.s3.object.size'), '') = 'BIGINT'
                                       OR (json_type(r, '$.s3.object.size') = 'UBIGINT'
                                           AND CAST(json_extract(r, '$.s3.object.size') AS UBIGINT)
                                               <= 9223372036854775807))) AS bad_records
    FROM records
    GROUP BY message_id
)
SELECT j.message_id, j.deliveries, j.first_received_at, j.last_received_at, j.status,
       CAST(p.record_count AS INTEGER) AS record_count, CAST(p.bad_records AS INTEGER) AS bad_records
FROM judged j LEFT JOIN per_message p USING (message_id)
"""


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per message id: its earliest delivery (ties broken deterministically).

    Adds ``deliveries``, ``last_received_at`` and ``max_receive_count`` for reports.
    """
    earliest = F.min(F.struct("received_at", "receive_count", "body"))
    return (messages.groupBy("message_id")
            .agg(earliest.alias("_first"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.max("received_at").alias("last_received_at"),
                 F.max("receive_count").alias("max_receive_count"))
            .select("message_id",
                    F.col("_first.received_at").alias("received_at"),
                    F.col("_first.receive_count").alias("receive_count"),
                    F.col("_first.body").alias("body"),
                    "deliveries", "last_received_at", "max_receive_count"))


def _records(parsed: Column) -> Column:
    return F.try_variant_get(parsed, "$.Records", "array<variant>")


def body_status(parsed: Column) -> Column:
    """'malformed_json', 'no_records' (JSON without a non-empty Records array) or 'valid'."""
    recs = _records(parsed)
    return (F.when(parsed.isNull(), F.lit(MALFORMED_JSON))
            .when(recs.isNull() | (F.size(recs) == 0), F.lit(NO_RECORDS))
            .otherwise(F.lit(VALID)))


def _field(rec: Column, path: str) -> Column:
    return F.try_variant_get(rec, path, "string")


def json_integer(rec: Column, path: str) -> Column:
    """A field as bigint only when the JSON value is an integer; strings, decimals and nulls give null."""
    is_int = F.schema_of_variant(F.try_variant_get(rec, path, "variant")) == "BIGINT"
    return F.when(is_int, F.try_variant_get(rec, path, "bigint"))


def record_columns(rec: Column) -> list[Column]:
    """The object fields of one Records element."""
    return [
        _field(rec, "$.eventTime").try_cast("timestamp").alias("event_time"),
        _field(rec, "$.eventName").alias("event_name"),
        _field(rec, "$.s3.bucket.name").alias("bucket"),
        _field(rec, "$.s3.object.key").alias("object_key"),
        json_integer(rec, "$.s3.object.size").alias("size_bytes"),
        _field(rec, "$.s3.object.versionId").alias("version_id"),
        _field(rec, "$.s3.object.sequencer").alias("sequencer"),
    ]


def with_json(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``text`` parsed as JSON, null where it is malformed.

    An object that repeats a key is valid JSON and has the last of its values.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return rows.withColumn(name, F.try_parse_json(text))


def parse_notifications(messages: DataFrame) -> DataFrame:
    """Judge the earliest delivery of every message.

    Columns: message_id, deliveries, first_received_at, last_received_at, status,
    record_count (valid bodies only) and bad_records (valid records lacking bucket, key or
    an integer size).
    """
    first = with_json(first_deliveries(messages), "body", "_v")
    recs = _records(F.col("_v"))
    status = body_status(F.col("_v"))

    def bad(rec: Column) -> Column:
        return (_field(rec, "$.s3.bucket.name").isNull()
                | _field(rec, "$.s3.object.key").isNull()
                | json_integer(rec, "$.s3.object.size").isNull())

    return first.select(
        "message_id", "deliveries",
        F.col("received_at").alias("first_received_at"),
        "last_received_at",
        status.alias("status"),
        F.when(status == VALID, F.size(recs)).cast("int").alias("record_count"),
        F.when(status == VALID, F.size(F.filter(recs, bad))).cast("int").alias("bad_records"))


def body_arrivals(messages: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Every earliest delivery exploded to one row per record, plus one row per bad body.

    Columns: message_id, received_at, status, pos (null for bad bodies) and the record
    columns (null for bad bodies). With ``deduplicated`` the input already holds one row
    per message (a stream of first deliveries), so no aggregation is planned.
    """
    first = messages if deduplicated else first_deliveries(messages)
    first = with_json(first, "body", "_v")
    status = body_status(F.col("_v"))
    recs = F.when(status == VALID, _records(F.col("_v")))
    exploded = (first.select("message_id", "received_at", status.alias("status"),
                             F.posexplode_outer(recs).alias("pos", "_rec")))
    return exploded.select("message_id", F.col("pos").cast("int").alias("pos"), "received_at",
                           "status", *record_columns(F.col("_rec")))


def unnest_notifications(messages: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One arrival row per record of every valid body (earliest delivery of each message)."""
    return (body_arrivals(messages, deduplicated).where(F.col("status") == VALID)
            .select("message_id", "pos", "received_at", "event_time", "event_name", "bucket",
                    "object_key", "size_bytes", "version_id", "sequencer"))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once, with how their deliveries differ."""
    row = F.struct("message_id", "received_at", "receive_count", "body")
    return (messages.groupBy("message_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct(row).alias("_distinct_rows"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 F.max("receive_count").alias("max_receive_count"),
                 F.count_distinct("body").alias("_bodies"))
            .where(F.col("deliveries") > 1)
            .select("message_id", "deliveries",
                    (F.col("deliveries") - F.col("_distinct_rows")).alias("exact_copies"),
                    "first_received_at", "last_received_at",
                    F.col("max_receive_count").cast("int").alias("max_receive_count"),
                    (F.col("_bodies") > 1).alias("bodies_differ")))


def stale_first_deliveries(messages: DataFrame, queue: DataFrame, horizon: int) -> DataFrame:
    """Messages that a stream gets wrong if it remembers message ids for ``horizon`` seconds only.

    Such a stream drops a message first received more than ``horizon`` after it was sent (lost),
    and takes one received again that long after its first delivery for a new one (repeated).
    ``needed_seconds`` is the shortest horizon that avoids both.
    """
    seen = messages.groupBy("message_id").agg(F.min("received_at").alias("first_received_at"),
                                              F.max("received_at").alias("last_received_at"))

    def seconds(start: str, end: str) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)
    waited, spread = seconds("sent_at", "first_received_at"), seconds("first_received_at", "last_received_at")
    return (seen.join(queue.select("message_id", "sent_at"), "message_id", "left")
            .select("message_id", "sent_at", "first_received_at", "last_received_at",
                    F.coalesce(waited > horizon, F.lit(False)).alias("lost"), (spread > horizon).alias("repeated"),
                    F.greatest(waited, spread).alias("needed_seconds"))
            .where("lost or repeated"))
