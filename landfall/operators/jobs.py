"""Job state events: selection, outcome classification, alerts and run histories.

Events arrive at least once and out of order; a repeated ``event_id`` is an exact copy, so
deduplication keys on the id alone. Every report here is a keyed aggregation or a window
over a small per-day table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.timeutil import utc_date

JOB_SOURCE = "etl.jobs"
STATE_CHANGE = "Job State Change"
CLEANING_JOBS = ("clean_csv", "clean_tsv")

SUCCESS = "success"
FAILURE = "failure"
OTHER = "other"

# Reference SQL (DuckDB, tables registered as views under their names) stating what the
# job-event reports return; the tests compare each report with it.
_CLEANING_STATE_EVENTS = """
    SELECT DISTINCT ON (event_id) *
    FROM job_events
    WHERE source = 'etl.jobs' AND detail_type = 'Job State Change'
      AND detail.jobName IN ('clean_csv', 'clean_tsv')
"""

_OUTCOME_OF_STATE = "CASE {0} WHEN 'SUCCEEDED' THEN 'success' WHEN 'FAILED' THEN 'failure' ELSE 'other' END"

JOB_OUTCOMES_SQL = f"""
SELECT event_id, event_time, detail.jobName AS job_name, detail.jobRunId AS run_id,
       detail.state AS state, {_OUTCOME_OF_STATE.format("detail.state")} AS outcome
FROM ({_CLEANING_STATE_EVENTS}) e
"""

FAILURE_ALERTS_SQL = f"""
SELECT event_id, detail.jobRunId AS run_id, event_time, detail.jobName AS job_name,
       detail.message AS message
FROM ({_CLEANING_STATE_EVENTS}) e
WHERE detail.state = 'FAILED'
"""

RUN_OUTCOMES_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, job_name,
       count(*) AS events,
       count(*) FILTER (WHERE outcome = 'success') AS successes,
       count(*) FILTER (WHERE outcome = 'failure') AS failures,
       count(*) FILTER (WHERE outcome = 'other') AS others
FROM ({JOB_OUTCOMES_SQL}) o
GROUP BY 1, 2
"""

DUPLICATE_JOB_EVENTS_SQL = """
WITH copies AS (
    SELECT event_id, count(*) AS copies FROM job_events GROUP BY event_id HAVING count(*) > 1
), variants AS (
    SELECT event_id, count(*) AS variants FROM (SELECT DISTINCT * FROM job_events) GROUP BY event_id
)
SELECT c.event_id, c.copies, v.variants = 1 AS identical
FROM copies c JOIN variants v USING (event_id)
"""

FINAL_STATE_PER_RUN_SQL = f"""
WITH runs AS (
    SELECT DISTINCT ON (event_id) *
    FROM job_events
    WHERE source = 'etl.jobs' AND detail.jobName IN ('clean_csv', 'clean_tsv')
      AND detail.jobRunId IS NOT NULL
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY detail.jobRunId ORDER BY event_time DESC, event_id DESC) AS rn,
           count(*) OVER (PARTITION BY detail.jobRunId) AS events,
           min(event_time) OVER (PARTITION BY detail.jobRunId) AS first_event_time
    FROM runs
)
SELECT detail.jobRunId AS run_id, detail.jobName AS job_name, events, first_event_time,
       event_time AS last_event_time, detail.state AS last_state, detail_type AS last_detail_type,
       {_OUTCOME_OF_STATE.format("detail.state")} AS outcome
FROM ranked
WHERE rn = 1
"""


def classify_state(state: Column) -> Column:
    """'success' for SUCCEEDED, 'failure' for FAILED, 'other' for anything else (null included)."""
    return (F.when(state == "SUCCEEDED", F.lit(SUCCESS))
            .when(state == "FAILED", F.lit(FAILURE))
            .otherwise(F.lit(OTHER)))


def job_event_filter(events: DataFrame, source: str = JOB_SOURCE, detail_type: str | None = STATE_CHANGE,
                     job_names: tuple[str, ...] = CLEANING_JOBS) -> DataFrame:
    """Events of the given source (and detail type, unless None) for the given jobs."""
    cond = (F.col("source") == source) & F.col("detail.jobName").isin(*job_names)
    if detail_type is not None:
        cond = cond & (F.col("detail_type") == detail_type)
    return events.where(cond)


def job_outcomes(events: DataFrame, source: str = JOB_SOURCE, detail_type: str = STATE_CHANGE,
                 job_names: tuple[str, ...] = CLEANING_JOBS) -> DataFrame:
    """State events of the cleaning jobs, one per event id, each classified."""
    sel = job_event_filter(events, source, detail_type, job_names).dropDuplicates(["event_id"])
    return sel.select("event_id", "event_time",
                      F.col("detail.jobName").alias("job_name"),
                      F.col("detail.jobRunId").alias("run_id"),
                      F.col("detail.state").alias("state"),
                      classify_state(F.col("detail.state")).alias("outcome"))


def failure_alerts_from(events: DataFrame) -> DataFrame:
    """Alert rows for failed events (no deduplication: callers decide)."""
    sel = job_event_filter(events).where(F.col("detail.state") == "FAILED")
    return sel.select("event_id", F.col("detail.jobRunId").alias("run_id"), "event_time",
                      F.col("detail.jobName").alias("job_name"),
                      F.col("detail.message").alias("message"))


def failure_alerts(events: DataFrame) -> DataFrame:
    """One alert per failed run event of a cleaning job."""
    return failure_alerts_from(events).dropDuplicates(["event_id"])


def final_state_per_run(events: DataFrame) -> DataFrame:
    """Last known state of every cleaning run, ordered by event time (ties: greatest event id)."""
    sel = (job_event_filter(events, detail_type=None)
           .where(F.col("detail.jobRunId").isNotNull())
           .dropDuplicates(["event_id"]))
    order = F.struct("event_time", "event_id")
    last = F.max_by(F.struct(F.col("detail.state").alias("state"), "detail_type",
                             F.col("detail.jobName").alias("job_name"), "event_time"), order)
    return (sel.groupBy(F.col("detail.jobRunId").alias("run_id"))
            .agg(last.alias("last"), F.count(F.lit(1)).alias("events"),
                 F.min("event_time").alias("first_event_time"))
            .select("run_id", F.col("last.job_name").alias("job_name"), "events", "first_event_time",
                    F.col("last.event_time").alias("last_event_time"),
                    F.col("last.state").alias("last_state"),
                    F.col("last.detail_type").alias("last_detail_type"),
                    classify_state(F.col("last.state")).alias("outcome")))


def duplicate_job_events(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once, and whether every copy is identical."""
    row = F.struct(*[F.col(c) for c in events.columns])
    return (events.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 # count_distinct skips null structs only when the whole struct is null; a row
                 # struct never is, and null fields compare equal inside it
                 F.count_distinct(row).alias("_distinct"))
            .where(F.col("copies") > 1)
            .select("event_id", "copies", (F.col("_distinct") == 1).alias("identical")))


def run_outcomes_daily(outcomes: DataFrame) -> DataFrame:
    o = F.col("outcome")
    return (outcomes.groupBy(utc_date(F.col("event_time")).alias("day"), "job_name")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(o == SUCCESS, 1)).alias("successes"),
                 F.count(F.when(o == FAILURE, 1)).alias("failures"),
                 F.count(F.when(o == OTHER, 1)).alias("others")))


def job_failure_rate_rolling(daily: DataFrame, days: int = 7) -> DataFrame:
    """Failure rate over each day and the ``days - 1`` calendar days before it."""
    w = (Window.partitionBy("job_name").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return (daily.select("job_name", "day",
                         F.sum("events").over(w).alias("window_events"),
                         F.sum("failures").over(w).alias("window_failures"))
            .withColumn("failure_rate", F.col("window_failures") / F.col("window_events")))
