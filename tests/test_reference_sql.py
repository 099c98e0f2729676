"""Reports compared with reference SQL run by DuckDB over the same parquet tables.

Each report is computed by Spark and by its SQL statement; the two results must hold the
same rows (as multisets). Both the regular tables and the copy with nulls, repeated rows
and repeated keys are checked.
"""

import os
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from landfall.operators import catalog, jobs as job_ops, landing, notifications, routing
from landfall.plans import jobs
from landfall.sources.tables import TABLES, table_path

CASES = {
    "reuploaded_keys": landing.REUPLOADED_KEYS_SQL,
    "top_prefixes_by_bytes": landing.TOP_PREFIXES_BY_BYTES_SQL,
    "size_histogram_by_type": landing.SIZE_HISTOGRAM_BY_TYPE_SQL,
    "job_outcomes": job_ops.JOB_OUTCOMES_SQL,
    "failure_alerts": job_ops.FAILURE_ALERTS_SQL,
    "run_outcomes_daily": job_ops.RUN_OUTCOMES_DAILY_SQL,
    "duplicate_job_events": job_ops.DUPLICATE_JOB_EVENTS_SQL,
    "final_state_per_run": job_ops.FINAL_STATE_PER_RUN_SQL,
    "latest_table": catalog.LATEST_TABLE_SQL,
    "redelivered_messages": notifications.REDELIVERED_MESSAGES_SQL,
    "parse_notifications": notifications.PARSE_NOTIFICATIONS_SQL,
    "route_arrivals": routing.ROUTE_ARRIVALS_SQL,
    "arrival_decision_counts": routing.ARRIVAL_DECISION_COUNTS_SQL,
    "daily_routed_volume": routing.DAILY_ROUTED_VOLUME_SQL,
    "rejected_arrivals": routing.REJECTED_ARRIVALS_SQL,
    "job_manifest": routing.JOB_MANIFEST_SQL,
    "hourly_arrivals_by_bucket": landing.HOURLY_ARRIVALS_BY_BUCKET_SQL,
}


def _value(v):
    if isinstance(v, datetime):
        # Spark hands back naive local wall-clock times, DuckDB zone-aware ones
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x)) for k, x in v.items()))
    if isinstance(v, date):
        return v
    return v


def _duckdb(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = res.fetchall()
    con.close()
    return cols, Counter(tuple(_value(v) for v in r) for r in rows)


def _spark(spark, folder: str, name: str):
    df = getattr(jobs, name)(spark, folder)
    return df.columns, Counter(tuple(_value(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root, odd):
    return odd if request.param == "odd" else os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, folder, name):
    want_cols, want = _duckdb(folder, CASES[name])
    got_cols, got = _spark(spark, folder, name)
    assert got_cols == want_cols
    assert got == want, (f"only in Spark: {list((got - want).items())[:3]}; "
                         f"only in SQL: {list((want - got).items())[:3]}")
