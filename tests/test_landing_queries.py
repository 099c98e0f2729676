"""Landing-area jobs on the small and odd tables, checked against brute-force pandas."""

import os

import pandas as pd
import pytest

from landfall.plans import jobs


def _pd(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_redelivered_messages(spark, folder):
    m = _pd(folder, "landing_messages")
    counts = m.groupby("message_id").size()
    expected = dict(counts[counts > 1])
    got = {r["message_id"]: r["deliveries"] for r in jobs.redelivered_messages(spark, folder).collect()}
    assert got == expected


def test_route_arrivals_one_decision_per_record(spark, folder):
    out = jobs.route_arrivals(spark, folder)
    rows = out.select("message_id", "pos", "decision").collect()
    keys = [(r[0], r[1]) for r in rows]
    assert len(keys) == len(set(keys))
    m = _pd(folder, "landing_messages")
    assert {k[0] for k in keys} == set(m["message_id"])
    assert all(r[2] for r in rows)


def test_failure_alerts_match_events(spark, folder):
    e = _pd(folder, "job_events")
    e = e.reset_index(drop=True)
    job = e["detail"].map(lambda x: x.get("jobName") if isinstance(x, dict) else None)
    state = e["detail"].map(lambda x: x.get("state") if isinstance(x, dict) else None)
    sel = e[(e["source"] == "etl.jobs") & (e["detail_type"] == "Job State Change")
            & job.isin(["clean_csv", "clean_tsv"]) & (state == "FAILED")]
    expected = set(sel["event_id"])
    got = [r["event_id"] for r in jobs.failure_alerts(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_last_write_wins(spark, folder):
    routed = jobs.route_arrivals(spark, folder).toPandas()
    r = routed[routed["decision"] == "routed"]
    expected = {}
    for ext, g in r.groupby("extension"):
        top = g.sort_values(["received_at", "message_id", "pos"]).iloc[-1]
        expected[ext] = (top["message_id"], int(top["pos"]), len(g))
    got = {x["extension"]: (x["message_id"], x["pos"], x["files"])
           for x in jobs.last_write_wins(spark, folder).collect()}
    assert got == expected


def test_reuploaded_keys(spark, folder):
    o = _pd(folder, "landing_objects")
    c = o.groupby(["bucket", "object_key"]).size()
    expected = {k: v for k, v in c.items() if v > 1}
    got = {(r["bucket"], r["object_key"]): r["versions"] for r in jobs.reuploaded_keys(spark, folder).collect()}
    assert got == expected


def test_latest_table_is_newest_created(spark, folder):
    t = _pd(folder, "catalog_tables").sort_values(["created_at", "table_name"], ascending=[False, True])
    got = jobs.latest_table(spark, folder).collect()[0]
    assert got["table_name"] == t.iloc[0]["table_name"]
