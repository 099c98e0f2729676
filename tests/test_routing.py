"""Routing decisions on hand-built queue messages, checked against the rules by hand."""

import json
from datetime import datetime

from landfall.operators import routing as rt
from landfall.operators.notifications import parse_notifications

MiB = 1048576


def _rec(key, size, bucket="landing"):
    obj = {"eTag": "e", "versionId": "v-" + str(key), "sequencer": "01"}
    if key is not None:
        obj["key"] = key
    if size is not None:
        obj["size"] = size
    return {"eventVersion": "2.1", "eventTime": "2026-03-02T10:00:00.000Z", "eventName": "ObjectCreated:Put",
            "s3": {"bucket": {"name": bucket}, "object": obj}}


def _messages(spark):
    t = datetime(2026, 3, 2, 10, 5)
    later = datetime(2026, 3, 2, 11, 5)
    # made-up queue deliveries: valid, redelivered, malformed, test event, missing fields
    rows = [
        ("m1", t, 1, json.dumps({"Records": [_rec("in/a.csv", MiB), _rec("in/b.CSV", 10)]})),
        ("m1", later, 2, json.dumps({"Records": [_rec("in/a.csv", MiB), _rec("in/b.CSV", 10)]})),
        ("m2", t, 1, json.dumps({"Records": [_rec("in/big.csv", 100 * MiB), _rec("in/huge.csv", 100 * MiB + 1)]})),
        ("m3", t, 1, '{"Records": [ {"s3": '),
        ("m4", t, 1, json.dumps({"Service": "test", "Event": "TestEvent"})),
        ("m5", t, 1, json.dumps({"Records": [_rec(None, 5), _rec("in/s.tsv", "12"), _rec("in/t.tsv", 12.0)]})),
        ("m6", t, 1, json.dumps({"Records": [_rec("in/noext", 1), _rec("in/x.tsv", 50 * MiB), _rec("in/y.tsv", 0)]})),
        ("m6", t, 1, json.dumps({"Records": [_rec("in/noext", 1), _rec("in/x.tsv", 50 * MiB), _rec("in/y.tsv", 0)]})),
    ]
    return spark.createDataFrame(rows, "message_id string, received_at timestamp, receive_count int, body string")


def _rules(spark):
    return spark.createDataFrame([("csv", 0.0, 100.0, "clean_csv"), ("tsv", 0.0, 50.0, "clean_tsv")],
                                 "file_type string, min_size_mb double, max_size_mb double, job_name string")


def test_route_decisions(spark):
    out = rt.route_arrivals(_messages(spark), _rules(spark))
    got = {(r["message_id"], r["pos"]): r["decision"] for r in out.collect()}
    assert got == {
        ("m1", 0): "routed", ("m1", 1): "no_rule",
        ("m2", 0): "routed", ("m2", 1): "out_of_bounds",
        ("m3", None): "malformed_json", ("m4", None): "no_records",
        ("m5", 0): "missing_field", ("m5", 1): "missing_field", ("m5", 2): "missing_field",
        ("m6", 0): "no_rule", ("m6", 1): "routed", ("m6", 2): "routed",
    }
    assert out.count() == len(got)
    first = out.where("message_id = 'm1'").select("received_at").distinct().collect()
    assert [r[0] for r in first] == [datetime(2026, 3, 2, 10, 5)]


def test_rules_broadcast_in_plan(spark):
    plan = rt.route_arrivals(_messages(spark), _rules(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_parse_notifications_counts(spark):
    p = {r["message_id"]: r for r in parse_notifications(_messages(spark)).collect()}
    assert p["m1"]["deliveries"] == 2 and p["m1"]["record_count"] == 2
    assert p["m6"]["deliveries"] == 2
    assert p["m3"]["status"] == "malformed_json" and p["m4"]["status"] == "no_records"
    assert p["m5"]["bad_records"] == 3


def test_rules_upsert_applies_changes_in_order(spark):
    changes = spark.createDataFrame(
        [(1, datetime(2026, 3, 5), "put", "tsv", 0.0, 10.0, "clean_tsv"),
         (2, datetime(2026, 3, 6), "put", "dat", 0.0, 5.0, "clean_tsv"),
         (3, datetime(2026, 3, 6), "delete", "dat", None, None, None),
         (4, datetime(2026, 3, 7), "delete", "nope", None, None, None)],
        "change_id bigint, changed_at timestamp, op string, file_type string, min_size_mb double, "
        "max_size_mb double, job_name string")
    cur = {r["file_type"]: r for r in rt.rules_upsert(_rules(spark), changes).collect()}
    assert set(cur) == {"csv", "tsv"}
    assert cur["tsv"]["max_size_mb"] == 10.0
