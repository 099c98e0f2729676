"""Reports on announced files, rules and job events against plain Python."""

import math
from collections import defaultdict
from datetime import timedelta, timezone
from urllib.parse import unquote_plus

import pytest

from landfall.plans import jobs
from plain_model import arrivals, decision, extension, same, table

FIELDS = ["message_id", "pos", "received_at", "event_time", "event_name", "bucket", "object_key", "size_bytes",
          "version_id", "sequencer"]


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def announced(folder):
    found = list(arrivals(folder))
    for a in found:
        a["delay"] = a["event_time"] and (a["received_at"] - a["event_time"]).total_seconds()
    return found


def test_announced_records(spark, folder, announced):
    same(jobs.unnest_notifications(spark, folder).select(*FIELDS), [[a[f] for f in FIELDS] for a in announced])


def test_delays(spark, folder, announced):
    days, types = defaultdict(list), defaultdict(list)
    for a in announced:
        if a["event_time"]:
            days[a["event_time"].astimezone(timezone.utc).date()].append(a["delay"])
            if a["object_key"] is not None:
                types[extension(a["object_key"])].append(a["delay"])
    same(jobs.notification_delay_stats(spark, folder), [
        (day, len(d), min(d), math.fsum(d) / len(d), max(d), sum(x > 3600 for x in d)) for day, d in days.items()])
    late = [a for a in announced if a["event_time"] and a["delay"] > 600]
    same(jobs.late_notifications(spark, folder, 600), [
        [a[f] for f in ("message_id", "pos", "bucket", "object_key", "event_time", "received_at", "delay")] for a in late])
    got = {r["extension"]: r for r in jobs.approx_delay_quantiles(spark, folder).collect()}
    assert {e: r["records"] for e, r in got.items()} == {e: len(d) for e, d in types.items()}
    for e, d in types.items():
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            below, upto = sum(x < got[e][name] - 1e-7 for x in d), sum(x <= got[e][name] + 1e-7 for x in d)
            assert below - 1 <= (share + 0.01) * len(d) and upto + 1 >= (share - 0.01) * len(d)


def test_reconciliation(spark, folder, announced):
    listed = {o["version_id"]: o for o in table(folder, "landing_objects")}
    told = defaultdict(list)
    for a in announced:
        if a["version_id"] is not None:
            told[a["version_id"]].append(a)
    want = []
    for v in listed.keys() | told.keys():
        o, both = listed.get(v), v in listed and v in told
        want.append((v, v in told, v in listed, len({a["message_id"] for a in told.get(v, [])}),
                     any((a["bucket"], unquote_plus(a["object_key"] or "")) == (o["bucket"], o["object_key"])
                         for a in told[v]) if both else None,
                     any(a["size_bytes"] == o["size_bytes"] for a in told[v]) if both else None))
    same(jobs.notification_reconciliation(spark, folder), want)


def test_case_variants(spark, folder, announced):
    rules = {r["file_type"]: r for r in table(folder, "routing_rules")}
    lower = {name.lower(): name for name in rules}
    sizes = defaultdict(list)
    for a in announced:
        if decision(a, rules)[0] == "no_rule" and extension(a["object_key"]).lower() in lower:
            sizes[extension(a["object_key"])].append(a["size_bytes"])
    same(jobs.case_variant_extensions(spark, folder), [(e, lower[e.lower()], len(s), sum(s)) for e, s in sizes.items()])


def test_routing_by_the_rules_of_the_time(spark, folder, announced):
    seeds = {r["file_type"]: {**r, "change_id": None} for r in table(folder, "routing_rules")}
    changes = sorted(table(folder, "rule_changes"), key=lambda c: (c["changed_at"], c["change_id"]))
    want = []
    for a in announced:
        rules = dict(seeds)
        for c in changes:
            if c["changed_at"] <= a["received_at"]:
                rules.pop(c["file_type"], None)
                if c["op"] == "put":
                    rules[c["file_type"]] = c
        verdict, rule = decision(a, rules)
        want.append((a["message_id"], a["pos"], verdict, rule and rule["change_id"], rule and rule["job_name"]))
    got = jobs.route_with_rule_history(spark, folder).where("pos is not null and decision <> 'missing_field'")
    same(got.select("message_id", "pos", "decision", "rule_change_id", "job_name"),
         [w for w in want if w[2] != "missing_field"])


def test_rule_problems(spark, folder):
    seeds = table(folder, "routing_rules")
    types = [r["file_type"] for r in seeds]
    want = set()
    for r in [*seeds, *(c for c in table(folder, "rule_changes") if c["op"] == "put")]:
        low, high, change = r["min_size_mb"], r["max_size_mb"], r.get("change_id")
        problems = {"null_bound": None in (low, high), "min_above_max": None not in (low, high) and low > high,
                    "negative_bound": any(x is not None and x < 0 for x in (low, high)), "null_job": r["job_name"] is None,
                    "duplicate_type": change is None and types.count(r["file_type"]) > 1}
        want |= {(r["file_type"], change, p) for p, found in problems.items() if found}
    got = [tuple(r) for r in jobs.validate_rules(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_rolling_failure_rate(spark, folder):
    days, seen = defaultdict(lambda: [0, 0]), set()
    for e in table(folder, "job_events"):
        job = (e["detail"] or {}).get("jobName")
        if (e["source"], e["detail_type"]) == ("etl.jobs", "Job State Change") and job in ("clean_csv", "clean_tsv") \
                and e["event_id"] not in seen:
            seen.add(e["event_id"])
            total = days[job, e["event_time"].astimezone(timezone.utc).date()]
            total[0] += 1
            total[1] += e["detail"]["state"] == "FAILED"
    want = []
    for job, day in days:
        window = [n for (j, d), n in days.items() if j == job and day - timedelta(days=6) <= d <= day]
        events, failures = map(sum, zip(*window))
        want.append((job, day, events, failures, failures / events))
    same(jobs.job_failure_rate_rolling(spark, folder), want)
