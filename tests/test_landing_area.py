"""Jobs over a small landing area whose results are worked out by hand. All rows are made up."""

import json
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from landfall.functions.delimited import strip_cr
from landfall.operators import catalog, landing
from landfall.operators import delimited as dl

T0 = datetime(2026, 3, 2, 12)
MIB = 1 << 20
RULE = "file_type string, min_size_mb double, max_size_mb double, job_name string"
CHANGE = "change_id bigint, changed_at timestamp, op string, " + RULE


def at(minutes):
    return T0 + timedelta(minutes=minutes)


def record(key, version, size=100, minute=0):
    obj = {"key": key, "size": size, "versionId": version}
    return {"eventTime": at(minute).isoformat() + ".000Z", "eventName": "put",
            "s3": {"bucket": {"name": "b"}, "object": {k: v for k, v in obj.items() if v is not None}}}


FILES = {
    "v1": ("in/a.csv", ["id,name", "1,x", "2,", "3, ", "1,x"]),
    "v2": ("in/b.csv", ["name,id", "x,1", "007,9"]),
    "v3": ("in/c.tsv", ["id\tname", "5\ty"]),
    "v4": ("in/d.csv", ["", " \r"]),
    "v5": ("in/e.json", ['{"a": 1}', "[2]", "{broken"]),
    "v6": ("in/f.CSV", ["id", "8"]),
}
MESSAGES = [
    ("m1", 1, [record("in/a.csv", "v1"), record("in/b.csv", "v2")]),
    ("m2", 2, [record("in/c.tsv", "v3"), record("in/d.csv", "v4"), record("in/no_size.csv", "v9", None)]),
    ("m3", 3, [record("in/e.json", "v5")]),
    ("m4", 4, [record("in/f.CSV", "v6")]),
]


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_one_trailing_carriage_return_goes(spark):
    df = spark.createDataFrame([("a\r\r",), ("a\r",), ("\ra",)], "l string")
    assert [r[0] for r in df.select(strip_cr(F.col("l"))).collect()] == ["a\r", "a", "\ra"]


def test_bursts_cross_slice_edges(spark):
    minutes = [0, 1, 2, 3, 10, 30, 31]
    arrivals = spark.createDataFrame([(f"x{i}.csv", at(m), "b" if i % 2 else "c", 5) for i, m in enumerate(minutes)],
                                     "object_key string, event_time timestamp, bucket string, size_bytes bigint")
    got = landing.upload_bursts(arrivals, slice_seconds=90)
    assert rows(got) == [("csv", at(0), at(3), 4, 20, 2), ("csv", at(30), at(31), 2, 10, 2)]


def test_small_groups_of_keys_are_counted_exactly(spark):
    objects = spark.range(20_000).select(F.concat(F.lit("b"), F.col("id") % 200).alias("bucket"), F.lit(T0).alias("last_modified"),
                                         F.concat(F.lit("k"), F.col("id")).alias("object_key"))
    got = landing.approx_distinct_keys_daily(objects)
    assert got.count() == 200 and got.where("distinct_keys <> 100").count() == 0


def test_distinct_records_carry_their_values_once(spark):
    recs = spark.createDataFrame([("csv", "v1", 2, ["b", "a"], ["1", None]), ("csv", "v2", 2, ["a", "b"], [None, "1"])],
                                 "extension string, version_id string, line_no int, columns array<string>, fields array<string>")
    objects = spark.createDataFrame([("v1", at(0)), ("v2", at(1))], "version_id string, last_modified timestamp")
    got = dl.distinct_records(recs, objects)
    assert rows(got) == [("csv", "v1", 2, ["b", "a"], ["1", None], 2, 2)]
    assert not re.search(r"min\(struct\(.*fields#", got._jdf.queryExecution().analyzed().toString())


def test_extract_history_follows_each_row(spark):
    versions = [["id,n", "1,a", "2,b"], ["id,n", "1,a", "2,c", "2,d"], ["id,n", "2,d"], ["id,n", "1,a", "2,d"]]
    lines = spark.createDataFrame([(f"v{v}", "b", "x.csv", i, line) for v, text in enumerate(versions)
                                   for i, line in enumerate(text, 1)],
                                  "version_id string, bucket string, object_key string, line_no int, line string")
    objects = spark.createDataFrame([(f"v{v}", "b", "x.csv", at(v)) for v in range(4)],
                                    "version_id string, bucket string, object_key string, last_modified timestamp")
    hdrs, recs = dl.scan(lines)
    assert rows(dl.extract_row_history(recs, hdrs, objects), "row_id", "from_version_id", "valid_to", "fields") == [
        ("1", "v0", at(2), ["1", "a"]), ("1", "v3", None, ["1", "a"]), ("2", "v0", at(1), ["2", "b"]), ("2", "v1", None, ["2", "d"])]


def test_renamed_columns_start_a_new_row_history(spark):
    lines = spark.createDataFrame([(v, "b", "x.csv", i, line) for v, text in (("v0", ["id,n", "1,a"]), ("v1", ["id,m", "1,a"]))
                                   for i, line in enumerate(text, 1)],
                                  "version_id string, bucket string, object_key string, line_no int, line string")
    objects = spark.createDataFrame([("v0", "b", "x.csv", at(0)), ("v1", "b", "x.csv", at(1))],
                                    "version_id string, bucket string, object_key string, last_modified timestamp")
    hdrs, recs = dl.scan(lines)
    assert rows(dl.stored_again(hdrs, objects), "version_id", "no", "same_columns") == [("v0", 1, False), ("v1", 2, False)]
    assert rows(dl.extract_row_history(recs, hdrs, objects), "from_version_id", "columns", "valid_to") == [
        ("v0", ["id", "n"], at(1)), ("v1", ["id", "m"], None)]


def storing(monkeypatch, module):
    """The frames that ``module`` stores from now on, by name."""
    found, store = {}, module.stored
    monkeypatch.setattr(module, "stored", lambda df, name: found.setdefault(name, df) and store(df, name))
    return found


def test_view_target_health(spark):
    publishes = spark.createDataFrame([(1, at(1), None), (2, at(2), "a"), (3, at(3), None), (4, at(3), "b")],
                                      "publish_id bigint, published_at timestamp, view_table string")
    col = "columns array<struct<name:string,data_type:string>>"
    tables = spark.createDataFrame([(1, "a", False, 5, [("x", "int")]), (2, "a", False, 5, [("x", "int")]),
                                    (3, "a", True, 0, [("x", None)])],
                                   f"publish_id bigint, table_name string, deprecated boolean, row_count bigint, {col}")
    assert rows(catalog.view_target_health(publishes, tables).drop("published_at")) == [
        (1, None, False, None, None, None), (2, "a", True, False, False, False),
        (3, "a", True, True, True, True), (4, "b", False, None, None, None)]
