"""The line tokenizer must read every line exactly as Spark's CSV reader does."""

import os

import pytest
from pyspark.sql import functions as F

from landfall.functions.delimited import COMMA, TAB
from landfall.operators import delimited as dl

# made-up lines covering the reader's edge cases: blanks, quotes, escapes, padding,
# short and long rows, CR endings, null-like texts, a broken quoted value
CSV_LINES = [
    "id,name,,Name,qty",
    "1,alice,x,y,3",
    "2,,x,y,4",
    '3,"",x,y,5',
    "4,  padded  ,x,y,6",
    "5,short",
    "6,a,b,c,d,e,f",
    "",
    '7,"quoted, comma",x,y,7',
    '8,"esc \\" quote",x,y,8',
    '9,"doubled "" quote",x,y,9',
    '10,"open quote never closed,x,y,10',
    '11,"closed"tail,x,y,11',
    '12,"closed"  ,x,y,12',
    "13,NULL,NaN,n/a,-",
    "14,café,東京,x,007\r",
    '15,"broken',
    'value",x,y,15',
    "id,name,,Name,qty",
    '16,back\\slash,"a\\\\b",x,1',
]

TSV_LINES = [
    "k\tv\tw",
    "1\ta,b\tc",
    "2\t\tc",
    '3\t"q\tq"\tc',
    "4\tonly",
    "5\t  \tz",
]


def _write(tmp_path, name, lines):
    p = os.path.join(tmp_path, name)
    with open(p, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    return p


def _lines_df(spark, lines, key):
    rows = [("v1", "b", key, i + 1, ln) for i, ln in enumerate(lines)]
    return spark.createDataFrame(rows, "version_id string, bucket string, object_key string, line_no int, line string")


@pytest.mark.parametrize("lines,key,sep", [(CSV_LINES, "in/a.csv", COMMA), (TSV_LINES, "in/a.tsv", TAB)])
def test_scan_matches_spark_reader(spark, tmp_path, lines, key, sep):
    path = _write(str(tmp_path), "f" + key[-4:], lines)
    ref = spark.read.option("header", True).option("sep", sep).csv(path)
    expected = sorted(tuple(r) for r in ref.collect())
    hdrs, recs = dl.scan(_lines_df(spark, lines, key))
    got = sorted(tuple(r["fields"]) for r in recs.collect())
    assert got == expected
    assert hdrs.collect()[0]["columns"] == ref.columns


def test_drop_null_records_matches_na_drop(spark, tmp_path):
    path = _write(str(tmp_path), "g.csv", CSV_LINES)
    ref = spark.read.option("header", True).csv(path).na.drop(how="any")
    expected = sorted(tuple(r) for r in ref.collect())
    _, recs = dl.scan(_lines_df(spark, CSV_LINES, "in/g.csv"))
    got = sorted(tuple(r["fields"]) for r in dl.drop_null_records(recs).collect())
    assert got == expected
    assert any(" padded " in (v or "") for row in got for v in row)


def test_written_value_matches_writer_round_trip(spark, tmp_path):
    vals = ["  padded  ", "   ", "plain", "a,b", 'q"q', "\ttab"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    out = str(tmp_path / "w")
    df.write.option("header", True).csv(out)
    back = sorted((r["v"] is None, r["v"] or "") for r in spark.read.option("header", True).csv(out).collect())
    from landfall.functions.delimited import written_value
    mine = sorted((r["w"] is None, r["w"] or "")
                  for r in df.select(written_value(F.col("v")).alias("w")).collect())
    assert mine == back


def test_header_only_and_blank_files(spark):
    lines = _lines_df(spark, ["a,b"], "x/h.csv").unionByName(_lines_df(spark, [""], "x/e.csv")
                                                           .withColumn("version_id", F.lit("v2")))
    hdrs, recs = dl.scan(lines)
    assert [r["version_id"] for r in hdrs.collect()] == ["v1"]
    assert recs.count() == 0
    assert {r["version_id"] for r in dl.readable_versions(lines).collect()} == {"v1"}


def test_whitespace_only_line_is_skipped(spark):
    # like the CSV reader, which trims a line before it tests whether it is empty
    _, recs = dl.scan(_lines_df(spark, ["a,b", "   ", "\r", "1,2"], "x/w.csv"))
    got = sorted((r["line_no"], tuple(r["fields"])) for r in recs.collect())
    assert got == [(4, ("1", "2"))]
