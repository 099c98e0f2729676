"""Writing one partition per file. The rows are made up."""

from landfall.sources.partitions import write_partitions

NAMES = ["a", "it's 50%/[x]", None, "", "na\xefve+ b", "{c}=1"]


def test_partitions_are_replaced_one_by_one(spark, tmp_path):
    out = str(tmp_path / "a b%20")
    rows = [(k, f"{i}", i) for k in NAMES for i in (2, 1, 0)]
    write_partitions(spark.createDataFrame(rows, "k string, value string, n int"), out, ["k"], "n", "text")
    write_partitions(spark.createDataFrame([("a", None, 1), ("a", "last", 2)], "k string, value string, n int"), out, ["k"], "n", "text")
    got = {}
    for name, line in spark.read.text(out).select("k", "value").collect():
        got.setdefault(name, []).append(line)
    assert got.pop(None) == ["0", "0", "1", "1", "2", "2"]
    assert got == {"a": ["", "last"]} | {k: ["0", "1", "2"] for k in NAMES[1:] if k}


def test_tasks_put_their_own_files_in_place(spark, tmp_path):
    """Nothing is left for the end of the job, which would take as long as there are files."""
    rows = spark.range(3000).selectExpr("cast(id % 1000 as string) k", "id", "array(cast(id as string), null) v")
    write_partitions(rows, str(tmp_path / "t"), ["k"], "id", "parquet")
    assert sorted(p.name for p in (tmp_path / "t" / "k=7").iterdir()) == ["rows.parquet"]
    back = spark.read.parquet(str(tmp_path / "t"))
    assert back.count() == 3000 and back.where("k = 7").orderBy("id").collect()[1][:2] == (1007, ["1007", None])
