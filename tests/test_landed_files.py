"""Jobs that read files where they landed. All files are made up, some of them damaged on purpose."""

import os

import pytest
from pyspark.sql import functions as F
from landfall.sources.delimited_files import read_text_lines
from landfall.sources.folders import LISTING_TASKS

FILES = {
    "sub dir/a [1].csv": b"id,name\r\n1,x\r\n2,\r\n3,y,more\r\nid,name\r\n",
    "na\xefve+50%.csv": b"\n \nname,id\nx\ry,1\n\"q,\",2\n",
    "t.tsv": b"k\tv\n1\ta,b\n2\t\n",
    "only header.dat": b"k\tv\n",
    "blank.csv": b"\n \r\n",
    "damaged.csv.gz": b"this is not compressed",
}


@pytest.fixture
def folder(tmp_path):
    for name, content in FILES.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "in")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_many_files_are_listed_by_few_tasks(spark, tmp_path):
    limit = 4 * spark.sparkContext.defaultParallelism
    paths = [tmp_path / f"{i}.csv" for i in range(limit + 8)]
    for p in paths:
        p.write_text("a\n1\n")
    before = spark.conf.get(LISTING_TASKS)
    spark.sparkContext.setJobGroup("listing", "list files")
    try:
        lines = read_text_lines(spark, [str(p) for p in paths])
    finally:
        spark.sparkContext.setJobGroup("default", "")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert 0 < sum(s.numTasks for s in stages) <= limit
    assert lines.count() == 2 * len(paths) and spark.conf.get(LISTING_TASKS) == before
