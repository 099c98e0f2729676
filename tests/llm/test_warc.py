"""WARC archives read back in full and by URL."""

import base64
import gzip
import hashlib

from landfall.llm import warc

ROWS = [(3, "http://www.example.com/b?q=1", "<p>same</p>"), (1, "https://a.example.com/", "<p>same</p>"), (2, None, None),
        (4, "http://example.org/é x", ""), (5, "no host", "Ü" * 50_000), (6, "http://www.example.com/b?q=1", "other"),
        (7, "http://www.example.com/line\nbreak", "<p>same</p>")]
SCHEMA = "page_id bigint, url string, html string"


def find(spark, path, urls):
    return warc.find_pages(spark, path, spark.createDataFrame([(u,) for u in urls], "url string")).collect()


def test_round_trip_and_lookup(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 2)
    path = str(tmp_path / "w")
    warc.write_archive(spark.createDataFrame(ROWS, SCHEMA), path)
    got = {r["page_id"]: r for r in warc.read_archive(spark, path).collect()}
    first = {3: 1, 7: 1, 4: 2}
    for page, url, html in ROWS:
        payload = (html or "").encode()
        assert tuple(got[page]) == (
            page, url, "revisit" if page in first else "response", first.get(page),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload), None if page in first else payload)
    urls = ["http://www.example.com/b?q=1", "http://nowhere.example/", "no host"]
    assert sorted(r["page_id"] for r in find(spark, path, urls * 2)) == [3, 5, 6]
    assert find(spark, path, []) == [] == find(spark, path, ["http://nowhere.example/"])
    assert sorted(find(spark, path, [url for _, url, _ in ROWS])) == sorted(got.values())


def test_records_are_plain_warc(spark, tmp_path):
    warc.write_archive(spark.createDataFrame(ROWS[:1] * 2, SCHEMA), str(tmp_path / "w"), min_revisit_bytes=1000)
    data = b"".join(gzip.decompress(f.read_bytes()) for f in sorted((tmp_path / "w" / "records").iterdir()))
    assert data.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 2 and data.endswith(b"<p>same</p>\r\n\r\n")


def test_no_pages(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "w"))
    assert warc.read_archive(spark, str(tmp_path / "w")).collect() == []
    assert find(spark, str(tmp_path / "w"), ["http://a.example/", None]) == []


def test_pages_without_an_id(spark, tmp_path):
    rows = [(None, "http://a.example/", "same"), (8, "http://b.example/", "same"), (None, "http://c.example/", "other"),
            (None, "http://d.example/", "other"), (None, None, None)]
    warc.write_archive(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "w"))
    got = {r["url"]: (r["page_id"], r["record_type"], r["refers_to"], r["payload"])
           for r in warc.read_archive(spark, str(tmp_path / "w")).collect()}
    assert got == {"http://a.example/": (None, "revisit", 8, None), "http://b.example/": (8, "response", None, b"same"),
                   "http://c.example/": (None, "response", None, b"other"),
                   "http://d.example/": (None, "response", None, b"other"), None: (None, "response", None, b"")}
    assert [r["page_id"] for r in find(spark, str(tmp_path / "w"), ["http://c.example/"])] == [None]


def test_a_url_with_more_records_than_a_file_holds(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    path = str(tmp_path / "w")
    rows = [(i, "http://hot.example/" if i % 3 else f"http://{i}.example/", f"text {i}") for i in range(400)]
    # without coalescing, the records of the one URL are spread over several files
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        warc.write_archive(spark.createDataFrame(rows, SCHEMA), path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    blocks = spark.read.parquet(f"{path}/directory").where("last_key = 'example,hot)/'")
    assert blocks.select("index_file").distinct().count() > 1
    found = find(spark, path, ["http://hot.example/", "http://9.example/", "http://10.example/"])
    assert sorted((r["page_id"], r["payload"].decode()) for r in found) == [
        (i, f"text {i}") for i in range(400) if i % 3 or i == 9]
