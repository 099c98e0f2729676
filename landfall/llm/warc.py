"""WARC archives of web pages with a two-level index by reversed host.

Records lie in the order of their keys (``com,example,www)/path``), each in a gzip member of
its own. The index has the same order: its lines are packed into compressed blocks, and a
sparse directory keeps the first and last key of every block. Finding a page takes a binary
search in the directory, one read of a block, a binary search in it and one read of a
record. Many pages are found at once: each task searches one index file's part of the
directory, reads a block once for all keys in it, and records that lie together in one stretch.

An archive is a folder: ``records`` and ``index`` hold the files, ``directory`` is a Parquet
table of the blocks. Tasks name their files at random, and the directory lists only those of
tasks that finished, so a repeated task leaves unused files at worst.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import stored

BLOCK_LINES = 500
BLOCK_BYTES = 4 << 20
LEVEL = 3
#: How the record id of a page with a page_id starts.
_PAGE = "<urn:x-page:"
_DIRECTORY = "first_key string, last_key string, index_file string, offset bigint, length bigint"
_PLACE = "file string, offset bigint, length bigint"
_RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
           "payload_bytes bigint, payload binary")


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels reversed, then the path; an empty text for null."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(.*)$", 1)
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)
    return F.coalesce(F.regexp_replace(F.when(host != "", key).otherwise(url), r"[\x00-\x20]", "_"), F.lit(""))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = first != page_id
    block = http if revisit else http + payload
    # record ids are unique, also those of pages without a page_id
    name = f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"{_PAGE}{page_id}>"
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name,
            "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest(payload)}",
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        head["WARC-Target-URI"] = json.dumps(url)[1:-1]
    if revisit:
        head |= {"WARC-Refers-To": f"{_PAGE}{first}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][len(_PAGE):-1]) if fields.get(name, "").startswith(_PAGE) else None
    url = fields.get("WARC-Target-URI")
    revisit = fields["WARC-Type"] == "revisit"
    return (number("WARC-Record-ID"), None if url is None else json.loads(f'"{url}"'), fields["WARC-Type"],
            number("WARC-Refers-To"), fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
            int(http.rpartition(b": ")[2]), None if revisit else payload)


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Archive every page (page_id, url, html) under the folder ``path``.

    Of pages with equal payloads the one with the smallest page_id is stored as a response,
    the others refer to it as revisits; payloads under ``min_revisit_bytes`` are always
    stored. A page without a page_id can refer to another, but none refers to it: where no
    page of equal payload has a page_id, all are responses. A null html is an empty payload, a
    null url is left out. An empty table gives an archive without records.
    """
    body = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    sized = body.withColumn("sha1", F.sha1("payload"))
    firsts = (sized.where(F.length("payload") >= min_revisit_bytes).groupBy("sha1")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = (sized.join(stored(firsts, "equal-payloads"), "sha1", "left")
            .select(url_key(F.col("url")).alias("key"), "page_id", "url", F.coalesce("first", "page_id").alias("first"),
                    "payload"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        name = uuid.uuid4().hex
        files = {kind: f"{root}/{kind}/{name}.gz" for kind in ("records", "index")}
        for kind in files:
            store.create_dir(f"{root}/{kind}")
        blocks: list[tuple] = []
        lines: list[str] = []
        with store.open_output_stream(files["records"], compression=None) as records, \
                store.open_output_stream(files["index"], compression=None) as index:
            def close() -> None:
                packed = gzip.compress("\n".join(lines).encode("utf-8", "surrogatepass"), LEVEL)
                keys = [line.split(" ", 1)[0] for line in (lines[0], lines[-1])]
                blocks.append((*keys, f"index/{name}.gz", index.tell(), len(packed)))
                index.write(packed)
                lines.clear()

            since = 0
            for batch in batches:
                for i in range(batch.num_rows):
                    key, page_id, url, first, payload = (c[i].as_py() for c in batch.columns)
                    packed = gzip.compress(_record(page_id, url, payload, first, date), LEVEL)
                    lines.append(f"{key} {'-' if page_id is None else page_id} records/{name}.gz {records.tell()} {len(packed)}")
                    records.write(packed)
                    if len(lines) == BLOCK_LINES or records.tell() - since > BLOCK_BYTES:
                        close()
                        since = records.tell()
            if lines:
                close()
        columns = list(zip(*blocks)) or [[]] * 5
        kinds = [pa.string()] * 3 + [pa.int64()] * 2
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                         ["first_key", "last_key", "index_file", "offset", "length"])

    (rows.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
     .mapInArrow(run, _DIRECTORY).write.parquet(f"{path}/directory"))


class _Files:
    """Byte ranges of an archive's files."""

    def __init__(self, path: str) -> None:
        self.store, self.root = fs.FileSystem.from_uri(path)

    def part(self, name: str, offset: int, length: int) -> bytes:
        with self.store.open_input_file(f"{self.root}/{name}") as f:
            return f.read_at(length, offset)

    def lines(self, name: str, offset: int, length: int) -> list[str]:
        """The index lines of one block."""
        return gzip.decompress(self.part(name, offset, length)).decode("utf-8", "surrogatepass").split("\n")


def _places(lines: list[str]) -> pa.RecordBatch:
    """Where the records of some index lines lie."""
    found = [line.split(" ")[2:] for line in lines]
    return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                       *(pa.array([int(f[i]) for f in found], pa.int64()) for i in (1, 2))],
                                      ["file", "offset", "length"])


def _fetch(places: DataFrame, path: str) -> DataFrame:
    """The records at ``places``; neighbours in a file are read together, up to BLOCK_BYTES at once."""
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [f.split()[0] for f in _RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files(path)

        def read(stretch: list[tuple]) -> pa.RecordBatch:
            name, start, _ = stretch[0]
            data = files.part(name, start, stretch[-1][1] + stretch[-1][2] - start)
            found = [_parse(gzip.decompress(data[at - start:at - start + n])) for _, at, n in stretch]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names)

        stretch: list[tuple] = []
        for batch in batches:
            for place in zip(*(c.to_pylist() for c in batch.columns)):
                if stretch and (place[:2] != (stretch[-1][0], stretch[-1][1] + stretch[-1][2])
                                or place[1] + place[2] - stretch[0][1] > BLOCK_BYTES or len(stretch) == BLOCK_LINES):
                    yield read(stretch)
                    stretch = []
                stretch.append(place)
        if stretch:
            yield read(stretch)

    return places.mapInArrow(run, _RECORD)


def _directory(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DIRECTORY).parquet(f"{path}/directory")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    Digest and size are those of the full payload; a revisit has no payload of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Files(path)
        for batch in batches:
            for block in zip(*(c.to_pylist() for c in batch.columns)):
                yield _places(files.lines(*block))

    return _fetch(_directory(spark, path).select("index_file", "offset", "length").mapInArrow(run, _PLACE), path)


def find_pages(spark: SparkSession, path: str, urls: DataFrame) -> DataFrame:
    """The records of all URLs in the column ``url``, as :func:`read_archive` returns them.

    URLs with equal keys (:func:`url_key`) find the same records, and a null finds those without
    a URL; a record is returned once however often it is asked for. The driver holds the key
    range of each index file, of which writing makes one a task; blocks are searched in tasks.
    """
    directory = _directory(spark, path)
    ranges = sorted(map(tuple, directory.groupBy("index_file").agg(F.min("first_key"), F.max("last_key"))
                        .select("min(first_key)", "max(last_key)", "index_file").collect()))
    firsts, lasts, names = ([r[i] for r in ranges] for i in range(3))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_pylist()
            # a key with many records can go on through several files
            found = [(k, name) for k in keys for name in names[bisect_left(lasts, k):bisect_right(firsts, k)]]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)],
                                             ["key", "index_file"])

    def search(keys: pa.Table, blocks: pa.Table) -> pa.Table:
        files = _Files(path)
        blocks = blocks.sort_by("offset")
        starts, ends = blocks["first_key"].to_pylist(), blocks["last_key"].to_pylist()
        wanted: dict[int, list[str]] = {}
        for key in sorted(keys["key"].to_pylist()):
            for i in range(bisect_left(ends, key), bisect_right(starts, key)):
                wanted.setdefault(i, []).append(key)
        found = []
        for i, inside in sorted(wanted.items()):
            lines = files.lines(*(blocks[c][i].as_py() for c in ("index_file", "offset", "length")))
            found.append(_places([line for key in inside
                                  for line in lines[bisect_left(lines, key + " "):bisect_left(lines, key + "!")]]))
        return pa.Table.from_batches(found or [_places([])])

    keys = urls.select(url_key(F.col("url")).alias("key")).distinct().mapInArrow(assign, "key string, index_file string")
    # as many tasks as wrote the archive: keys are small, but the records read for them are not
    keys, blocks = (df.repartition(max(1, len(names)), "index_file").groupBy("index_file") for df in (keys, directory))
    return _fetch(keys.cogroup(blocks).applyInArrow(search, _PLACE), path)
