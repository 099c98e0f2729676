"""The landing tables' rules in plain Python, for comparison with the library's results.

Nothing here uses the library or Spark: files are read line by line, messages one by one.
"""

import json
import os
import re
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq

SEPARATORS = {"csv": ",", "CSV": ",", "txt": ",", "tsv": "\t", "dat": "\t"}


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def split_line(line, sep):
    """Fields of a line, an empty one as None.

    A quote that opens a field counts as a quotation where the field ends after its closing
    quote, or where it is never closed; otherwise the field is taken as it stands.
    """
    fields, at = [], 0
    while True:
        end = line.find(sep, at)
        end = len(line) if end < 0 else end
        value = line[at:end]
        if value.startswith('"'):
            close = at + 1
            while close < len(line) and line[close] != '"':
                close += 2 if line[close] == "\\" else 1
            end = line.find(sep, close)
            end = len(line) if end < 0 else end
            whole = close >= len(line) or not line[close + 1:end].strip()
            value = re.sub(r'\\(["\\])', r"\1", line[at + 1:close] if whole else line[at:end])
        fields.append(value or None)
        if end >= len(line):
            return fields
        at = end + 1


def strip_cr(line):
    return line[:-1] if line.endswith("\r") else line


def column_names(raw):
    lower = [(n or "").lower() for n in raw]
    return [f"_c{i}" if not n else f"{n}{i}" if lower.count(n.lower()) > 1 else n for i, n in enumerate(raw)]


class File:
    """A captured version read with one separator."""

    def __init__(self, rows, sep):
        rows = sorted(rows, key=lambda r: r["line_no"])
        self.key, self.bucket, self.rows = rows[0]["object_key"], rows[0]["bucket"], rows
        full = [(r["line_no"], strip_cr(r["line"])) for r in rows if any(c > " " for c in strip_cr(r["line"]))]
        self.header = full[0][1] if full else None
        self.raw_names = split_line(self.header, sep) if full else []
        self.names = column_names(self.raw_names)
        width = len(self.names)
        self.raw = {n: split_line(line, sep) for n, line in full[1:]}
        self.records = {n: (f + [None] * width)[:width] for n, f in self.raw.items()}
        self.kept = {n: f for n, f in self.records.items() if None not in f}


def lines_by_version(folder):
    found = defaultdict(list)
    for row in table(folder, "object_lines"):
        found[row["version_id"]].append(row)
    return found


def delimited_files(folder, sep=None):
    """Version id to file, by the ending of the key."""
    found = {}
    for version, rows in lines_by_version(folder).items():
        _, dot, ending = rows[0]["object_key"].rpartition(".")
        own = SEPARATORS.get(ending) if dot else None
        if own and sep in (None, own):
            found[version] = File(rows, own)
    return found


def arrivals(folder):
    """One dict for each record of the earliest delivery of every valid message."""
    first = {}
    for m in table(folder, "landing_messages"):
        order = (m["received_at"], m["receive_count"] or 0, m["body"] or "")
        if m["message_id"] not in first or order < first[m["message_id"]][0]:
            first[m["message_id"]] = order, m
    for _, m in first.values():
        try:
            body = json.loads(m["body"] or "")
        except ValueError:
            continue
        records = body.get("Records") if isinstance(body, dict) else None
        for pos, r in enumerate(records if isinstance(records, list) else []):
            s3 = r.get("s3") or {}
            obj, size = s3.get("object") or {}, (s3.get("object") or {}).get("size")
            when = r.get("eventTime")
            yield {"message_id": m["message_id"], "pos": pos, "received_at": m["received_at"],
                   "event_time": when and datetime.fromisoformat(when).astimezone(timezone.utc),
                   "event_name": r.get("eventName"), "bucket": (s3.get("bucket") or {}).get("name"),
                   "object_key": obj.get("key"), "size_bytes": size if type(size) is int else None,
                   "version_id": obj.get("versionId"), "sequencer": obj.get("sequencer")}


def extension(key):
    return key.rpartition(".")[2]


def decision(arrival, rules):
    """(decision, rule) of an arrival under ``rules`` by file type."""
    if None in (arrival["bucket"], arrival["object_key"], arrival["size_bytes"]):
        return "missing_field", None
    rule = rules.get(extension(arrival["object_key"]))
    if not rule:
        return "no_rule", None
    low, high = rule["min_size_mb"], rule["max_size_mb"]
    if low is None or high is None:
        return "invalid_rule", rule
    return "routed" if low <= arrival["size_bytes"] / 2**20 <= high else "out_of_bounds", rule


def routed_files(folder, job):
    """Version id to file of everything routed to ``job``, read with the job's separator."""
    rules = {r["file_type"]: r for r in table(folder, "routing_rules")}
    lines = lines_by_version(folder)
    sep = {"clean_csv": ",", "clean_tsv": "\t"}[job]
    return {a["version_id"]: File(lines[a["version_id"]], sep) for a in arrivals(folder)
            if a["version_id"] in lines and decision(a, rules)[0] == "routed"
            and decision(a, rules)[1]["job_name"] == job}


def plain(value):
    """A value in a form that both sides share: times as UTC texts, numbers rounded, rows as tuples."""
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).isoformat()
    if isinstance(value, float):
        return round(value, 6)
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def same(df, expected):
    """Whether the rows of ``df`` are those expected, in any order."""
    got = sorted((plain(tuple(r)) for r in df.collect()), key=repr)
    want = sorted(map(plain, expected), key=repr)
    assert len(got) == len(want)
    assert [(g, w) for g, w in zip(got, want) if g != w][:3] == []
    assert want
