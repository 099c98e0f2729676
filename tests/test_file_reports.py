"""Scans, cleaning jobs and reports on captured files against plain Python."""

from collections import Counter, defaultdict

import pytest

from landfall.plans import jobs
from plain_model import delimited_files, extension, lines_by_version, routed_files, same, strip_cr, table


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def files(folder):
    return delimited_files(folder)


def test_scans(spark, folder):
    for job, sep in ((jobs.csv_scan, ","), (jobs.tsv_scan, "\t")):
        same(job(spark, folder).select("version_id", "object_key", "line_no", "fields", "raw_fields"),
             [(v, f.key, n, r, len(f.raw[n])) for v, f in delimited_files(folder, sep).items() for n, r in f.records.items()])


def test_headers(spark, folder, files):
    same(jobs.file_headers(spark, folder).selectExpr(
        "version_id", "object_key", "ordinal", "nullif(raw_name, '')", "column_name"),
        [(v, f.key, i, raw, name) for v, f in files.items() for i, (raw, name) in enumerate(zip(f.raw_names, f.names), 1)])


def test_cleaning_jobs_and_what_their_output_reads_back_as(spark, folder):
    for name, job, back in (("clean_csv", jobs.clean_csv_job, jobs.csv_sink_roundtrip),
                            ("clean_tsv", jobs.clean_tsv_job, jobs.tsv_sink_roundtrip)):
        kept = [(v, f.key, n, r) for v, f in routed_files(folder, name).items() for n, r in f.kept.items()]
        same(job(spark, folder), kept)
        white = "".join(map(chr, range(33)))
        same(back(spark, folder), [(v, [x.strip(white) or None for x in r]) for v, _, _, r in kept])


def test_cells(spark, folder):
    cells = [(v, f.key, n, c, x) for job in ("clean_csv", "clean_tsv") for v, f in routed_files(folder, job).items()
             for n, r in f.kept.items() for c, x in zip(f.names, r)]
    same(jobs.cleaned_cells_long(spark, folder), [(v, n, c, x) for v, _, n, c, x in cells])
    values = defaultdict(list)
    for _, key, _, c, x in cells:
        values[extension(key), c].append(x)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.approx_distinct_values_per_column(spark, folder).collect()}
    assert got.keys() == values.keys()
    for group, listed in values.items():
        count, exact = got[group][1], len(set(listed))
        assert got[group][0] == len(listed) and abs(count - exact) <= (0 if exact <= 100 else 0.05 * exact)


def test_quality_and_quarantine(spark, folder, files):
    same(jobs.file_quality_report(spark, folder), [
        (v, f.key, len(f.rows), sum(not strip_cr(r["line"]) for r in f.rows), len(f.records), len(f.kept),
         len(f.records) - len(f.kept), sum(len(x) < len(f.names) for x in f.raw.values()),
         sum(len(x) > len(f.names) for x in f.raw.values()), all(r["line"].endswith("\r") for r in f.rows))
        for v, f in files.items()])
    text = {(v, r["line_no"]): r["line"] for v, f in files.items() for r in f.rows}
    same(jobs.quarantined_rows(spark, folder), [
        (v, n, text[v, n], "too_few_fields" if len(f.raw[n]) < len(f.names) else "empty_field",
         [c for c, x in zip(f.names, r) if x is None])
        for v, f in files.items() for n, r in f.records.items() if n not in f.kept])
    same(jobs.truncated_records(spark, folder), [
        (v, n, len(f.names), len(raw), n in f.kept, raw[len(f.names):])
        for v, f in files.items() for n, raw in f.raw.items() if len(raw) > len(f.names)])


def test_null_profile(spark, folder, files):
    found = defaultdict(lambda: [0, 0, 0, 0])
    for f in files.values():
        for r in f.records.values():
            for c, x in zip(f.names, r):
                marks = (True, x is None, x is not None and not x.strip(), x in ("NULL", "null", "NaN", "n/a", "-"))
                found[extension(f.key), c] = [a + b for a, b in zip(found[extension(f.key), c], marks)]
    same(jobs.column_null_profile(spark, folder).where("records > 0"), [(*k, *v) for k, v in found.items()])


def test_header_drift(spark, folder, files):
    modified = {o["version_id"]: o["last_modified"] for o in table(folder, "landing_objects")}
    seen = defaultdict(list)
    for v, f in files.items():
        if f.header is not None:
            seen[f.bucket, f.key[:f.key.rfind("/") + 1], f.header].append(modified.get(v))
    folders = Counter(k[:2] for k in seen)
    same(jobs.header_drift(spark, folder), [
        (*k, len(t), min(filter(None, t), default=None), max(filter(None, t), default=None), folders[k[:2]])
        for k, t in seen.items()])


def test_version_diff(spark, folder):
    modified = {o["version_id"]: o["last_modified"] for o in table(folder, "landing_objects")}
    versions = defaultdict(list)
    for v, rows in lines_by_version(folder).items():
        if v in modified:
            versions[rows[0]["bucket"], rows[0]["object_key"]].append((modified[v], v, Counter(r["line"] for r in rows)))
    want = []
    for key, found in versions.items():
        found.sort(key=lambda x: x[:2])
        for (_, old_id, old), (_, new_id, new) in zip(found, found[1:]):
            want.append((*key, new_id, old_id, (new - old).total(), (old - new).total(), (new & old).total()))
    same(jobs.version_line_diff(spark, folder), want)


def test_repeated_and_broken_lines(spark, folder, files):
    want = []
    for v, rows in lines_by_version(folder).items():
        at = defaultdict(list)
        for r in rows:
            if r["line_no"] > 1 and strip_cr(r["line"]):
                at[strip_cr(r["line"])].append(r["line_no"])
        want += [(v, line, len(n), min(n)) for line, n in at.items() if len(n) > 1]
    same(jobs.duplicate_lines_within_file(spark, folder), want)
    same(jobs.repeated_header_lines(spark, folder), [
        (v, r["line_no"]) for v, f in files.items() for r in f.rows[1:] if strip_cr(r["line"]) == strip_cr(f.rows[0]["line"])])
    odd = {(v, r["line_no"]) for v, f in files.items() for r in f.rows
           if (r["line"].count('"') - r["line"].count('\\"')) % 2}
    same(jobs.broken_quoted_records(spark, folder), [(v, n, (v, n + 1) in odd) for v, n in odd])
