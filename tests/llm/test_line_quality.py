"""Quality counts and boilerplate lines shared by the documents of a host."""

import random
import re

from landfall.llm import line_quality as lq

SCHEMA = "doc_id bigint, text string, source string, kept string"


def test_repeated_words_equal_brute_force():
    draw = random.Random(3)
    for _ in range(200):
        words = draw.choices([b"a", b"b", b"c"], k=draw.randrange(14))
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert lq.repeated_words(words) == len(inside)


def prose(i, lines=8):
    draw = random.Random(i)
    return "\n".join(" ".join(f"w{draw.randrange(10**6)}" for _ in range(10)) for _ in range(lines))


def test_boilerplate_goes_and_depleted_documents_are_rejected(spark):
    common = prose(999, 12)
    rows = [(i, prose(i) + "\n" + common.split("\n")[0].upper(), "a", "") for i in range(20)]
    rows += [(100 + i, common + "\n" + prose(i, 1), "a", "") for i in range(12)]
    rows += [(200 + i, prose(-1), "b", "") for i in range(40)]  # copies are one document
    rows += [(300, None, None, ""), (301, "", "a", ""), (302, prose(5000, 3000), None, ""), (303, prose(7), "a", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r for r in lq.quality(docs, min_documents=10).collect()}
    assert {i for i, r in got.items() if not r["kept"]} == set(range(101, 112)) | {300, 301}
    assert [got[i]["removed_words"] for i in (0, 1, 100, 101, 200)] == [0, 10, 10, 120, 0]
    cleaned = lq.remove_boilerplate(docs, min_documents=10)
    texts = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert cleaned.schema == docs.schema and texts[1] == prose(1) and texts[0] == rows[0][1] and texts[200] == prose(-1)
    assert lq.quality(docs.limit(0)).collect() == []


def test_unrelated_documents_of_a_host_change_no_verdict(spark):
    common = prose(999, 12)
    rows = [(i, common + "\n" + prose(i, 1), "a", "") for i in range(12)] + [(20, prose(20), "a", "")]
    others = [(100 + i, f"text {i}", "a", "") for i in range(8000)]

    def verdicts(docs):
        return {r["doc_id"]: (r["kept"], r["removed_words"])
                for r in lq.quality(spark.createDataFrame(docs, SCHEMA)).where("doc_id < 100").collect()}

    alone = verdicts(rows)
    assert {i for i, (kept, _) in alone.items() if kept} == {0, 20}
    assert verdicts(rows + others) == alone


def test_no_break_spaces_part_no_words(spark):
    line = "Vraiment\u00a0? Oui\u00a0! Voici\u00a0: le texte est «\u00a0ici\u00a0»."
    rows = [(i, f"{line}\n{prose(i)}", "a", "") for i in range(12)]
    got = {r["doc_id"]: r for r in lq.quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (r["n_words"], r["removed_words"]) for i, r in got.items()} == {
        i: (80 + len(line.split(" ")), len(line.split(" ")) if i else 0) for i in range(12)}


def test_verdicts_ignore_the_order_of_rows(spark):
    common = prose(999, 12)
    rows = [(i, common + "\n" + prose(i // 2, 1), "a", "") for i in range(30)]

    def verdicts(docs):
        return {r["doc_id"]: r["kept"] for r in lq.quality(spark.createDataFrame(docs, SCHEMA)).collect()}

    assert verdicts(rows) == verdicts(rows[::-1]) == {i: i == 0 for i in range(30)}


def brute_quality(rows, min_documents=10):
    """kept of every document, worked out line by line in plain Python."""
    norm = lambda line: " ".join(line.lower().split())
    words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text)
    texts = {}
    for i, text, source, _ in sorted(rows):
        texts.setdefault((source, text), i)
    holders = {}
    for (source, text), i in texts.items():
        for line in {norm(x) for x in text.split("\n") if words(x)}:
            holders.setdefault((source, line), []).append(i)
    kept = {}
    for i, text, source, _ in rows:
        n = len(words(text))
        gone = sum(len(words(x)) for x in text.split("\n") if words(x)
                   and len(h := holders[source, norm(x)]) > min_documents and min(h) != i)
        w = words(text)
        windows = [tuple(w[j:j + 3]) for j in range(n - 2)]
        inside = {j + k for j, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
        kept[i] = n >= 50 and len(inside) <= 0.5 * n and n - gone >= 50 and n - gone >= 0.5 * n
    return kept


def test_verdicts_equal_brute_force(spark):
    draw = random.Random(6)
    shared = [prose(1000 + k, 1) for k in range(12)]
    rows = [(i, "\n".join(draw.choices(shared, k=draw.randrange(9)) + [prose(i % 70, draw.randrange(1, 9))]), draw.choice("ab"), "")
            for i in range(200)]
    got = {r["doc_id"]: r["kept"] for r in lq.quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = brute_quality(rows)
    assert got == want and 20 < sum(want.values()) < 180
