"""Source targets and dependent rounding."""

from collections import Counter

import pytest

from landfall.llm import mixing


def sizes(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")


def test_targets_are_capped_and_shared_anew(spark):
    rows = [(1, "a", 10), (2, "b", 1000), (3, "c", 500), (4, None, 90), (5, "empty", 0)]
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes(spark, rows)).collect()}
    # weights a 5, b 2, c 1, empty 5, null 2; a, the empty source and null reach twice their size
    left = 1.5 * 1600 - 20 - 180
    assert got == pytest.approx({"a": 20, "b": left * 2 / 3, "c": left / 3, "empty": 0, None: 180})


def test_mix_meets_targets_over_several_levels(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 7)
    rows = [(i, "hot" if i % 3 else f"s{i % 5}", i * 37 % 91) for i in range(400)]
    source = {i: s for i, s, _ in rows}
    got = mixing.mix(sizes(spark, rows)).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(400))
    taken, target = Counter(), {}
    for r in got:
        taken[source[r["doc_id"]]] += r["size"] * r["copies"]
        target[source[r["doc_id"]]] = r["target"]
        assert r["copies"] <= 2
    assert all(abs(taken[s] - t) <= 46 for s, t in target.items())
    assert sorted(got) == sorted(mixing.mix(sizes(spark, rows).repartition(5)).collect())


def test_documents_are_repeated_or_left_out(spark):
    docs = spark.createDataFrame(
        [(i, "word " * (i % 9), f"s{i % 4}", i) for i in range(60)] + [(None, "a b", None, 1), (3, None, "s3", 3)],
        "doc_id bigint, text string, source string, copies int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.schema == docs.schema
    assert max(Counter(mixed.collect()).values()) <= 2
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
