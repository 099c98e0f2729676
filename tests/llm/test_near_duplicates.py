"""SimHash fingerprints, vantage-point search and connected groups against brute force."""

import random

import numpy as np
import pytest
import xxhash

from landfall.llm import simhash
from landfall.llm.components import connected_components

SCHEMA = "doc_id bigint, text string"


def brute_fingerprint(text, k=4):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", low) if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(points, limit):
    first = list(range(len(points)))
    for i in range(len(points)):
        for j in range(i):
            if (points[i] ^ points[j]).bit_count() <= limit and first[i] != first[j]:
                a, b = sorted((first[i], first[j]))
                first = [a if f == b else f for f in first]
    return first


@pytest.mark.parametrize("text", ["", " \n\t", "One", "ÄB c d E f", "a b c d e f a b c d", "x " * 5000])
def test_fingerprint(text):
    assert simhash.fingerprint(text, 4) & (1 << 64) - 1 == brute_fingerprint(text)


@pytest.mark.parametrize("count", [40, 900])
def test_representatives_join_all_near_points(count):
    draw = random.Random(count)
    centres = [draw.getrandbits(64) for _ in range(6)]
    points = [draw.getrandbits(64) if draw.random() < 0.3 else
              draw.choice(centres) ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(6)))
              & (1 << 64) - 1 for _ in range(count)]
    got = simhash.representatives(np.array(points, np.uint64), 4)
    want = brute_groups(points, 4)
    assert len(set(zip(got.tolist(), want))) == len(set(want)) == len(set(got.tolist()))


def test_groups_with_odd_rows(spark):
    base = "the quick brown fox jumps over the lazy dog and runs far away from here " * 8
    rows = [(9, base), (4, base), (7, base + "today"), (3, None), (2, ""), (1, "alone in the wide world now"),
            (7, base + "today"), (None, base)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    points = [brute_fingerprint(t or "") for _, t in rows]
    groups = brute_groups(points, 4)
    least = {g: min(i for (i, _), h in zip(rows, groups) if h == g and i is not None) for g in groups}
    want = [(i, p, least[g]) for (i, _), p, g in zip(rows, points, groups)]
    assert sorted(((r[0], r[1] & (1 << 64) - 1, r[2]) for r in got), key=str) == sorted(want, key=str)


def test_large_shards_are_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_POINTS", 5)
    draw = random.Random(1)
    centre = draw.getrandbits(63)
    points = sorted({centre ^ 1 << draw.randrange(63) ^ 1 << draw.randrange(63) for _ in range(60)})
    links = simhash.near_links(spark.createDataFrame([(p,) for p in points], "fingerprint bigint"), 4)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert {roots.get(p, p) for p in points} == {points[0]}


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert dict(got) == {i: 0 for i in range(1, 41)} | {101: 100}


def test_one_row_of_each_group_stays(spark):
    base = "one two three four five six seven eight nine ten " * 20
    docs = spark.createDataFrame(
        [(5, base, "a"), (6, base, "b"), (5, base, "a"), (None, base, "x"), (8, "something else", "c"), (8, "a second text", "d"),
         (None, "a text without an id", "e"), (None, "a text without an id", "e"), (9, None, "f"), (10, " ", "g")],
        "doc_id bigint, text string, fingerprint string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r["fingerprint"] for r in kept.collect()) == ["a", "c", "d", "e", "f"]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
    assert simhash.drop_near_duplicates(docs.limit(0)).collect() == []
