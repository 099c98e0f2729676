"""Collocations against plain counts of all phrases."""

import random
import re
from collections import Counter

import pytest

from landfall.llm import collocations as co

SCHEMA = "doc_id bigint, text string, lang string, word string, n int"


def brute(rows, least, top):
    counts, total = Counter(), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = {}
    for (lang, *words), a in frequent.items():
        if len(words) == 2 and any(100 * n >= 50 * a for p, n in frequent.items() if len(p) == 4 and p[0] == lang
                                   and words in ([*p[1:3]], [*p[2:4]])):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, p.decode(), -a, l, r, total[lang], -s)
            for lang, all_ in found.items() for rank, (s, a, p, l, r) in enumerate(sorted(all_)[:top], 1)}


def texts(seed, number=400):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "New", "york", "x" * 70, "x" * 70 + "y", " ", "日本"]
    some = ["New York city", "new york", "of course", "a a a a"]
    return [(i, "".join(draw.choice(some) if draw.random() < 0.2 else draw.choice(words[:draw.randrange(1, 68)])
                        + draw.choice([" ", " ", "\t", "  ", ". ", ",", "\r\n"]) for _ in range(draw.randrange(60))),
             draw.choice(["en", "de", None, "und"]), "", 0) for i in range(number)]


@pytest.mark.parametrize("share, at_once", [(0.2, 1 << 21), (0.01, 500), (1.0, 3000)])
def test_equals_plain_counts(spark, monkeypatch, share, at_once):
    monkeypatch.setattr(co, "SAMPLE_SHARE", share)
    monkeypatch.setattr(co, "WORDS_AT_ONCE", at_once)
    rows = texts(5) + [(900, None, "en", "", 0), (901, "", None, "", 0), (902, "long text " * 20_000, "fr", "", 0)]
    rows += rows[:2]
    got = [tuple(r) for r in co.collocations(spark.createDataFrame(rows, SCHEMA), 10, 50).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(rows, 10, 50)


def test_no_documents(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
