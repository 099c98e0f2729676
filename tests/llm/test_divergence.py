"""Differences between sources against plain Python."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from landfall.llm.divergence import source_divergence, tallies

SCHEMA = "doc_id bigint, text string, lang string, source string, term string"


def brute(rows, least):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = [(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(lower)), g or "", s or "") for _, t, g, s, _ in rows]
    out = set()
    for lang in {g for _, g, _ in texts}:
        held, groups = Counter(), defaultdict(Counter)
        for words, g, source in texts:
            if g == lang:
                held.update(set(words))
                groups[source].update(words)
        kept = [t for t, n in held.items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        p, whole = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in groups if o != s]
            terms = [(-f(p[s][t], whole[t]), t.encode(), t) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, s, part, item, -v, rank) for rank, (v, _, item) in enumerate(found, 1)}
    return out


def test_equals_plain_python(spark):
    draw = random.Random(3)
    words = [f"{a}{b}" for a in ("ab", "Él", "ß", "日本", "x") for b in "abcdefgh"] + ["it's", "a1b"]
    rows = [(i, " ".join(draw.choices(words, weights=range(1, len(words) + 1), k=draw.randrange(1, 40))),
             draw.choice(["en", "de", None]), draw.choice(["a", "b", "Ç", None]), "") for i in range(300)]
    rows += [(900, None, "en", "silent", ""), (901, "", "en", "a", ""), (902, "rare words only", "fi", "a", ""),
             (903, "", "fi", "b", ""), (904, "word " * 30_000, "de", "b", ""), (904, "word " * 30_000, "de", "b", "")]
    for least in (10, 1):
        got = [tuple(r) for r in source_divergence(spark.createDataFrame(rows, SCHEMA), least).collect()]
        assert len(got) == len(set(got)) and set(got) == brute(rows, least)
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_frequent_terms_are_listed_once_for_many_texts():
    """A thousand made-up texts need as many terms as one, but for the documents that keep a term."""
    texts = ["the cat saw the dog", "the end"] * 500
    rows = tallies(texts, pa.array(["en"] * 1000), pa.array(["a", "b"] * 500), 3).to_pylist()
    counts = {(r["source"], r["times"], *sorted(r["terms"])) for r in rows if r["times"] and r["terms"]}
    assert counts == {("a", 500, "cat", "dog", "saw"), ("a", 1000, "the"), ("b", 500, "end", "the")}
    assert [sorted(r["terms"]) for r in rows if r["times"] is None] == [["cat", "dog", "end", "saw", "the"]] * 3
