"""Benchmark passages found by the automaton, against comparing every window."""

import random
import tracemalloc

import pytest

from landfall.llm import decontaminate as dc


def brute(words, items, window):
    hit, found = set(), set()
    for item, text in items:
        size = min(window, len(text))
        for i in range(len(text) - size + 1):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == text[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(item)
    return hit, found


@pytest.mark.parametrize("shortest", [1, 2, 4, 9])
def test_automaton_equals_brute_force(shortest):
    draw = random.Random(shortest)
    letters = [b"a", b"b", b"c", b"dd"]
    for _ in range(60):
        items = [(str(i), draw.choices(letters, k=draw.randrange(shortest, 12))) for i in range(4)]
        automaton = dc.SuffixAutomaton(items, 5)
        words = draw.choices([*letters, b"x"], k=40)
        spans, found = automaton.matches(words)
        assert ({i for a, b in spans for i in range(a, b)}, found) == brute(words, items, 5)


ITEM = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda."


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int, spans string")


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def test_passages_in_odd_rows(spark):
    prose = "Öl und Wasser " * 30
    docs = table(spark, [(1, None, 0, ""), (2, "", 0, ""), (3, prose + ITEM.upper() + " end", 9, "mine"),
                         (4, "short one", 9, ""), (4, "short one", 9, "")])
    # each item is a block of its own, so blocks are combined
    found = dc.find_passages(docs, items(spark, [(10, ITEM), (2, "Short, one!"), (3, None), (10, ITEM)]), memory_mb=0)
    got = sorted((r["doc_id"], r["n_words"], sorted(set(r["item_ids"]))) for r in found.collect())
    assert got == [(1, 0, []), (2, 0, []), (3, 102, ["10"]), (4, 2, ["2"]), (4, 2, ["2"])]
    assert [r[0] for r in found.where("doc_id = 3").select(dc.hit_words()).collect()] == [11]


def test_removal_keeps_clean_documents_and_columns(spark):
    prose = "Öl und Wasser " * 30
    docs = table(spark, [(1, prose + ITEM + " end", 1, "a"), (2, ITEM, 1, "b"), (3, prose, 7, "c"), (4, None, 0, "d")])
    kept = dc.remove_passages(docs, items(spark, [(1, ITEM)]))
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect())) == [
        (1, prose + ". end", len(prose) + 5, "a"), (3, prose, 7, "c"), (4, None, 0, "d")]
    assert dc.remove_passages(docs, items(spark, [])).count() == 4
    assert dc.remove_passages(docs.limit(0), items(spark, [(1, ITEM)])).count() == 0


def test_several_blocks_find_what_one_does(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(draw.choices(words, k=draw.randrange(3, 900))) for _ in range(12)]
    docs = table(spark, [(i, f"{texts[i][-200:]} clean {texts[-i][:90]}", 0, "") for i in range(1, 12)])
    tests = items(spark, list(enumerate(texts)))

    def found(memory_mb):
        rows = dc.find_passages(docs, tests, memory_mb=memory_mb).withColumn("hit", dc.hit_words()).collect()
        return sorted((r["doc_id"], r["n_words"], r["hit"], sorted(r["item_ids"])) for r in rows)

    words_in_all = sum(len(t.split()) for t in texts)
    assert words_in_all > 2 * (1 << 20) // dc.WORD_BYTES  # so a megabyte takes several blocks
    assert found(1) == found(384) and all(len(ids) > 1 for i, _, _, ids in found(1) if i != 6)


def test_memory_of_an_automaton():
    draw = random.Random(6)
    for vocabulary in (500, 50_000):
        tests = [(str(i), [b"%d" % draw.randrange(vocabulary) for _ in range(100)]) for i in range(1000)]
        tracemalloc.start()
        automaton = dc.SuffixAutomaton(tests, 10)
        used = tracemalloc.get_traced_memory()[0] - automaton.pairs.nbytes
        tracemalloc.stop()
        assert used / 100_000 <= dc.WORD_BYTES
