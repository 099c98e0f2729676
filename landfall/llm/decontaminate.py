"""Removal of benchmark passages from training texts with a generalised suffix automaton.

The automaton recognises every word sequence that occurs in any benchmark item. A document
streams through it word by word; the length of the longest suffix matched so far tells
whether a whole window of an item has just been read. A table of the items' adjacent word
pairs first rules out stretches too short to hold a window, so most words never reach it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import map_texts, stored

#: What separates words, by byte: letters are lower-cased, other ASCII but digits is a gap.
_FOLD = bytes(c if c > 127 or chr(c).isdigit() or "a" <= chr(c) <= "z" else c + 32 if "A" <= chr(c) <= "Z" else 32
              for c in range(256))
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_PAIRS = 1 << 22
#: Memory that an automaton takes for each word of its items, at most.
WORD_BYTES = 800


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


class SuffixAutomaton:
    """All word sequences of a block of items; ``items`` are (id, words) with at least one word."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        # by state: the items that hold its window, and the shorter items that end there
        self.items: dict[int, list[str]] = {}
        self.whole: dict[int, list[str]] = {}
        self.shortest = min((min(window, len(words)) for _, words in items), default=window)
        self.pairs = np.zeros(_PAIRS, bool)
        coded = [(item, [self.ids.setdefault(w, len(self.ids) + 1) for w in words]) for item, words in items]
        for _, codes in coded:
            state = 0
            for c in codes:
                state = self._extend(state, c)
            a = np.array(codes, np.int64)
            self.pairs[self._pair(a)] = True
        for item, codes in coded:
            state = 0
            for c in codes:
                state = self.next[state][c]
                # what was read is cut to the last words, so that long items don't climb far
                while self.length[self.link[state]] >= window:
                    state = self.link[state]
                if self.length[state] >= window:
                    self._note(self.items, state, item)
            if len(codes) < window:
                self._note(self.whole, state, item)

    @staticmethod
    def _note(found: dict[int, list[str]], state: int, item: str) -> None:
        """Add an item to a state's; items come one after the other, so the last tells if it is there."""
        items = found.setdefault(state, [])
        if not items or items[-1] != item:
            items.append(item)

    @staticmethod
    def _pair(codes: np.ndarray) -> np.ndarray:
        return (codes[:-1] * 1_000_003 + codes[1:]) % _PAIRS

    def _state(self, length: int, copied: int | None = None) -> int:
        self.length.append(length)
        self.next.append({} if copied is None else dict(self.next[copied]))
        self.link.append(0 if copied is None else self.link[copied])
        return len(self.length) - 1

    def _split(self, at: int, c: int, to: int) -> int:
        """The state for exactly ``at``'s sequence followed by ``c``, cut out of ``to`` if need be."""
        if self.length[to] == self.length[at] + 1:
            return to
        own = self._state(self.length[at] + 1, copied=to)
        self.link[to] = own
        while at >= 0 and self.next[at].get(c) == to:
            self.next[at][c] = own
            at = self.link[at]
        return own

    def _extend(self, last: int, c: int) -> int:
        if c in self.next[last]:
            return self._split(last, c, self.next[last][c])
        new, at = self._state(self.length[last] + 1), last
        while at >= 0 and c not in self.next[at]:
            self.next[at][c] = new
            at = self.link[at]
        self.link[new] = 0 if at < 0 else self._split(at, c, self.next[at][c])
        return new

    def _stretches(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of known words whose every neighbouring pair occurs in an item."""
        known = codes > 0
        if self.shortest > 1:
            known = np.append(known[:-1] & known[1:] & self.pairs[self._pair(codes)], False)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]])))
        for a, b in edges.reshape(-1, 2):
            b += self.shortest > 1
            if b - a >= self.shortest:
                yield int(a), int(b)

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges [start, end) in which a window occurs, merged, and the items they are from."""
        codes = np.fromiter(map(self.ids.get, words, [0] * len(words)), np.int64, len(words))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()

        def hit(start: int, end: int) -> None:
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))

        for first, end in self._stretches(codes) if len(words) >= self.shortest else ():
            state = length = 0
            for i, c in enumerate(codes[first:end].tolist(), first + 1):
                while state and c not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if c not in self.next[state]:
                    continue
                state = self.next[state][c]
                length += 1
                if length < self.shortest:
                    continue
                at = state
                if length >= self.window:
                    while self.length[self.link[at]] >= self.window:
                        at = self.link[at]
                    items.update(self.items[at])
                    hit(i - self.window, i)
                at = state
                while at > 0 and self.shortest < self.window:
                    if at in self.whole and self.length[at] <= length:
                        items.update(self.whole[at])
                        hit(i - self.length[at], i)
                    at = self.link[at]
        return spans, items


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items that have words, in blocks of about ``block_words``; the driver holds one at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(row[1] or "")
        if words:
            block.append((row[0] or "", words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, memory_mb: int = 384,
                  prefix: str = "") -> DataFrame:
    """Every document with n_words, spans and item_ids of the benchmark passages in it.

    A passage is ``window`` consecutive words of an item, or a whole item that is shorter.
    spans lists word ranges (word, word_end) with their character ranges (start, end), ends
    exclusive; ranges from different blocks of items may overlap. A null or empty text has no
    words; items without words match nothing.

    Every task holds an automaton of up to ``memory_mb`` (beyond it by one item at most). Items
    that need more are taken in blocks, each of which reads all documents again. ``prefix`` goes before the three names; a column
    of ``docs`` named like a result is replaced.
    """
    names = [f"{prefix}n_words", f"{prefix}spans", f"{prefix}item_ids"]
    spans_type = "array<struct<word:int,word_end:int,start:int,end:int>>"
    kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("word", "word_end", "start", "end")]))
    found = None
    for items in _blocks(benchmark, (memory_mb << 20) // WORD_BYTES):
        shared = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(items, window))

        def start(shared=shared):
            automaton = shared.value

            def compute(texts):
                counts, spans, ids = [], [], []
                for text in texts:
                    words = words_of(text)
                    ranges, items = automaton.matches(words)
                    at = [m.span() for m in _WORD.finditer(text)] if ranges else []
                    counts.append(len(words))
                    spans.append([{"word": a, "word_end": b, "start": at[a][0], "end": at[b - 1][1]}
                                  for a, b in ranges])
                    ids.append(sorted(items))
                return [counts, pa.array(spans, kind), pa.array(ids, pa.list_(pa.string()))]
            return compute

        if found is None:
            found = map_texts(docs, docs.columns, f"{names[0]} bigint, {names[1]} {spans_type}, "
                                                  f"{names[2]} array<string>", start)
        else:
            before = stored(found, "passages")
            found = (map_texts(before, before.columns, f"_n bigint, _more {spans_type}, _ids array<string>", start)
                     .withColumn(names[1], F.concat(names[1], "_more"))
                     .withColumn(names[2], F.array_union(names[2], "_ids")).drop("_n", "_more", "_ids"))
    return found


def hit_words(spans: str = "spans") -> Column:
    """Number of words in any of the spans."""
    inside = F.flatten(F.transform(spans, lambda s: F.sequence(s["word"], s["word_end"] - 1)))
    return F.size(F.array_distinct(inside)).cast("long")


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents they cover beyond ``max_coverage``.

    Columns stay as they are, but n_chars, where there is one, follows the new text. Documents
    without a passage are returned unchanged.
    """
    found = find_passages(docs, benchmark, window, prefix="_")
    rest = F.aggregate(
        F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, s: F.struct(
            F.concat(done["text"], F.substring("text", done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0))))
            .alias("text"), F.greatest(done["at"], s["end"]).alias("at")),
        lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))))
    hit = F.size("_spans") > 0
    kept = (found.where(hit_words("_spans") <= max_coverage * F.col("_n_words"))
            .withColumn("text", F.when(hit, rest).otherwise(F.col("text"))))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(hit, F.length("text").cast(docs.schema["n_chars"].dataType))
                               .otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)
