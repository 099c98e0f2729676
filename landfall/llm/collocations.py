"""Word pairs and triples that belong together, by Toivonen's way of mining frequent phrases.

A phrase can only be frequent if all phrases within it are. A sample of the documents proposes
phrases that are likely to be frequent. One pass over all documents then counts exactly the
phrases proposed and their negative border: every phrase that was not proposed though all its
parts were. If a phrase of the border turns out to be frequent, longer phrases with it were
missed, so another pass counts those, until no pass finds a new one. The result is exact
whatever the sample holds.

Words are known by 64-bit hashes that include their language; which phrases are known is a
table of bits of fixed size, so a few phrases too many are counted, but none too few. Tasks
count in arrays and only send sums.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.frames import ROWS_AT_ONCE, stored
from landfall.llm.tokens import LONGEST, word_hashes

NO_LANGUAGE = "und"
#: Bits, as a power of two, of the table that tells which phrases are known.
TABLE_BITS = 26
#: Words that a task counts before it sends sums.
WORDS_AT_ONCE = 1 << 19
#: Share of the documents in the sample, and the number of occurrences there that proposes a phrase.
SAMPLE_SHARE = 0.2
SAMPLE_LEAST = 2

_BREAK = 10
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t.,;:!?\v\f\r", string.ascii_lowercase.encode() + b" " + b"\n" * 9)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of a phrase from those of its first words and its last."""
    mixed = (first * _A ^ second) * _B
    return mixed ^ mixed >> np.uint64(31)


class Words:
    """The words of some texts in order: where each stands, its hash, and the number of its piece."""

    def __init__(self, texts: list[str], languages: list[str]) -> None:
        parts = [t.encode("utf-8", "surrogatepass").translate(_PLAIN) for t in texts]
        self.data = b"\n".join([b"", *parts, b" " * 8])
        codes = np.frombuffer(self.data, np.uint8)
        inside = np.concatenate([[False], (codes != 32) & (codes != _BREAK), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.sizes = edges[::2], edges[1::2] - edges[::2]
        self.piece = np.cumsum(codes == _BREAK, dtype=np.int32)[self.starts]
        self.text = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), self.starts)
        short = self.sizes <= LONGEST
        found = np.zeros(len(self.starts), np.uint64)
        found[short] = word_hashes(self.data, self.starts[short], self.sizes[short])
        for i in np.flatnonzero(~short).tolist():
            found[i] = xxhash.xxh64_intdigest(self.data[self.starts[i]:self.starts[i] + self.sizes[i]])
        seeds = np.array([xxhash.xxh64_intdigest(g.encode()) for g in languages], np.uint64)
        self.hashes = joined(seeds[self.text], found)

    def spelled(self, at: np.ndarray) -> pa.Array:
        """The words at some positions as text."""
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(np.frombuffer(self.data, np.uint8)[places]))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _over_texts(docs: DataFrame, schema: str, count: Callable[[Words, list[str]], list[pa.Array]]) -> DataFrame:
    """What ``count`` returns for the words of many texts at a time; its rows are yet to be summed."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, languages, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts += part[0].to_pylist()
                languages += part[1].to_pylist()
                size += part[0].nbytes
                if size > 6 * WORDS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays(count(Words(texts, languages), languages), names)
                    texts, languages, size = [], [], 0
        if texts:
            yield pa.RecordBatch.from_arrays(count(Words(texts, languages), languages), names)

    return (docs.select(F.coalesce("text", F.lit("")), F.coalesce("lang", F.lit(NO_LANGUAGE)))
            .mapInArrow(run, schema))


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, word, a (its hash) and n of every word."""
    def count(words: Words, languages: list[str]) -> list[pa.Array]:
        keys, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
        language = pa.array(languages, pa.string()).take(pa.array(words.text[first]))
        return [language, words.spelled(first), _signed(keys), pa.array(n)]
    return (_over_texts(docs, "lang string, word string, a bigint, n bigint", count)
            .groupBy("lang", "word", "a").agg(F.sum("n").alias("n")))


def known_phrases(phrases: DataFrame) -> np.ndarray:
    """The table of bits for phrases (a, b bigint; b is 0 for a single word): 8 MB whatever their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch[c].to_numpy().view(np.uint64) for c in (0, 1))
            bit = np.where(b == 0, a, joined(a, b)) >> np.uint64(64 - TABLE_BITS)
            yield pa.RecordBatch.from_arrays([pa.array((bit >> np.uint64(6)).astype(np.int32)),
                                              _signed(np.uint64(1) << (bit & np.uint64(63)))], ["slot", "bits"])
    found = (phrases.select("a", "b").mapInArrow(run, "slot int, bits bigint")
             .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros(1 << TABLE_BITS - 6, np.uint64)
    table[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys >> np.uint64(64 - TABLE_BITS)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def phrase_counts(docs: DataFrame, known: np.ndarray, before: np.ndarray | None, least: int) -> DataFrame:
    """a, b, c (word hashes; c is 0 for pairs) and n of phrases that occur ``least`` times or more.

    Counted are the phrases whose parts are all ``known``, but not those that the pass ``before``
    has counted already, because it knew all parts.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, before))

    def count(words: Words, languages: list[str]) -> list[pa.Array]:
        now, then = shared.value
        w, piece = words.hashes, words.piece
        columns, keys = [], w
        for size in (2, 3):
            # keys are those of all phrases one word shorter, by the position of their first word
            there = _has(now, keys)
            new = there[:-1] & there[1:]
            if then is not None:
                there = _has(then, keys)
                new &= ~(there[:-1] & there[1:])
            last = w[size - 1:]
            new &= piece[:len(last)] == piece[size - 1:]
            keys = joined(keys[:len(last)], last)
            at = np.flatnonzero(new)
            _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
            at = at[first]
            columns.append((w[at], w[at + 1], w[at + 2] if size == 3 else np.zeros(len(at), np.uint64), n))
        a, b, c, n = (np.concatenate(x) for x in zip(*columns))
        return [_signed(a), _signed(b), _signed(c), pa.array(n)]

    return (_over_texts(docs, "a bigint, b bigint, c bigint, n bigint", count)
            .groupBy("a", "b", "c").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """a, b, c and n of every pair and triple of words that occurs ``least`` times or more."""
    singles = known_phrases(words.where(F.col("n") >= least).select("a", F.lit(0).cast("bigint").alias("b")))
    pairs = F.col("c") == 0
    sample = docs.sample(SAMPLE_SHARE, seed=1)
    before, known = None, singles | known_phrases(phrase_counts(sample, singles, None, SAMPLE_LEAST).where(pairs))
    found = None
    while before is None or (known & ~before).any():
        more = stored(phrase_counts(docs, known, before, least), "phrases")
        found = more if found is None else found.union(more)
        before, known = known, known | known_phrases(more.where(pairs))
    return found


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, inside_share: int = 50) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's ``top`` phrases of two or three words.

    Phrases lie within pieces between punctuation marks and occur a >= ``least`` times. Cut in
    two, the parts occur l and r times; score is 1,000,000 a a / (l r), rounded down, at the cut
    where it is lowest. n is the number of words of the language. A phrase that stands within a
    longer one in ``inside_share`` percent of cases or more is left out. Ranked by score, a, then
    phrase. Null texts are empty, documents without a language count as ``und``; repeated rows
    count each. An empty table gives an empty result.
    """
    words = stored(word_counts(docs), "words")
    phrases = stored(frequent_phrases(docs, words, least), "frequent-phrases")
    single, pairs = words.where(F.col("n") >= least), phrases.where("c = 0")

    def word(name: str, *more: str) -> DataFrame:
        return single.select(F.col("a").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"), *more)

    def pair(first: str, second: str) -> DataFrame:
        return pairs.select(F.col("a").alias(first), F.col("b").alias(second), F.col("n").alias(f"{first}{second}_n"))

    def cut(k: int, l: str, r: str) -> Column:
        exact = lambda c: F.col(c).cast("decimal(12,0)")
        value = F.call_function("div", exact("n") * exact("n") * F.lit(1_000_000).cast("decimal(7,0)"), exact(l) * exact(r))
        return F.struct(value.alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))

    longer = (phrases.where("c <> 0").select("n", F.explode(F.array(F.struct("a", "b"), F.struct(
        F.col("b").alias("a"), F.col("c").alias("b")))).alias("within"))
        .groupBy("within.a", "within.b").agg(F.max("n").alias("longer_n")).withColumn("c", F.lit(0).cast("bigint")))
    best = F.when(F.col("c") == 0, cut(1, "a_n", "b_n")).otherwise(F.least(cut(1, "a_n", "bc_n"), cut(2, "ab_n", "c_n")))
    scored = (phrases.join(longer, ["a", "b", "c"], "left")
              .where(F.col("longer_n").isNull() | (100 * F.col("longer_n") < inside_share * F.col("n")))
              .join(word("a", "lang"), "a").join(word("b"), "b").join(word("c"), "c", "left")
              .join(pair("a", "b"), ["a", "b"]).join(pair("b", "c"), ["b", "c"], "left")
              .select("lang", F.concat_ws(" ", "a_word", "b_word", "c_word").alias("phrase"), F.col("n").alias("a"), best.alias("best")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (scored.withColumn("rank", place).where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score"))
