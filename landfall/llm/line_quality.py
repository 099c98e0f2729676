"""Quality rules: counts within each text, and lines that many documents of a host share.

Lines are compared after normalisation by their hashes. A line that more than a fixed number
of documents of one host hold is boilerplate, however large the host: it stays where it
stands first (in the document with the smallest id) and counts as removed everywhere else.
A document that loses most of its words that way is depleted and rejected. Exact copies of a
text count as one document, so that copying alone makes no line boilerplate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import map_texts, stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of words which the text holds at least twice."""
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    codes = np.array([seen.setdefault(w, len(seen)) for w in words])
    keys = codes[:len(codes) - window + 1]
    for i in range(1, window):
        keys = keys * len(seen) + codes[i:len(codes) - window + 1 + i]
        if i + 1 < window and len(seen) > 1 << 20:
            keys = np.unique(keys, return_inverse=True)[1]
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    twice = np.zeros(len(words), bool)
    twice[order] = np.append(same, False) | np.append(False, same)
    inside = twice.copy()
    for i in range(1, window):
        inside[i:] |= twice[:-i]
    return int(inside.sum())


def line_hash(line: str) -> int:
    """Signed 64-bit hash of a line in lower case with single spaces."""
    value = xxhash.xxh64_intdigest(" ".join(line.lower().split()).encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


def _measure(text: str) -> tuple:
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    shared: dict[int, int] = {}
    for line in lines:
        h = line_hash(line)
        shared[h] = shared.get(h, 0) + len(line.encode("utf-8", "surrogatepass").split())
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), list(shared), list(shared.values()))


def frequent_lines(measured: DataFrame, min_documents: int = 10) -> DataFrame:
    """source, line, documents and first (smallest doc_id) of lines in over ``min_documents`` distinct texts of a host."""
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    texts = measured.groupBy("source", "text_hash").agg(smallest.alias("copy"))
    return (measured.join(texts.select("copy.row"), "row", "left_semi")
            .select("source", "doc_id", F.explode("lines").alias("line"))
            .groupBy("source", "line").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first"))
            .where(F.col("documents") > min_documents))


def base_failed(min_words: int = 50, max_repeated: float = 0.5) -> Column:
    return (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))


def quality(docs: DataFrame, min_left: float = 0.5, min_words: int = 50, **limits) -> DataFrame:
    """Counts and verdict of every document: doc_id, COUNTS, removed_words, boilerplate, base_failed, kept.

    boilerplate lists the hashes of the lines to remove. kept is false if base_failed, or if
    what is left after removal is under ``min_words`` words or under ``min_left`` of the text.
    A null text counts as an empty one and fails; documents without a source form one host;
    repeated rows get a verdict each.
    """
    def start():
        def compute(texts):
            columns = list(zip(*map(_measure, texts)))
            return [*(np.array(c, np.int64) for c in columns[:5]),
                    *(pa.array(c, pa.list_(pa.int64())) for c in columns[5:])]
        return compute

    result = ", ".join([*(f"{c} bigint" for c in COUNTS), "lines array<bigint>", "line_words array<bigint>"])
    texts = docs.select("doc_id", "source", "text", F.xxhash64("text").alias("text_hash"))
    measured = stored(map_texts(texts, ["doc_id", "source", "text_hash"], result, start)
                      .withColumn("row", F.monotonically_increasing_id()), "measured")
    lines = measured.select("row", "doc_id", "source", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
    removed = (lines.join(stored(frequent_lines(measured, **limits), "frequent-lines")
                          .select(F.col("source").alias("_source"), "line", "first"),
                          (F.col("l.lines") == F.col("line")) & F.col("source").eqNullSafe(F.col("_source")))
               .where(~F.col("doc_id").eqNullSafe(F.col("first")))
               .groupBy("row").agg(F.sum("l.line_words").alias("removed_words"),
                                   F.collect_list("line").alias("boilerplate")))
    left = F.col("n_words") - F.col("removed_words")
    return (measured.drop("lines", "line_words").join(removed, "row", "left")
            .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (left >= min_words) & (left >= min_left * F.col("n_words")))
            .select("doc_id", *COUNTS, "removed_words", "boilerplate", "base_failed", "kept"))


def remove_boilerplate(docs: DataFrame, **limits) -> DataFrame:
    """Kept documents without their boilerplate lines; columns unchanged.

    Rows that repeat a doc_id stay if one of them is kept.
    """
    verdict = (quality(docs, **limits).where("kept").groupBy(F.col("doc_id").alias("_id"))
               .agg(F.first("boilerplate", ignorenulls=True).alias("_boilerplate")))
    rows = docs.join(verdict, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
    hashed = map_texts(rows, rows.columns, "_hashes array<bigint>", lambda: lambda texts: [
        pa.array([[line_hash(line) if line.strip(SPACES) else None for line in t.split("\n")] for t in texts],
                 pa.list_(pa.int64()))])
    marked = F.arrays_zip(F.split("text", "\n").alias("line"), F.col("_hashes").alias("hash"))
    stays = F.filter(marked, lambda x: x["hash"].isNull() | ~F.array_contains("_boilerplate", x["hash"]))
    text = F.when(F.col("_boilerplate").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(stays, lambda x: x["line"]), "\n"))
    return hashed.withColumn("text", text).select(*docs.columns)
