"""How the sources of each language differ in their words.

One CountVectorizer per language keeps every term that enough documents hold and turns lists
of terms into exact sparse vectors. The vectors of a source are summed entry by entry, so only
terms that occur take space. Shares are smoothed and scaled to whole numbers, and all sums are
exact.

Most words are frequent ones, so the vectorizer does not get the documents themselves. Texts that
are read together are tallied first, and terms with equal counts share a list (:func:`tallies`).

Two sources are compared over all kept terms, though most terms miss in one or both. A missing
term has the same share everywhere in a source. So the comparison starts as if neither source
had any term, is corrected for the terms of each source (counted by their share, as many terms
are equally frequent), and then only for the terms that both have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.frames import stored
from landfall.session import scratch_path

#: Terms are runs of letters of any script: by byte, A-Z in lower case and other ASCII but a-z as a gap.
_FOLD = bytes(c if c > 127 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))
#: Shares are counted in parts of this whole.
WHOLE = 1_000_000_000
_VECTOR = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
#: Stands in the vocabulary of every language, so that none is empty; no text has this term.
_ALWAYS = "\0"
#: Bytes of text that are tallied together.
TEXT_AT_ONCE = 8_000_000
TALLIES = "lang string, source string, times bigint, terms array<string>"


def term_lists(texts: list[str]) -> pa.Array:
    """The terms of every text in order."""
    parts = [t.encode("utf-8", "surrogatepass").translate(_FOLD) for t in texts]
    codes = np.frombuffer(b" ".join([b"", *parts, b""]), np.uint8)
    letter = codes != 32
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(codes[letter]))
    lists = np.searchsorted(starts, np.cumsum([0, *(len(p) + 1 for p in parts)])).astype(np.int32)
    return pa.ListArray.from_arrays(lists, words)


def tallies(texts: list[str], langs: pa.Array, sources: pa.Array, least: int) -> pa.RecordBatch:
    """Lists of terms that say all that a set of texts adds to the counts.

    A list with ``times`` has the terms that occur so often in the texts of a lang and source; each
    lang and source has an empty one too. The lists without are the documents that matter for
    keeping a term: it stands in as many of them as texts of the lang hold it, up to ``least``.
    """
    lists = term_lists(texts)
    words = lists.flatten().dictionary_encode()
    size = max(len(words.dictionary), 1)
    term = words.indices.to_numpy().astype(np.int64)
    doc = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    lang, source = langs.dictionary_encode(), sources.dictionary_encode()
    of_lang = lang.indices.to_numpy().astype(np.int64)
    group = of_lang * len(source.dictionary) + source.indices.to_numpy()

    used, times = np.unique(group[doc] * size + term, return_counts=True)
    order = np.lexsort((times, used // size))
    used, times = used[order], times[order]
    first = np.flatnonzero((np.diff(used // size, prepend=-1) != 0) | (np.diff(times, prepend=-1) != 0))
    groups = np.unique(group)
    picked, lengths = [used % size], [np.diff(first, append=len(used)), np.zeros(len(groups), np.int64)]
    at = np.concatenate([used[first] // size, groups])
    at_lang, at_source = [at // len(source.dictionary)], at % len(source.dictionary)

    held = np.unique(doc * size + term)
    held, documents = np.unique(of_lang[held // size] * size + held % size, return_counts=True)
    for n in range(min(max(least, 1), documents.max(initial=0))):
        more = held[documents > n]
        first_of_lang = np.flatnonzero(np.diff(more // size, prepend=-1))
        picked.append(more % size)
        lengths.append(np.diff(first_of_lang, append=len(more)))
        at_lang.append(more[first_of_lang] // size)

    offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
    others = pa.nulls(len(offsets) - 1 - len(at), pa.int64())
    return pa.RecordBatch.from_arrays([
        lang.dictionary.take(pa.array(np.concatenate(at_lang))),
        source.dictionary.take(pa.concat_arrays([pa.array(at_source), others])),
        pa.concat_arrays([pa.array(np.concatenate([times[first], np.ones(len(groups), np.int64)])), others]),
        pa.ListArray.from_arrays(offsets, words.dictionary.take(pa.array(np.concatenate(picked)))),
    ], ["lang", "source", "times", "terms"])


def share(n: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term that occurs ``n`` times among ``total`` occurrences of ``kept`` terms."""
    whole = F.lit(WHOLE).cast("decimal(10,0)") * (n + 2).cast("decimal(19,0)")
    return F.call_function("div", whole, F.greatest(total + 2 * kept, F.lit(1)).cast("decimal(19,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def term_counts(docs: DataFrame, min_documents: int = 10) -> tuple[DataFrame, DataFrame]:
    """(groups, counts): every lang and source; and how often each kept term of the language occurs there."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "terms")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
            edges = np.flatnonzero(np.diff(ends // TEXT_AT_ONCE, prepend=-1))
            for start, end in zip(edges, [*edges[1:], batch.num_rows]):
                part = batch.slice(start, end - start)
                yield tallies([t or "" for t in part["text"].to_pylist()], part["lang"], part["source"], min_documents)

    (docs.select("text", *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).mapInArrow(tally, TALLIES)
     .withColumn("part", F.concat(F.lit("_"), "lang")).write.partitionBy("part").parquet(path))
    lists = spark.read.schema(f"{TALLIES}, part string").parquet(path)
    groups = stored(lists.where("times is not null").select("lang", "source").distinct(), "groups")
    counts = None
    for (lang,) in groups.select("lang").distinct().orderBy("lang").collect():
        of_lang = lists.where(F.col("part") == "_" + lang)
        always = spark.range(min_documents).select(F.array(F.lit(_ALWAYS)).alias("terms"))
        model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_documents, vocabSize=2**31 - 1).fit(
            of_lang.where("times is null").select("terms").union(always))
        saved = scratch_path(spark, "vocabulary")
        model.write().save(saved)
        vocabulary = spark.read.parquet(f"{saved}/data").select(F.posexplode("vocabulary").alias("i", "term"))
        vectors = scratch_path(spark, "vectors")
        model.transform(of_lang.where("times is not null")).select("source", "times", "vector").write.parquet(vectors)
        summed = (spark.read.schema(f"source string, times bigint, vector {_VECTOR}").parquet(vectors)
                  .select("source", "times", F.explode("vector.indices").alias("i"))
                  .groupBy("source", "i").agg(F.sum("times").alias("n"))
                  .join(vocabulary, "i").select(F.lit(lang).alias("lang"), "source", "term", "n"))
        kept = vocabulary.where(F.col("term") != _ALWAYS).select(
            F.lit(lang).alias("lang"), F.lit(None).cast("string").alias("source"), "term", F.lit(0).cast("bigint").alias("n"))
        counts = summed.union(kept) if counts is None else counts.union(summed).union(kept)
    if counts is None:
        return groups, spark.createDataFrame([], "lang string, source string, term string, n bigint")
    return groups, stored(counts, "term-counts")


def source_divergence(docs: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """lang, source, part, item, value and rank: what sets each source of a language apart.

    Part ``pair`` has every other source of the language with the difference to it; part
    ``term`` the ``top_terms`` terms that the source uses more than the language does. Both are
    ranked by value, then item. Null texts, languages and sources count as empty ones; a source
    without terms still has its pairs, all of value 0 where the language keeps no term. Repeated
    rows count each; an empty table gives an empty result.
    """
    groups, counts = term_counts(docs, min_documents)
    used = counts.where(F.col("source").isNotNull())
    kept = counts.where(F.col("source").isNull()).groupBy("lang").agg(F.count("*").alias("kept"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("bigint")
    # one row for each source of a language
    groups = stored(groups.join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
                    .select("lang", "source", F.coalesce("total", zero).alias("total"), F.coalesce("kept", zero).alias("kept"))
                    .withColumn("none", share(zero, F.col("total"), F.col("kept"))), "group-totals")
    shares = stored(used.join(groups, ["lang", "source"])
                    .select("lang", "source", "term", "n", "none", share(F.col("n"), F.col("total"), F.col("kept")).alias("p")),
                    "shares")

    whole = (used.groupBy("lang", "term").agg(F.sum("n").alias("n"))
             .join(groups.groupBy("lang").agg(F.sum("total").alias("total"), F.first("kept").alias("kept")), "lang")
             .select("lang", "term", share(F.col("n"), F.col("total"), F.col("kept")).alias("q")))
    telling = (shares.join(whole, ["lang", "term"]).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       difference(F.col("p"), F.col("q")).alias("value")))

    p, q, none, other_none = F.col("p"), F.col("q"), F.col("none"), F.col("other_none")
    other = groups.select("lang", F.col("source").alias("other"), F.col("none").alias("other_none"))
    apart = F.col("source") != F.col("other")
    base = (groups.join(other, "lang").where(apart)
            .select("lang", "source", "other", (F.col("kept") * difference(none, other_none)).alias("value")))
    own = (shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("terms")).join(other, "lang").where(apart)
           .groupBy("lang", "source", "other")
           .agg(F.sum(F.col("terms") * (difference(p, other_none) - difference(none, other_none))).alias("value")))
    theirs = shares.select("lang", "term", F.col("source").alias("other"), F.col("none").alias("other_none"), F.col("p").alias("q"))
    both = (shares.join(theirs, ["lang", "term"]).where(F.col("source") < F.col("other"))
            .groupBy("lang", "source", "other")
            .agg(F.sum(difference(p, q) - difference(p, other_none) - difference(none, q)
                       + difference(none, other_none)).alias("value")))

    def turned(pairs: DataFrame) -> DataFrame:
        return pairs.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")

    pairs = (base.union(own).union(turned(own)).union(both).union(turned(both))
             .groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).union(telling.withColumn("rank", place).where(F.col("rank") <= top_terms))
