"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source is wanted the same fractional number of times. Whole copies are
certain; the fractions are rounded in pairs: words move from one document's fraction to the
other's, in a random direction, until one of the two is 0 or 1. That keeps each document's
chance and, unlike independent draws, the source's total of words. Pairing runs in parallel
over small groups of documents; each group leaves at most one open fraction, and those are
paired again, level by level, until one per source is left, which goes to the nearer side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.frames import stored

WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 500


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
                   max_copies: float = 2.0) -> DataFrame:
    """source, source_size, documents and target (words to take) of every source in ``sizes``.

    Sources in code-point order, null last, weigh ``weights``, repeating, and share
    ``total_share`` of all words. No source gives more than ``max_copies`` times its size;
    what it can't give goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
               .withColumn("weight", F.array(*(F.lit(float(w)) for w in weights))[
                   (F.row_number().over(order) - 1) % len(weights)])
               .withColumn("most", max_copies * F.col("source_size")))
    # Sources reach their limit in the order of most / weight. With those before a source at
    # their limits, it and the rest share what is left; the first that stays below sets the rate.
    everyone = Window.partitionBy()
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = total_share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rate = left / F.sum("weight").over(from_here)
    fits = F.when(rate * F.col("weight") <= F.col("most"), rate)
    return (sources.withColumn("rate", fits).withColumn("rate", F.max("rate").over(everyone))
            .select("source", "source_size", "documents",
                    F.least(F.coalesce(F.col("rate") * F.col("weight"), F.col("most")), F.col("most")).alias("target")))


def _settle(done: Column, b: Column) -> Column:
    """Pair the open fraction with document ``b``; one of them is settled, the other stays open."""
    a = done["open"]
    a_up, a_down = (1 - a["part"]) * a["size"], a["part"] * a["size"]
    b_up, b_down = (1 - b["part"]) * b["size"], b["part"] * b["size"]
    up, down = F.least(a_up, b_down), F.least(a_down, b_up)
    rises = b["draw"] * (up + down) < down
    a_first = F.when(rises, a_up <= b_down).otherwise(a_down <= b_up)
    moved = F.when(rises, up).otherwise(-down)
    copies = F.when(a_first == rises, 1).otherwise(0)

    def opened(x: Column, part: Column) -> Column:
        return F.struct(x["size"].alias("size"), x["draw"].alias("draw"), x["doc_id"].alias("doc_id"),
                        F.greatest(F.lit(0.0), F.least(F.lit(1.0), part)).alias("part"))

    settled = F.when(a_first, F.struct(a["doc_id"].alias("doc_id"), a["size"].alias("size"), copies.alias("extra"))) \
        .otherwise(F.struct(b["doc_id"].alias("doc_id"), b["size"].alias("size"), copies.alias("extra")))
    return F.struct(F.concat(done["settled"], F.array(settled)).alias("settled"),
                    F.when(a_first, opened(b, b["part"] - moved / b["size"]))
                    .otherwise(opened(a, a["part"] + moved / a["size"])).alias("open"))


def mix(sizes: DataFrame, seed: int = 1, **targets) -> DataFrame:
    """doc_id, size, source_size, target and copies of every row of ``sizes`` (doc_id, source, size).

    copies is the whole number of times the mix takes the document; over a source, size *
    copies adds up to the target but for at most half of one document. Draws hash doc_id with
    ``seed``, so reruns agree. Documents of size 0 are taken for their certain copies only.
    Repeated rows are drawn for separately; an empty table gives an empty result.
    """
    id_type = sizes.schema["doc_id"].dataType.simpleString()
    sources = stored(source_targets(sizes, **targets), "source-targets")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .drop("_source").withColumn("whole", F.floor(wanted)).withColumn("part", wanted - F.floor(wanted)))
    open_ = (F.col("part") > 0) & (F.col("size") > 0)
    constants = ["source", "source_size", "target", "whole"]
    result = [rows.where(~open_).select("doc_id", "size", *constants, F.lit(0).alias("extra"))]
    groups = F.ceil(F.col("documents") / GROUP_ROWS)
    level = rows.where(open_).select("doc_id", "size", "part", *constants, groups.alias("groups"))
    most = (sources.agg(F.max("documents")).first()[0] or 0) / GROUP_ROWS
    none = F.expr(f"cast(array() as array<struct<doc_id:{id_type},size:bigint,extra:int>>)")

    def draw(depth: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(depth), "doc_id", "size"), F.lit(1 << 30)) / float(1 << 30)

    depth = 0
    while True:
        group = F.pmod(F.xxhash64(F.lit(seed), F.lit(-1 - depth), "doc_id"), F.greatest(F.col("groups"), F.lit(1)))
        # the largest first, so that what stays open in the end is small
        listed = F.sort_array(F.collect_list(F.struct("size", "draw", "doc_id", "part")), asc=False)
        paired = stored(
            level.withColumn("draw", draw(depth)).groupBy(*constants, "groups", group.alias("group"))
            .agg(listed.alias("rows"))
            .select(*constants, "groups", F.aggregate(
                F.slice("rows", 2, F.size("rows")), F.struct(none.alias("settled"), F.col("rows")[0].alias("open")),
                _settle).alias("r")), "paired")
        result.append(paired.select(*constants, F.explode("r.settled").alias("s"))
                      .select("s.doc_id", "s.size", *constants, "s.extra"))
        left = paired.select("r.open.*", *constants, F.ceil(F.col("groups") / GROUP_ROWS).alias("groups"))
        if most <= 1:
            break
        most, depth, level = most / GROUP_ROWS, depth + 1, left
    result.append(left.select("doc_id", "size", *constants,
                              F.when(F.col("part") >= 0.5, 1).otherwise(0).alias("extra")))
    out = result[0]
    for part in result[1:]:
        out = out.union(part)
    return out.select("doc_id", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (words) of every document; a null text has none."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                       .cast("long").alias("size"))


def mixed_documents(docs: DataFrame, **targets) -> DataFrame:
    """The documents as often as the mix takes them, columns unchanged.

    Rows that repeat a doc_id are all taken as often as the one taken most.
    """
    copies = (mix(stored(document_sizes(docs), "sizes"), **targets).where("copies > 0")
              .groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))
