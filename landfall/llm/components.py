"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b bigint) linked to a smaller one.

    root is the component's smallest node; it has no row of its own. Each round links all
    larger neighbours of a node to its smallest one, then all smaller neighbours likewise,
    until nothing moves; the number of rounds grows with the logarithm of the longest chain.
    The links live in files under the checkpoint folder, never on the driver.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    state = _state(links)
    while state[0]:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(least, "u")
                   .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                             F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("l"))
                   .select("l.u", "l.v").where("u <> v").distinct())
        links = stored(smaller, "links")
        before, state = state, _state(links)
        if before == state:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
