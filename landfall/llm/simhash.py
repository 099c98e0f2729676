"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's word
shingles. Documents are linked when their fingerprints differ in few bits, and every
document gets the smallest id that links lead to.

Equal fingerprints are merged first, so a group of exact copies costs one point. On 64
nearly independent bits a vantage point alone prunes little: distances to it crowd around
32, and points within reach of the boundary go to both sides. So the bits are cut into one
more band than may differ. Two linked fingerprints agree in at least one band, that is, both
lie at distance zero from the same point of that band. Each (band, value) is a shard; a
shard too large for one task is split into blocks that meet in pairs. In a shard, a
vantage-point tree finds the exact partners of each point: a branch is visited only where
the triangle inequality leaves room for a partner, and points near a boundary visit both
sides. A shard returns one link per point, to its group's representative, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import connected_components
from landfall.llm.frames import map_texts, stored

SEED = 42
BITS = 64
#: Points of a shard that one task compares; larger shards are split into blocks.
SHARD_POINTS = 20_000
LEAF_POINTS = 256


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text; 0 if it has no word.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text with fewer
    words than a shingle counts as one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends)]
    last = ends[shingle_words - 1:] or [len(line)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, last)),
                         np.uint64, len(last))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, keep: Sequence[str] = ("doc_id",),
                 name: str = "fingerprint") -> DataFrame:
    """Columns ``keep`` and the fingerprint (bigint) of every document; a null text counts as an empty one."""
    def start():
        return lambda texts: [pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())]
    return map_texts(docs, keep, f"{name} bigint", start)


# ------------------------------------------------------------------ vantage-point tree

def _distance(points: np.ndarray, to: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ to)


def _tree(points: np.ndarray, at: np.ndarray):
    """(vantage, radius, inside, outside), or the points' positions where they are few or equidistant."""
    if len(at) <= LEAF_POINTS:
        return at
    vantage = points[at[len(at) // 2]]
    far = _distance(points[at], vantage)
    radius = int(np.median(far))
    inside = far <= radius
    if inside.all():
        radius -= 1
        inside = far <= radius
        if not inside.any():
            return at
    return vantage, radius, _tree(points, at[inside]), _tree(points, at[~inside])


def _within(tree, points: np.ndarray, query: np.uint64, limit: int) -> np.ndarray:
    """Positions of all points at most ``limit`` bits from ``query``."""
    found, todo = [], [tree]
    while todo:
        node = todo.pop()
        if isinstance(node, np.ndarray):
            found.append(node[_distance(points[node], query) <= limit])
            continue
        vantage, radius, inside, outside = node
        away = int(vantage ^ query).bit_count()
        if away - limit <= radius:
            todo.append(inside)
        if away + limit > radius:
            todo.append(outside)
    return np.concatenate(found)


def representatives(points: np.ndarray, limit: int) -> np.ndarray:
    """For each point the position of its group's first point; links join groups."""
    first = np.arange(len(points))
    if len(points) <= LEAF_POINTS:
        near = np.bitwise_count(points[:, None] ^ points) <= limit
        if near.sum() == len(points):
            return first
    tree = _tree(points, first)
    seen = np.zeros(len(points), bool)
    for start in range(len(points)):
        if seen[start]:
            continue
        seen[start] = True
        todo = [start]
        while todo:
            near = _within(tree, points, points[todo.pop()], limit)
            near = near[~seen[near]]
            seen[near] = True
            first[near] = start
            todo.extend(near.tolist())
    return first


def _link_shards(limit: int):
    """Links of each run of equal (shard, block) in sorted batches, as (a, b) rows."""
    def links(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        points = np.unique(np.concatenate(parts))
        if len(points) < 2:
            return points[:0], points[:0]
        first = representatives(points, limit)
        moved = first != np.arange(len(points))
        return points[moved], points[first[moved]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            shard, block, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            prints = prints.view(np.uint64)
            cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(block) != 0)) + 1
            out = []
            for a, b in zip([0, *cuts], [*cuts, len(shard)]):
                if a == b:
                    continue
                if key != (shard[a], block[a]):
                    if held:
                        out.append(links(held))
                    key, held = (shard[a], block[a]), []
                held.append(prints[a:b])
            held = [p.copy() for p in held]
            yield _links_batch(out)
        if held:
            yield _links_batch([links(held)])

    return run


def _links_batch(out: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    none = np.empty(0, np.uint64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([none, *(x[i] for x in out)]).view(np.int64)) for i in (0, 1)], ["a", "b"])


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that join every pair of distinct fingerprints within ``max_bits`` bits.

    Not every such pair has a row of its own, but both are always in one connected group.
    """
    bands = max_bits + 1
    edges = [round(i * BITS / bands) for i in range(bands + 1)]
    value = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1))
             + F.lit(i << 56) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    points = prints.select("fingerprint", F.explode(F.array(*value)).alias("shard"))
    # at most bands * 2 ** ceil(64 / bands) rows, whatever the number of documents
    sizes = (points.groupBy("shard").count().where(F.col("count") > SHARD_POINTS)
             .select("shard", F.ceil(F.col("count") / SHARD_POINTS).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.sequence(F.lit(0), F.col("blocks") - 1)
    meets = F.transform(other, lambda o: F.least(own, o) * F.col("blocks") + F.greatest(own, o))
    return (points.join(sizes, "shard", "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .select("shard", F.explode(meets).alias("block"), "fingerprint")
            .repartition("shard", "block").sortWithinPartitions("shard", "block")
            .mapInArrow(_link_shards(max_bits), "a bigint, b bigint"))


def least_of_groups(prints: DataFrame, least: Column, max_bits: int = 4) -> DataFrame:
    """fingerprint and least of every distinct fingerprint: the smallest ``least`` its group holds."""
    points = stored(prints.groupBy("fingerprint").agg(F.min(least).alias("least")), "distinct-fingerprints")
    roots = connected_components(near_links(points.select("fingerprint"), max_bits))
    group = (points.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("root", F.coalesce("root", "fingerprint")))
    named = group.groupBy("root").agg(F.min("least").alias("least"))
    return group.select("root", "fingerprint").join(named, "root").select("fingerprint", "least")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (bigint) and component_id of every document.

    component_id is the smallest doc_id reachable over links of at most ``max_bits`` differing
    bits, the document's own included. Texts that are null, empty or blank have fingerprint 0
    and are linked like any other. Repeated rows keep a row each; rows whose doc_id is null
    belong to a group but never name it. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    named = least_of_groups(prints, F.col("doc_id"), max_bits).withColumnRenamed("least", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest doc_id; columns unchanged.

    Of rows that share this doc_id one stays, and a row without a doc_id stays only where no
    row of its group has one. All texts without a word are one group.
    """
    rows = stored(fingerprints(docs, shingle_words, keep=docs.columns, name="_fingerprint")
                  .withColumn("_row", F.monotonically_increasing_id()), "fingerprinted")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_row").alias("row"))
    stay = least_of_groups(rows.select("doc_id", "_row", F.col("_fingerprint").alias("fingerprint")), order, max_bits)
    return rows.join(stay.select(F.col("least.row").alias("_row")), "_row", "left_semi").select(*docs.columns)
