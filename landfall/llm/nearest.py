"""Approximate nearest neighbours by cosine, with cross-polytope hashing and exact reranking.

A pseudo-rotation (random signs and a fast Hadamard transform, three times) spreads the
direction of a vector evenly over all axes; the vector then falls into the bucket of the
signed axis nearest to it. Near vectors often share a bucket or lie in buckets that are close
to both. So a query looks into several buckets of each table, the closest first, and ranks
what it finds by the true cosine. How many buckets are needed depends on the data: it is
measured on a bounded sample of queries whose true neighbours one pass over all vectors finds.

Equal vectors are one point, however many rows hold them. The points of a bucket are split
into blocks that fit a task. A query that finds too few neighbours looks into every bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.frames import stored

#: Numbers in the vectors of one block, and in the table of scores worked out at a time.
BLOCK_VALUES = 1 << 23
SCORES_AT_ONCE = 1 << 22
#: Queries on which the number of buckets to look into is measured.
SAMPLE_QUERIES = 256
#: Single-precision scores are this exact; what lies as close to the last place is ranked in double precision.
_MARGIN = 1e-5


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` doubles; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def rotated(rows: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotation of every row; its width grows to a power of two."""
    size = 1 << (rows.shape[1] - 1).bit_length()
    out = np.zeros((len(rows), size))
    out[:, :rows.shape[1]] = rows
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        out *= flips
        half = 1
        while half < size:
            pairs = out.reshape(len(rows), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def closeness(rows: np.ndarray, table: int) -> np.ndarray:
    """How close every row is to each signed axis, that is, to each bucket of the table."""
    turned = rotated(rows, table)
    return np.hstack([turned, -turned])


def _map(df: DataFrame, schema: str, run: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """One output batch for every small input batch; ``run`` returns its columns."""
    names = [field.split()[0] for field in schema.split(", ")]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for at in range(0, batch.num_rows, 2048):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in run(batch.slice(at, 2048))], names)
    return df.mapInArrow(batches, schema)


def _best(queries: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, positions, cosines) of each query's ``k`` nearest points; equal cosines by smaller id."""
    single, step = points.astype(np.float32), max(1, SCORES_AT_ONCE // max(1, len(points)))
    for at in range(0, len(queries), step):
        rough = queries[at:at + step].astype(np.float32) @ single.T
        last = np.partition(rough, -k, axis=1)[:, -k] if len(points) > k else np.full(len(rough), -2.0)
        for i, (scores, least) in enumerate(zip(rough, last), at):
            near = np.flatnonzero(scores >= least - _MARGIN)
            exact = (points[near] * queries[i]).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            yield i, near[order], exact[order]


def _probes(points: DataFrame, queries: DataFrame, width: int, k: int, tables: int, recall: float) -> int:
    """Buckets of each table to look into, so that ``recall`` of the sample's true neighbours are found."""
    sample = queries.orderBy("a", "b").limit(SAMPLE_QUERIES).toArrow().combine_chunks()
    if not len(sample):
        return 1
    rows = unit(matrix(sample["v"].combine_chunks(), width))
    own = sample["a"].to_numpy()
    ranks = [np.argsort(np.argsort(-closeness(rows, t), axis=1), axis=1).astype(np.int32) for t in range(tables)]

    def nearest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            found = unit(matrix(batch["v"], width))
            buckets = [closeness(found, t).argmax(axis=1) for t in range(tables)]
            a, ids = batch["a"].to_numpy(), batch["id"].to_numpy()
            out = [(i, s, int(min(r[i, b[p]] for r, b in zip(ranks, buckets))))
                   for i, at, scores in _best(rows, found, ids, k + 1) for p, s in zip(at, scores) if a[p] != own[i]]
            yield pa.RecordBatch.from_arrays([pa.array([o[c] for o in out], t) for c, t in enumerate(
                (pa.int32(), pa.float64(), pa.int32()))], ["query", "score", "probe"])

    found = points.select("a", "id", "v").mapInArrow(nearest, "query int, score double, probe int")
    best = (found.groupBy("query").agg(F.expr(f"slice(sort_array(collect_list(struct(score, probe)), false), 1, {k})")
                                       .alias("best")).select(F.explode("best.probe")).collect())
    return int(np.quantile([r[0] for r in best], recall, method="higher")) + 1 if best else 1


def _search(points: DataFrame, queries: DataFrame, width: int, k: int, tables: int, probes: int) -> DataFrame:
    """qa, qb (the query's vector), id, a, b and score of the nearest points in the ``probes`` closest buckets."""
    buckets = 2 << (width - 1).bit_length()
    block = max(1, BLOCK_VALUES // width)

    def placed(count: int):
        def run(batch: pa.RecordBatch) -> list:
            rows = unit(matrix(batch["v"], width))
            near = [closeness(rows, t) for t in range(tables)]
            some = [np.argsort(-c, axis=1)[:, :count] if count > 1 else c.argmax(axis=1)[:, None] for c in near]
            shards = np.hstack([s + t * buckets for t, s in enumerate(some)]).astype(np.int32)
            return [*(batch[c] for c in ("a", "b", "id", "v")),
                    pa.ListArray.from_arrays(np.arange(0, shards.size + 1, shards.shape[1], dtype=np.int32), shards.ravel())]
        return run

    kind = points.schema["v"].dataType.simpleString()
    schema = f"a bigint, b bigint, id bigint, v {kind}, shards array<int>"
    held = _map(points.select("a", "b", "id", "v"), schema, placed(1))
    asked = _map(queries.select("a", "b", F.lit(0).cast("bigint").alias("id"), "v"), schema, placed(min(probes, buckets)))
    # one row for each bucket at most: tables * buckets
    sizes = (held.select(F.explode("shards").alias("shard")).groupBy("shard").count()
             .select("shard", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    sizes = F.broadcast(stored(sizes, "bucket-sizes"))
    columns = ["shard", "block", "asks", "a", "b", "id", "v"]
    held = (held.withColumn("shard", F.explode("shards")).join(sizes, "shard")
            .withColumn("block", F.pmod("a", "blocks").cast("int")).withColumn("asks", F.lit(False)))
    asked = (asked.withColumn("shard", F.explode("shards")).join(sizes, "shard")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("asks", F.lit(True)))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own, points = None, [], None
        for batch in parts:
            shard, part, asks = (batch[c].to_numpy(zero_copy_only=False) for c in columns[:3])
            cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(part) != 0) | (np.diff(asks) != 0)) + 1
            for at, end in zip([0, *cuts], [*cuts, len(shard)]):
                if at == end:
                    continue
                if key != (shard[at], part[at]):
                    key, own, points = (shard[at], part[at]), [], None
                rows = batch.slice(at, end - at)
                a, b, ids = (rows[c].to_numpy() for c in ("a", "b", "id"))
                vectors = unit(matrix(rows["v"], width))
                if not asks[at]:
                    own.append((a.copy(), b.copy(), ids.copy(), vectors))
                    continue
                if not own:
                    continue
                if points is None:
                    points = [np.concatenate(c) for c in zip(*own)]
                    own = [()]
                for i, near, scores in _best(vectors, points[3], points[2], k):
                    n = len(near)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                        np.full(n, a[i]), np.full(n, b[i]), points[2][near], points[0][near], points[1][near], scores)],
                        ["qa", "qb", "id", "a", "b", "score"])

    return (held.select(*columns).union(asked.select(*columns))
            .repartition("shard", "block").sortWithinPartitions("shard", "block", "asks")
            .mapInArrow(run, "qa bigint, qb bigint, id bigint, a bigint, b bigint, score double"))


def nearest_neighbours(vectors: DataFrame, asks: Column, k: int = 5, tables: int = 2, recall: float = 0.95,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` rows nearest to every row that ``asks`` selects.

    score is the cosine in double precision; equal scores go by the smaller id. A row is no
    neighbour of itself, and rows that repeat an id with its vector count once. Rows without an
    id take no part, nor do vectors that are null, empty or zero or hold a null, NaN or infinite
    number. Vectors of different lengths are compared as if zeros followed the shorter one. With
    ``k`` or fewer other rows each query gets them all; an empty table gives an empty result.
    ``recall`` is the share of true neighbours to find, as measured on a sample of the queries.
    """
    v = F.col("v")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    # equal vectors are known by 128 bits of hashes
    rows = (vectors.select(vectors[f"`{id_column}`"].cast("bigint").alias("id"), vectors[f"`{vector_column}`"].alias("v"),
                           asks.alias("asks"))
            .where(F.col("id").isNotNull() & F.coalesce(fine, F.lit(False)))
            .withColumn("a", F.xxhash64("v")).withColumn("b", F.xxhash64(F.lit(1), "v")))
    points = stored(rows.groupBy("a", "b").agg(F.min("id").alias("id"), F.first("v").alias("v"),
                                               F.bool_or(F.coalesce("asks", F.lit(False))).alias("asks")), "points")
    width = points.agg(F.max(F.size("v"))).first()[0] or 1
    queries = points.where("asks")
    probes = _probes(points, queries, width, k, tables, recall)
    found = stored(_search(points, queries, width, k + 1, tables, probes), "neighbours")
    short = queries.join(found.groupBy("qa", "qb").agg(F.count_distinct("a", "b").alias("n")).where(F.col("n") > k),
                         (F.col("a") == F.col("qa")) & (F.col("b") == F.col("qb")), "left_anti")
    found = found.union(_search(points, short, width, k + 1, 1, 2 << (width - 1).bit_length()))
    best = F.row_number().over(Window.partitionBy("qa", "qb").orderBy(F.desc("score"), "id"))
    found = (found.groupBy("qa", "qb", "a", "b").agg(F.min("id").alias("id"), F.max("score").alias("score"))
             .withColumn("n", best).where(F.col("n") <= k + 1))
    copy = F.row_number().over(Window.partitionBy("a", "b").orderBy("id"))
    copies = rows.select("a", "b", "id").distinct().withColumn("n", copy).where(F.col("n") <= k + 1).drop("n")
    lists = (found.drop("id", "n").join(copies, ["a", "b"])
             .groupBy("qa", "qb").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))).alias("all")))
    mine = F.slice(F.filter("all", lambda x: x["id"] != F.col("id")), 1, k)
    return (rows.where("asks").select("id", "a", "b").distinct()
            .join(lists, (F.col("a") == F.col("qa")) & (F.col("b") == F.col("qb")))
            .select(F.col("id").alias("query_id"), F.posexplode(mine).alias("at", "x"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("x.id").alias("vec_id"), (-F.col("x.far")).alias("score")))

