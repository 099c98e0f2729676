"""A compact archive of token ids: canonical length-limited Huffman codes in blocks.

The code is fitted to the counts of all ids. Documents are written in ascending doc_id order
as blocks of Parquet rows, so Spark's committer keeps only finished files and any store that
Spark reaches will do. A block decodes on its own: it holds the coded bits, the documents in
it with their numbers of ids, and the bit offset of every ``STEP``-th id. Decoding starts at
all these offsets at once and looks every code up in one table.

An archive is a folder: ``blocks`` (part, first, doc_ids, counts, offsets, bits) and ``code``
(id, bits), from which the canonical code follows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.frames import ROWS_AT_ONCE, stored
from landfall.llm.tokens import word_encoder

STEP = 256
BLOCK_IDS = 1 << 18


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits per symbol of an optimal prefix code with none longer than ``limit`` (package-merge)."""
    if len(counts) == 1:
        return np.ones(1, np.int64)
    if len(counts) > 1 << limit:
        raise ValueError(f"{len(counts)} symbols need codes longer than {limit} bits")
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    merged, levels = weights, [np.ones(len(weights), bool)]
    for _ in range(limit - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        levels.append(rank < len(weights))
    bits = np.zeros(len(weights), np.int64)
    take = 2 * len(weights) - 2
    for single in reversed(levels):
        singles = int(single[:take].sum())
        bits[:singles] += 1
        take = 2 * (take - singles)
    out = np.empty_like(bits)
    out[order] = bits
    return out


class Code:
    """The canonical code of ids with the given lengths: shorter codes first, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        self.width = int(lengths.max(initial=1))
        sizes = lengths[order]
        room = np.int64(1) << (self.width - sizes)
        starts = np.cumsum(room) - room
        self.bits = np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        self.length = np.zeros(len(self.bits), np.int64)
        self.bits[ids[order]] = starts >> (self.width - sizes)
        self.length[ids[order]] = sizes
        # a code whose lengths leave room (a single id) is padded so that any bits look up
        fill = (1 << self.width) - int(room.sum())
        self.id_at = np.concatenate([np.repeat(ids[order], room), np.zeros(fill, ids.dtype)]).astype(np.uint32)
        self.length_at = np.concatenate([np.repeat(sizes, room), np.ones(fill, np.int64)])

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """(coded bits, bit offset of every STEP-th id)."""
        size = self.length[ids]
        end = np.cumsum(size)
        start = end - size
        word, free = start >> 6, 64 - (start & 63) - size
        value = self.bits[ids]
        words = np.zeros(int(end[-1] if len(end) else 0) // 64 + 2, np.uint64)
        fits = np.where(free >= 0, value << np.maximum(free, 0).astype(np.uint64),
                        value >> np.maximum(-free, 0).astype(np.uint64))
        if len(ids):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] = np.bitwise_or.reduceat(fits, first)
            over = np.flatnonzero(free < 0)
            words[word[over] + 1] |= value[over] << (64 + free[over]).astype(np.uint64)
        return words.byteswap().tobytes()[:int(end[-1] if len(end) else 0) // 8 + 1], start[::STEP]

    def decode(self, bits: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        raw = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint32)
        ahead = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at = offsets.astype(np.int64)
        out = np.empty((STEP, len(at)), np.uint32)
        last = len(ahead) - 1
        for i in range(STEP if len(at) else 0):
            look = (ahead[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.width)
            out[i] = self.id_at[look]
            at += self.length_at[look]
        return out.T.reshape(-1)[:count]


def _planes(ids: np.ndarray) -> bytes:
    """The ids' lowest bytes, then their second ones and so on, which compress better than ids on end."""
    return ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Blocks of ids in the order of doc_id, stored uncoded; a task's last block has its counts of ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = word_encoder(tokenizer), np.zeros(end_id + 1, np.int64)
        part, first, size = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def block(used: np.ndarray) -> pa.RecordBatch:
            doc_ids = pa.concat_arrays([d for d, _, _ in held])
            counts = np.concatenate([c for _, c, _ in held])
            lists = [pa.ListArray.from_arrays([0, len(a)], a)
                     for a in (doc_ids, *map(pa.array, (counts, used, total[used])))]
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([first]), *lists,
                 pa.array([_planes(np.concatenate([i for _, _, i in held]))], pa.binary())],
                ["part", "first", "doc_ids", "counts", "used", "uses", "ids"])

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                if size >= BLOCK_IDS:
                    yield block(np.empty(0, np.int64))
                    first, size, held = first + size, 0, []
                rows = batch.slice(at, ROWS_AT_ONCE)
                ids, counts = encoder.encode([t or "" for t in rows.column(1).to_pylist()])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                own = np.bincount(ids, minlength=len(total))
                total = np.pad(total, (0, len(own) - len(total))) + own
                held.append((rows.column(0), counts + 1, ids))
                size += len(ids)
        if held:
            yield block(np.flatnonzero(total))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                  .mapInArrow(run, f"part bigint, first bigint, doc_ids array<{kind}>, counts array<bigint>, "
                                   "used array<bigint>, uses array<bigint>, ids binary"), "tokens", codec="zstd")


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, n) of all counts that a task reads, one row for each id."""
    total = np.zeros(0)
    for batch in batches:
        used, uses = (c.flatten().to_numpy() for c in batch.columns)
        own = np.bincount(used, uses, len(total))
        total = np.pad(total, (0, len(own) - len(total))) + own
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids].astype(np.int64))], ["id", "n"])


def write_archive(docs: DataFrame, path: str, tokenizer: str, end_id: int, max_bits: int = 16) -> None:
    """Encode every text with the tokenizer (its JSON), end each with ``end_id``, and archive the ids.

    A null text has the end id alone. Rows that repeat a doc_id are archived each; a null
    doc_id comes first. Counts per id, at most one for each entry of the vocabulary, pass
    through the driver. An existing archive at ``path`` is an error.
    """
    spark = docs.sparkSession
    tokens = _tokenized(docs, tokenizer, end_id)
    counts = (tokens.select("used", "uses").mapInArrow(_summed, "id bigint, n bigint").groupBy("id")
              .agg(F.sum("n").alias("n")).orderBy("id").collect())
    ids = np.array([r["id"] for r in counts], np.int64)
    lengths = code_lengths(np.array([r["n"] for r in counts], np.int64), max(max_bits, len(ids).bit_length())) \
        if counts else ids
    (spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id bigint, bits bigint")
     .coalesce(1).write.parquet(f"{path}/code"))
    shared = spark.sparkContext.broadcast((ids, lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(*shared.value)
        for batch in batches:
            for b in range(batch.num_rows):
                row = batch.slice(b, 1)
                planes = np.frombuffer(row.column(4)[0].as_buffer(), np.uint8).reshape(4, -1)
                bits, offsets = code.encode(np.ascontiguousarray(planes.T).view("<u4").reshape(-1))
                yield pa.RecordBatch.from_arrays(
                    [*row.columns[:4], pa.ListArray.from_arrays([0, len(offsets)], pa.array(offsets)),
                     pa.array([bits], pa.binary())], ["part", "first", "doc_ids", "counts", "offsets", "bits"])

    blocks = tokens.select("part", "first", "doc_ids", "counts", "ids")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in blocks.schema.fields[:4])
    (blocks.mapInArrow(run, f"{schema}, offsets array<bigint>, bits binary")
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))


def read_archive(spark: SparkSession, path: str, result: str = "ids array<bigint>",
                 of: Callable[[np.ndarray], object] = lambda ids: ids) -> DataFrame:
    """doc_id, start, n_tokens and ``of`` its ids for every archived document.

    start is the number of ids of all documents before it.
    """
    rows = spark.read.parquet(f"{path}/code").collect()
    shared = spark.sparkContext.broadcast((np.array([r["id"] for r in rows], np.int64),
                                           np.array([r["bits"] for r in rows], np.int64)))
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    # one row per written part, whatever the number of documents
    parts = (blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b))
                                        .alias("n")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(*shared.value)
        for batch in batches:
            for b in range(batch.num_rows):
                start, doc_ids, counts, offsets, bits = (c.slice(b, 1) for c in batch.columns)
                counts, offsets = (c.flatten().to_numpy() for c in (counts, offsets))
                ends = np.cumsum(counts)
                ids = code.decode(bits[0].as_py(), offsets, int(ends[-1]))
                own = [of(ids[e - n:e]) for e, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.flatten(), pa.array(start[0].as_py() + ends - counts), pa.array(counts), pa.array(own)],
                    ["doc_id", "start", "n_tokens", "own"])

    name, type_ = result.split(" ", 1)
    return (blocks.join(starts, "part")
            .select((F.col("first") + F.col("before")).alias("start"), "doc_ids", "counts", "offsets", "bits")
            .mapInArrow(run, f"doc_id {kind}, start bigint, n_tokens bigint, own {type_}")
            .withColumnRenamed("own", name))


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
