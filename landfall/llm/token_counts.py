"""Counts the tokens of texts under a byte-pair piece model without producing them.

Merging is done on a linked list of symbols with a heap of adjacent pairs, lowest rank
first. A text has as many tokens as symbols at the start, less one for every merge.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from landfall.llm.frames import map_texts

SPACE = "▁"
MEMO_WORDS = 1_000_000
_RUN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def merged_size(symbols: str, rank: dict[str, float]) -> int:
    """Symbols left when the adjacent pair of lowest rank is merged again and again."""
    end = len(symbols)
    piece = list(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(rank[pair], i, pair) for i in range(end - 1) if (pair := symbols[i:i + 2]) in rank]
    heapify(heap)
    left = end
    while heap:
        _, i, joined = heappop(heap)
        j = after[i]
        if not piece[i] or j == end or piece[i] + piece[j] != joined:
            continue
        piece[i], piece[j] = joined, ""
        after[i] = after[j]
        if after[i] < end:
            before[after[i]] = i
        left -= 1
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < end and (pair := piece[a] + piece[b]) in rank:
                heappush(heap, (rank[pair], a, pair))
    return left


class _Parts(dict):
    """Stretch of text that no piece crosses -> its number of tokens."""

    def __init__(self, rank: dict[str, float]) -> None:
        super().__init__()
        self._rank = rank

    def __missing__(self, part: str) -> int:
        # a single character without a piece of its own becomes one token for each byte
        known = len(part) > 1 or part in self._rank
        self[part] = n = merged_size(part, self._rank) if known else len(part.encode("utf-8", "surrogatepass"))
        return n


class PieceCounter(dict):
    """Word (after one space) -> its number of tokens; remembers a bounded number of words."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self._pieces = SentencePieceProcessor(model_proto=model)
        normal = [i for i in range(self._pieces.vocab_size())
                  if not (self._pieces.is_control(i) or self._pieces.is_unknown(i) or self._pieces.is_byte(i))]
        rank = {self._pieces.id_to_piece(i): -self._pieces.get_score(i) for i in normal}
        self._joined = {p[i:i + 2] for p in rank for i in range(len(p) - 1)}
        self._parts = _Parts(rank)

    def _size(self, run: str) -> int:
        cuts = [i for i in range(1, len(run)) if run[i - 1:i + 1] not in self._joined]
        return sum(self._parts[run[a:b]] for a, b in zip([0, *cuts], [*cuts, len(run)]))

    def __missing__(self, word: str) -> int:
        self[word] = n = self._size(SPACE + word)
        return n

    def count(self, text: str) -> int:
        for memo in (self, self._parts):
            if len(memo) > MEMO_WORDS:
                memo.clear()
        line = self._pieces.normalize(text)
        if line[:1] == SPACE and line[-1] != SPACE and SPACE * 2 not in line:
            return sum(map(self.__getitem__, line[1:].split(SPACE)))
        return sum(map(self._size, _RUN.findall(line)))


@lru_cache(maxsize=1)
def piece_counter(model: bytes) -> PieceCounter:
    """The counter of this Python process; later tasks profit from the words it knows."""
    return PieceCounter(model)


def token_counts(docs: DataFrame, model: bytes, token_limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of every document.

    ``model`` is a byte-pair piece model with byte fallback; begin, end and control tokens are
    not added. A null or empty text has no tokens; repeated rows are counted each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        counter = piece_counter(shared.value)
        return lambda texts: [np.array([len(t.encode("utf-8", "surrogatepass")) for t in texts], np.int64),
                              np.array([counter.count(t) for t in texts], np.int64)]

    return (map_texts(docs, ["doc_id"], "n_bytes bigint, n_tokens bigint", start)
            .withColumn("over_limit", F.col("n_tokens") > token_limit))
