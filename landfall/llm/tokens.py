"""Token ids of whole texts, encoded word by word through a bounded memo.

For tokenizers that drop white space, a text's ids are those of its words one after the
other, so a word met before needs no second encoding. Most words of a corpus are repeats.
Words are found, hashed and looked up in bulk; the memo knows them by 64-bit hashes.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Words that the memo holds before it starts anew, and its slots.
MEMO_WORDS = 1_000_000
_SLOT_BITS = 21
#: Longer words are encoded each time they occur.
LONGEST = 64
_GAPS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: UTF-8 bytes of ASCII letters, digits, white space, full stops, commas and À to ÿ (but × and ÷).
_COMMON = bytes({*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789., \t\n\r", 0xC3,
                 *range(0x80, 0xC0)} - {0x97, 0xB7})
#: A full stop or comma after anything but a letter, digit or white space: one unit to the tokenizer,
#: to which underscores and control characters are marks too.
_MARKS = re.compile(r"[^A-Za-z0-9À-ÖØ-öø-ÿ \t-\r][.,]")


def _simplified(text: str) -> str:
    """An equivalent text with fewer distinct words: lower case, full stops and commas apart.

    Texts beyond western European letters, with special tokens or with a full stop or comma
    in a run of marks (which is one unit to the tokenizer) stay as they are.
    """
    rare = text.encode("utf-8", "surrogatepass").translate(None, _COMMON)
    if not rare.isascii() or rare and ("<|" in text or _MARKS.search(text)) \
            or ".." in text or ",," in text or ".," in text or ",." in text:
        return text
    return text.lower().replace(".", " .").replace(",", " ,")


def word_hashes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64-bit hashes of words of up to ``LONGEST`` bytes, taken eight bytes at a time."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    found = sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    live = np.arange(len(starts))
    for done in range(0, LONGEST, 8):
        if done:
            live = live[sizes[live] > done]
        value = eight[starts[live] + done] & _FIRST_BYTES[np.minimum(sizes[live] - done, 8)]
        mixed = (found[live] ^ value) * np.uint64(0xC2B2AE3D27D4EB4F)
        found[live] = mixed ^ mixed >> np.uint64(29)
        if not len(live):
            break
    return found | np.uint64(1)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and remembers words."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._place = np.zeros(1 << _SLOT_BITS, np.int32)
        self._first, self._size = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self._ids = np.zeros(1 << 18, np.uint32)
        self._words = self._used = 0

    def _encoded(self, word: str) -> list[int]:
        if word.isalpha() and max(word) < "Ā" and word.islower() and len(word) < 100:
            plain = word if word.isascii() else self._bytes.pre_tokenize_str(word)[0][0]
            return [t.id for t in self._model.tokenize(plain)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _add(self, word: str) -> int:
        """Encode a word and return its position in the table of encodings."""
        ids = self._encoded(word)
        at, end = self._words, self._used + len(ids)
        if at >= len(self._first):
            self._first, self._size = (np.concatenate([a, np.zeros_like(a)]) for a in (self._first, self._size))
        while end > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._used:end] = ids
        self._first[at], self._size[at] = self._used, len(ids)
        self._words, self._used = at + 1, end
        return at

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Positions of known words by their hashes, -1 for others."""
        found = np.full(len(keys), -1, np.int64)
        slot = (keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        live = np.arange(len(keys))
        while len(live):
            there = self._keys[slot]
            hit = there == keys[live]
            found[live[hit]] = self._place[slot[hit]]
            on = ~hit & (there != 0)
            live, slot = live[on], (slot[on] + 1) % len(self._keys)
        return found

    def _places(self, data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        places = np.full(len(starts), -1, np.int64)
        short = np.flatnonzero(sizes <= LONGEST)
        keys = word_hashes(data, starts[short], sizes[short])
        places[short] = self._find(keys)
        new = np.flatnonzero(places[short] < 0)
        fresh, first = np.unique(keys[new], return_index=True)
        for key, i in zip(fresh.tolist(), short[new[first]].tolist()):
            at = self._add(data[starts[i]:starts[i] + sizes[i]].decode("utf-8", "surrogatepass"))
            slot = key >> 64 - _SLOT_BITS
            while self._keys[slot]:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._place[slot] = key, at
        places[short[new]] = self._find(keys[new])
        for i in np.flatnonzero(sizes > LONGEST).tolist():
            places[i] = self._add(data[starts[i]:starts[i] + sizes[i]].decode("utf-8", "surrogatepass"))
        return places

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts on end, number of ids of each)."""
        if self._words > MEMO_WORDS or self._used > 8 * MEMO_WORDS:
            self._forget()
        parts = [_simplified(t).encode("utf-8", "surrogatepass") for t in texts]
        data = b" ".join([b"", *parts, b" " * 8])
        gaps = _GAPS[np.frombuffer(data, np.uint8)]
        edges = np.flatnonzero(gaps[1:] != gaps[:-1]) + 1
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        at = self._places(data, starts, sizes)
        sizes = self._size[at]
        after = np.cumsum(sizes)
        ids = self._ids[np.repeat(self._first[at] - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)]
        ends = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts]))
        marks = np.concatenate([[0], after])[ends]
        return ids, np.diff(marks, prepend=0)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python process; later tasks profit from the words it knows."""
    return WordEncoder(tokenizer_json)
