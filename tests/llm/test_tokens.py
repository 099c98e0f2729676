"""Token archives and token counts against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from landfall.llm import token_archive as ta
from landfall.llm.token_counts import token_counts
from landfall.llm.tokens import WordEncoder

TEXTS = [None, "", "  ", "It's Fine, isn't it... OK?", "É́tude ÎLE straße. ﬁ Ａ Ω", "a\x1cb\x85c d e", "<|endoftext|> x<s></s>",
         "don't!! 123,456.", "\n\tNew\r\nline ", "日本語 テスト, und", "▁▁ x ▁", "Wort. " * 3000, "ab" * 4000, "́ é", "İstanbul ΟΔΟΣ. µm"]


@pytest.fixture(scope="module")
def word_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_words_encode_as_whole_texts(word_json):
    encoder, whole = WordEncoder(word_json), Tokenizer.from_str(word_json)
    texts = [t or "" for t in TEXTS]
    for _ in range(2):
        ids, counts = encoder.encode(texts)
        want = [whole.encode(t, add_special_tokens=False).ids for t in texts]
        assert counts.tolist() == [len(w) for w in want]
        assert ids.tolist() == [i for w in want for i in w]


def test_random_western_texts_encode_as_whole_texts(word_json):
    encoder, whole, draw = WordEncoder(word_json), Tokenizer.from_str(word_json), random.Random(8)
    pieces = [*"_.,-'×÷ªº´\x1c\x0b\x85\xa0 \n", "Foo", "É", "ß", "7", "'s", "ll", ". ", ", ", "_", " ", " "]
    texts = ["this is _important_. Call foo_, then stop", "\x1c. Nd."]
    texts += ["".join(draw.choices(pieces, k=draw.randrange(1, 12))) for _ in range(20_000)]
    ids, counts = encoder.encode(texts)
    want = [w.ids for w in whole.encode_batch(texts, add_special_tokens=False)]
    at = 0
    for text, n, w in zip(texts, counts.tolist(), want):
        assert ids[at:at + n].tolist() == w, repr(text)
        at += n


@pytest.mark.parametrize("counts", [[5], [1, 1], [1, 2, 4, 8, 16, 32, 64, 128, 256], list(range(1, 300))])
def test_code_round_trip(counts):
    limit = max(len(counts).bit_length(), 5)
    lengths = ta.code_lengths(np.array(counts), limit)
    assert lengths.max() <= limit and sum(2.0 ** -lengths) <= 1
    symbols = np.arange(len(counts)) * 3 + 1
    code = ta.Code(symbols, lengths)
    ids = np.array(random.Random(0).choices(symbols.tolist(), counts, k=3000), np.uint32)
    bits, offsets = code.encode(ids)
    assert (code.decode(bits, offsets, len(ids)) == ids).all()


def test_archive_round_trip(spark, tmp_path, word_json, monkeypatch):
    monkeypatch.setattr(ta, "BLOCK_IDS", 50)
    rows = [(i * 7 % 31, t, "x") for i, t in enumerate(TEXTS)] + [(5, "again", "y"), (5, "again", "y")]
    ta.write_archive(spark.createDataFrame(rows, "doc_id bigint, text string, start string"), str(tmp_path / "a"), word_json, 2)
    got = ta.read_archive(spark, str(tmp_path / "a"), "ids_crc32 bigint", ta.ids_crc32).orderBy("start").collect()
    whole, at, want = Tokenizer.from_str(word_json), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert list(map(tuple, got)) == want


def test_archive_of_no_documents(spark, tmp_path, word_json):
    ta.write_archive(spark.createDataFrame([], "doc_id bigint, text string"), str(tmp_path / "a"), word_json, 2)
    assert ta.read_archive(spark, str(tmp_path / "a")).collect() == []


def test_piece_counts_equal_the_library(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    pieces = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_tokens int")
    got = {r["doc_id"]: tuple(r)[1:] for r in token_counts(docs, model, 1000).collect()}
    assert got == {i: (len((t or "").encode()), n := len(pieces.encode(t or "")), n > 1000) for i, t in enumerate(TEXTS)}
    assert token_counts(docs.limit(0), model).collect() == []
