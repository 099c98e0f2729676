"""The corpus pipeline: from raw documents to an archive of training tokens.

Each stage takes the documents that the one before it kept and is stored before the next
reads it, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import decontaminate, language, mixing, simhash, token_archive
from landfall.llm.frames import stored
from landfall.session import scratch_path
from landfall.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that are mostly such passages."""
    return decontaminate.remove_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    return mixing.mixed_documents(docs)


def archive_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Archive all token ids and return where each document lies in the sequence."""
    path = scratch_path(spark, "token-archive")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        token_archive.write_archive(docs, path, f.read(), END_ID)
    return token_archive.read_archive(spark, path, "ids_crc32 bigint", token_archive.ids_crc32)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("token archive", archive_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
