"""Corpus reports over a folder of tables; each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (
    collocations, decontaminate, divergence, language, line_quality, mixing, nearest, personal_data, secrets, simhash,
    token_archive, token_counts, warc,
)
from landfall.llm.frames import stored
from landfall.session import scratch_path
from landfall.sources.tables import read_table


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _count(spans: str, field: str, value: int) -> Column:
    return F.size(F.filter(spans, lambda s: s[field] == value)).cast("long")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash of four-word shingles."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return line_quality.quality(read_table(spark, folder, "documents")).select(
        "doc_id", *line_quality.COUNTS, "base_failed", "kept", "removed_words")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    sizes = stored(mixing.document_sizes(read_table(spark, folder, "documents")), "sizes")
    return (mixing.mix(sizes).withColumn("taken", (F.col("size") * F.col("copies")).cast("long"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark passages found in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", decontaminate.hit_words().alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["rank"] < 3)
    counts = [_count("spans", "rank", r).alias(f"n_{kind}") for r, kind in enumerate(secrets.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
                        secrets.spans_text(F.col("spans")).alias("spans"))


def warc_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, look every page up by its URL and describe what is found."""
    path = scratch_path(spark, "warc")
    pages = read_table(spark, folder, "pages")
    warc.write_archive(pages, path)
    return warc.find_pages(spark, path, pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def piece_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    with open(model or _tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return token_counts.token_counts(read_table(spark, folder, "documents"), f.read())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from all but the held-out quarter."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", language.held_out(F.col("doc_id")))
    return language.predict(docs, language.train(docs.where("not held_out")), ["doc_id", "held_out"])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, disguised or not."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", kinds[s["kind"]], s["start"], s["end"])), ",")

    counts = [_count("plain", "kind", k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(text(F.col("plain")), 256).alias("base_sha256"),
                        text(F.concat("plain", "disguised")).alias("spans"))


def token_archive_roundtrip(spark: SparkSession, folder: str, tokenizer: str | None = None,
                            end_id: int = 2) -> DataFrame:
    """Archive the token ids of all documents and describe each as read back."""
    path = scratch_path(spark, "token-archive")
    with open(tokenizer or _tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        token_archive.write_archive(read_table(spark, folder, "documents"), path, f.read(), end_id)
    return token_archive.read_archive(spark, path, "ids_crc32 bigint", token_archive.ids_crc32)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from one another, and the words that set each apart."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
