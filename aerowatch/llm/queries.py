"""Corpus reports over the tables of a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerowatch.llm import (chat_format, decontaminate, divergence, jaccard_join, language_id, line_dedup, merkle,
                           mixing, neighbours, quality_rules, shards, token_files, warc)
from aerowatch.session import fresh_folder, materialize

SHARDS = 40
TOKENIZER = "word_bpe_49k.json"
END_ID = 2

# Target shares of the languages within each domain, and of the domains. Texts without a
# language or in any other share one small part, however many they are.
OTHER_LANGUAGES = "other"
LANGUAGE_SHARES = {"en": 0.49, "de": 0.196, "fr": 0.196, "es": 0.098, OTHER_LANGUAGES: 0.02}
MIX_WEIGHTS = {
    ("core",): 0.6, ("long_tail",): 0.4,
    **{(domain, lang): share for domain in ("core", "long_tail")
       for lang, share in LANGUAGE_SHARES.items()},
}
MIX_BUDGET = 0.8
# Sources of the core domain; all others are the long tail.
CORE_SOURCES = [f"src{k}" for k in range(10)]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts of every document, and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.quality_counts(docs).select("doc_id", "quality.*")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three documents in four."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_languages(docs.where(~held_out))
    return (language_id.identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                    F.col("language.score").alias("score")))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a ten-word window of a benchmark item."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    hits = decontaminate.benchmark_hits(docs, table(spark, data_dir, "benchmark"))
    found = F.col("benchmark_hits")
    items = decontaminate.hit_items(found)
    listed = F.array_join(F.array_sort(F.transform(items, lambda x: x.cast("string"))), ",")
    return (hits.select("doc_id", found["n_words"].alias("n_words"), decontaminate.hit_words(found).alias("n_hit"),
                        F.size(items).cast("bigint").alias("n_items"), F.sha2(listed, 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document under links of at least 90 % common three-word shingles."""
    return jaccard_join.near_duplicate_groups(table(spark, data_dir, "documents"), width=3, threshold=90)


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, and describe each document as read back."""
    docs = table(spark, data_dir, "documents")
    folder = fresh_folder(spark, "token-ids")
    counts = token_files.write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return token_files.read_token_files(spark, folder, counts).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 40 shards of nearly equal bytes, copies together, and number them there."""
    text = F.col("text")
    rows = materialize(table(spark, data_dir, "documents").select(
        "doc_id", shards.text_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        shards.text_group(text).alias("group")))
    dealt = shards.numbered_in_shards(shards.with_shards(rows, SHARDS))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def mixed(docs: DataFrame) -> DataFrame:
    """Documents drawn to the target shares of domains, languages and sources."""
    domain = F.when(F.col("source").isin(CORE_SOURCES), "core").otherwise("long_tail")
    language = F.when(F.col("lang").isin(list(LANGUAGE_SHARES)), F.col("lang")).otherwise(OTHER_LANGUAGES)
    return mixing.mix_to_weights(docs, [domain, language, F.col("source")], MIX_WEIGHTS, MIX_BUDGET)


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every drawn document is repeated in a corpus mixed to the target shares."""
    return mixed(table(spark, data_dir, "documents")).groupBy("doc_id", "lang", "source").agg(
        F.count("*").alias("times"))


def warc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, and describe every record as read back."""
    folder = fresh_folder(spark, "warc")
    warc.write_warc(table(spark, data_dir, "pages"), folder)
    return warc.read_warc(spark, folder).select(
        warc.page_of(F.col("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "payload_length").alias("payload_bytes"),
        "payload_digest", "record_type", warc.page_of(F.col("refers_to")).alias("refers_to"))


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that repeat an earlier line, but for one character or one word in ten at most."""
    return line_dedup.repeated_lines(table(spark, data_dir, "documents")).withColumn("n_repeated", F.size("repeated"))


def chat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations with their roles repaired, rendered for training."""
    return chat_format.format_chats(table(spark, data_dir, "conversations"))


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certify all documents, and check them after the text of every fifth has been lower-cased."""
    docs = table(spark, data_dir, "documents")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lower).otherwise(F.col("text"))
    parts = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    manifest = merkle.build_manifest(docs.select(
        "source", F.col("doc_id").alias("key"), merkle.row_digest(*parts, F.col("text")).alias("leaf"),
        merkle.row_digest(*parts, changed).alias("presented")))

    def text(digest: str) -> Column:
        return F.lower(F.hex(digest))

    return merkle.check_rows(manifest).select(
        F.col("key").alias("doc_id"), text("leaf").alias("leaf"), text("subroot").alias("subroot"),
        F.lit((manifest.root() or b"").hex()).alias("root"), text("proof_digest").alias("proof_sha256"),
        text("folded").alias("folded_root"), "verified")


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and by which terms."""
    return divergence.source_divergence(table(spark, data_dir, "documents"))


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
