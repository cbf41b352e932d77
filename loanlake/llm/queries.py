"""Corpus operators applied to whole tables: documents, pages and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import byte_bpe, embeddings, language, mixing, packing, quality, sharding, simhash, token_files, toxicity, urls

# Host and path rules of the crawl: sites that are always or never taken.
SITE_RULES = [
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
    ("com/fr/", "allow"), ("com/de/", "block"),
]

# Shares of words that each language should have in the training mix.
LANGUAGE_WEIGHTS = {"en": 0.60, "fr": 0.15, "de": 0.15, "es": 0.10}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether it passes the rules."""
    judged = quality.judge(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *(F.col(f"quality.{c}") for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be taken: site rules first, then patterns of unwanted sites."""
    rules = urls.rule_table(spark, SITE_RULES)
    patterns = urls.rule_table(spark, [(p, "block") for p in urls.BLOCKED_PATTERNS])
    pages = urls.judge(table(spark, folder, "pages").select("page_id", "url"), rules)
    decided = urls.judge(pages.withColumnsRenamed({"rule": "site_rule", "rule_verdict": "site_verdict"}), patterns)
    return decided.select(
        "page_id", "host", "path", F.col("site_rule").alias("rule"),
        F.coalesce("site_verdict", "rule_verdict", F.lit("allow")).alias("verdict"), F.col("rule").alias("pattern"))


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into pieces that fill training sequences with an even mix of sources."""
    return packing.pack(spark, table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and slot for each document under a reproducible shuffle into 24 shards."""
    text = F.coalesce("text", F.lit(""))
    light = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.shard(spark, light, ["doc_id", "text_crc32", "size"], shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and checksum, read back from newly written token files."""
    return token_files.round_trip(spark, table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(spark, table(spark, folder, "documents"), shingle=3, most=3)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.95 or more, and the groups they form."""
    return embeddings.near_duplicates(spark, table(spark, folder, "embeddings"), cosine=0.95)


def toxicity_model(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Learns from labelled documents, without the fifth that is held out by its id's checksum."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return toxicity.fit(spark, docs, labels.where(~held_out))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and where its toxic passages lie."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity_model(spark, docs, table(spark, folder, "labels"))
    scored = toxicity.score(spark, docs, model)
    return scored.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), F.col("toxicity.passages").alias("passages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document; a quarter of the documents is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(spark, docs.where(~held_out))
    return language.identify(spark, docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The rate at which each document is wanted for the target mix of languages, and whether it is taken."""
    docs = table(spark, folder, "documents")
    mixture = mixing.fit(spark, docs, docs, LANGUAGE_WEIGHTS)
    return mixing.rates(docs.select("doc_id", "text"), mixture).select("doc_id", "mix.*")


def byte_tokens_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each document's byte-level token ids and of the bytes that they decode to."""
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    coded = table(spark, folder, "documents").select("doc_id", byte_bpe.encode(spark, F.col("text"), ranks).alias("ids"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(byte_bpe.decode(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"))
