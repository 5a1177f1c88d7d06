"""Corpus jobs over a folder of Parquet tables (``documents``, ``labels``, ``embeddings``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import quality_rules
from tabforge.llm.byte_pairs import BytePairCodec
from tabforge.llm.collocations import Collocations
from tabforge.llm.line_dedup import drop_repeated_lines
from tabforge.llm.merkle import Manifest, leaves
from tabforge.llm.minhash import NearDuplicates
from tabforge.llm.mixing import Mixture
from tabforge.llm.packing import Packer
from tabforge.llm.secret_scan import find_secrets
from tabforge.llm.substring_dedup import RepeatedPassages
from tabforge.llm.tables import read
from tabforge.llm.token_counts import section_tokens
from tabforge.llm.toxicity import fit_toxicity, score_toxicity
from tabforge.llm.vector_dedup import NearVectors


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate group, on three-word shingles at 85 %."""
    groups = NearDuplicates(shingle=3, percent=85).groups(read(spark, tables_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the words of 35-word passages that occur more than once."""
    found = RepeatedPassages(window=35).remove(read(spark, tables_dir, "documents"), digest_only=True)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.col("kept").alias("kept_sha256"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its links at cosine 0.95 and its group of near duplicates."""
    groups = NearVectors(cosine=0.95).groups(read(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return groups.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines of passages that an earlier one holds."""
    return drop_repeated_lines(read(spark, tables_dir, "documents"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measurements, failed rules and verdict."""
    entries = quality_rules.ledger(read(spark, tables_dir, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base-1")).alias("base_failed"), quality_rules.passes("full-1").alias("kept"), "failed",
    )


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    found = section_tokens(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return found.withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    texts, used = Mixture().mix(read(spark, tables_dir, "documents"))
    taken = used.groupBy("id").agg(F.sum("words").alias("taken"))
    return texts.join(taken, "id", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return find_secrets(read(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 4,096 tokens."""
    packer = Packer(tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1)
    return packer.pack(read(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labelled ones."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels.where(~held_out)), score_col="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's byte-pair token ids, and the text that they decode to, as digests."""
    codec = BytePairCodec.load(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = codec.decode(codec.encode(read(spark, tables_dir, "documents")))
    return found.select(
        F.col("id").alias("doc_id"),
        F.expr("cast(octet_length(ids) div 4 AS long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof against the manifest, after a fifth of the texts lost their capitals."""
    docs = read(spark, tables_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = docs.withColumn("text", F.when(changed, lowered).otherwise(F.col("text")))
    found = Manifest.build(leaves(docs, columns)).verify(leaves(tampered, columns))
    return found.select(
        F.col("id").alias("doc_id"), F.col("listed_leaf").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join("proof", "").cast("binary"), 256).alias("proof_sha256"), "folded_root", "verified",
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of two or three words of each language."""
    return Collocations().find(read(spark, tables_dir, "documents"))
