"""Runnable queries over a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm import (
    language,
    ngram_join,
    packing,
    samples,
    secret_scan,
    sharding,
    spotsigs,
    token_counts,
    token_ids,
    toxicity,
    vector_dedup,
    whitening,
)
from cinestat.llm.digest_index import DigestIndex
from cinestat.llm.vectors import complete, in_steps
from cinestat.session import share_package
from cinestat.sources.staging import stage_path

SHARDS = 24


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    text = F.col("text")
    return (table(spark, data_dir, "documents")
            .select("doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                    token_counts.token_count(spark, text, tokenizer_file()).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 1024))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return (table(spark, data_dir, "documents")
            .select("doc_id", token_ids.token_digests(spark, F.col("text"), tokenizer_file()).alias("r"))
            .select("doc_id", "r.*"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file())


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents placed on 24 equal shards, and on 25."""
    return sharding.shard_documents(table(spark, data_dir, "documents"), [1.0] * SHARDS, [1.0] * (SHARDS + 1))


def held_out(parts: int, which: int) -> Column:
    """Whether a document is kept out of fitting: one part in ``parts``, by
    the CRC-32 of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == which


def toxicity_network(docs: DataFrame, labels: DataFrame) -> toxicity.Network:
    """Fitted to at most 1,500 whole labelled texts of each kind, none held out."""
    fitting = docs.where(~held_out(5, 0))
    known = labels.select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train(samples.labelled_texts(fitting, 1500, labels=known))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether it is one half or more."""
    docs = table(spark, data_dir, "documents")
    network = toxicity_network(docs, table(spark, data_dir, "labels"))
    return (docs.select("doc_id", F.coalesce(held_out(5, 0), F.lit(False)).alias("held_out"),
                        toxicity.toxicity(spark, F.col("text"), network).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def language_model(docs: DataFrame) -> language.LanguageModel:
    """Fitted to at most 60 whole texts of each language, none held out."""
    fitting = docs.where(~held_out(3, 1)).select("doc_id", "text", F.col("lang").alias("label"))
    return language.LanguageModel(samples.labelled_texts(fitting, 60))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document and how clear it is."""
    docs = table(spark, data_dir, "documents")
    model = language_model(docs)
    return (docs.select("doc_id", F.coalesce(held_out(3, 1), F.lit(False)).alias("held_out"),
                        language.language_of(spark, F.col("text"), model).alias("r"))
            .select("doc_id", "held_out", "r.*"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose 4-word shingles agree to 85 percent or more."""
    found = ngram_join.near_duplicates(table(spark, data_dir, "documents"), words=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), F.col("size").cast("long").alias("n_shingles"),
                        F.col("component").alias("component_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how far it survives an edit."""
    return spotsigs.stability(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials found in every document, with their places."""
    docs = table(spark, data_dir, "documents")
    forest = secret_scan.train(secret_scan.reviewed_findings())
    return (docs.select("doc_id", secret_scan.secrets(spark, F.col("text"), forest).alias("r"))
            .select("doc_id", F.size("r.found").alias("n_secrets"), F.col("r.found").alias("secrets")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of embeddings of one label whose cosine is 0.93 or more."""
    return vector_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete embedding on the eight main directions, in steps of 1/1,024."""
    rows = table(spark, data_dir, "embeddings").where(complete(F.col("embedding")))
    return whitening.whiten(rows.withColumn("embedding", in_steps(F.col("embedding"), 1024, 100_000)))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text but for A-Z in lower case, and which
    of them stays, by way of a new digest index."""
    docs = table(spark, data_dir, "documents")
    index = DigestIndex(spark, stage_path(docs, "digest-index"), id_type=docs.schema["doc_id"].dataType.simpleString())
    return (index.add(docs, "documents").withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest"))
