"""The jobs of this package over a folder of tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (
    adaptive_rules, curve_search, disclosure, packing, passages, pieces, quality_votes, sharding, simhash,
    token_files, toxicity,
)
from starforge.llm.labelled import held_out
from starforge.llm.word_tokens import word_tokenizer
from starforge.session import checkpoint_root, fresh_folder

SEQUENCE_TOKENS = 4096
SHARDS = 16
SHINGLE_WORDS = 4
FINGERPRINT_BITS = 4
TOXIC_FROM = 0.3
GOOD_FROM = 0.7
PASSAGE_WORDS = 13
QUERY_EVERY = 100
NEIGHBOURS = 10


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _word_tokenizer(spark: SparkSession):
    return word_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def word_encoder(spark: SparkSession):
    """The encoder that the jobs share, for use inside tasks."""
    return _word_tokenizer(spark)[0]


def token_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Store the token ids of all documents in binary files and list what the files hold."""
    encoder, vocabulary = _word_tokenizer(spark)
    path = fresh_folder(checkpoint_root(spark), "token_files")
    token_files.write_token_files(table(spark, folder, "documents"), path, encoder, vocabulary)
    return token_files.read_token_files(spark, path)


def text_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by rules that adapt to its language and source."""
    return adaptive_rules.judged_documents(table(spark, folder, "documents")).drop("lang", "source", "n_lines")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 16 shards by their id, and say which move if a shard is added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.assign_shards(docs, SHARDS)
    return placed.withColumn("grown_shard", sharding.shard_of(F.col("doc_id"), SHARDS + 1))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 4,096."""
    encoder, _ = _word_tokenizer(spark)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return packing.pack_documents(table(spark, folder, "documents"), encoder, SEQUENCE_TOKENS, columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints of four-word shingles differ in few bits."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.col("group_id").alias("component_id"))


def _verdicts(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def learning_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels of all documents but those that are kept for measuring."""
    return table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, having learnt from three quarters of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return _verdicts(toxicity.toxicity_scores(docs, learning_labels(spark, folder)), TOXIC_FROM)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, having learnt from three quarters of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return _verdicts(quality_votes.quality_scores(docs, learning_labels(spark, folder)), GOOD_FROM)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Take passages that an earlier document has too out of every document, and sum up what stays."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return passages.without_repeats(docs, PASSAGE_WORDS).select(
        "doc_id", "passages.n_words", "passages.n_removed",
        F.sha2(F.col("passages.kept").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest vectors of every hundredth one."""
    return curve_search.nearest_vectors(table(spark, folder, "embeddings"), QUERY_EVERY, NEIGHBOURS)


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Split every document into vocabulary pieces and check that they decode to its text."""
    encoder = pieces.piece_encoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode_pieces(table(spark, folder, "documents"), encoder)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_ids"), "ids", "restored")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List where every document holds personal data or a term that gives some away."""
    found = disclosure.personal_data(table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != disclosure.TERM)
    return found.select("doc_id", *map(count, disclosure.KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
