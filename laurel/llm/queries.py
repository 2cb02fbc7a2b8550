"""Each operator applied to the tables of a folder: functions of (spark, tables_dir).

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.llm import alignment, byte_bpe, byte_dedup, decontamination, near_copies, passage_dedup, quality
from laurel.llm import sharding, token_counts, token_table, toxicity
from laurel.session import scratch_path
from laurel.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
DOCUMENT_END = 1
LONG_TEXT = 2048  # tokens
SHARDS = 24


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def token_table_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to a token table and returns each one's position, length and checksum as read back."""
    location = token_table.write_token_table(
        _documents(spark, tables_dir), tokenizer_file(WORD_TOKENIZER), scratch_path(spark, "token-table"), DOCUMENT_END
    )
    return token_table.token_checksums(token_table.read_token_table(spark, location))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, and the counts behind that."""
    return quality.judge(_documents(spark, tables_dir), tokenizer_file(PIECE_TOKENIZER))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that learned from the labels of three quarters of them."""
    documents, labels = _documents(spark, tables_dir), read_table(spark, tables_dir, "labels")
    model = toxicity.fit(documents, labels.filter(~toxicity.held_out()))
    scored = toxicity.score(documents.select("doc_id", "text"), model, "score")
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(F.col("doc_id").cast("long"), toxicity.held_out().alias("held_out"), "score", predicted)


def byte_encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of what they decode to."""
    return byte_bpe.encoding_digests(_documents(spark, tables_dir), tokenizer_file(BYTE_RANKS))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they are more than a usual context holds."""
    counts = token_counts.count_tokens(
        _documents(spark, tables_dir), tokenizer_file(WORD_TOKENIZER), scratch_path(spark, "token-counts")
    )
    return counts.select(F.col("doc_id").cast("long"), "n_bytes", "n_tokens", (F.col("n_tokens") > LONG_TEXT).alias("over_limit"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with passages of the benchmark's items, and which items those are."""
    found = decontamination.find_passages(
        _documents(spark, tables_dir).select(F.col("doc_id").cast("long"), "text"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    done = passage_dedup.remove_repeated_passages(_documents(spark, tables_dir))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without long strings that occur elsewhere too."""
    done = byte_dedup.remove_repeated_strings(_documents(spark, tables_dir))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies.near_copy_groups(_documents(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document and its place there; the shards' sizes in bytes are nearly equal."""
    placed = sharding.shard_documents(_documents(spark, tables_dir), scratch_path(spark, "slot-map"), SHARDS)
    return placed.select(
        F.col("doc_id").cast("long"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version",
    )


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level tokens of every document line up with those of the piece tokenizer, and how common that is."""
    return alignment.link_counts(_documents(spark, tables_dir), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
