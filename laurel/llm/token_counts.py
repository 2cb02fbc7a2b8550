"""Token counts kept in a digest cache, so that no content is encoded twice by the same tokenizer.

The cache is a Parquet table (content_digest, tokenizer_digest, n_tokens). Texts are joined to it by the digest of
their normalised content and of the tokenizer's file. Only distinct contents without a stored count are encoded, and
their counts are appended. Normalising changes only what the tokenizer ignores, so every count is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from laurel.llm.storage import write_table
from laurel.llm.vocabulary import tokenizer
from laurel.llm.words import slices

CACHE = StructType([
    StructField("content_digest", BinaryType()),
    StructField("tokenizer_digest", BinaryType()),
    StructField("n_tokens", LongType()),
])


def tokenizer_digest(path: str) -> bytes:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).digest()


def open_cache(spark: SparkSession, location: str) -> DataFrame:
    """The stored counts; a new, empty cache is written where there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        write_table(spark.createDataFrame([], CACHE), location)
    return spark.read.schema(CACHE).parquet(location)


def _content(path: str) -> Column:
    """The text as far as the tokenizer tells texts apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return F.trim(F.regexp_replace(text, r"[\t-\r ]+", " ")) if tokenizer(path).by_word else text


def count_tokens(documents: DataFrame, tokenizer_path: str, cache: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row; null texts count as empty, repeated rows stay.

    `cache` names the cache's folder in shared storage. A retry or a second run that finds counts appended twice
    uses one of them, as they are equal.
    """
    spark = documents.sparkSession
    version = tokenizer_digest(tokenizer_path)
    ours = F.col("tokenizer_digest") == F.lit(version)
    texts = documents.select(
        F.col("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        _content(tokenizer_path).alias("text"),
    ).withColumn("content_digest", F.unhex(F.sha2("text", 256)))

    known = open_cache(spark, cache).filter(ours)
    misses = (
        texts.groupBy("content_digest").agg(F.first("text").alias("text"))
        .join(known, "content_digest", "left_anti")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, first = tokenizer(tokenizer_path).encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("content_digest"), pa.array([version] * len(batch), pa.binary()), pa.array(np.diff(first))],
                names=CACHE.names,
            )

    write_table(misses.select("content_digest", "text").mapInArrow(encode, CACHE), cache, mode="append")
    counts = (
        spark.read.schema(CACHE).parquet(cache).filter(ours)
        .groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    return texts.select("doc_id", "n_bytes", "content_digest").join(counts, "content_digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )
