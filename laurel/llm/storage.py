"""Intermediate tables between the stages of an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.session import scratch_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", **options: str) -> str:
    """Writes a parquet table and gives back the shuffle files of that write at once.

    A written table no longer needs the shuffle behind it, so several stages in a row hold the disk of one.
    """
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.mode(mode).options(**options).parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df`, written to a new folder in the session's shared checkpoint folder and read back."""
    return df.sparkSession.read.parquet(write_table(df, scratch_path(df.sparkSession, purpose)))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_key(text: str = "text") -> Column:
    """A hash that tells apart rows that share a doc_id but not their text."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def folded(documents: DataFrame) -> DataFrame:
    """`text` and, in `_row`, all other columns, so that an operator may add any names of its own."""
    return documents.select("text", F.struct(F.lit(0).alias("_"), *[F.col(c) for c in documents.columns if c != "text"]).alias("_row"))


def unfolded(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that `folded` put away, in their order."""
    return df.select(*[F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in columns])
