"""From raw documents to training tokens, in stages that each apply one corpus operator.

Every stage takes (spark, docs, tables_dir) and works on all documents that the stage before kept. `tables_dir` also
holds the tables `labels` and `benchmark`. The stages keep the columns of `documents`; the last one adds the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.llm import byte_bpe, decontamination, near_copies, personal_data, toxicity
from laurel.llm.queries import BYTE_RANKS, tokenizer_file
from laurel.llm.storage import stored, write_table
from laurel.session import passing_tables, scratch_path
from laurel.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, tables_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their byte-level tokens, which decode to the text."""
    return byte_bpe.encode_documents(docs, tokenizer_file(BYTE_RANKS))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of each group of near copies", keep_one_copy),
    ("drop documents with benchmark passages", drop_contaminated),
    ("mask personal data", mask_personal_data),
    ("encode as byte-level tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read back by the next stage.

    Only the last result stays; what the stages wrote on the way is removed at the end.
    """
    result = scratch_path(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    with passing_tables(spark):
        for name, stage in STAGES[:-1]:
            docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        write_table(STAGES[-1][1](spark, docs, tables_dir), result)
    return spark.read.parquet(result)
