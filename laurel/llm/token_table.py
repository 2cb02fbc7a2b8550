"""Token tables: documents as token ids in Parquet, in ascending doc_id order, read in part or whole.

Each row holds a document's ids as a list column beside its length and position. Ids are dictionary-encoded (a
vocabulary's ids take at most 16 bits each), lengths and positions are delta-encoded, and rows are sorted, so a
reader of some columns or a doc_id range touches only those column chunks and pages: row groups are small and every
page is in the page index.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laurel.llm.storage import partitions, write_table
from laurel.llm.vocabulary import tokenizer
from laurel.llm.words import slices

ROW_GROUP_BYTES = 16 << 20
PAGE_ROWS = 1000


def write_token_table(documents: DataFrame, tokenizer_path: str, location: str, end_id: int) -> str:
    """Encodes every whole text and writes the token table to the new folder `location`.

    Each document's ids end with `end_id`; a null or empty text has only that. Rows with a null doc_id come
    first, rows that repeat a doc_id follow one another in the order of their texts. Other columns are left out.
    """
    ordered = (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(partitions(documents.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, first = tokenizer(tokenizer_path).encode(batch.column("text"))
            rows = len(batch)
            tokens = np.insert(ids, first[1:], end_id).astype(np.int32, copy=False)
            ends = (first + np.arange(rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(rows, part, np.int32)),
                    pa.array(ends[:-1].astype(np.int64) + written),
                    pa.array(np.diff(ends).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens)),
                ],
                names=["doc_id", "part", "start_in_part", "n_tokens", "tokens"],
            )
            written += int(ends[-1])

    table = ordered.mapInArrow(
        encode, "doc_id long, part int, start_in_part long, n_tokens long, tokens array<int>"
    )
    return write_table(table, location, **{
        "compression": "zstd",
        "parquet.writer.version": "v2",  # delta encoding wherever a dictionary does not pay
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#tokens.list.element": "true",
        "parquet.block.size": str(ROW_GROUP_BYTES),
        "parquet.page.row.count.limit": str(PAGE_ROWS),
    })


def read_token_table(spark: SparkSession, location: str) -> DataFrame:
    """The table with `start`: the number of ids of all documents before each one.

    Positions are stored within each file part; the totals of the parts before are added here (one row a part).
    Select columns or filter on doc_id to read only their pages.
    """
    table = spark.read.parquet(location)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offsets = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    joined = table.join(F.broadcast(offsets), "part")
    return joined.select("doc_id", (F.col("offset") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens")


def token_checksums(table: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the crc32 of the ids as little-endian unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ids = tokens.flatten().to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = np.cumsum(tokens.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(np.append(0, ends[:-1]), ends, strict=True)] if len(ends) else []
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return table.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
