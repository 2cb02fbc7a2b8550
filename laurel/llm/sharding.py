"""Shards of nearly equal size, through a fixed set of virtual slots.

A document's slot is a hash of its doc_id and never changes. Only the map from slots to shards does: it is a small
versioned table, and rebalancing edits it, so that few documents move when shards grow apart or their number changes.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laurel.llm.storage import stored

SLOTS = 4096
ROW_BYTES = 8  # what a document takes besides its text


def slot_of(slots: int = SLOTS) -> Column:
    """The slot of a document; one without a doc_id is placed by its text."""
    return F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(slots)).cast("int")


def edited(shard_of: np.ndarray, slot_bytes: np.ndarray, shards: int) -> np.ndarray:
    """The map from slots to `shards` shards with as few slots moved as bring the shards' sizes close together.

    `shard_of` is the map so far. Slots of shards that no longer exist go to the emptiest one, largest first. Then
    slots move from the fullest shard that has one smaller than its lead to the emptiest shard, until none does.
    """
    shard_of = shard_of.copy()
    lost = np.flatnonzero(shard_of >= shards)
    kept = shard_of < shards
    loads = np.bincount(shard_of[kept], slot_bytes[kept], shards).astype(np.int64)
    for slot in lost[np.argsort(-slot_bytes[lost], kind="stable")]:
        shard_of[slot] = loads.argmin()
        loads[shard_of[slot]] += slot_bytes[slot]
    while True:
        low = loads.argmin()
        for high in np.argsort(-loads, kind="stable"):
            lead = loads[high] - loads[low]
            movable = np.flatnonzero((shard_of == high) & (slot_bytes > 0) & (slot_bytes < lead))
            if len(movable):
                break
        else:
            return shard_of
        slot = movable[np.abs(2 * slot_bytes[movable] - lead).argmin()]
        shard_of[slot] = low
        loads[[high, low]] += np.array([-1, 1]) * slot_bytes[slot]


def read_map(spark: SparkSession, location: str, version: int | None = None) -> tuple[int, np.ndarray] | None:
    """A version of the slot map (by default the newest) and the shard of each slot; None if there is none.

    The map has one row per slot, however many documents there are.
    """
    try:
        table = spark.read.parquet(location)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    version = version or table.agg(F.max("version")).first()[0]
    rows = table.filter(F.col("version") == version).select("slot", "shard").collect()
    shard_of = np.zeros(len(rows), np.int64)
    for slot, shard in rows:
        shard_of[slot] = shard
    return int(version), shard_of


def write_map(spark: SparkSession, location: str, version: int, shard_of: np.ndarray) -> None:
    """Stores a new version of the slot map beside the earlier ones."""
    table = spark.createDataFrame([(slot, int(shard)) for slot, shard in enumerate(shard_of)], "slot int, shard int")
    table.coalesce(1).write.mode("append").parquet(os.path.join(location, f"version={version}"))


def shard_documents(documents: DataFrame, location: str, shards: int, slots: int = SLOTS) -> DataFrame:
    """Places every document in one of the shards 0 to `shards` - 1, whose sizes come out nearly equal.

    Returns doc_id, size (bytes of the text and of the row), text_crc32, virtual_slot, shard, place (0, 1, ... within
    the shard) and map_version. The slot map at `location` is edited for the documents' present sizes, or begun there;
    a new version is stored if any slot moves. Null texts count as empty; other columns are left out. Rows that repeat
    a doc_id share its slot, and rows without one are placed by their text. Sizes differ by less than the smallest slot
    of a fuller shard, so a document larger than an even share keeps its shard larger.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    sized = stored(documents.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        slot_of(slots).alias("virtual_slot"),
    ), "sized-documents")
    slot_bytes, slot_rows = np.zeros((2, slots), np.int64)
    for slot, size, rows in sized.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect():  # a row per slot
        slot_bytes[slot], slot_rows[slot] = size, rows
    found = read_map(spark, location)
    version, before = found or (0, np.arange(slots) % shards)
    shard_of = edited(before, slot_bytes, shards)
    if found is None or (shard_of != before).any():
        version += 1
        write_map(spark, location, version, shard_of)
    by_shard = np.argsort(shard_of, kind="stable")
    starts = np.cumsum(slot_rows[by_shard]) - slot_rows[by_shard]
    starts -= starts[np.searchsorted(shard_of[by_shard], shard_of[by_shard])]
    places = spark.createDataFrame(
        [(int(slot), int(shard_of[slot]), int(start)) for slot, start in zip(by_shard, starts)], "virtual_slot int, shard int, start long"
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = sized.withColumn("_place", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(places), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("_place")).alias("place"),
        F.lit(version).alias("map_version"),
    )


def write_shards(documents: DataFrame, location: str, map_location: str, version: int | None = None) -> str:
    """Writes whole documents to the new folder `location`, a subfolder `shard=<n>` each, by a stored slot map."""
    spark = documents.sparkSession
    found = read_map(spark, map_location, version)
    if found is None:
        raise ValueError(f"no slot map at {map_location}")
    table = spark.createDataFrame([(slot, int(shard)) for slot, shard in enumerate(found[1])], "_slot int, shard int")
    placed = documents.drop("shard").withColumn("_slot", slot_of(len(found[1])))
    placed = placed.repartition("_slot").join(F.broadcast(table), "_slot").drop("_slot")
    placed.write.partitionBy("shard").parquet(location)
    return location
