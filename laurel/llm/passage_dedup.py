"""Removes passages that already stand in an earlier document: exact substring deduplication on words.

A window is `WINDOW` consecutive words of one document. Windows travel in runs that share a minimiser (see `windows`),
each run as one packed string. In a bucket they are sorted, and equal neighbours are compared byte by byte, so that
each window is counted exactly and meets the earliest document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.llm.storage import partitions, stored
from laurel.llm.windows import (
    BUCKETS_PER_PARTITION, SLICE, common_grams, eights, equal_ranges, gather, gram_counts, pack, unpack, window_runs,
)
from laurel.llm.words import (
    RangeHashes, covered, encode_distinct, flat_strings, mix, ranges, slices, space_words, spans, whole_grams, word_gram_hashes,
)

WINDOW = 13
GRAM = 3
_LOW = np.uint64(1 << 63)  # most minimisers are below this, so only such grams are looked at as common ones
_LAST = (1 << 63) - 1  # stands for a null doc_id


def _lists(owners: np.ndarray, hashes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The distinct owners and the hashes of each, as packed bytes."""
    order = np.argsort(owners, kind="stable")
    owners, hashes = owners[order], np.ascontiguousarray(hashes[order])
    new = np.flatnonzero(np.diff(owners, prepend=-1)) if len(owners) else np.zeros(0, np.int64)
    bounds = (np.append(new, len(owners)) * 8).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(bounds), pa.py_buffer(hashes.view(np.uint8))])
    return pa.array(owners[new]), packed


def _send_runs(common: np.ndarray, buckets: int, size: int):
    """Runs of windows for their buckets. Of equal runs in a slice only the earliest document's travels; the windows
    of the others are known to be repeats and travel as hashes."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE // 2):
            words = space_words(batch.column("text"))
            docs = batch.column("id").to_numpy(zero_copy_only=False)
            hashes = RangeHashes(words.data)
            runs = window_runs(word_gram_hashes(words, hashes, GRAM), words.first, size, GRAM, common)
            if not len(runs.starts):
                continue
            texts = gather(words.data, words.starts[runs.starts], words.ends[runs.starts + runs.counts + size - 2])
            codes, distinct = encode_distinct(*flat_strings(texts))
            owners = docs[np.searchsorted(words.first, runs.starts, side="right") - 1]
            earliest = np.full(len(distinct), _LAST)
            np.minimum.at(earliest, codes, owners)
            kept = np.zeros(len(distinct), np.int64)
            own = np.flatnonzero(owners == earliest[codes])
            kept[codes[own]] = own  # one of them, if the document repeats the run
            rows = pack(mix(runs.minimisers[kept]) % np.uint64(buckets), [owners[kept]], texts.take(pa.array(kept)))
            nothing = [pa.nulls(len(rows), kind) for kind in (pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([*rows.columns, *nothing], names=["bucket", "packed", "id", "repeats"])
            again = np.flatnonzero(owners > earliest[codes])
            if len(again):
                windows = word_gram_hashes(words, hashes, size)
                known, packed = _lists(np.repeat(owners[again], runs.counts[again]), windows[ranges(runs.starts[again], runs.counts[again])])
                spread = (mix(known.to_numpy().astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(spread), pa.nulls(len(known), pa.binary()), known, packed], names=["bucket", "packed", "id", "repeats"]
                )

    return send


def _find_repeats(size: int):
    """In a bucket, the windows of each document that an earlier one has."""

    def find(table: pa.Table) -> pa.Table:
        known = table.filter(table.column("repeats").is_valid()).select(["id", "repeats"])
        (docs,), data, bounds = unpack(table.column("packed").drop_null().to_pylist(), ["i8"])
        starts, ends = spans(data != ord(" "), bounds)
        first = np.searchsorted(starts, bounds)
        at = whole_grams(first, size)
        begins, lengths = starts[at], ends[at + size - 1] - starts[at]
        hashes = RangeHashes(data).of(begins, begins + lengths)
        owners = np.repeat(docs, np.maximum(np.diff(first) - size + 1, 0))
        numbers, found, left = eights(data), [], _shared_first(hashes)
        while len(left):
            new = np.append(True, np.diff(hashes[left]) != 0)
            leaders = left[new][np.cumsum(new) - 1]
            same = lengths[left] == lengths[leaders]
            same[same] = equal_ranges(numbers, begins[left[same]], begins[leaders[same]], lengths[left[same]])
            earliest = np.minimum.reduceat(np.where(same, owners[left], _LAST), np.flatnonzero(new))[np.cumsum(new) - 1]
            found.append(left[same & (owners[left] > earliest)])
            left = left[~same]  # other windows with the same hash are compared among themselves
        repeats = np.concatenate(found) if found else np.zeros(0, np.int64)
        ids, packed = _lists(owners[repeats], hashes[repeats])
        return pa.concat_tables([known, pa.table({"id": ids.cast(pa.int64()), "repeats": packed})])

    return find


def _shared_first(hashes: np.ndarray) -> np.ndarray:
    """The places of values that occur more than once, in the order of the values."""
    order = np.argsort(hashes)
    equal = np.diff(hashes[order]) == 0
    return order[np.append(equal, False) | np.append(False, equal)] if len(order) else order


def remove_repeated_passages(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and `kept` of every row: the text without each word inside a window that also begins
    in a document with a smaller doc_id, its words joined by one space.

    Null texts have no words. A null doc_id comes after all others. Rows that share a doc_id count as one document:
    they do not remove words from each other.
    """
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    texts = documents.select(ids.alias("id"), "text")

    def low_grams(column: pa.Array) -> np.ndarray:
        words = space_words(column)
        grams = word_gram_hashes(words, RangeHashes(words.data), GRAM)
        return grams[grams < _LOW]

    common = common_grams(gram_counts(texts, low_grams))
    buckets = partitions(documents.sparkSession) * BUCKETS_PER_PARTITION * 2  # runs of short windows take more room
    runs = texts.mapInArrow(_send_runs(common, buckets, size), "bucket int, packed binary, id long, repeats binary")
    repeats = stored(runs.groupBy("bucket").applyInArrow(_find_repeats(size), "id long, repeats binary"), "repeated-windows")
    per_document = repeats.groupBy("id").agg(F.collect_list("repeats").alias("repeats"))
    joined = texts.join(per_document, "id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE // 2):
            words = space_words(batch.column("text"))
            removed, hashes = np.zeros(len(words.starts), dtype=bool), None
            for row, packed in enumerate(batch.column("repeats").to_pylist()):
                a, b = words.first[row], words.first[row + 1]
                if packed and b - a >= size:
                    hashes = hashes or RangeHashes(words.data)
                    windows = hashes.of(words.starts[a : b - size + 1], words.ends[a + size - 1 : b])
                    found = np.flatnonzero(np.isin(windows, np.frombuffer(b"".join(packed), np.uint64)))
                    removed[a:b] = covered(found, found + size, b - a)
            widths = np.diff(np.append(words.starts, len(words.data)))  # with the space after a word
            data = words.data[np.repeat(~removed, widths)].tobytes()
            ends = np.append(0, np.cumsum(widths * ~removed))[words.first].tolist()
            counts = np.diff(words.first)
            lost = np.diff(np.append(0, np.cumsum(removed))[words.first])
            texts = [data[a:b].rstrip(b" ") for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x.astype(np.int64)) for x in (counts, lost)), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    done = joined.select("id", "text", "repeats").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
    return done.withColumn("doc_id", F.nullif("doc_id", F.lit(_LAST)))
