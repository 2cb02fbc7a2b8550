"""Removes long byte strings that occur more than once in a corpus, as a suffix array would find them.

Every string of `LENGTH` bytes that also begins elsewhere, in the same document or another, loses all its places.
Strings travel in runs to the partition of their q-gram minimiser (see `windows`). There they are sorted as by bucket-pointer
refinement: buckets of equal q-grams are refined by sorting on the buckets of later offsets, which doubles the length
they agree in, and only places that still share a bucket are looked at again. What is left is compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.llm.storage import partitions, row_key, stored
from laurel.llm.windows import (
    BUCKETS_PER_PARTITION, SLICE, common_grams, eights, equal_ranges, gather, gram_counts, in_parts, pack, unpack, window_runs,
)
from laurel.llm.words import covered, encode_distinct, mix, ranges, slices, spans, text_bytes, whole_grams

LENGTH = 200
GRAM = 24
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PART = 1 << 18
_LOW = np.uint64(1 << 61)  # minimisers are nearly always below this, so only such grams can be common ones
_SPANS = "doc_id long, key long, start int, end int"


def _join(identifiers: np.ndarray, offset: int) -> np.ndarray:
    """Identifiers of longer strings from those here and `offset` bytes further on."""
    joined = identifiers[:-offset] * _FACTOR
    joined ^= joined >> np.uint64(29)
    joined += identifiers[offset:]
    joined *= _FACTOR
    return joined


def byte_grams(data: np.ndarray) -> np.ndarray:
    """A hash of the `GRAM` bytes from each place on."""
    return in_parts(lambda part: mix(_join(_join(eights(part), 8), GRAM - 16)), data, GRAM)


def _spans_of(at: np.ndarray, runs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run, first and last byte of the unions of strings that begin at consecutive places of one run."""
    new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(runs, prepend=-1) != 0))
    last = np.append(new[1:], len(at)) - 1 if len(at) else new
    return runs[new], at[new], at[last] + length


def _send_runs(common: np.ndarray, buckets: int, length: int):
    """Runs of strings for their buckets. Equal runs of a slice repeat by that alone: one of them travels for the
    sake of others elsewhere, and all are reported as spans."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            data, bounds = text_bytes(batch.column("text"))
            runs = window_runs(byte_grams(data), bounds, length, GRAM, common)
            if not len(runs.starts):
                continue
            ends = runs.starts + runs.counts + length - 1
            texts = gather(data, runs.starts, ends)
            codes, distinct = encode_distinct(np.frombuffer(texts.buffers()[2], np.uint8), ends - runs.starts)
            sent = np.zeros(len(distinct), np.int64)
            sent[codes[::-1]] = np.arange(len(codes))[::-1]
            rows = np.searchsorted(bounds, runs.starts, side="right") - 1
            again = np.flatnonzero(np.bincount(codes, minlength=len(distinct))[codes] > 1)
            docs, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "key"))
            row = rows[sent]
            columns = [docs[row], keys[row], (runs.starts[sent] - bounds[row]).astype(np.int32), runs.minimisers[sent]]
            packed = pack(mix(runs.minimisers[sent]) % np.uint64(buckets), columns, texts.take(pa.array(sent)))
            nothing = [pa.nulls(len(packed), kind) for kind in (pa.int64(), pa.int64(), pa.int32(), pa.int32())]
            names = ["bucket", "packed", "doc_id", "key", "start", "end"]
            yield pa.RecordBatch.from_arrays([*packed.columns, *nothing], names=names)
            if len(again):
                # Equal runs side by side make one span.
                mask = covered(runs.starts[again], ends[again], len(data))
                first, last = spans(mask, bounds)
                row = np.searchsorted(bounds, first, side="right") - 1
                places = [(x - bounds[row]).astype(np.int32) for x in (first, last)]
                spread = (mix(keys[row].astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
                known = [pa.array(x) for x in (docs[row], keys[row], *places)]
                yield pa.RecordBatch.from_arrays([pa.array(spread), pa.nulls(len(row), pa.binary()), *known], names=names)

    return send


def _refine(places: np.ndarray, keys: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    """Splits buckets by the low halves of `keys`, whose high halves are the buckets' pointers.

    `places` are those of whole buckets, one bucket after the other. Each part of a bucket gets its own place in it as
    pointer, so no two buckets ever share one. Returns the places that still share their bucket, in order.
    """
    order = np.argsort(keys)
    places, keys = places[order], keys[order]
    count = np.arange(len(keys))
    new = np.diff(keys, prepend=~keys[:1]) != 0
    old = np.diff(keys >> np.uint64(32), prepend=~keys[:1] >> np.uint64(32)) != 0
    inside = np.maximum.accumulate(count * new) - np.maximum.accumulate(count * old)
    pointers[places] = (keys >> np.uint64(32)) + inside.astype(np.uint64)
    return places[~(new & np.append(new[1:], True))]


def repeated_strings(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where strings of `length` bytes begin that occur twice or more in some texts: text numbers and places in them.

    Places are first sorted into buckets by their gram. Then each bucket is refined by sorting its places on the pointers
    of the buckets some bytes further on; every refinement uses the pointers that the last one has updated.
    """
    at = whole_grams(bounds, length)
    if len(at) < 2:
        return at[:0], at[:0]
    grams, span = byte_grams(data), GRAM
    order = np.argsort(grams)
    new = np.diff(grams[order], prepend=~grams[order[:1]]) != 0
    pointers = np.empty(len(grams), np.uint64)
    pointers[order] = np.maximum.accumulate(np.arange(len(order)) * new)
    shared = order[~(new & np.append(new[1:], True))]
    while span < length and len(shared):
        step = min(span, length - span)
        shared = shared[shared + step + span <= len(data)]
        if len(shared):
            shared = _refine(shared, pointers[shared] << np.uint64(32) | pointers[shared + step], pointers)
        span += step
    begins = np.zeros(len(data), dtype=bool)
    begins[at] = True
    at = shared[begins[shared]]
    buckets, numbers, found = pointers[at], eights(data), []
    while len(at):
        new = np.append(True, np.diff(buckets) != 0)
        leaders = at[new][np.cumsum(new) - 1]
        same = equal_ranges(numbers, at, leaders, np.full(len(at), length))
        twice = np.add.reduceat(same.astype(np.int64), np.flatnonzero(new))[np.cumsum(new) - 1] > 1
        found.append(at[same & twice])
        at, buckets = at[~same], buckets[~same]  # grams with equal hashes: the others are compared among themselves
    places = np.sort(np.concatenate(found)) if found else at
    rows = np.searchsorted(bounds, places, side="right") - 1
    return rows, places - bounds[rows]


def _shared(identifiers: np.ndarray) -> np.ndarray:
    """A mask of the values that occur more than once."""
    order = np.argsort(identifiers)
    equal = np.diff(identifiers[order]) == 0
    mask = np.zeros(len(order), dtype=bool)
    mask[order] = np.append(equal, False) | np.append(False, equal)
    return mask


def _find_repeats(length: int):
    """In a bucket, the spans of repeated strings."""

    def find(table: pa.Table) -> pa.Table:
        known = table.filter(table.column("packed").is_null()).select(["doc_id", "key", "start", "end"])
        (docs, keys, starts, minimisers), data, bounds = unpack(
            table.column("packed").drop_null().to_pylist(), ["i8", "i8", "i4", "u8"]
        )
        shared = np.flatnonzero(_shared(minimisers))  # a minimiser that stands alone has nothing to repeat
        shared = shared[np.argsort(minimisers[shared], kind="stable")]
        ends = np.cumsum(np.diff(bounds)[shared])
        # Parts of about `_PART` bytes with all runs of their minimisers: their steps stay in the cache.
        last_of = np.flatnonzero(np.append(np.diff(minimisers[shared]) != 0, True)) + 1 if len(shared) else []
        cuts, tables = [0], [known]
        for cut in last_of:
            if ends[cut - 1] - (ends[cuts[-1] - 1] if cuts[-1] else 0) >= _PART or cut == len(shared):
                cuts.append(int(cut))
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = shared[a:b]
            lengths = np.diff(bounds)[own]
            rows, places = repeated_strings(data[ranges(bounds[own], lengths)], np.append(0, np.cumsum(lengths)), length)
            run, first, last = _spans_of(places, rows, length)
            run = own[run]
            found = [docs[run], keys[run], *((starts[run] + x).astype(np.int32) for x in (first, last))]
            tables.append(pa.table(list(map(pa.array, found)), ["doc_id", "key", "start", "end"]))
        return pa.concat_tables(tables)

    return find


def _union(spans: list[dict], size: int) -> np.ndarray:
    return covered(np.array([s["start"] for s in spans], np.int64), np.array([s["end"] for s in spans], np.int64), size)


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (maximal runs of removed bytes) and `kept` (the remaining bytes, binary) of
    every row. Texts count as UTF-8, null texts as empty; `length` is 64 at least. Repeated rows are removed whole if
    long enough, as each occurs elsewhere; rows that share a doc_id but not their text are told apart.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("key"), "text")

    def low_grams(column: pa.Array) -> np.ndarray:
        grams = byte_grams(text_bytes(column)[0])
        return grams[grams < _LOW]

    common = common_grams(gram_counts(texts, low_grams))
    buckets = partitions(documents.sparkSession) * BUCKETS_PER_PARTITION
    # A null doc_id travels as 0: the key tells its row apart from others.
    runs = texts.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "key", "text").mapInArrow(
        _send_runs(common, buckets, length), f"bucket int, packed binary, {_SPANS}"
    )
    spans = stored(runs.groupBy("bucket").applyInArrow(_find_repeats(length), _SPANS), "repeated-strings")
    per_row = spans.groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_key")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    joined = texts.join(per_row, (F.coalesce("doc_id", F.lit(0)) == F.col("_id")) & (F.col("key") == F.col("_key")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, bounds = text_bytes(batch.column("text"))
            removed, pieces, kept = [], [], []
            for row, found in enumerate(batch.column("spans").to_pylist()):
                own = data[bounds[row] : bounds[row + 1]]
                mask = _union(found or [], len(own))
                removed.append(int(mask.sum()))
                pieces.append(int(np.count_nonzero(np.diff(mask.astype(np.int8), prepend=0) == 1)))
                kept.append(own[~mask].tobytes())
            numbers = [pa.array(np.asarray(x, np.int64)) for x in (np.diff(bounds), removed, pieces)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *numbers, pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return joined.select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
