"""Windows of a fixed length, grouped into runs that share a minimiser.

A minimiser is the gram (a few consecutive items) of a window that comes first in a fixed random order; equal windows
have equal minimisers. Windows that follow one another mostly share theirs, so a run of them travels as one string to
the bucket of its minimiser, where all windows that could equal them meet. Grams that are frequent in the corpus come
last in the order: where a common passage meets ever new surroundings, the surroundings name the bucket, and no
bucket gathers a large share of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.llm.storage import stored
from laurel.llm.words import ranges, slices, text_bytes, whole_grams

SLICE = 2 << 20  # bytes of text whose windows are worked on at once
BUCKETS_PER_PARTITION = 8
_PART = 1 << 15
ALL = -1  # stands for all grams together
SAMPLE = 4096  # one in so many grams is always counted
COMMON = 50_000  # a gram is common if it has more than one in so many places


class Runs(NamedTuple):
    """Runs of consecutive windows with the same minimiser."""

    starts: np.ndarray  # item at which the first window begins
    counts: np.ndarray  # windows
    minimisers: np.ndarray


def _order(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(32)


def window_runs(grams: np.ndarray, first: np.ndarray, size: int, gram: int, common: np.ndarray) -> Runs:
    """The runs of all windows of `size` items; `grams` has the hash of the `gram` items from each item on, `first`
    each text's first item, `common` the sorted frequent grams (the upper half of their hashes)."""
    at = whole_grams(first, size)
    if not len(at):
        return Runs(at, at, grams[:0])
    order = _order(grams)
    if len(common):
        hinted = np.zeros(1 << 16, dtype=bool)
        hinted[common & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(hinted[order & np.uint64(0xFFFF)])
        order[maybe[np.isin(order[maybe], common)]] |= np.uint64(1 << 32)
    # The place in the low bits makes the leftmost of equal grams the least.
    order <<= np.uint64(31)
    order |= np.arange(len(order), dtype=np.uint64)
    places = (_least(order, size - gram + 1)[at] & np.uint64((1 << 31) - 1)).astype(np.int64)
    new = np.flatnonzero(np.diff(places, prepend=-1))
    return Runs(at[new], np.diff(np.append(new, len(at))), _order(grams)[places[new]])


def in_parts(function: Callable[[np.ndarray], np.ndarray], values: np.ndarray, width: int) -> np.ndarray:
    """`function` of each `width` consecutive values, a part at a time, so that its steps stay in the cache."""
    count = max(0, len(values) - width + 1)
    parts = [function(values[at : min(at + _PART, count) + width - 1]) for at in range(0, count, _PART)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive values."""

    def least(part: np.ndarray) -> np.ndarray:
        span = 1
        while span < width:
            step = min(span, width - span)
            part = np.minimum(part[:-step], part[step:])
            span += step
        return part

    return in_parts(least, values, width)


def gram_counts(texts: DataFrame, grams_of: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """How many places some grams have in the corpus: (gram, times). The gram `ALL` has all places.

    Grams of a fixed random sample are counted exactly. Of the others, each slice of the corpus reports those with more
    than half of one in `COMMON` of its own places. A gram with twice the share in the whole corpus has more than half
    of its places in such slices.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            found = np.sort(_order(grams_of(batch.column("text"))))
            new = np.flatnonzero(np.diff(found, prepend=np.uint64(1 << 40)))
            times = np.diff(np.append(new, len(found)))
            told = (times > max(2, len(found) // (2 * COMMON))) | (found[new] % np.uint64(SAMPLE) == 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found[new[told]].astype(np.int64), ALL)), pa.array(np.append(times[told], len(found)).astype(np.int64))],
                names=["gram", "times"],
            )

    reported = texts.select("text").mapInArrow(count, "gram long, times long")
    return stored(reported.groupBy("gram").agg(F.sum("times").alias("times")), "gram-counts")


def common_grams(counts: DataFrame) -> np.ndarray:
    """The grams that are known to hold more than one in `COMMON` of all places, sorted; so there are fewer than that."""
    places = counts.filter(F.col("gram") == ALL).agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    common = counts.filter((F.col("gram") != ALL) & (F.col("times") * COMMON > places)).select("gram").toPandas()
    return np.sort(common.gram.to_numpy(np.uint64))


def list_length(counts: DataFrame) -> float:
    """The mean number of places of a gram."""
    return counts.filter((F.col("gram") != ALL) & (F.col("gram") % SAMPLE == 0)).agg(F.avg("times")).first()[0] or 1.0


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte strings data[start:end]."""
    bounds = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(ends - starts, out=bounds[1:])
    flat = data[ranges(starts, ends - starts)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(flat)])


def pack(buckets: np.ndarray, columns: list[np.ndarray], strings: pa.Array) -> pa.RecordBatch:
    """One row per bucket with all its entries, compressed: numbers and a byte string each."""
    order = np.argsort(buckets, kind="stable")
    buckets, columns = buckets[order], [c[order] for c in columns]
    data, bounds = text_bytes(strings.take(pa.array(order)))
    lengths, squeeze = np.diff(bounds).astype(np.int32), zstandard.ZstdCompressor(level=1).compress
    new = np.flatnonzero(np.diff(buckets, prepend=-1))
    packed = [
        squeeze(b"".join([np.int64(b - a).tobytes(), *(c[a:b].tobytes() for c in (*columns, lengths)), data[bounds[a] : bounds[b]].tobytes()]))
        for a, b in zip(new.tolist(), [*new[1:].tolist(), len(order)])
    ]
    return pa.RecordBatch.from_arrays([pa.array(buckets[new].astype(np.int32)), pa.array(packed, pa.binary())], names=["bucket", "packed"])


def unpack(packed: list[bytes], kinds: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The entries of packed rows: the numbers, the joined strings and where each begins in them."""
    parts: list[list[np.ndarray]] = [[np.zeros(0, kind)] for kind in (*kinds, "i4", "u1")]
    expand = zstandard.ZstdDecompressor().decompress
    for row in packed:
        raw = expand(row)
        count, at = int(np.frombuffer(raw, np.int64, 1)[0]), 8
        for part, kind in zip(parts, (*kinds, "i4")):
            part.append(np.frombuffer(raw, kind, count, at))
            at += part[-1].nbytes
        parts[-1].append(np.frombuffer(raw, np.uint8, offset=at))
    *columns, lengths, data = map(np.concatenate, parts)
    return columns, data, np.append(0, np.cumsum(lengths, dtype=np.int64))


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    count = max(0, len(data) - 7)
    return np.ndarray((count,), "<u8", np.ascontiguousarray(data), strides=(1,)).copy() if count else np.zeros(0, np.uint64)


def equal_ranges(numbers: np.ndarray, left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the bytes from `left` and from `right` on are equal, for `lengths` bytes (8 at least) each. `numbers`
    are the `eights` of the buffer."""
    same = numbers[left + lengths - 8] == numbers[right + lengths - 8]
    for offset in range(0, int(lengths.max(initial=0)) - 8, 8):
        open_ones = np.flatnonzero(same & (lengths - 8 > offset))
        same[open_ones] = numbers[left[open_ones] + offset] == numbers[right[open_ones] + offset]
    return same
