"""Words of a whole Arrow text column as flat numpy arrays, so that per-word work runs once per distinct word.

A text column is one byte buffer. Word boundaries, word codes and everything built from them (n-grams, windows,
token ids) are computed for thousands of texts at once. Nulls count as empty texts, and no word crosses from one
text into the next.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 12 << 20  # bytes of text handled at once; a longer single text is handled alone
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over the 256 byte values, true inside the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


BLANKS = byte_set((0x09, 0x0D), (0x20, 0x20))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    """The words of some texts. Word i has the text `distinct[codes[i]]`."""

    codes: np.ndarray
    distinct: pa.Array  # binary
    first: np.ndarray  # of each text its first word, and the number of words at the end
    starts: np.ndarray  # byte positions in `data`
    ends: np.ndarray
    data: np.ndarray  # the bytes of all texts
    bounds: np.ndarray  # of each text its first byte in `data`, and the length of `data` at the end

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """Of each word the text that it stands in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each text begins in them."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.dtype(np.int64 if wide else np.int32)
    bounds = np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, texts.offset * kind.itemsize).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def return_memory() -> None:
    """Gives freed memory, which the allocators would keep for later, back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of `column`.

    A worker process serves many tasks, so what earlier steps and this one have freed goes back to the system.
    """
    return_memory()
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
    return_memory()


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; none crosses a position in `bounds`."""
    before, after = np.empty_like(inside), np.empty_like(inside)
    if len(inside):
        before[0] = after[-1] = False
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(inside))]
        before[edges] = False
        after[edges - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def encode_distinct(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Codes and distinct values of byte strings that lie one after the other in `data`."""
    ends = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=ends[1:])
    strings = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    return strings.indices.to_numpy(zero_copy_only=False), strings.dictionary


def split_words(texts: pa.Array, separators: np.ndarray = BLANKS, lower: bool = False) -> Words:
    """Maximal runs of bytes outside `separators`; `lower` folds A-Z first. UTF-8 letters stay whole, as all
    separators are ASCII."""
    data, bounds = text_bytes(texts)
    if lower:
        data = LOWER[data]
    return words_of(data, bounds, ~separators[data])


def words_of(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray, breaks: np.ndarray | None = None) -> Words:
    """The words that the mask `inside` marks; a new word also begins at each position in `breaks`."""
    starts, ends = spans(inside, bounds if breaks is None else np.concatenate([bounds, breaks]))
    codes, distinct = encode_distinct(data[inside], ends - starts)
    return Words(codes, distinct, np.searchsorted(starts, bounds), starts, ends, data, bounds)


def flat_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes and the lengths of a column."""
    data, bounds = text_bytes(strings)
    return data, np.diff(bounds)


class Spaced(NamedTuple):
    """The words of some texts in one buffer, each two of a text with one space between them."""

    data: np.ndarray
    starts: np.ndarray  # of each word in `data`
    ends: np.ndarray
    first: np.ndarray  # of each text its first word, and the number of words at the end


def space_words(texts: pa.Array, lower: bool = False) -> Spaced:
    """Words between blanks, without telling which of them are equal; `lower` folds A-Z."""
    data, bounds = text_bytes(texts)
    data = LOWER[data] if lower else data.copy()
    kept = ~BLANKS[data]
    starts, ends = spans(kept, bounds)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    inner = ~edge[ends]  # words with a blank after them
    kept[ends[inner]] = True
    data[ends[inner]] = ord(" ")
    lengths = ends - starts
    begins = np.cumsum(lengths + inner) - lengths - inner
    return Spaced(data[kept], begins, begins + lengths, np.searchsorted(starts, bounds))


class RangeHashes:
    """62-bit hashes of any byte ranges of a buffer; equal bytes have equal hashes in any buffer.

    Each half is a polynomial of the bytes modulo a prime. (Modulo a power of two, some regular texts would collide
    whatever the base.)
    """

    _halves = ((0x7FFFFFFF, 0x2545F491), (0x7FFFFFED, 0x4F6CDD1D))  # prime, base
    _powers: list[np.ndarray] = []  # of each half's base, then of its inverse
    _short = 1 << 23  # so many terms of at most 2^8 * 2^31 add up to less than 2^63

    def __init__(self, data: np.ndarray):
        if not self._powers or len(self._powers[0]) <= len(data):
            size = len(data) + len(data) // 8 + 1
            RangeHashes._powers = [_powers(base, prime, size) for prime, b in self._halves for base in (b, pow(b, -1, prime))]
        self.sums = []
        for half, (prime, _) in enumerate(self._halves):
            terms = self._powers[2 * half][: len(data)] * (data.astype(np.uint64) + np.uint64(1))
            if len(data) > self._short:
                terms %= np.uint64(prime)
            sums = np.zeros(len(data) + 1, np.uint32)
            np.cumsum(terms, out=terms)
            terms %= np.uint64(prime)
            sums[1:] = terms
            self.sums.append(sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = np.zeros(len(starts), np.uint64)
        for half, (prime, _) in enumerate(self._halves):
            sums, inverses = self.sums[half], self._powers[2 * half + 1]
            part = sums[ends].astype(np.uint64) + np.uint64(prime) - sums[starts]
            found = (found << np.uint64(31)) | part % np.uint64(prime) * inverses[starts] % np.uint64(prime)
        return mix(found)


def _powers(base: int, prime: int, size: int) -> np.ndarray:
    """The powers of `base` modulo `prime`, from the zeroth on."""
    powers = np.ones(1, np.uint64)
    while len(powers) < size:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), prime)) % np.uint64(prime)])
    return powers[:size].astype(np.uint32)


def word_gram_hashes(words: Spaced, hashes: RangeHashes, size: int) -> np.ndarray:
    """A hash of each `size` consecutive words; the last `size` - 1 places have none. Those that cross from one text
    into the next mean nothing."""
    count = max(0, len(words.starts) - size + 1)
    return hashes.of(words.starts[:count], words.ends[size - 1 :][:count])


def hash_distinct(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each value."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()), np.uint64, len(distinct))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each `size` consecutive values; the last `size` - 1 positions have none."""
    count = max(0, len(hashes) - size + 1)
    grams = hashes[:count].copy()
    for shift in range(1, size):
        grams *= _FACTOR
        grams += hashes[shift : shift + count]
    return mix(grams)


def whole_grams(first: np.ndarray, size: int) -> np.ndarray:
    """Positions at which `size` consecutive items of one text begin."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return ranges(first[:-1], counts)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start and length, one after the other."""
    lengths = np.asarray(lengths, dtype=np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(np.asarray(starts, dtype=np.int64) - before, lengths) + np.arange(int(lengths.sum()))


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """A mask over `size` positions, true inside any of the given half-open ranges."""
    steps = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(ends, minlength=size + 1)[: size + 1]
    return np.cumsum(steps)[:size] > 0
