"""Benchmark passages in a corpus, found by one Aho-Corasick automaton over the normalised test texts.

Texts are lower-cased (A-Z) and reduced to their words. A window is `size` consecutive words of a test item; an item
with fewer words is one window. Every document is scanned once for all windows together, and hits are mapped back to
the words and bytes of the original text.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.llm.storage import folded, stored, unfolded
from laurel.llm.windows import SLICE
from laurel.llm.words import Words, byte_set, covered, slices, split_words

WINDOW = 10
BLOCK_BYTES = 2 << 20  # test texts in one automaton, which takes about 80 times that; more are scanned for in further passes
_NO_WORD = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
_OTHER = 1  # the letter of words that no test text has


class Matcher:
    """An automaton over the windows of (item id, text) pairs, in which every distinct word is one letter."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        words = split_words(pa.array([text for _, text in items], pa.string()), _NO_WORD, lower=True)
        letters = np.arange(_OTHER + 1, _OTHER + 1 + len(words.distinct))
        letters[letters >= 0xD800] += 0x800  # these code points are no letters
        self.letters = dict(zip(words.distinct.to_pylist(), letters.tolist()))
        found: dict[str, set[str]] = defaultdict(set)
        text = _as_text(letters[words.codes])
        for (item, _), a, b in zip(items, words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            for at in range(a, max(a + 1, b - size + 1) if b > a else a):
                found[text[at : min(b, at + size)]].add(item)
        self.automaton = ahocorasick.Automaton()
        for window, ids in found.items():
            self.automaton.add_word(window, (len(window), sorted(ids)))
        self.automaton.make_automaton()

    def read(self, words: Words) -> str:
        """Texts as one letter per word."""
        known = np.fromiter((self.letters.get(w, _OTHER) for w in words.distinct.to_pylist()), np.int64, len(words.distinct))
        return _as_text(known[words.codes])

    def find(self, text: str) -> list[tuple[int, tuple[int, list[str]]]]:
        """The last word of each window found, its length and items."""
        return list(self.automaton.iter(text)) if len(self.automaton) else []


def _as_text(letters: np.ndarray) -> str:
    return letters.astype("<u4").tobytes().decode("utf-32-le")


_built: dict[str, Matcher] = {}


def _matcher(key: str, items: list[tuple[str, str]], size: int) -> Matcher:
    """The matcher of a block of test texts, built once in each worker process, which keeps the last one only."""
    if key not in _built:
        _built.clear()
        _built[key] = Matcher(items, size)
    return _built[key]


def find_passages(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Adds to every row `n_words`, `n_hit` (words inside an occurring window), `items` (the sorted ids, as strings,
    of items with such windows) and `hits` (their byte ranges in the text's UTF-8), replacing columns of these names.

    Null texts have no words. Items that repeat an id count as one, items with a null id are called "". An empty
    benchmark hits nothing.
    """
    tests = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    total = tests.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // BLOCK_BYTES + 1
    marks = "hits array<struct<start:long,end:long>>, items array<string>"
    others = documents.drop("n_words", "n_hit", "items", "hits")
    spark = documents.sparkSession
    empty = spark.createDataFrame([], f"_words array<int>, {marks}, n_words long, n_hit long")
    names = ["_words", "hits", "items", "n_words", "n_hit"]
    found = others.select("*", *[F.lit(None).cast(empty.schema[n].dataType).alias(n) for n in names])
    for block in range(blocks):
        if block:
            found = stored(found, "benchmark-passages")
        chosen = tests.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else tests
        found = found.mapInArrow(_scanner([(r.item, r.text) for r in chosen.toLocalIterator()], size, names), found.schema)
    return found.drop("_words")


def _scanner(tests: list[tuple[str, str]], size: int, names: list[str]):
    """Scans batches of documents for the windows of the test texts and adds what it finds to what earlier passes found."""
    key = uuid.uuid4().hex

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(key, tests, size)
        for batch in slices(batches, size=SLICE):
            words = split_words(batch.column("text"), _NO_WORD, lower=True)
            text = matcher.read(words)
            hit_words, items, hits = batch.column("_words").to_pylist(), batch.column("items").to_pylist(), []
            for row, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                own, ids = hit_words[row] or [], set(items[row] or ())
                matches = matcher.find(text[a:b])
                if matches:
                    ends = np.array([end + 1 for end, _ in matches])
                    mask = covered(ends - [n for _, (n, _) in matches], ends, b - a)
                    mask[own] = True
                    own = np.flatnonzero(mask).tolist()
                    ids.update(*(found for _, (_, found) in matches))
                hit_words[row], items[row] = own, sorted(ids)
                at = np.array(own, np.int64) + a
                new = np.flatnonzero(np.diff(at, prepend=-2) != 1)
                starts, ends = words.starts[at[new]], words.ends[at[np.append(new[1:], len(at)) - 1]] if len(at) else []
                base = words.bounds[row]
                hits.append([{"start": int(s - base), "end": int(e - base)} for s, e in zip(starts, ends, strict=True)])
            kept = [n for n in batch.schema.names if n not in names]
            types = [batch.schema.field(n).type for n in names]
            added = [hit_words, hits, items, np.diff(words.first).tolist(), list(map(len, hit_words))]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), *map(pa.array, added, types)], names=[*kept, *names]
            )

    return scan


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents without any benchmark window, with their own columns."""
    return unfolded(find_passages(folded(documents), benchmark, size).filter("n_hit = 0"), documents.columns)
