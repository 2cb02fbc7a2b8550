"""Quality rules: counts of each text, and how a public tokenizer takes it.

A tokenizer made for natural text needs few tokens for it. Characters per token, the share of tokens that stand for
single bytes, and the entropy of the tokens tell tables, code dumps, shouting and endless repetition from prose. What
is normal differs by language and by length, so each measure has a band per language and length class, taken from all
documents of that class.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.llm.storage import stored
from laurel.llm.vocabulary import Memo, join_codes
from laurel.llm.words import BLANKS, Words, byte_set, covered, encode_distinct, gram_hashes, hash_distinct, mix, slices, spans, split_words, whole_grams

SYMBOLS = byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")


@dataclass(frozen=True)
class Bands:
    """How far a measure may lie beyond its class's median on the side that junk lies on: fewer characters per token,
    more byte tokens, lower entropy. The first number counts median absolute deviations, the second is the least
    distance in the measure's own unit, so that a class whose texts are all alike rejects nothing."""

    chars_per_token: tuple[float, float] = (9.0, 0.1)
    byte_share: tuple[float, float] = (9.0, 0.2)
    token_entropy: tuple[float, float] = (3.5, 0.03)
    least_texts: int = 50  # fewer say too little about what is normal for their length


def _dup_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    data, bounds = words.data, words.bounds
    inside = data != ord("\n")
    starts, ends = spans(inside, bounds)
    codes, distinct = encode_distinct(data[inside], ends - starts)
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    rows = np.searchsorted(bounds, starts[full], side="right") - 1
    own = np.unique(rows * (len(distinct) + 1) + codes[full])
    size = len(bounds) - 1
    return np.bincount(rows, minlength=size) - np.bincount(own // (len(distinct) + 1), minlength=size)


def _repeat_words(words: Words, hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """Words inside a window of `size` words that is found twice or more in its text."""
    at = whole_grams(words.first, size)
    rows = words.rows()
    grams = gram_hashes(hashes[words.codes], size)[at] if len(at) else np.zeros(0, np.uint64)
    grams ^= mix(rows[at].astype(np.uint64) + np.uint64(1))
    order = np.sort(grams)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    found = at[twice[np.minimum(np.searchsorted(twice, grams), len(twice) - 1)] == grams] if len(twice) else at[:0]
    mask = covered(found, found + size, len(words.codes))
    return np.bincount(rows[mask], minlength=len(words.first) - 1)


def _per_row(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, bounds))


class PieceVocabulary:
    """Words as tokens of a sentencepiece model; bytes that it lacks a piece for become byte tokens."""

    def __init__(self, path: str):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.fromiter(map(pieces.is_byte, range(pieces.vocab_size())), bool)
        self.memo = Memo(lambda words: (array("i", ids).tobytes() for ids in pieces.encode(words, num_threads=1)))

    def measures(self, words: Words, chars: np.ndarray) -> tuple[np.ndarray, ...]:
        """Tokens, characters per token, share of byte tokens and entropy of each text."""
        distinct = [w.decode("utf-8", "replace") for w in words.distinct.to_pylist()]
        ids, first = join_codes(self.memo.of(distinct), words.codes, words.first)
        counts = np.diff(first)
        least = np.maximum(counts, 1)
        rows = np.repeat(np.arange(len(counts)), counts)
        fallback = np.bincount(rows[self.is_byte[ids]], minlength=len(counts))
        keys = np.sort(rows * len(self.is_byte) + ids)
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.diff(np.append(new, len(keys)))
        logs = np.bincount(keys[new] // len(self.is_byte), times * np.log2(times), minlength=len(counts))
        return counts, chars / least, fallback / least, np.log2(least) - logs / least


_loaded: dict[str, PieceVocabulary] = {}


def measure(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id, lang, the counts and the tokenizer's measures of every row. Null texts have no words, lines or tokens.

    A text's entropy is divided by what its length allows at most for a vocabulary of everyday size, so that short and
    long texts compare.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_path not in _loaded:
            _loaded[model_path] = PieceVocabulary(model_path)
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            begins = np.flatnonzero(((words.data & 0xC0) != 0x80) & ~BLANKS[words.data])
            chars = _per_row(begins, words.bounds)
            tokens, per_token, share, entropy = _loaded[model_path].measures(words, chars)
            columns = [
                words.counts(), chars, _per_row(np.flatnonzero(SYMBOLS[words.data]), words.bounds), _dup_lines(words),
                _repeat_words(words, hash_distinct(words.distinct)), tokens,
            ]
            arrays = [pa.array(np.asarray(c, np.int64)) for c in columns]
            arrays += [pa.array(c) for c in (per_token, share, entropy / np.log2(np.clip(tokens, 2, 400)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *arrays],
                names=["doc_id", "lang", *COUNTS, "n_tokens", *MEASURES],
            )

    counts = ", ".join(f"{c} long" for c in (*COUNTS, "n_tokens"))
    measures = ", ".join(f"{c} double" for c in MEASURES)
    return documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text").mapInArrow(
        add, f"doc_id long, lang string, {counts}, {measures}"
    )


def with_length_class(measured: DataFrame, least_texts: int) -> DataFrame:
    """Adds `length_class`: two classes for each doubling of the tokens.

    A class with too few texts of a language joins the nearest one that has enough. If the language has none, all its
    texts are one class, -1.
    """
    measured = measured.withColumn("_length", F.floor(2 * F.log2(F.greatest("n_tokens", F.lit(1)))))
    sizes = measured.groupBy("lang", "_length").agg(F.count("*").alias("texts"))
    full = sizes.filter(F.col("texts") >= least_texts).select(F.col("lang").alias("_lang"), F.col("_length").alias("_full"))
    distance = F.struct(F.abs(F.col("_length") - F.col("_full")), "_full")
    nearest = (
        sizes.join(F.broadcast(full), F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .groupBy(F.col("lang").alias("_lang"), F.col("_length").alias("_own"))
        .agg(F.coalesce(F.min_by("_full", distance), F.lit(-1)).alias("length_class"))
    )
    same = F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("_length") == F.col("_own"))
    return measured.join(F.broadcast(nearest), same).drop("_length", "_lang", "_own")


def _join_class(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Adds the columns of a table with a row per language and length class."""
    classes = classes.withColumnsRenamed({"lang": "_lang", "length_class": "_class"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("length_class") == F.col("_class"))
    return texts.join(F.broadcast(classes), same).drop("_lang", "_class")


def class_bands(classed: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """A row per language and length class with the limit of each measure, from all its texts."""
    key = ("lang", "length_class")
    middle = classed.groupBy(*key).agg(*[F.percentile_approx(m, 0.5).alias(f"{m}_mid") for m in MEASURES])
    apart = _join_class(classed, middle).select(
        *key, *[f"{m}_mid" for m in MEASURES], *[F.abs(F.col(m) - F.col(f"{m}_mid")).alias(m) for m in MEASURES]
    )
    limits = []
    for m in MEASURES:
        deviations, least = getattr(bands, m)
        reach = F.greatest(F.percentile_approx(m, 0.5) * deviations, F.lit(least))
        middle = F.first(f"{m}_mid")
        limits.append((middle + reach if m == "byte_share" else middle - reach).alias(f"{m}_limit"))
    return apart.groupBy(*key).agg(*limits)


def judge(documents: DataFrame, model_path: str, bands: Bands = Bands()) -> DataFrame:
    """doc_id, the counts, `base_failed` and `kept` of every row, and the measures.

    The base rule fails texts of under 10 words and texts of which over a fifth of the words repeat. The others are
    kept if each measure lies in the band of their language and length. A null language is one of its own.
    """
    measured = stored(measure(documents, model_path), "text-measures")
    classed = with_length_class(measured, bands.least_texts)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    normal = (
        (F.col("chars_per_token") >= F.col("chars_per_token_limit"))
        & (F.col("byte_share") <= F.col("byte_share_limit"))
        & (F.col("token_entropy") >= F.col("token_entropy_limit"))
    )
    return _join_class(classed, class_bands(classed, bands)).select(
        "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & normal).alias("kept"), "lang", *MEASURES
    )
