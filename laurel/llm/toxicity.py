"""Toxicity scores from FTRL-proximal logistic regression over hashed words, word n-grams and skip-grams.

Features are the presence of words, their stems (first letters), pairs of neighbours and pairs with one word
between, hashed into a fixed space. Each coordinate learns at its own rate, and the L1 term leaves most weights at
zero, so that the model is small enough to send to every task whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.llm.storage import folded, unfolded
from laurel.llm.words import byte_set, hash_distinct, mix, slices, split_words

SPACE = 1 << 20  # hashed features; also the bound on the model's size
SLICE = 4 << 20  # bytes of text whose features are held at once
SAMPLE = 16_000  # labelled documents that a model is fitted on, about
STEM = 4
THRESHOLD = 0.3
_NO_WORD = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


@dataclass
class Model:
    """Weights of the features in `index`; all others weigh nothing."""

    bias: float
    index: np.ndarray
    weight: np.ndarray

    def dense(self) -> np.ndarray:
        weights = np.zeros(SPACE, np.float32)
        weights[self.index] = self.weight
        return weights


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of each kind of feature the texts' row numbers and hashed features, repeats included."""
    words = split_words(texts, _NO_WORD, lower=True)
    rows = words.rows()
    hashes = hash_distinct(words.distinct)
    stems = hash_distinct(pa.array([w[:STEM] for w in words.distinct.to_pylist()], pa.large_binary()))
    hashed = hashes[words.codes]
    bucket = lambda values, kind: (mix(values + np.uint64(kind)) & np.uint64(SPACE - 1)).astype(np.int64)
    yield rows, bucket(hashes, 1)[words.codes]
    yield rows, bucket(stems, 2)[words.codes]
    for gap in (1, 2):
        same = np.flatnonzero(rows[gap:] == rows[:-gap])
        yield rows[same], bucket(hashed[same] * np.uint64(3) + hashed[same + gap], 2 + gap)


def _sampled(labels: DataFrame, size: int) -> DataFrame:
    """About `size` of the labelled rows, chosen by a hash of their id."""
    count = labels.count()
    share = min(1.0, size / max(count, 1))
    return labels.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learns from about `sample` rows of `labels` (doc_id, toxic), chosen by a hash, and the whole texts of their
    documents. Rows with a null id or label teach nothing; without any, every text scores about 0."""
    chosen = _sampled(labels.filter("doc_id is not null and toxic is not null").select("doc_id", "toxic"), sample)
    # At most about `sample` rows of two numbers, so it is sent to every task.
    examples = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            keys = np.unique(np.concatenate([row * SPACE + feature for row, feature in features(batch.column("text"))]))
            ends = np.searchsorted(keys, np.arange(len(batch) + 1) * SPACE).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array((keys % SPACE).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("toxic").cast(pa.int32()), lists],
                names=["doc_id", "toxic", "features"],
            )

    # One task learns from all examples in turn: the sample is bounded by its parameter.
    ordered = examples.mapInArrow(extract, "doc_id long, toxic int, features array<int>").repartition(1)
    weights = ordered.sortWithinPartitions(F.xxhash64("doc_id"), "toxic", F.size("features")).mapInArrow(_learn, "feature int, weight double")
    rows = weights.toPandas()
    bias = rows.weight[rows.feature < 0].sum() if len(rows) else -20.0
    rows = rows[rows.feature >= 0]
    return Model(float(bias), rows.feature.to_numpy(np.int64), rows.weight.to_numpy(np.float32))


def _learn(batches: Iterator[pa.RecordBatch], rate=0.5, smooth=1.0, l1=4.0, l2=1.0, rounds=3) -> Iterator[pa.RecordBatch]:
    """FTRL-proximal over the examples, several times; the bias is the feature -1 and has no penalty."""
    examples = []
    for batch in batches:
        lists = batch.column("features")
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)
        flat = np.insert(lists.flatten().to_numpy(zero_copy_only=False), ends, SPACE)  # the bias is in every example
        parts = np.split(flat, (ends + np.arange(1, len(ends) + 1))[:-1])
        examples += zip(parts, map(float, batch.column("toxic").to_pylist()), strict=True)
    pull, seen = np.zeros(SPACE + 1), np.zeros(SPACE + 1)

    def weigh(x: np.ndarray) -> np.ndarray:
        z, limit = pull[x], np.where(x == SPACE, 0.0, l1)
        return -np.sign(z) * np.maximum(np.abs(z) - limit, 0) / ((smooth + np.sqrt(seen[x])) / rate + l2)

    for _ in range(rounds):
        for x, y in examples:
            w = weigh(x)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            grown = seen[x] + error * error
            pull[x] += error - (np.sqrt(grown) - np.sqrt(seen[x])) / rate * w
            seen[x] = grown
    if examples:
        weights = weigh(np.arange(SPACE + 1))
        used = np.append(np.flatnonzero(weights[:SPACE]), SPACE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(used == SPACE, -1, used).astype(np.int32)), pa.array(weights[used])], names=["feature", "weight"]
        )


def score(documents: DataFrame, model: Model, name: str = "toxicity") -> DataFrame:
    """Adds the score (0 to 1) of every whole text, replacing a column of that name. Null texts count as empty."""
    others = documents.drop(name)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.dense()
        for batch in slices(batches, size=SLICE):
            keys = []
            for row, feature in features(batch.column("text")):
                used = np.flatnonzero(weights[feature])
                keys.append(row[used] * SPACE + feature[used])
            present = np.unique(np.concatenate(keys))
            sums = np.bincount(present // SPACE, weights[present % SPACE], minlength=len(batch)) + model.bias
            scores = 1 / (1 + np.exp(-np.clip(sums, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, name])

    return others.mapInArrow(add, others.withColumn(name, F.lit(0.0)).schema)


def drop_toxic(documents: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score less than `threshold`, with their own columns."""
    return unfolded(score(folded(documents), model).filter(F.col("toxicity") < threshold), documents.columns)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents whose labels are kept for measuring a model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
