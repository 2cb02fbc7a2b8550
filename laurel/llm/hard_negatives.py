"""Hard negatives for contrastive training: vectors of another label nearly as close to an anchor as its positives.

All vectors are searched for every anchor, in blocks of bounded size, and each block gives back only the best few. A
block is searched by threshold: an inverted index of its vectors leaves out the last dimensions of each where what they
could add stays below the threshold, partial scores add up over the lists of the index, and pairs are dropped when the
norms of what is left can't lift them to the threshold. Where too few pairs reach it, it is lowered.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurel.llm.storage import stored
from laurel.llm.words import return_memory

BLOCK = 16_384  # vectors, and anchors, that meet in one task
LIST = 8  # dimensions that share an inverted list
SCORES = 1 << 21  # partial scores held at once
LOWER = 0.85  # next threshold as a share of the last
LEAST = 0.3  # share of the first threshold below which the next one is the last
_SLACK = 1e-6  # relative; norms are rounded, scores are not
_INT = 2**31 - 1


class Windows(NamedTuple):
    """Ranges of scores of each anchor (a row each), of which the best few pairs are wanted."""

    low: np.ndarray
    high: np.ndarray


class Index:
    """Inverted lists over vectors whose dimensions are in order of weight, heaviest first."""

    def __init__(self, vectors: np.ndarray):
        squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], LIST), axis=1)
        self.left = np.zeros((len(vectors), squares.shape[1] + 1))  # norm from each list on
        self.left[:, :-1] = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])
        self.vectors = vectors

    def pairs(self, anchors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of an anchor and a vector whose score reaches the anchor's threshold, and that score."""
        norms = Index(anchors).left
        least = (thresholds / np.maximum(norms[:, 0], _SLACK)).min() * (1 - _SLACK)
        lists = (self.left[:, :-1] >= least).sum(axis=1) if least > 0 else np.full(len(self.vectors), self.left.shape[1] - 1)
        order = np.argsort(-lists, kind="stable")
        lists = lists[order]
        partial = np.zeros((len(anchors), len(order)))
        for at in range(lists.max(initial=0)):
            listed, dims = order[: np.searchsorted(-lists, -at)], slice(at * LIST, (at + 1) * LIST)
            partial[:, : len(listed)] += anchors[:, dims] @ self.vectors[listed, dims].T
        reach = partial + norms[:, lists] * self.left[order, lists] * (1 + _SLACK)
        anchor, place = np.nonzero(reach >= thresholds[:, None])
        scores, rest = partial[anchor, place], np.flatnonzero(lists[place] < self.left.shape[1] - 1)
        scores[rest] = np.einsum("ij,ij->i", anchors[anchor[rest]], self.vectors[order[place[rest]]])
        found = scores >= thresholds[anchor]
        return anchor[found], order[place[found]], scores[found]


def best_in_windows(
    ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray, anchor_ids: np.ndarray, anchors: np.ndarray, anchor_labels: np.ndarray,
    windows: Windows, count: int, same_label: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of an anchor and another vector, of its label or of other ones, that are among the best `count` of a window.

    Returns the anchors' and vectors' places and the scores. Higher scores are better, then smaller ids.
    """
    found: list[tuple[np.ndarray, ...]] = []
    index = Index(vectors)
    norms = np.sqrt((anchors**2).sum(axis=1))
    first = np.minimum(windows.high.max(axis=1), norms * index.left[:, 0].max(initial=0))
    last = windows.low.min(axis=1)
    thresholds = np.maximum(first * LOWER, last)
    going = np.argsort(thresholds, kind="stable")
    step = max(1, SCORES // max(1, len(vectors)))
    while len(going):
        unfilled = []
        for batch in np.split(going, np.arange(step, len(going), step)):
            anchor, other, score = index.pairs(anchors[batch], thresholds[batch])
            anchor = batch[anchor]
            fits = ((labels[other] == anchor_labels[anchor]) == same_label) & (ids[other] != anchor_ids[anchor])
            anchor, other, score = anchor[fits], other[fits], score[fits]
            order = np.lexsort((ids[other], -score, anchor))
            anchor, other, score = anchor[order], other[order], score[order]
            best, full = np.zeros(len(anchor), bool), np.ones(len(anchors), bool)
            for low, high in zip(windows.low.T, windows.high.T):
                inside = np.flatnonzero((score >= low[anchor]) & (score <= high[anchor]))
                owner = anchor[inside]
                best[inside[np.arange(len(inside)) - np.searchsorted(owner, owner) < count]] = True
                full &= (np.bincount(owner, minlength=len(anchors)) >= count) | (thresholds <= low)
            best &= full[anchor]
            found.append((anchor[best], other[best], score[best]))
            unfilled.append(batch[~full[batch]])
        going = np.concatenate(unfilled)
        lower = thresholds[going] * LOWER
        thresholds[going] = np.where(lower > first[going] * LEAST, np.maximum(lower, last[going]), last[going])
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def _matrix(lists: pa.ChunkedArray, dims: int) -> np.ndarray:
    """The vectors as rows; missing dimensions are 0."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), dims))
    matrix[np.arange(dims) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _search(vectors: DataFrame, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
    """anchor_id, vec_id and score of the best `count` pairs, at least, of each window of each anchor.

    `anchors` has their vectors and `windows`, an array of low and high scores. Every vector meets every anchor in just
    one task, which gets a block of each.
    """
    spark = vectors.sparkSession
    blocks, sets = (-(-max(1, t.count()) // BLOCK) for t in (vectors, anchors))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = vectors.select("*", deal(blocks).alias("block"), every(sets).alias("set"))
    right = anchors.select("*", deal(sets).alias("set"), every(blocks).alias("block"))
    right = right.toDF(*right.columns)  # apart from the columns of `left`, which may come from the same table
    schema = pa.schema([("anchor_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(rows) or not len(queries):
            return schema.empty_table()
        dims = max(1, *(max(t.column("vector").combine_chunks().value_lengths().to_pylist()) for t in (rows, queries)))
        matrix, anchor_matrix = _matrix(rows.column("vector"), dims), _matrix(queries.column("vector"), dims)
        heavy = np.argsort(-(matrix**2).sum(axis=0), kind="stable")
        matrix, anchor_matrix = matrix[:, heavy], anchor_matrix[:, heavy]
        ranges = queries.column("windows").to_pylist()
        width = max(map(len, ranges))
        # Missing windows repeat the first one.
        windows = Windows(*(np.array([[w[side] for w in r] + [r[0][side]] * (width - len(r)) for r in ranges], float) for side in ("low", "high")))
        ids, labels, anchor_ids, anchor_labels = (t.column(c).to_numpy() for t in (rows, queries) for c in ("vec_id", "label"))
        found = []
        # Anchors look for their own label only among its vectors.
        for label in np.unique(anchor_labels) if same_label else [None]:
            own, mine = (np.flatnonzero(l == label) if same_label else np.arange(len(l)) for l in (labels, anchor_labels))
            if len(own):
                anchor, other, score = best_in_windows(
                    ids[own], matrix[own], labels[own], anchor_ids[mine], anchor_matrix[mine], anchor_labels[mine],
                    Windows(windows.low[mine], windows.high[mine]), count, same_label,
                )
                found.append((anchor_ids[mine[anchor]], ids[own[other]], np.clip(score, -(2.0**62), 2.0**62).astype(np.int64)))
        return_memory()
        return pa.table(list(map(np.concatenate, zip(*found))), schema=schema) if found else schema.empty_table()

    return left.groupBy("block", "set").cogroup(right.groupBy("block", "set")).applyInArrow(run, "anchor_id long, vec_id long, score long")


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and `vector`: the embedding times `scale`, rounded down to whole numbers.

    Rows without a label or an embedding, or with a component that is null or not finite, are left out.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(_INT)), F.lit(-_INT)).cast("int"))
    return vectors.filter(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector")
    )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its closest `positives` vectors of the same label, the closest `negatives` vectors of
    other labels that score at most as high as the positive and at least `least_percent` of that.

    `vectors` has vec_id, label and embedding; `is_anchor` is a condition on vec_id. A score is the inner product of
    the vectors as `whole_vectors` makes them; equal scores go by smaller vec_id. Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score. Scores are exact up to 2^53. A shorter vector counts as 0
    in its missing dimensions. Of rows that repeat a vec_id one counts, that with the least label and vector.
    """
    rows = whole_vectors(vectors, scale).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_"))
    rows = stored(rows.select("vec_id", "_.label", "_.vector"), "whole-vectors")
    anchors = rows.filter(is_anchor)
    window = lambda low, high: F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))
    # A positive that scores below 0 has no negatives, as its range is empty.
    above = anchors.withColumn("windows", F.array(window(F.lit(0), F.lit(float("inf")))))
    best_first = (F.col("score").desc(), F.col("vec_id"))
    closest = _search(rows, above, positives, True).withColumn("_rank", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*best_first)))
    pairs = stored(closest.filter(F.col("_rank") <= positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.ceil(F.col("score") * least_percent / 100).alias("least_score"),
    ), "positives")
    ranges = pairs.groupBy("anchor_id").agg(F.collect_set(window(F.col("least_score"), F.col("positive_score"))).alias("windows"))
    below = anchors.join(ranges, F.col("vec_id") == F.col("anchor_id")).select(*rows.columns, "windows")
    close = _search(rows, below, negatives, False).join(pairs, "anchor_id").filter(F.col("score").between(F.col("least_score"), F.col("positive_score")))
    ranked = close.withColumn("rank", F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*best_first)))
    return ranked.filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
