"""Which tokens of two tokenizers stand for the same bytes.

Two encodings of a text cut its bytes at different places. Where both have a token end, the text is cut into groups,
and every token of a group is linked with every token of the other encoding there. Both encodings of many documents
are merged at once: two pointers per stretch of text move in lockstep, as vectors over all stretches, and stretches
that are done leave the vectors.

How good a link is shows in the whole corpus: it counts as many documents as hold a link of the same two ids. Documents
are worked on in slices. A slice names each distinct pair of ids once, so what is counted, joined and sent back is a row
per slice and pair, however often common pairs occur.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.llm.byte_bpe import PIECES
from laurel.llm.storage import stored
from laurel.llm.words import ranges, return_memory, slices

SLICE = 2 << 20  # bytes of text that are aligned at once
STRETCH = 256  # tokens after which a new stretch may begin inside a text


class Encoder(NamedTuple):
    """A tokenizer for texts that begin with a space, and the bytes that each of its ids stands for."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable ones stand for themselves, the others
    follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + at): b for at, b in enumerate(others)}


def byte_level_encoder(path: str) -> Encoder:
    """A byte-level BPE tokenizer from its `.json` file; special tokens in a text are plain text."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {token["content"] for token in described["added_tokens"]}
    letters = _byte_letters()
    ids = {bytes(map(letters.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if t not in special}
    # The ids of merged tokens follow the order of the merges, so they serve as ranks.
    encoding = tiktoken.Encoding("byte-level", pat_str=PIECES.pattern, mergeable_ranks=ids, special_tokens={})
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    return Encoder(lambda text: encoding.encode_ordinary(" " + text), tokens)


def piece_encoder(path: str) -> Encoder:
    """A sentencepiece model, which puts a space before every text."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=path)

    def token(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    return Encoder(pieces.encode, list(map(token, range(pieces.vocab_size()))))


_loaded: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once in each worker process."""
    if path not in _loaded:
        _loaded[path] = piece_encoder(path) if path.endswith(".model") else byte_level_encoder(path)
    return _loaded[path]


class Alignment(NamedTuple):
    """Two encodings of some texts, and the groups of tokens between their common ends."""

    a: np.ndarray  # ids
    b: np.ndarray
    first_a: np.ndarray  # of each text its first token, and the number of tokens at the end
    first_b: np.ndarray
    group_a: np.ndarray  # of each group its first token, and the number of tokens at the end
    group_b: np.ndarray

    def first_groups(self) -> np.ndarray:
        """Of each text its first group, and the number of groups at the end."""
        return np.searchsorted(self.group_a, self.first_a)


def merge(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups' first tokens in both encodings, and the number of tokens at the end.

    `ends_a` and `ends_b` are the ends of tokens in the same bytes, `first_a` the first tokens of the texts. Stretches
    begin with the texts and, inside long ones, where a token of each encoding ends.
    """
    if not len(ends_a):
        return np.zeros(1, np.int64), np.zeros(1, np.int64)
    probes = np.arange(STRETCH, len(ends_a), STRETCH)
    near = np.searchsorted(ends_b, ends_a[probes - 1])
    begins = np.unique(np.concatenate([first_a[:-1], probes[ends_b[near] == ends_a[probes - 1]]]))
    a = begins[begins < len(ends_a)]
    stop = np.append(a[1:], len(ends_a))
    b = np.searchsorted(ends_b, np.where(a > 0, ends_a[a - 1], 0), side="right")
    from_a, from_b = a, b
    groups = []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        cut = end_a == end_b
        groups.append((from_a[cut], from_b[cut]))
        from_a, from_b = np.where(cut, a, from_a), np.where(cut, b, from_b)
        going = a < stop
        if not going.all():
            a, b, stop, from_a, from_b = a[going], b[going], stop[going], from_a[going], from_b[going]
    group_a, group_b = (np.sort(np.concatenate(side)) for side in zip(*groups))
    return np.append(group_a, len(ends_a)), np.append(group_b, len(ends_b))


def align(texts: list[str | None], one: Encoder, other: Encoder) -> Alignment:
    """Aligns two encodings of each text. Null and empty texts have no tokens, nor have those that an encoder changes:
    whose tokens' bytes aren't a space and the text."""
    ids, ends_of_texts = (array("i"), array("i")), (array("q", [0]), array("q", [0]))
    for text in texts:
        encoded = [e.encode(text) if text else [] for e in (one, other)]
        data = b" " + text.encode() if text else b""
        for side, e in enumerate((one, other)):
            if b"".join(map(e.tokens.__getitem__, encoded[side])) != data:
                encoded = [[], []]
                break
        for side in (0, 1):
            ids[side].extend(encoded[side])
            ends_of_texts[side].append(len(ids[side]))
    a, b = (np.frombuffer(i, np.int32) for i in ids)
    first_a, first_b = (np.frombuffer(e, np.int64) for e in ends_of_texts)
    ends = [np.cumsum(np.fromiter(map(len, e.tokens), np.int64, len(e.tokens))[ids]) for e, ids in ((one, a), (other, b))]
    return Alignment(a, b, first_a, first_b, *merge(*ends, first_a))


def links(found: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """Every link as its two ids in one number, the first in the upper half, and the number of links before each group."""
    sizes_a, sizes_b = np.diff(found.group_a), np.diff(found.group_b)
    per_token = np.repeat(sizes_b, sizes_a)  # links of each token of the first encoding
    before = np.zeros(len(sizes_a) + 1, np.int64)
    np.cumsum(sizes_a * sizes_b, out=before[1:])
    partners = ranges(np.repeat(found.group_b[:-1], sizes_a), per_token)
    return np.repeat(found.a.astype(np.int64) << 32, per_token) | found.b[partners], before


_written: list[bytes] = []  # every id three times: with a comma, a bar and a semicolon after it


def _write_ids(size: int) -> None:
    _written.extend(b"%d%c" % (i, mark) for i in range(len(_written) // 3, size) for mark in b",|;")


def _digests(found: Alignment) -> list[str]:
    """The SHA-256 of each text's groups, written as `a1,a2|b1;a3|b2,b3`; '' without tokens."""
    sizes_a, sizes_b = np.diff(found.group_a), np.diff(found.group_b)
    sizes = np.stack([sizes_a, sizes_b], axis=1).ravel()
    marks = np.zeros(int(sizes.sum()), np.int64)
    ends = np.cumsum(sizes)
    marks[ends[::2] - 1], marks[ends[1::2] - 1] = 1, 2
    ids = np.empty(len(marks), np.int64)
    ids[ranges(ends[::2] - sizes_a, sizes_a)] = found.a
    ids[ranges(ends[1::2] - sizes_b, sizes_b)] = found.b
    _write_ids(int(ids.max(initial=-1)) + 1)
    first, codes = found.first_a + found.first_b, ids * 3 + marks
    return [
        hashlib.sha256(b"".join(map(_written.__getitem__, codes[start:end].tolist()))[:-1]).hexdigest() if end > start else ""
        for start, end in zip(first[:-1].tolist(), first[1:].tolist())
    ]


def align_documents(documents: DataFrame, path: str, other_path: str) -> DataFrame:
    """Of every row: doc_id, `a` and `b` (its ids by the tokenizers of both files) and `groups`, an array with the number
    of tokens of `a` and of `b` in each group. Texts without tokens (see `align`) have empty arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            found = align(batch.column("text").to_pylist(), encoder(path), encoder(other_path))
            pairs = pa.StructArray.from_arrays([pa.array(np.diff(g).astype(np.int32)) for g in (found.group_a, found.group_b)], ["a", "b"])
            lists = [(found.first_a, pa.array(found.a)), (found.first_b, pa.array(found.b)), (found.first_groups(), pairs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), v) for first, v in lists)],
                names=["doc_id", "a", "b", "groups"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, a array<int>, b array<int>, groups array<struct<a:int,b:int>>"
    )


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _linked(documents: DataFrame, path: str, other_path: str) -> DataFrame:
    """A row per document with its counts, its digest and `codes`: its links as places among its slice's distinct pairs,
    in two or four bytes each.
    A slice's first row also has these `pairs` and how many of the slice's documents hold each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in slices(batches, size=SLICE):
            found = align(batch.column("text").to_pylist(), encoder(path), encoder(other_path))
            groups = found.first_groups()
            keys, before = links(found)
            first = before[groups]
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            begins = np.flatnonzero(new)
            codes = np.empty(len(keys), np.int32)
            codes[order] = np.cumsum(new, dtype=np.int32) - 1
            codes = codes.astype(np.uint16 if len(begins) < 1 << 16 else np.uint32)
            row = np.repeat(np.arange(len(batch), dtype=np.int32), np.diff(first))[order]
            new[1:] |= row[1:] != row[:-1]
            holders = np.add.reduceat(new, begins, dtype=np.int32) if len(begins) else np.zeros(0, np.int32)
            counts = [np.diff(found.first_a), np.diff(found.first_b), np.diff(groups), np.diff(first)]
            once = np.minimum(np.arange(len(batch) + 1), 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(batch), part << 32 | number)), batch.column("doc_id"), *map(pa.array, counts),
                    pa.array(_digests(found), pa.string()),
                    pa.array([codes[s:e].tobytes() for s, e in zip(first[:-1].tolist(), first[1:].tolist())], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(once * len(begins)), pa.array(keys[begins])),
                    pa.ListArray.from_arrays(pa.array(once * len(begins)), pa.array(holders)),
                ],
                names=["slice", "doc_id", *_COUNTS, "groups_sha256", "codes", "pairs", "holders"],
            )
            number += 1

    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"slice long, doc_id long, {counts}, groups_sha256 string, codes binary, pairs array<long>, holders array<int>"
    )


def link_counts(documents: DataFrame, path: str, other_path: str) -> DataFrame:
    """How well the two tokenizers' links hold in the whole corpus, per document.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links that no other link of the same first id has
    more documents than), count_sum (documents of all links added up) and groups_sha256 (see `_digests`). Texts
    without tokens (see `align`) have zeros and ''. Every row counts as a document of its own, also if it repeats a doc_id.
    """
    linked = stored(_linked(documents, path, other_path), "linked-tokens")
    named = linked.filter(F.size("pairs") > 0).select("slice", F.posexplode(F.arrays_zip("pairs", "holders")).alias("code", "_")).select(
        "slice", "code", F.col("_.pairs").alias("pair"), F.col("_.holders").alias("holders")
    )
    totals = named.groupBy("pair").agg(F.sum("holders").alias("count"))
    same_first = Window.partitionBy(F.shiftright("pair", 32))  # at most a row per id of the other vocabulary
    totals = totals.select("pair", "count", (F.col("count") == F.max("count").over(same_first)).alias("best"))
    looked_up = named.join(totals, "pair").select("slice", "code", "count", "best").toDF("slice", "code", "count", "best")
    kept = ["doc_id", *_COUNTS, "groups_sha256"]

    def add(rows: pa.Table, found: pa.Table) -> pa.Table:
        counts = np.zeros((2, len(found)), np.int64)
        counts[:, found.column("code").to_numpy()] = [found.column("best").to_numpy(), found.column("count").to_numpy()]
        sizes = rows.column("n_links").to_pylist()
        codes = (np.frombuffer(c.as_py(), f"u{len(c.as_py()) // n if n else 2}") for c, n in zip(rows.column("codes"), sizes))
        sums = [counts[:, c].sum(axis=1) for c in codes]
        best, total = np.array(sums, np.int64).reshape(-1, 2).T
        table = rows.select(kept[:-1]).append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))
        return_memory()
        return table.append_column("groups_sha256", rows.column("groups_sha256"))

    longs = ", ".join(f"{c} long" for c in ("doc_id", *_COUNTS, "n_best", "count_sum"))
    return linked.select("slice", *kept, "codes").groupBy("slice").cogroup(looked_up.groupBy("slice")).applyInArrow(
        add, f"{longs}, groups_sha256 string"
    )
