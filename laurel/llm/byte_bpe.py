"""Byte-level BPE encoding and decoding, with the exact merges found in linear time.

An Aho-Corasick automaton over the vocabulary, with bytes mapped to Latin-1 characters, finds the longest token at
every position of a piece. A token sequence is the one that the merges give exactly when each two adjacent tokens
are what the merges make of their joined bytes. So the encoder walks forward with the longest tokens, tries shorter
ones where two neighbours do not go together, and steps back from positions that no token can follow. Whether two
tokens go together is remembered.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.llm.words import BLANKS, encode_distinct, slices, spans, text_bytes

# How the vocabulary's texts are split into pieces; no token crosses from one piece into the next.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# White space beyond ASCII: a run that mixes both kinds can be one piece.
_WIDE_BLANK = regex.compile(r"[^\S\x09-\x0D\x20]")
SLICE = 2 << 20  # bytes of text that are encoded at once
MEMO_SIZE = 300_000  # remembered strings of a worker; it starts afresh when there are more


class BytePairEncoder:
    """Encodes pieces by the ranks of a `.tiktoken` file: a line has a token in base64 and its rank, its id."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self._pairs: dict[int, bool] = {}
        self._shorter: dict[int, int | None] = {}
        self._known: dict[str, bytes] = {}

    def merged(self, data: bytes) -> list[bytes]:
        """The merges applied one by one, lowest rank first; for the few bytes of two adjacent tokens."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.tokens)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.tokens):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def together(self, left: int, right: int) -> bool:
        """Whether the merges keep these two tokens apart, side by side."""
        pair = left << 32 | right
        if pair not in self._pairs:
            if len(self._pairs) > MEMO_SIZE:
                self._pairs.clear()
            a, b = self.tokens[left], self.tokens[right]
            self._pairs[pair] = self.merged(a + b) == [a, b]
        return self._pairs[pair]

    def shorter(self, token: int) -> int | None:
        """The longest token that this one begins with, other than itself."""
        if token not in self._shorter:
            data = self.tokens[token]
            found = (self.ranks.get(data[:n]) for n in range(len(data) - 1, 0, -1))
            self._shorter[token] = next((rank for rank in found if rank is not None), None)
        return self._shorter[token]

    def encode_piece(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        longest: list[int] = [0] * len(data)
        for end, (length, rank) in self.automaton.iter(data.decode("latin-1")):
            longest[end + 1 - length] = rank  # later matches from the same start are longer
        open_ends = bytearray(b"\x01") * (len(data) + 1)
        ids: list[int] = []
        at, token = 0, longest[0]
        while at < len(data):
            end = at + len(self.tokens[token])
            if open_ends[end] and (not ids or self.together(ids[-1], token)):
                ids.append(token)
                at = end
                token = longest[at] if at < len(data) else 0
                continue
            shorter = self.shorter(token)
            if shorter is None:
                open_ends[at] = 0  # nothing can follow here: take back the token that led here
                token = ids.pop()
                at -= len(self.tokens[token])
            else:
                token = shorter
        return ids

    def encode_pieces(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        known, found = self._known, []
        if len(known) > MEMO_SIZE:
            known.clear()
        for piece in PIECES.findall(text):
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = array("i", self.encode_piece(piece.encode())).tobytes()
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as `encode_pieces` gives them. Null is an empty text.

        Texts are cut where white space begins, and each distinct cut is encoded once. A piece never crosses such
        a cut unless other white space than ASCII stands before it; texts with such characters are encoded whole.
        """
        data, bounds = text_bytes(texts)
        blank = BLANKS[data]
        begins = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
        starts, ends = spans(np.ones(len(data), dtype=bool), np.concatenate([bounds, begins]))
        codes, distinct = encode_distinct(data, ends - starts)
        first = np.searchsorted(starts, bounds)
        cuts = distinct.cast(pa.large_string()).to_pylist()
        encoded = list(map(self.encode_pieces, cuts))
        wide = np.fromiter((not c.isascii() and bool(_WIDE_BLANK.search(c)) for c in cuts), bool, len(cuts))
        whole = set(np.searchsorted(first, np.flatnonzero(wide[codes]), side="right") - 1) if wide.any() else ()
        of, codes = encoded.__getitem__, codes.tolist()
        return [
            self.encode_pieces(texts[row].as_py()) if row in whole else b"".join(map(of, codes[a:b]))
            for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True))
        ]


_loaded: dict[str, BytePairEncoder] = {}


def encoder(path: str) -> BytePairEncoder:
    """The encoder of a file, built once in each worker process."""
    if path not in _loaded:
        _loaded[path] = BytePairEncoder(path)
    return _loaded[path]


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Adds `tokens` (array<int>) to every row, replacing a column of that name. Null texts count as empty."""
    others = documents.drop("tokens")
    schema = others.withColumn("tokens", F.array().cast("array<int>")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            encoded = encoder(ranks_path).encode(batch.column("text"))
            ends = np.zeros(len(encoded) + 1, np.int32)
            np.cumsum([len(ids) >> 2 for ids in encoded], out=ends[1:])
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], names=[*batch.schema.names, "tokens"])

    return others.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Turns `tokens` back into `text`; null tokens give a null text. Other columns stay."""
    schema = encoded.drop("tokens", "text").withColumn("text", F.lit("").cast("string")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [n for n in batch.schema.names if n not in ("tokens", "text")]
            texts = [None if t is None else encoder(ranks_path).decode(t).decode() for t in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(texts, pa.string())], names=[*kept, "text"])

    return encoded.mapInArrow(decode, schema)


def encoding_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Of every row: doc_id, n_tokens, the SHA-256 of its decimal ids joined by a space, and that of the bytes
    that the ids decode to. Null texts count as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            coder = encoder(ranks_path)
            counts, ids_digests, decoded_digests = [], [], []
            for data in coder.encode(batch.column("text")):
                ids = np.frombuffer(data, "<u4").tolist()
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                decoded_digests.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(decoded_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
