"""Token ids of whole text columns from the files of public tokenizers.

Files ending in `.json` are read by the tokenizers library, files ending in `.model` by sentencepiece. Some
tokenizers drop white space and split at it, so that the ids of a text are those of its words in a row. For
these, each distinct word is encoded once and remembered; the others encode each text whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from laurel.llm.words import BLANKS, LOWER, Words, byte_set, ranges, text_bytes, words_of

MEMO_SIZE = 700_000  # remembered strings of a worker; it starts afresh when there are more
_LETTERS = byte_set((ord("A"), ord("Z")), (ord("a"), ord("z")))


class Memo:
    """Remembers the encoding of strings as bytes of little-endian 32-bit ids."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], size: int = MEMO_SIZE):
        self.encode, self.size, self.known = encode, size, {}

    def of(self, strings: list[str]) -> list[bytes]:
        """The encoding of each of these distinct strings."""
        found = list(map(self.known.get, strings))
        new = [at for at, ids in enumerate(found) if ids is None]
        if new:
            if len(self.known) + len(new) > self.size:
                self.known = {}
            words = [strings[at] for at in new]
            for at, word, ids in zip(new, words, self.encode(words), strict=True):
                found[at] = self.known[word] = ids
        return found


def join_codes(encoded: list[bytes], codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts made of coded strings, and where each text's ids begin."""
    flat = np.frombuffer(b"".join(encoded), dtype="<i4")
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) >> 2
    begins = np.cumsum(lengths) - lengths
    per_word = lengths[codes]
    ends = np.zeros(len(codes) + 1, dtype=np.int64)
    np.cumsum(per_word, out=ends[1:])
    return flat[ranges(begins[codes], per_word)], ends[first]


class Tokenizer:
    """`encode` gives the ids of a column of texts, without begin, end or added special tokens."""

    def __init__(self, path: str):
        self.path = path
        if path.endswith(".model"):
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            self._whole = lambda texts: pieces.encode(texts, num_threads=1)
            self.by_word = False
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        import tokenizers

        library = tokenizers.Tokenizer.from_file(path)
        library.no_truncation()
        library.no_padding()
        self._special = [t.content.encode() for t in library.get_added_tokens_decoder().values()]
        self._whole = lambda texts: [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
        self.by_word = self._drops_blanks()
        self._memo = Memo(lambda words: (array("i", ids).tobytes() for ids in self._whole(words)))

    def _drops_blanks(self) -> bool:
        """Whether white space only separates, letters only count in lower case, and marks stand alone."""
        apart = [self._whole([part])[0] for part in ("straße", ".", "of", ",", "élan")]
        return self._whole([" Straße.\n\t oF,  Élan "])[0] == sum(apart, []) and self._whole(["\x0b \r\x0c"])[0] == []

    def _words(self, texts: pa.Array) -> Words:
        """The words of the texts in lower case, with a full stop or comma at a word's end as one of its own.

        The ids stay the same and far fewer distinct words have to be encoded. Capitals are kept where lower
        case would turn a text's own words into a special token.
        """
        data, bounds = text_bytes(texts)
        lower = LOWER[data]
        raw = lower.tobytes()
        if any(token in raw for token in self._special):
            lower = data
        inside = ~BLANKS[data]
        marks = np.flatnonzero((lower == ord(".")) | (lower == ord(",")))
        marks = marks[(marks > 0) & ~np.isin(marks, bounds)]
        last = np.ones(len(marks), dtype=bool)
        within = marks + 1 < len(data)
        last[within] = BLANKS[data[marks[within] + 1]] | np.isin(marks[within] + 1, bounds)
        return words_of(lower, bounds, inside, marks[last & _LETTERS[data[marks - 1]]])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin (one more at the end). Null is an empty text."""
        if self.by_word:
            words = self._words(texts)
            distinct = words.distinct.cast(pa.large_string()).to_pylist()
            return join_codes(self._memo.of(distinct), words.codes, words.first)
        found = self._whole([t or "" for t in texts.to_pylist()])
        begins = np.zeros(len(found) + 1, dtype=np.int64)
        np.cumsum([len(ids) for ids in found], out=begins[1:])
        return np.fromiter((i for ids in found for i in ids), np.int32, int(begins[-1])), begins


_loaded: dict[str, Tokenizer] = {}


def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, loaded once in each worker process."""
    if path not in _loaded:
        _loaded[path] = Tokenizer(path)
    return _loaded[path]
