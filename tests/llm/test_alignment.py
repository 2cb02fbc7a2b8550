"""Aligned tokens against a plain search for common token ends."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from laurel.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
BYTE_LIBRARY, PIECE_LIBRARY = tokenizers.Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
BYTE_LIBRARY.encode_special_tokens = True
LETTERS = alignment._byte_letters()
TEXTS = [
    "The cat sat.", None, "", " ", "a ▁b", "it's <|endoftext|> <s></s> <0x41>", "日本語 テスト\n\n\t x", "tokenizers tokenise " * 600, "日" * 2000,
    "The cat sat.", "ε\x00\x01 12,5", "unbelievably antidisestablishmentarian",
]


def plain_groups(text):
    """(ids, ids) of every group, by the libraries' own encodings."""
    if not text:
        return []
    a, b = BYTE_LIBRARY.encode(" " + text, add_special_tokens=False).ids, PIECE_LIBRARY.encode(text)
    of_a = [bytes(LETTERS[c] for c in BYTE_LIBRARY.id_to_token(i)) for i in a]
    of_b = [bytes([int(PIECE_LIBRARY.id_to_piece(i)[3:-1], 16)]) if PIECE_LIBRARY.is_byte(i)
            else PIECE_LIBRARY.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(of_a) == b"".join(of_b) == (" " + text).encode():
        return []
    ends_a, ends_b = np.cumsum(list(map(len, of_a))), np.cumsum(list(map(len, of_b)))
    cuts = [0, *sorted(set(ends_a) & set(ends_b))]
    inside = lambda ids, ends, low, high: [i for i, end in zip(ids, ends) if low < end <= high]
    return [(inside(a, ends_a, low, high), inside(b, ends_b, low, high)) for low, high in zip(cuts, cuts[1:])]


def found_groups(texts):
    found = alignment.align(texts, alignment.encoder(BYTES), alignment.encoder(PIECES))
    groups = [(found.a[s:e].tolist(), found.b[t:f].tolist()) for s, e, t, f in
              zip(found.group_a, found.group_a[1:], found.group_b, found.group_b[1:])]
    first = found.first_groups()
    return [groups[s:e] for s, e in zip(first, first[1:])]


def test_groups_of_odd_and_long_texts():
    short = [t for t in TEXTS if not t or len(t) < 3000]
    assert found_groups(short) == [plain_groups(t) for t in short]
    long = "A long text, aligned in several stretches. " * 120
    assert found_groups([long, "x"]) == [plain_groups(long), plain_groups("x")]
    assert found_groups([]) == [] and found_groups([None, ""]) == [[], []]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("ab.,' \n\té日<|>▁"), st.characters(exclude_categories=["Cs"])), max_size=40), max_size=4))
def test_groups_of_any_text(texts):
    assert found_groups(texts) == [plain_groups(t) for t in texts]


def test_counts_over_the_corpus(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS * 2)], "doc_id long, text string, slice int, codes string")
    rows = {r.doc_id: r for r in alignment.link_counts(docs.repartition(3), BYTES, PIECES).collect()}
    assert len(rows) == len(TEXTS) * 2
    groups = {i: plain_groups(t) for i, t in enumerate(TEXTS * 2)}
    links = {i: [(a, b) for of_a, of_b in g for a in of_a for b in of_b] for i, g in groups.items()}
    count = Counter(pair for own in links.values() for pair in set(own))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    for i, own in links.items():
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups[i])
        expected = (
            sum(len(a) for a, _ in groups[i]), sum(len(b) for _, b in groups[i]), len(groups[i]), len(own),
            sum(count[pair] == best[pair[0]] for pair in own), sum(count[pair] for pair in own),
            hashlib.sha256(written.encode()).hexdigest() if own else "",
        )
        assert tuple(rows[i])[1:] == expected


def test_tables_of_aligned_documents(spark):
    docs = spark.createDataFrame([(1, "The cat", 0), (2, None, 0), (3, "sat on", 0)], "doc_id long, text string, a int")
    for row in alignment.align_documents(docs, BYTES, PIECES).collect():
        groups = plain_groups({1: "The cat", 3: "sat on"}.get(row.doc_id))
        assert row.a == [i for a, _ in groups for i in a] and row.b == [i for _, b in groups for i in b]
        assert [tuple(g) for g in row.groups] == [(len(a), len(b)) for a, b in groups]


def test_no_documents(spark):
    assert alignment.link_counts(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).count() == 0
