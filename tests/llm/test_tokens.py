"""Token operators against the tokenizers' own libraries."""

from __future__ import annotations

import base64
import glob
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from laurel.llm.byte_bpe import PIECES, decode_documents, encode_documents, encoder
from laurel.llm.token_counts import count_tokens
from laurel.llm.token_table import read_token_table, token_checksums, write_token_table
from laurel.llm.vocabulary import tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, PIECE_MODEL, RANKS = (os.path.join(FOLDER, f) for f in ("word_bpe_49k.json", "piece_bpe_32k.model", "byte_bpe_50k.tiktoken"))
TEXTS = ["The cat. the  CAT,\n", "", None, "a <|endoftext|>. b", "<|ENDOFTEXT|>", "ΑΣ. été, x́ ́", "it's DON'T 12.5a..", "日本語 テスト", "word " * 3000]
ANY_TEXT = st.text(st.one_of(st.sampled_from("ab.,' \n\t\xa0éÉ<|>"), st.characters(exclude_categories=["Cs"])), max_size=60)


LIBRARY_WORDS = tokenizers.Tokenizer.from_file(WORDS)


def ids_of(text):
    return LIBRARY_WORDS.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(ANY_TEXT, min_size=1, max_size=5))
def test_ids_by_word_are_those_of_whole_texts(texts):
    assert tokenizer(WORDS).by_word
    ids, first = tokenizer(WORDS).encode(pa.array(texts, pa.string()))
    expected = [e.ids for e in LIBRARY_WORDS.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == expected


def library_encoding():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})


LIBRARY = library_encoding()


@settings(max_examples=500, deadline=None)
@given(st.lists(ANY_TEXT, min_size=1, max_size=5))
def test_byte_encoding_is_exact(texts):
    for text, data in zip(texts, encoder(RANKS).encode(pa.array(texts, pa.string())), strict=True):
        ids = np.frombuffer(data, "<u4").tolist()
        assert ids == LIBRARY.encode_ordinary(text)
        assert encoder(RANKS).decode(ids).decode() == text


def test_long_pieces_take_linear_steps():
    text = "".join(random.Random(1).choices(["ab", "the", "ing", "x"], k=30_000))
    assert encoder(RANKS).encode_piece(text.encode()) == LIBRARY.encode_ordinary(text)


def test_documents_survive_encoding(spark):
    documents = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, tokens long")
    encoded = encode_documents(documents, RANKS)
    assert {r.doc_id: r.tokens for r in encoded.collect()} == {i: LIBRARY.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.text for r in decode_documents(encoded, RANKS).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_token_table(spark, scratch):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(3, "again", None), (None, "no id", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    location = write_token_table(documents, WORDS, os.path.join(scratch, "tokens"), end_id=1)
    table = read_token_table(spark, location)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start, expected = 0, []
    for doc, text, _ in ordered:
        ids = [*ids_of(text), 1]
        expected.append((doc, start, len(ids), ids))
        start += len(ids)
    assert [tuple(r) for r in table.orderBy("start").collect()] == expected
    sums = {(r.start, r.ids_crc32) for r in token_checksums(table).collect()}
    assert sums == {(start, zlib.crc32(np.array(ids, "<u4").tobytes())) for _, start, _, ids in expected}


def test_token_table_layout(spark, scratch):
    documents = spark.range(3000).selectExpr("id as doc_id", "concat('word ', id % 7, ' of text') as text").coalesce(1)
    location = write_token_table(documents, WORDS, os.path.join(scratch, "layout"), end_id=1)
    file = max(glob.glob(os.path.join(location, "*.parquet")), key=os.path.getsize)
    group = pq.ParquetFile(file).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    tokens = next(c for name, c in columns.items() if name.startswith("tokens"))
    assert "RLE_DICTIONARY" in tokens.encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(c.has_offset_index and c.has_column_index for c in columns.values())


def test_counts_come_from_the_cache(spark, scratch):
    cache = os.path.join(scratch, "cache")
    rows = [(i % 5, t) for i, t in enumerate([*TEXTS, *TEXTS])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted((d, len((t or "").encode()), len(ids_of(t))) for d, t in rows)
    assert sorted(map(tuple, count_tokens(documents, WORDS, cache).collect())) == expected
    stored = spark.read.parquet(cache).count()
    assert stored < len(TEXTS) + 1
    assert sorted(map(tuple, count_tokens(documents, WORDS, cache).collect())) == expected
    assert spark.read.parquet(cache).count() == stored
    count_tokens(documents, PIECE_MODEL, cache).collect()
    assert spark.read.parquet(cache).count() > stored
    assert count_tokens(documents.limit(0), WORDS, os.path.join(scratch, "other")).collect() == []
