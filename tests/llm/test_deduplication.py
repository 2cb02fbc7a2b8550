"""Deduplication operators against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from laurel.llm import near_copies
from laurel.llm.byte_dedup import remove_repeated_strings, repeated_strings
from laurel.llm.near_copies import keep_one_of_each_group, near_copy_groups
from laurel.llm.passage_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = 1 << 63


def with_passages(chance: random.Random, letters: list[str], joint: str, length: int) -> list[tuple]:
    """Texts that share parts of a few passages, rows that repeat ids or texts, nulls, and texts of one word."""
    some = lambda n: joint.join(chance.choices(letters, k=n))
    passages = [some(3 * length) for _ in range(4)]
    rows = []
    for i in range(150):
        text = some(chance.randint(0, 2 * length))
        for _ in range(chance.randint(0, 2)):
            text += "\n" + chance.choice(passages)[chance.randint(0, 2 * length) :] + " " + some(chance.randint(0, 9))
        rows.append((chance.choice([i, 7, None]) if i % 9 == 0 else i, text))
    rows += [(900, None), (901, ""), (902, "x " * 500), (903, "x " * 40), (5, "x " * 150), (None, passages[0]), (None, passages[0])]
    return rows + [(1000 + i, passages[1]) for i in range(30)]


def passages_by_force(rows, size=13):
    earliest = {}
    for doc, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            earliest[window] = min(earliest.get(window, LAST), LAST if doc is None else doc)
    for doc, text in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            if earliest[tuple(words[i : i + size])] < (LAST if doc is None else doc):
                gone[i : i + size] = [True] * size
        yield doc, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)


def test_repeated_passages(spark):
    rows = with_passages(random.Random(5), ["a", "b", "the", "é", "zz", "of.", "日本"], " ", 13)
    result = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, result), key=repr) == sorted(passages_by_force(rows), key=repr)


def strings_by_force(rows, length=200):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for (doc, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(byte for byte, g in zip(text, gone) if not g)
        yield doc, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept


def test_repeated_strings(spark):
    rows = with_passages(random.Random(6), list("abcdé "), "", 180) + [(2000, "q" * 200), (2001, "q" * 199)]
    result = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(((*r[:4], bytes(r[4])) for r in result), key=repr) == sorted(strings_by_force(rows), key=repr)


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefgh"])
def test_refined_buckets_hold_equal_strings(letters):
    chance = random.Random(len(letters))
    some = lambda most: "".join(chance.choices(letters, k=chance.randint(0, most))).encode()
    for length in [64, 100, 200] * 10:
        pool = [some(300) for _ in range(3)]
        texts = [b"".join(chance.choice([*pool, some(120)]) for _ in range(chance.randint(0, 3))) for _ in range(5)]
        places = [(row, at) for row, text in enumerate(texts) for at in range(len(text) - length + 1)]
        counts = Counter(texts[row][at : at + length] for row, at in places)
        bounds = np.cumsum([0, *map(len, texts)])
        rows, starts = repeated_strings(np.frombuffer(b"".join(texts), np.uint8), bounds, length)
        assert list(zip(rows, starts)) == [(row, at) for row, at in places if counts[texts[row][at : at + length]] > 1]


def near_copy_rows(chance: random.Random) -> list[tuple]:
    vocabulary = [a + b for a in "abcdefgh" for b in "xyzuvw"]
    rows = []
    for _ in range(40):
        base = chance.choices(vocabulary, k=chance.choice([5, 6, 7, 8, 9, 10, 11, 12, 14, 20, 60, 150]))
        for _ in range(chance.choice([1, 2, 3, 8, 25])):
            words = list(base)
            for _ in range(chance.choice([0, 0, 1, 1, 2, 4]) * max(1, len(base) // 40)):
                words[chance.randrange(len(words))] = chance.choice(vocabulary)
            rows.append((len(rows), chance.choice([" ", "\n"]).join(words)))
    odd = [None, "", " ", "a b", "A  b", "a", "le " * 100, "le " * 90]
    return rows + [(5000 + i, text) for i, text in enumerate(odd)] + [(None, "a b"), (3, "q w e r t y u"), (3, "z"), (None, "zz")]


def groups_by_force(rows):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    for (doc, _), own, found in zip(rows, group, sets):
        ids = [d for (d, _), g in zip(rows, group) if g == own and d is not None]
        yield doc, len(found), min(ids, default=None)


@pytest.mark.parametrize("chunk", [3, near_copies.CHUNK])
def test_near_copies(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_copies, "CHUNK", chunk)
    rows = near_copy_rows(random.Random(3))
    result = near_copy_groups(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, result), key=repr) == sorted(groups_by_force(rows), key=repr)


def test_one_of_each_group_stays_with_its_columns(spark):
    text = "one two three four five six seven eight"
    rows = [(2, text, 1), (1, text.upper(), 2), (1, text.upper(), 2), (4, "", 3), (5, None, 4), (4, "", 3), (None, text, 5), (6, "other", 6)]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, root long"))
    assert kept.columns == ["doc_id", "text", "root"]
    assert sorted((r.doc_id, r.root) for r in kept.collect()) == [(1, 2), (4, 3), (4, 3), (5, 4), (6, 6)]


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_strings, near_copy_groups, keep_one_of_each_group])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


def test_regular_words_are_told_apart(spark):
    # These two words have equal polynomial hashes modulo 2^64, whatever the base.
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = one.translate({ord("a"): "b", ord("b"): "a"})
    texts = spark.createDataFrame([(1, f"one two {one} three four"), (2, f"one two {other} three four")], SCHEMA)
    assert {r.component_id for r in near_copy_groups(texts).collect()} == {1, 2}
    before = "a b c d e f g h i j k l "
    texts = spark.createDataFrame([(1, before + one), (2, before + other), (3, before + one)], SCHEMA)
    assert {r.doc_id: r.n_removed for r in remove_repeated_passages(texts).collect()} == {1: 0, 2: 0, 3: 13}


def test_sets_of_a_large_block_are_sent_about_once(spark):
    sent = {}
    for size in (400, 800):
        members = spark.range(size).selectExpr("id AS class", "1L AS pivot", f"ceil({size} / 20) AS chunks")
        first = members.select("class", "pivot", F.explode(near_copies._meet_first_chunk()).alias("chunks"))
        roots = members.filter("class > 0").selectExpr("class AS node", "if(class < 5, class, 0L) AS root")
        monkey = near_copies.CHUNK
        near_copies.CHUNK = 20
        rest = near_copies._meet_the_rest(members, roots).collect()
        near_copies.CHUNK = monkey
        sent[size] = first.count() + len(rest)
        parts = {c: {r.chunks for r in rest if r["class"] == c} for c in range(size)}
        assert all(parts[a] & parts[b] for a in range(1, 5) for b in range(size))
    assert sent[800] < 2.2 * sent[400] < 2.2 * 3 * 400
