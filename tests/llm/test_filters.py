"""Filters: quality rules, toxicity, personal data and benchmark passages. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np

from laurel.llm import decontamination, quality, toxicity

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = "the house was near a river and many people came there to see old boats or buy fish from some women".split()


def prose(chance: random.Random, size: int) -> str:
    return " ".join(chance.choices(WORDS, k=size)) + "."


def counts_by_force(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(spark):
    chance = random.Random(1)
    texts = [prose(chance, 200) for _ in range(60)]
    junk = " | ".join(chance.choices(WORDS, k=200))
    odd = [None, "", "\n\n", "é# ü|\né# ü|\n \n", "a b c d e " * 40, junk, "日本 語 " * 3]
    rows = [(i, "en", t, 0) for i, t in enumerate([*texts, *odd])] + [(None, None, texts[0], 1)]
    result = quality.judge(spark.createDataFrame(rows, "doc_id long, lang string, text string, n_words int"), MODEL).collect()
    assert len(result) == len(rows)
    by_id = {r.doc_id: r for r in result}
    for doc, _, text, _ in rows:
        row, counts = by_id[doc], counts_by_force(text)
        assert tuple(row[c] for c in quality.COUNTS) == counts
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
    assert all(by_id[i].kept == (not by_id[i].base_failed) for i in range(len(texts)))
    assert not by_id[rows[len(texts) + 5][0]].kept
    assert quality.judge(spark.createDataFrame([], "doc_id long, lang string, text string"), MODEL).collect() == []


def test_junk_is_told_from_prose_of_its_own_length(spark):
    chance = random.Random(3)
    texts = [prose(chance, size) for size in (30, 1200) for _ in range(60)]
    marked = " ".join(word + "%%%" * (i % 4 == 0) for i, word in enumerate(prose(chance, 1200).split()))
    junk = [" | ".join(chance.choices(WORDS, k=25)), marked]
    rows = [(i, "en", t) for i, t in enumerate([*texts, *junk])]
    result = quality.judge(spark.createDataFrame(rows, "doc_id long, lang string, text string"), MODEL).collect()
    assert not any(r.base_failed for r in result)
    assert {r.doc_id for r in result if not r.kept} == {len(texts), len(texts) + 1}


def test_toxicity_on_held_out_documents(spark):
    chance = random.Random(2)
    rows = []
    for i in range(1200):
        words = prose(chance, chance.randint(5, 80)).split()
        if i % 5 == 0:
            words[chance.randrange(len(words))] = chance.choice(["badword", "grumble" + chance.choice("abcdefgh")])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic").filter(~toxicity.held_out()))
    assert len(model.index) < 500
    held = toxicity.score(table, model).filter(toxicity.held_out()).collect()
    right = sum((r.toxicity >= toxicity.THRESHOLD) == bool(r.toxic) for r in held)
    assert right >= 0.97 * len(held)
    odd = spark.createDataFrame([(1, None, 1.0), (1, "", 2.0), (None, "badword " * 50, 3.0)], "doc_id long, text string, toxicity double")
    assert toxicity.drop_toxic(odd, model).orderBy("toxicity").collect() == odd.filter("toxicity < 3").orderBy("toxicity").collect()


def test_toxicity_without_labels(spark):
    rows = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = toxicity.fit(rows, spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int"))
    assert toxicity.score(rows, model).first().toxicity < 0.01


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def hits_by_force(text, items, size=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        for window in [own[i : i + size] for i in range(max(1, len(own) - size + 1))] if own else []:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


def test_benchmark_passages(spark, monkeypatch):
    chance = random.Random(4)
    passages = [" ".join(chance.choices("ab cd éf g1 日本".split(), k=n)) for n in (3, 12, 15, 30)]
    items = [(1, passages[1]), (10, passages[2]), (2, passages[3]), (2, passages[0] + " zz"), (None, "only this"), (3, None), (4, "!?")]
    rows = [(i, prose(chance, 9) + chance.choice(["\n", "! "]) + chance.choice(passages).upper() + " only  THIS" * (i % 2)) for i in range(40)]
    rows += [(50, None), (50, ""), (None, passages[3] * 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as items")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted((d, *hits_by_force(t, items)) for d, t in rows if d is not None)
    for block in (decontamination.BLOCK_BYTES, 60):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        found = decontamination.find_passages(documents, benchmark).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found if r.doc_id is not None) == expected
    clean = decontamination.drop_contaminated(documents, benchmark)
    assert clean.columns == ["doc_id", "text", "items"]
    assert clean.count() == sum(hits_by_force(t, items)[1] == 0 for _, t in rows)
    assert decontamination.find_passages(documents, benchmark.limit(0)).filter("n_hit > 0").count() == 0
