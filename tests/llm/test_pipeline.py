"""The corpus pipeline over small tables made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline

WORDS = "the house was near a river and many people came there to see old boats or buy fish from some women".split()


def test_each_stage_takes_effect(spark, scratch):
    chance = random.Random(7)
    text = lambda n=60: " ".join(chance.choices(WORDS, k=n))
    rows = [(i, text() + (" badword badword" if i % 10 == 0 else ""), "en", "s", 0) for i in range(600)]
    leak = text(12)
    rows += [(1001, rows[1][1] + " end", "en", "s", 0), (1002, text() + " " + leak, "en", "s", 0), (1003, "write to jo@example.com " + text(), None, None, None)]
    rows += [(1004, None, "en", "s", 0), (1005, "", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    done = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(done) == {i for i in range(600) if i % 10} | {1003, 1004, 1005}
    assert done[1003].text.startswith("write to [email] ")
    assert done[1003].n_chars == len(done[1003].text)
    assert done[1005].tokens == [] and len(done[1].tokens) > 50
