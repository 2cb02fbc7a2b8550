"""Virtual slots, their map and the shards they make."""

from __future__ import annotations

import os
import zlib

import numpy as np

from laurel.llm.sharding import edited, read_map, shard_documents, slot_of, write_shards

SCHEMA = "doc_id long, text string, shard string"


def documents(spark, count, extra=()):
    rows = [(i, "wörd " * (1 + i * 7919 % 97), "x") for i in range(count)]
    return spark.createDataFrame([*rows, *extra], SCHEMA).repartition(5)


def test_shards_are_even_and_places_have_no_gaps(spark, scratch):
    odd = [(-1, None, None), (None, "same", "x"), (None, "same", "x"), (None, None, None), (7, "again", "x"), (-2, "", "x")]
    docs = documents(spark, 3000, odd)
    rows = shard_documents(docs, scratch + "/map", 24).collect()
    assert len(rows) == 3006
    for shard in range(24):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.place for r in own) == list(range(len(own)))
    sizes = np.bincount([r.shard for r in rows], [r.size for r in rows])
    assert sizes.max() - sizes.min() < 50
    texts = sorted((i, text or "") for i, text, _ in docs.collect() if i is not None)
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows if r.doc_id is not None) == sorted(
        (i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts
    )


def test_a_repeated_run_keeps_the_map_and_growth_edits_it(spark, scratch):
    docs = documents(spark, 2000)
    shard_of = lambda df: {r.doc_id: r.shard for r in df.collect()}
    before = shard_of(shard_documents(docs, scratch + "/map", 8))
    assert shard_of(shard_documents(docs, scratch + "/map", 8)) == before
    assert read_map(spark, scratch + "/map")[0] == 1
    after = shard_of(shard_documents(docs, scratch + "/map", 9))
    moved = {i for i in before if after[i] != before[i]}
    assert len(moved) < 1.2 * 2000 / 9 and sum(after[i] == 8 for i in moved) > 0.8 * len(moved)
    fewer = shard_of(shard_documents(docs, scratch + "/map", 7))
    assert set(fewer.values()) == set(range(7))
    assert [read_map(spark, scratch + "/map", v)[0] for v in (1, 2, 3)] == [1, 2, 3]
    write_shards(docs, scratch + "/shards", scratch + "/map", 1)
    assert {r.doc_id: r.shard for r in spark.read.parquet(scratch + "/shards").collect()} == before


def test_a_giant_slot_keeps_its_shard_and_the_others_even_out():
    sizes = np.array([10_000, *[10] * 99])
    loads = np.bincount(edited(np.arange(100) % 4, sizes, 4), sizes)
    assert sorted(loads) == [330, 330, 330, 10_000]


def test_no_documents(spark, scratch):
    assert shard_documents(spark.createDataFrame([], SCHEMA), scratch + "/map", 3).count() == 0
    assert os.path.exists(scratch + "/map/version=1")


def test_slots_depend_on_the_id_alone(spark):
    docs = spark.createDataFrame([(1, "a", ""), (1, "b", ""), (None, "a", ""), (None, "b", "")], SCHEMA)
    one, same, third, fourth = (r[0] for r in docs.select(slot_of()).collect())
    assert one == same and third != fourth
