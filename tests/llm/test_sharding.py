"""Shards: every row once, near-equal bytes, gapless slots, contiguous in the given order."""

import random

import pytest

from quoteflow.llm.sharding import assign_shards, write_shards


def shard(spark, rows, shards=4, schema="id long, size long, shard string"):
    return assign_shards(spark.createDataFrame(rows, schema), "size", ["id"], shards)


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([1, 5, 40, 300]), "own") for i in range(2000)]
    out = sorted(shard(spark, rows, 7).collect(), key=lambda r: r.id)
    assert [(r.id, r.size) for r in out] == [r[:2] for r in rows]
    assert [(r.shard, r.slot) for r in out] == sorted((r.shard, r.slot) for r in out)
    sizes = [sum(r.size for r in out if r.shard == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * 300
    for s in range(7):
        assert [r.slot for r in out if r.shard == s] == list(range(sum(r.shard == s for r in out)))


def test_repeated_rows_null_keys_and_null_sizes(spark):
    rows = [(None, 3, None)] * 5 + [(1, None, "a")] * 5 + [(1, 3, "a")] * 30
    out = shard(spark, rows).collect()
    assert len(out) == 40 and {r.shard for r in out} == {0, 1, 2, 3}
    assert sorted((r.shard, r.slot) for r in out) == sorted(set((r.shard, r.slot) for r in out))


def test_empty_table_and_all_zero_sizes(spark):
    assert shard(spark, []).collect() == []
    assert {r.shard for r in shard(spark, [(i, 0, None) for i in range(5)]).collect()} == {0}


def test_written_shards_hold_all_rows(spark, tmp_path):
    rows = spark.createDataFrame([(i, 10, f"t{i}") for i in range(50)], "id long, size long, text string")
    write_shards(rows, str(tmp_path / "out"), "size", ["id"], 5)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert {(r["id"], r["text"]) for r in back.collect()} == {(i, f"t{i}") for i in range(50)}
    assert back.groupBy("shard").count().where("count = 10").count() == 5
