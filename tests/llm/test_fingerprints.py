"""Fingerprints against exact shingle overlap, and neighbours in descending order of a key."""

import random

from pyspark.sql import functions as F

from quoteflow.llm import fingerprints
from tests.llm.rows import ODD_TEXTS, edited, shingles, text


def test_likeness_follows_the_overlap_of_shingles(spark):
    rng = random.Random(5)
    pairs = []
    for words in (1, 3, 8, 20, 60, 150, 400, 1500):
        for share in (0, 0.01, 0.03, 0.1, 1):
            for _ in range(6):
                a = text(rng, words)
                pairs.append((a, edited(rng, a, share)))
    df = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fingerprints.fingerprint(F.col("a")).alias("x"), fingerprints.fingerprint(F.col("b")).alias("y"))
    off = []
    for r in df.withColumn("near", fingerprints.likeness(F.col("x"), F.col("y"))).collect():
        a, b = shingles(r.a), shingles(r.b)
        assert len(r.x) == len(r.y) == fingerprints.BINS
        off.append(abs(r.near - len(a & b) / len(a | b)))
    assert sum(off) / len(off) < 0.03 and max(off) < 0.2


def test_odd_texts(spark):
    rows = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").select(
        "text", fingerprints.fingerprint(F.coalesce("text", F.lit(""))).alias("x")).collect()
    assert all(len(r.x) == (fingerprints.BINS if shingles(r.text) else 0) for r in rows)
    assert rows[3].x == rows[4].x  # "one" and "One"


def test_next_row_in_descending_order(spark):
    for ids in ([], [4], [4, 9], random.Random(2).sample(range(10_000), 900)):
        df = spark.createDataFrame([(i, f"t{i}") for i in ids], "id long, text string").repartition(5)
        down = sorted(ids, reverse=True)
        want = {(i, f"t{i}", f"t{n}") for i, n in zip(down, down[1:] + down[:1])}
        assert {tuple(r) for r in fingerprints.with_next(df, "id", ["text"]).collect()} == want
