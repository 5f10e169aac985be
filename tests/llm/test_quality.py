"""Quality scores: held-out accuracy on made-up texts, and odd rows."""

import random

from pyspark.sql import functions as F

from quoteflow.llm.quality import ByteNetwork, fit_quality, score_quality
from tests.llm.rows import ODD_TEXTS, text


def test_held_out_accuracy(spark):
    rng, rows = random.Random(4), []
    for i in range(700):
        good, value = i % 3 > 0, text(rng, rng.choice((12, 60, 300)))
        if not good:
            part = text(rng, 12).split()
            value += " " + rng.choice((" | ".join(part), " ".join(w.upper() + "!!" for w in part), " ".join([part[0]] * 20)))
        rows.append((i, value, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, g) for i, _, g in rows] + [(1, None), (2, 7)], "doc_id long, quality int")
    network = fit_quality(docs, labels, F.col("doc_id") >= 200)
    out = {r.doc_id: r.score for r in score_quality(docs, network).collect()}
    right = [(out[i] >= 0.3) == bool(g) for i, _, g in rows if i < 200]
    assert sum(right) / len(right) > 0.9


def test_score_covers_a_long_text_and_odd_ones(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "a b " * 200_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    scores = score_quality(df, ByteNetwork()).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    empty = spark.createDataFrame([], "doc_id long, text string")
    network = fit_quality(df, spark.createDataFrame([], "doc_id long, quality int"))
    assert score_quality(empty, network).collect() == []
    assert {r.score for r in score_quality(df, network).collect()} == {0.5}
