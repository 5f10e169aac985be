"""Text scores: counts and base score against plain Python, and the model against the base."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quoteflow.llm import language_model
from tests.llm.rows import ODD_TEXTS, text


def words(value):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or "")) + [None]


@pytest.mark.parametrize("frequent", [1 << 20, 40])
def test_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "PAIRS", 2 * frequent)
    rng = random.Random(3)
    tongues = [[text(rng, 1).strip(",.") + end for _ in range(150)] for end in ("la", "os", "en")]
    texts = list(ODD_TEXTS) + ["A a I i USA usa Usa uSA", "a A", "USA i"] + [" ".join(rng.choices(tongues[i % 3], k=rng.choice((5, 80)))) + f" only{i}" for i in range(600)]
    rows = [(i, t, "own", i) for i, t in enumerate(texts)] + [(None, "two words", None, None)]
    out = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, score string, _row long"), F.col("doc_id") % 7 != 2).collect()
    assert len(out) == len(rows)
    counts = Counter(w for i, t, *_ in rows if i is not None and i % 7 != 2 for w in words(t))
    n, v = sum(counts.values()), len(counts)
    held = [0.0, 0.0]
    for r in out:
        mine = words("two words" if r.doc_id is None else texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(w in counts for w in mine), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in mine), rel_tol=1e-9)
        assert r.score < 0
        if r.doc_id is not None and r.doc_id % 7 == 2:
            held[0] += r.base_score
            held[1] += r.score
    assert held[1] > held[0] * 0.95


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_texts(empty, F.lit(True)).collect() == []
    alone = language_model.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(False)).first()
    assert (alone.n_known, alone.train_tokens, alone.base_score) == (0, 0, 0.0)


def test_class_chances_add_up_to_one():
    import numpy as np
    weights = np.random.default_rng(1).normal(size=(language_model.FEATURES * language_model.BUCKETS, language_model.CLASSES)).astype(np.float32)
    rows = np.random.default_rng(2).integers(0, len(weights), (language_model.FEATURES, 50))
    assert np.allclose(language_model.class_chances(weights, rows, np.zeros(language_model.CLASSES, np.float32)).sum(1), 1, atol=1e-5)


def test_the_third_word_back_counts():
    import numpy as np
    import pyarrow as pa
    from quoteflow.llm.hashing import text_slices
    rows = []
    for value in ("one two three four", "other two three four"):
        _, data, offsets = next(text_slices(pa.array([value])))
        rows.append(language_model._features(*language_model.tokens(data, offsets))[:, 3])
    assert np.count_nonzero(rows[0] != rows[1]) == 1


def test_pairs_and_what_they_leave_add_up():
    import numpy as np
    rng = np.random.default_rng(4)
    words = np.concatenate([[language_model._END], rng.integers(1 << 40, 1 << 62, 30).astype(np.uint64)])
    stream = words[rng.integers(0, len(words), 5000) % rng.integers(1, len(words) + 1, 5000)]
    known, counts = np.unique(stream, return_counts=True)
    pairs, n = np.unique(language_model.pairs_of(stream), return_counts=True)
    stranger = np.array([12345 << 32 | 5], np.uint64)
    kept, shares, left = language_model.pair_shares(np.append(pairs[::-1], stranger), np.append(n[::-1], 9), known, counts)
    assert (kept == pairs).all()
    for word, rest in zip(known, left):
        mine = kept >> np.uint64(32) == word >> np.uint64(32)
        assert 0 < rest < 1 and abs(shares[mine].sum() + rest - 1) < 0.01


def test_a_frequent_pair_beats_its_words_alone(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.sample(["salt pepper", "north south", "left right", "cup saucer"], 4)) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate([*texts, "salt pepper", "salt south"])]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 300).where("doc_id >= 300").orderBy("doc_id").collect()
    assert got[0].score > got[1].score + 1


def test_rare_pairs_count_as_if_they_were_frequent(spark, monkeypatch):
    rng = random.Random(12)
    stock = [text(rng, 3) for _ in range(60)]
    rows = [(i, " ".join(rng.choices(stock, k=rng.choice((1, 4, 20)))) + rng.choice(("", f" only{i}"))) for i in range(200)]
    scores = {}
    for frequent, pairs in ((1 << 20, 1 << 21), (1 << 20, 30), (40, 1 << 21), (40, 30)):
        monkeypatch.setattr(language_model, "FREQUENT", frequent)
        monkeypatch.setattr(language_model, "PAIRS", pairs)
        out = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), F.col("doc_id") % 7 != 2)
        scores[frequent, pairs] = [r.score for r in out.orderBy("doc_id").collect()]
    want = scores.pop((1 << 20, 1 << 21))
    for got in scores.values():
        assert got == pytest.approx(want, rel=1e-5)
