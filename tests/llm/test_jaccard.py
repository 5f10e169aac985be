"""Linked documents against a comparison of all pairs."""

import random

import numpy as np
import pytest

from quoteflow.llm import jaccard
from tests.llm.rows import ODD_TEXTS, edited, shingles, text

SCHEMA = "doc_id long, text string, n_shingles string"


def groups(rows):
    """Smallest id reachable by links, from every pair."""
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    best = {}
    for r, (i, _) in zip(root, rows):
        best[r] = min(best.get(r, i), i)
    return {i: (len(s), best[r]) for (i, _), s, r in zip(rows, sets, root)}


def found(spark, rows, **options):
    out = jaccard.similar_documents(spark.createDataFrame([(i, t, "own") for i, t in rows], SCHEMA), **options).collect()
    assert len(out) == len(rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in out}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(7)
    texts = list(ODD_TEXTS)
    hub = text(rng, 90)
    texts += [edited(rng, hub, rng.choice((0.01, 0.02, 0.03, 0.04))) for _ in range(120)] + [hub] * 20
    for _ in range(25):
        chain = text(rng, rng.choice((6, 30, 200)))
        for _ in range(5):
            texts.append(chain)
            chain = edited(rng, chain, 0.02)
    passage = text(rng, 60)
    texts += [passage + " " + text(rng, rng.choice((5, 12, 40))) for _ in range(40)]
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


def test_links_equal_all_pairs(spark, corpus):
    assert found(spark, corpus) == groups(corpus)


def test_links_do_not_depend_on_block_size(spark, corpus, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 1500)
    assert found(spark, corpus) == groups(corpus)


def test_bound_is_exact():
    # 8 of 10 shingles shared links, 7 of 9 does not.
    sets = [np.arange(9, dtype=np.uint64), np.arange(1, 10, dtype=np.uint64), np.arange(2, 10, dtype=np.uint64) + np.uint64(100)]
    assert len(jaccard.block_links(sets, np.zeros(3, int), True, 80)) == 1
    assert not jaccard.block_links([np.arange(8, dtype=np.uint64), np.arange(1, 9, dtype=np.uint64)], np.zeros(2, int), True, 80)


def test_outlines_allow_every_link():
    rng = np.random.default_rng(3)
    pool = np.unique(rng.integers(0, 1 << 63, 4000, np.uint64) * np.uint64(2))
    sets = [np.sort(rng.choice(pool[:n + n // 8], n, replace=False)) for n in (6, 30, 31, 33, 240, 250, 260, 900, 1000, 1100) for _ in range(3)]
    def close(a, b):
        both = len(np.intersect1d(a, b))
        return 100 * both >= 80 * (len(a) + len(b) - both)
    sizes, outlines = np.array([len(s) for s in sets]), [jaccard.outline(s) for s in sets]
    for i in range(len(sets)):
        for j in range(i):
            pair = [i, j]
            if close(sets[i], sets[j]):
                for side, within in ((np.zeros(2, int), True), (np.arange(2), False)):
                    assert jaccard.outline_links(sizes[pair], [outlines[k] for k in pair], side, within, 80)


def test_one_document_of_each_group_stays(spark, corpus):
    docs = spark.createDataFrame([(i, t, "own") for i, t in corpus], SCHEMA)
    kept = {r.doc_id for r in jaccard.keep_one_per_group(docs).collect()}
    assert kept == {first for _, first in groups(corpus).values()}


def test_repeated_rows_and_null_ids(spark):
    rows = [(5, "a b c d e f", None)] * 3 + [(None, "a b c d e f", None), (None, None, None), (None, None, None), (7, "", None)]
    out = jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in out} == {(5, 2, 5), (None, 2, 5), (None, 0, None), (7, 0, 7)}
    kept = jaccard.keep_one_per_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(tuple(r)) for r in kept) == sorted(map(str, [rows[0], rows[4], rows[5], rows[6]]))


def test_empty_table(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_common_shingle_is_not_gathered_in_one_task(spark):
    posts = spark.createDataFrame([(1, i) for i in range(5, 40)] + [(2, 7), (2, 3), (3, 1), (3, 1)], "shingle long, set_id long")
    hubs = jaccard.hubs_of(posts)
    assert sorted(map(tuple, hubs.collect())) == [(3, 3), (3, 7)] + [(5, i) for i in range(5, 40)]
    assert "Window" not in hubs._jdf.queryExecution().executedPlan().toString()
