"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

from quoteflow.llm import lexical_search
from tests.llm.rows import ODD_TEXTS, text


def terms(value: str | None) -> Counter:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def plain_search(docs: list[tuple], queries: list[tuple], limit: int) -> list[tuple]:
    counts = [(doc_id, terms(t)) for doc_id, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders, out = Counter(w for _, c in counts for w in c), []
    for item, query in queries:
        scores = []
        for doc_id, c in counts:
            norm = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * norm))
                        for w, times in terms(query).items() if c[w])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(out)


def test_best_documents(spark, monkeypatch):
    rng = random.Random(8)
    docs = [(i, text(rng, rng.choice((2, 30, 300)))) for i in range(400)]
    docs += [(1000 - i, docs[3][1]) for i in range(60)] + [(2000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, docs[5][1])]
    queries = [(i, text(rng, 12)) for i in range(20)] + [(50, docs[3][1]), (51, None), (52, "unheard"), (53, "ONE one σας.日本語")]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, rank int")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    want = plain_search(docs, queries, 20)
    assert sorted(map(tuple, lexical_search.search(df, asked).collect())) == want
    # The same in many small grids and several parts of the query set.
    monkeypatch.setattr(lexical_search, "GRID_DOCUMENTS", 16)
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 800)
    assert sorted(map(tuple, lexical_search.search(df, asked).collect())) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), queries).collect() == []
    assert lexical_search.search(docs, queries.limit(0)).collect() == []
    assert [r.doc_id for r in lexical_search.search(docs, queries).collect()] == [1]
