"""Runs against a search that tries every period at every place."""

import random
import re

from quoteflow.llm.periodic_runs import find_runs, run_digests
from tests.llm.rows import ODD_TEXTS, text


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((*key, period) for key, period in found.items())


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(4)
    texts = [*ODD_TEXTS, "a a a a a", "a a a a a a", "A a A a A a A a", "ab " * 3000, *[text(rng, 40)] * 2]
    for _ in range(250):
        words = [rng.choice("abcd") for _ in range(rng.randint(1, 50))]
        texts.append(" ".join(words * rng.randint(1, 8) + [rng.choice("ab") for _ in range(rng.randint(0, 15))]))
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "b b b b b b b", 2)], "doc_id long, text string, runs int")
    rows = find_runs(df).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "b b b b b b b" if r.doc_id is None else texts[r.doc_id] or "")
        want = plain_runs(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [(x.start, x.length, x.period) for x in r.runs] == want, words
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone) and r.n_words == len(words)


def test_longest_run_and_empty_table(spark):
    df = spark.createDataFrame([(1, "x x x x x x y z z z z z z"), (2, "no run")], "doc_id long, text string")
    one, none = run_digests(find_runs(df)).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 0, 6, 1, 6000) and one.collapsed == "x y z"
    assert (none.n_runs, none.start, none.length, none.exponent_milli) == (0, None, None, None) and none.runs_sha256 is not None
    assert run_digests(find_runs(df.limit(0))).collect() == []
