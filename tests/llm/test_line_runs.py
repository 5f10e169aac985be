"""Removed lines against a plain search for repeated runs."""

import random

from quoteflow.llm.line_runs import drop_repeated_passages, drop_repeated_runs
from tests.llm.rows import ODD_TEXTS, text


def plain(rows, least):
    """Every run of lines with enough words that stands at an earlier place too."""
    docs = [(i, [(k, line) for k, line in enumerate(t.split("\n")) if line.split()]) for i, t in sorted(rows) if t is not None]
    gone, seen = {i: set() for i, _ in docs}, set()
    for i, lines in docs:
        for a in range(len(lines)):
            words = 0
            for b in range(a, len(lines)):
                words += len(lines[b][1].split())
                run = tuple(line for _, line in lines[a:b + 1])
                if words >= least:
                    if run in seen:
                        gone[i].update(k for k, _ in lines[a:b + 1])
                    seen.add(run)
    return {i: None if t is None else "\n".join(line for k, line in enumerate(t.split("\n")) if k not in gone[i]) for i, t in rows}


def test_same_lines_go_as_in_a_plain_search(spark):
    rng = random.Random(11)
    stock = [text(rng, rng.choice((1, 2, 3, 5, 12))) for _ in range(25)]
    passages = [[rng.choice(stock) for _ in range(rng.choice((1, 2, 4, 9)))] for _ in range(12)]
    rows = []
    for i in range(120):
        lines = []
        for _ in range(rng.randrange(6)):
            lines += rng.choice(passages) if rng.random() < 0.6 else [text(rng, rng.choice((1, 4, 9))), ""]
        rows.append((i * 7, "\n".join(lines)))
    for least in (5, 12):
        out = drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"), min_words=least).collect()
        want = plain(rows, least)
        assert {r.doc_id: r.text for r in out} == want
        assert any(r.removed_lines for r in out)


def test_odd_rows_and_clashing_columns(spark):
    long = text(random.Random(1), 60)
    rows = [(i, t, 1, "own") for i, t in enumerate(ODD_TEXTS)] + [(None, long, 2, None), (50, long, 2, "b"), (50, long, 2, "b"), (60, long, 2, "c")]
    out = drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, removed_lines long, gone string")).collect()
    assert len(out) == len(rows)
    by = {(r.doc_id, r.gone): r.text for r in out}
    assert [by[i, "own"] for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert by[50, "b"] == long and by[60, "c"] == "" and by[None, None] == ""
    assert drop_repeated_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_words_are_parted_by_any_white_space(spark):
    for space in "\t\x0b\x0c\r":
        line = text(random.Random(4), 60).replace(" ", space)
        rows = [(1, f"one\n{line}"), (2, f"two\n{line}")]
        out = drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r.doc_id: r.text for r in out} == {1: rows[0][1], 2: "two"}


def test_passages_inside_lines_go_as_in_a_plain_search(spark):
    rng, least = random.Random(5), 10
    stock = [text(rng, n).split(" ") for n in (9, 10, 11, 14, 30)] + [["same"] * 25]
    rows = []
    for i in range(60):
        words = []
        for _ in range(rng.randrange(4)):
            words += text(rng, rng.choice((1, 7, 20))).split(" ") + rng.choice(stock)
        rows.append((i, "".join(w + rng.choice("    \n") for w in words)))
    # What the line search leaves, less every later copy of a run of words.
    lines, seen, want = plain(rows, least), {}, {}
    for i, t in sorted(lines.items()):
        words, gone = t.split(), set()
        for a in range(len(words) - least + 1):
            doc, first = seen.setdefault(tuple(words[a:a + least]), (i, a))
            if doc != i or a >= first + least:
                gone.update(range(a, a + least))
        want[i] = [w for k, w in enumerate(words) if k not in gone], len(gone)
    out = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), min_words=least).collect()
    assert {r.doc_id: (r.text.split(), r.removed_words) for r in out} == want
    assert sum(r.removed_words > 0 for r in out) > 20


def test_text_around_a_passage_stays_as_it_was(spark):
    passage = text(random.Random(6), 55)
    rows = [(1, f"One {passage} two."), (2, f"  Three\tfour {passage}\nfive  six\n"), (3, None), (4, "")]
    out = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == {1: rows[0][1], 2: "  Three\tfour \nfive  six\n", 3: None, 4: ""}
