"""Flattening, field projection and encoding against a brute-force reading of each body.

Python's json module with numbers kept as their text gives the exact body text of every
value, which is what the flattened quote map must hold.
"""

from __future__ import annotations

import json

import duckdb
import pytest

from quoteflow import catalog
from quoteflow.functions.fields import FEED_FIELDS
from tests.conftest import data_dir


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def brute_quotes(folder):
    rows = duckdb.sql(f"SELECT DISTINCT ON (poll_id) poll_id, feed_id, body "
                      f"FROM '{folder}/poll_responses.parquet'").fetchall()
    wl = duckdb.sql(f"SELECT DISTINCT feed_id, upper(trim(symbol)) FROM '{folder}/watchlist.parquet'").fetchall()
    wl = set(wl)
    out = []
    for poll_id, feed_id, body in rows:
        try:
            doc = json.loads(body, parse_float=str, parse_int=str)
            result = doc["quoteResponse"]["result"]
        except Exception:
            continue
        if not isinstance(result, list):
            continue
        for pos, q in enumerate(result):
            quote = {k: _text(v) for k, v in q.items()}
            out.append((feed_id, poll_id, pos, quote, (feed_id, quote.get("symbol")) in wl))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_quotes_keeps_body_text(spark, folder):
    root = data_dir(folder)
    want = {(p, pos): q for _, p, pos, q, _ in brute_quotes(root)}
    got = {(r.poll_id, r.pos): dict(r.quote) for r in catalog.flatten_quotes(spark, root).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if want[k] != got[k]]
    assert not bad, [(k, {f: (want[k].get(f), got[k].get(f)) for f in want[k] if want[k].get(f) != got[k].get(f)})
                     for k in bad[:3]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encode_messages_matches_brute_force(spark, folder):
    root = data_dir(folder)
    want = {}
    for _, p, pos, q, on_list in brute_quotes(root):
        if on_list:
            want[(p, pos)] = ",".join('"' + (q.get(f) or "") + '"' for f in FEED_FIELDS)
    got = {(r.poll_id, r.pos): r.msg_value for r in catalog.encode_messages(spark, root).collect()}
    assert got == want


def test_project_quote_fields_matches_brute_force(spark):
    root = data_dir("odd")
    want = set()
    for _, p, pos, q, _ in brute_quotes(root):
        for i, f in enumerate(FEED_FIELDS):
            want.add((p, pos, i + 1, f, q.get(f) or ""))
    got = {tuple(r) for r in catalog.project_quote_fields(spark, root).collect()}
    assert got == want
