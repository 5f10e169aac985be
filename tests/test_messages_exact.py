"""Message-log queries against plain-Python readings of the same rows."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from quoteflow import catalog
from quoteflow.operators import messages as ms
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_messages(spark, folder):
    root = data_dir(folder)
    want = {seq: (t, brute.reason(k, v)) for seq, t, k, v, _ in brute.messages(root)}
    got = {r.seq: (r.topic, r.reject_reason) for r in catalog.validate_messages(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_messages(spark, folder):
    root = data_dir(folder)
    want = {}
    for seq, t, k, v, _ in brute.messages(root):
        if k is not None and v is not None:
            names, values, fields, symbol = brute.decode(k, v)
            want[seq] = (symbol, fields, len(names), len(values))
    got = {r.seq: (r.symbol, dict(r.fields), r.n_names, r.n_values)
           for r in catalog.decode_messages(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_project_ticks_takes_first_of_repeated_names(spark, folder):
    root = data_dir(folder)

    def first(r, name):
        return r["values"][r["names"].index(name)] if name in r["names"] else None

    want = {r["seq"]: (r["symbol"], first(r, "regularMarketPreviousClose"), first(r, "regularMarketOpen"),
                       first(r, "regularMarketPrice")) for r in brute.accepted(root)}
    got = {r.seq: (r.symbol, r.closed, r.open, r.market) for r in catalog.project_ticks(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_record_ids(spark, folder):
    root = data_dir(folder)
    want = {}
    for r in brute.accepted(root):
        ts = r["ts"]
        frac = f"{ts.microsecond // 1000:03d}".rstrip("0") or "0"
        want[r["seq"]] = r["symbol"] + ts.strftime("%Y-%m-%d %H:%M:%S") + "." + frac
    got = {r.seq: r.record_id for r in catalog.history_record_ids(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_quotes(spark, folder):
    root = data_dir(folder)
    want = brute.latest(brute.accepted(root))
    got = {(r.symbol, r.field): (r.value, r.seq) for r in catalog.latest_quotes(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_live_keeps_unnamed_fields(spark, folder):
    import duckdb
    root = data_dir(folder)
    prior = duckdb.sql(f"SELECT symbol, fields FROM '{root}/live_quotes.parquet'").fetchall()
    want = {}
    for symbol, fields in prior:
        for f, v in fields.items():
            if f != "symbol":
                want[(symbol, f)] = v
    for k, (v, _) in brute.latest(brute.accepted(root)).items():
        want[k] = v
    got = {(r.symbol, r.field): r.value for r in catalog.upsert_live(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_append_history(spark, folder):
    root = data_dir(folder)
    want = {}
    for r in brute.accepted(root):
        e = brute.epoch_or_none(r["fields"].get("regularMarketTime"))
        want[r["seq"]] = (r["symbol"], r["fields"], e)
    got = {r.seq: (r.symbol, dict(r.fields), r.quote_epoch) for r in catalog.append_history(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_summary_shares(spark, folder):
    root = data_dir(folder)
    counts = collections.Counter()
    for seq, t, k, v, ts in brute.messages(root):
        counts[(t, ts.date(), brute.reason(k, v) or "accepted")] += 1
    got = {(r.topic, r.ingest_date, r.reject_reason): r.n_messages for r in catalog.reject_summary(spark, root).collect()}
    assert got == dict(counts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_messages(spark, folder):
    root = data_dir(folder)
    want = set()
    for r in brute.accepted(root):
        e = brute.epoch_or_none(r["fields"].get("regularMarketTime"))
        if e is not None and brute.epoch_seconds(r["ts"]) - e > 60:
            want.add(r["seq"])
    got = {r.seq for r in catalog.late_messages(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_field_fill_rates(spark, folder):
    root = data_dir(folder)
    recs = brute.accepted(root, None)
    n = collections.Counter(r["topic"] for r in recs)
    present, empty, padded = collections.Counter(), collections.Counter(), collections.Counter()
    for r in recs:
        for f, v in r["fields"].items():
            present[(r["topic"], f)] += 1
            empty[(r["topic"], f)] += v == ""
            padded[(r["topic"], f)] += v != "" and v != v.strip(" ")
    got = {(r.topic, r.field): (r.n_messages, r.n_present, r.n_empty, r.n_blank_padded)
           for r in catalog.field_fill_rates(spark, root).collect()}
    assert got == {k: (n[k[0]], present[k], empty[k], padded[k]) for k in present}


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_symbols_daily_within_error(spark, folder):
    root = data_dir(folder)
    exact = collections.defaultdict(set)
    counts = collections.Counter()
    for r in brute.accepted(root, None):
        exact[(r["topic"], r["ts"].date())].add(r["symbol"])
        counts[(r["topic"], r["ts"].date())] += 1
    rows = catalog.distinct_symbols_daily(spark, root).collect()
    assert {(r.topic, r.ingest_date): r.n_messages for r in rows} == dict(counts)
    for r in rows:
        true = len(exact[(r.topic, r.ingest_date)])
        assert r.approx_symbols >= 1 and abs(r.approx_symbols - true) <= max(1, 0.05 * true)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_lag_quantiles_ranks(spark, folder):
    root = data_dir(folder)
    lags = collections.defaultdict(list)
    for r in brute.accepted(root, None):
        e = brute.epoch_or_none(r["fields"].get("regularMarketTime"))
        if e is not None:
            lags[(r["topic"], r["ts"].date())].append(brute.epoch_seconds(r["ts"]) - e)
    for r in catalog.ingest_lag_quantiles(spark, root).collect():
        xs = sorted(lags[(r.topic, r.ingest_date)])
        assert r.n_messages == len(xs)
        assert abs(r.max_lag_s - xs[-1]) < 1e-6
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < v - 1e-9)
            hi = sum(1 for x in xs if x <= v + 1e-9)
            target = q * len(xs)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_double_publish_check(spark, folder):
    root = data_dir(folder)
    live = sorted((m for m in brute.messages(root) if m[1] == "live-quotes" and m[2] is not None
                   and m[3] is not None), key=lambda m: m[0])
    want = {}
    for a, b in zip(live, live[1:]):
        if a[2] == b[2] and a[3] == b[3]:
            _, _, fields, symbol = brute.decode(a[2], a[3])
            want[a[0]] = (b[0], symbol, fields.get("marketState"))
    got = {r.first_seq: (r.second_seq, r.symbol, r.market_state)
           for r in catalog.double_publish_check(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_eod_closes(spark, folder):
    root = data_dir(folder)
    want = {r["seq"]: (r["symbol"], r["fields"].get("marketState"),
                       brute.epoch_or_none(r["fields"].get("regularMarketTime")),
                       r["fields"].get("regularMarketPrice")) for r in brute.accepted(root, "eod-quotes")}
    got = {r.seq: (r.symbol, r.market_state, r.quote_epoch, r.price) for r in catalog.eod_closes(spark, root).collect()}
    assert got == want


def test_control_characters_stay_in_their_value(spark):
    # Made-up values: an unescaped quote makes the message take the slow way, where cuts are marked.
    for odd in ("\u0001", "\u0001\u0002", "\u0001\u0003", "\u0001\u0002\u0003", "\u0001\u0001\u0003\u0002"):
        value = f'"a{odd}b","say "x" {odd}","{odd}"'
        got = spark.createDataFrame([(value,)], "v string").select(ms.split_values(F.col("v"))).first()[0]
        assert got == [f"a{odd}b", f'say "x" {odd}', odd]
