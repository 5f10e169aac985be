"""Operators on small hand-built rows, including the odd cases of the wire format."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteflow.functions.fields import FEED_FIELDS, fmt2
from quoteflow.operators import feed as fd
from quoteflow.operators import messages as ms
from quoteflow.operators import views as vw
from quoteflow.plans import polling as pl
from quoteflow.sources import responses as rs

T0 = dt.datetime(2026, 3, 2, 15, 0, 0)


def _messages(spark, rows):
    return spark.createDataFrame(
        [(i + 1, "live-quotes", k, v, T0) for i, (k, v) in enumerate(rows)],
        "seq long, topic string, msg_key string, msg_value string, ingest_ts timestamp_ntz")


def test_decode_odd_messages(spark):
    rows = [
        ("symbol,regularMarketPrice", '"QVX","12.5"'),
        ("symbol,regularMarketPrice", '"QVX",12.5'),               # number sent without quotes
        ("symbol,bid,bid", '"QVX","1","2"'),                      # repeated name: last value stored
        ("symbol,shortName,currency", '"QVX","Say "hi, Inc.","USD"'),  # one unescaped quote merges fields
        ("symbol,currency", '"QVX","USD","extra"'),               # extra trailing value
        ("symbol,currency", '"QVX"'),                             # one value fewer than names
        ("currency", '"USD"'),                                    # no symbol in the header
        ("symbol,currency", '"","USD"'),                          # empty symbol
        (None, '"QVX"'),
        ("symbol", None),
        ("symbol,a,b", '"QVX","x,y",""'),                          # comma inside quotes, trailing empty
    ]
    out = {r.seq: r for r in ms.validate_messages(_messages(spark, rows)).collect()}
    assert dict(out[1].fields) == {"symbol": "QVX", "regularMarketPrice": "12.5"}
    assert dict(out[2].fields)["regularMarketPrice"] == "12.5"
    assert dict(out[3].fields)["bid"] == "2" and out[3].n_names == 3
    assert out[4].reject_reason == "too_few_values"
    assert out[5].reject_reason is None and dict(out[5].fields) == {"symbol": "QVX", "currency": "USD"}
    assert [out[i].reject_reason for i in (6, 7, 8, 9, 10)] == [
        "too_few_values", "no_symbol_field", "empty_symbol", "null_key", "null_value"]
    assert dict(out[11].fields) == {"symbol": "QVX", "a": "x,y", "b": ""}
    paired = ms.validate_messages(_messages(spark, [("symbol,shortName", '"QVX","Say "hi", Inc."')])).first()
    assert paired.reject_reason is None and dict(paired.fields)["shortName"] == 'Say "hi", Inc.'  # two quotes pair up
    ticks = {r.seq: r for r in ms.project_ticks(ms.decode_messages(_messages(spark, rows))).collect()}
    assert ticks[1].market == "12.5" and ticks[1].closed is None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_characters='"', blacklist_categories=("Cs",)),
                        max_size=6), min_size=len(FEED_FIELDS), max_size=len(FEED_FIELDS)))
def test_decoding_undoes_encoding(spark_session_for_hypothesis, values):
    spark = spark_session_for_hypothesis
    fields = list(FEED_FIELDS)
    random.Random(len(values)).shuffle(fields)
    quote = dict(zip(fields, values))
    df = spark.createDataFrame([(quote,)], "quote map<string,string>")
    enc = fd.encode_messages(df, fields).select("msg_key", "msg_value")
    dec = ms.decode_messages(enc).select("fields").first().fields
    assert dict(dec) == quote


def _responses(spark, polls):
    rows = []
    for poll_id, states in polls:
        body = None if states is None else json.dumps(
            {"quoteResponse": {"result": [{"symbol": s, "marketState": st_} for s, st_ in states], "error": None}})
        rows.append((poll_id, 1, T0 + dt.timedelta(seconds=poll_id), body))
    return spark.createDataFrame(rows, rs.RESPONSE_SCHEMA)


def test_routing_table(spark):
    wl = spark.createDataFrame([(1, 0, " qvx "), (1, 1, "QMB"), (1, 2, "QVX")], "feed_id long, position int, symbol string")
    polls = [(1, [("QVX", "REGULAR"), ("QMB", "CLOSED")]),   # first quote decides: open
             (2, [("QVX", "CLOSED"), ("QMB", "REGULAR")]),   # edge
             (3, []),                                        # empty: state unchanged
             (4, None),                                      # unreadable: state unchanged
             (5, [("QVX", "CLOSED")]),                       # drop
             (6, [("ZZZ", "PRE"), ("QMB", "POST")]),         # off-list quote ignored: POST, open
             (7, [("QVX", "CLOSED")])]                       # edge again
    plan = pl.poll_to_topic(_responses(spark, polls), wl)
    actions = {r.poll_id: (r.prev_state, r.action) for r in plan["actions"].collect()}
    assert actions == {1: ("", "open"), 2: ("REGULAR", "edge"), 5: ("CLOSED", "drop"),
                       6: ("CLOSED", "open"), 7: ("POST", "edge")}
    copies = sorted((r.poll_id, r.pos, r.topic, r.copy_no) for r in plan["messages"].collect())
    assert copies == [(1, 0, "live-quotes", 1), (1, 1, "live-quotes", 1),
                      (2, 0, "eod-quotes", 1), (2, 0, "live-quotes", 1), (2, 0, "live-quotes", 2),
                      (2, 1, "eod-quotes", 1), (2, 1, "live-quotes", 1), (2, 1, "live-quotes", 2),
                      (6, 1, "live-quotes", 1),
                      (7, 0, "eod-quotes", 1), (7, 0, "live-quotes", 1), (7, 0, "live-quotes", 2)]
    single = pl.poll_to_topic(_responses(spark, polls), wl, repeat_close=False)["messages"]
    assert single.where("copy_no = 2").count() == 0


def test_gate_state_carried_between_runs(spark):
    wl = spark.createDataFrame([(1, 0, "QVX")], "feed_id long, position int, symbol string")
    polls = [(1, [("QVX", "REGULAR")]), (2, [("QVX", "CLOSED")]), (3, [("QVX", "CLOSED")]), (4, [("QVX", "PRE")])]
    whole = {tuple(r) for r in pl.poll_to_topic(_responses(spark, polls), wl)["messages"].collect()}
    first = pl.poll_to_topic(_responses(spark, polls[:2]), wl)
    carried = pl.last_gate_state(first["actions"])
    second = pl.poll_to_topic(_responses(spark, polls[2:]), wl, carried=carried)
    parts = {tuple(r) for r in first["messages"].collect()} | {tuple(r) for r in second["messages"].collect()}
    assert parts == whole


def test_two_decimal_text(spark):
    df = spark.createDataFrame([("0.4299999999999997",), ("-0.005",), ("3000000000",), ("8.46",), ("x",)], "t string")
    assert [r[0] for r in df.select(fmt2(F.col("t"))).collect()] == ["0.43", "-0.01", "3000000000.00", "8.46", None]


def test_view_rounding_modes(spark):
    live = spark.createDataFrame(
        [("A", {"regularMarketPrice": "0.1574", "regularMarketChange": "-0.1799", "regularMarketPreviousClose": "1.005",
                "regularMarketChangePercent": " 1.5", "regularMarketVolume": "3000000000", "regularMarketTime": "1612189800"}),
         ("B", {"regularMarketPrice": "2.", "regularMarketVolume": "12.7", "regularMarketTime": ""})],
        "symbol string, fields map<string,string>")
    half = {r.symbol: r for r in vw.live_view(live).collect()}
    cut = {r.symbol: r for r in vw.live_view(live, rounding="truncate").collect()}
    assert (half["A"].price, half["A"].change, half["A"].prev_close) == (Decimal("0.16"), Decimal("-0.18"), Decimal("1.01"))
    assert (cut["A"].price, cut["A"].change, cut["A"].prev_close) == (Decimal("0.15"), Decimal("-0.17"), Decimal("1.00"))
    assert half["A"].change_pct is None and half["A"].volume == 3000000000
    assert half["B"].price == Decimal("2.00") and half["B"].volume is None and half["B"].quote_ts is None
    chicago = vw.history_view(live.withColumn("record_id", F.col("symbol")), tz="America/Chicago")
    assert chicago.where("symbol = 'A'").first().quote_ts == dt.datetime(2021, 2, 1, 8, 30)


def test_record_id_fraction(spark):
    df = spark.createDataFrame([("QVX", dt.datetime(2026, 3, 2, 9, 51, 25, us)) for us in (900000, 0, 120000, 5000, 123456)],
                               "symbol string, ingest_ts timestamp_ntz")
    got = [r.record_id for r in ms.history_record_ids(df).collect()]
    assert got == ["QVX2026-03-02 09:51:25.9", "QVX2026-03-02 09:51:25.0", "QVX2026-03-02 09:51:25.12",
                   "QVX2026-03-02 09:51:25.005", "QVX2026-03-02 09:51:25.123"]


def test_poll_states_from_responses_equal_grouped_states(spark):
    from tests.conftest import data_dir
    from quoteflow import catalog
    root = data_dir("odd")
    got = {tuple(r) for r in fd.poll_states_from_responses(catalog._parsed(spark, root),
                                                          spark.read.parquet(f"{root}/watchlist.parquet")).collect()}
    want = {tuple(r) for r in catalog.poll_market_state(spark, root).collect()}
    assert got == want


_NAMES = ["symbol", "regularMarketPrice", "bid", "ask", "currency"]


def test_flatten_keeps_number_text_exactly(spark):
    # Made-up body for the test: numbers in forms Spark's JSON reader would re-print.
    body = ('{"quoteResponse":{"result":[{"symbol":"A","p":1.50,"q":0.00010,"r":1e5,"s":-0.0006,'
            '"t":true,"u":null,"v":"x\\"12, 3.0","w":12}],"error":null}}')
    df = spark.createDataFrame([(1, 1, T0, body), (2, 1, T0, '{"quoteResponse":{"result":[{"a":01}]}}')],
                               rs.RESPONSE_SCHEMA)
    parsed = {r.poll_id: r for r in rs.parse_responses(df).collect()}
    assert parsed[2].readable is False and parsed[1].n_results == 1
    quote = dict(rs.flatten_quotes(rs.parse_responses(df)).first().quote)
    assert quote == {"symbol": "A", "p": "1.50", "q": "0.00010", "r": "1e5", "s": "-0.0006", "t": "true",
                     "u": None, "v": 'x"12, 3.0', "w": "12"}


def test_drop_copies_both_ways(spark):
    from quoteflow.functions.copies import drop_copies
    rows = [(i % 7, f"v{i % 7}") for i in range(30)] + [(100 + i, "x") for i in range(5)]
    df = spark.createDataFrame(rows, "k long, v string")
    want = sorted(set(rows))
    assert sorted(tuple(r) for r in drop_copies(df, "k").collect()) == want
    assert sorted(tuple(r) for r in drop_copies(df.repartition(7), "k").collect()) == want
    unique = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert drop_copies(unique, "k").count() == 2


def test_stale_symbols_small(spark):
    from quoteflow.operators import analytics as an
    view = spark.createDataFrame(
        [("QVX", T0), ("QVX", T0 + dt.timedelta(minutes=10)), ("QMB", T0), ("QMB", None)],
        "symbol string, quote_ts timestamp_ntz")
    watchlist = spark.createDataFrame(
        [(1, 0, " qvx "), (1, 1, "QVX"), (1, 2, "QMB"), (2, 0, "NEW"), (2, 1, None)],
        "feed_id long, position int, symbol string")
    got = {(r.feed_id, r.symbol): (r.age_s, r.stale) for r in an.stale_symbols(view, watchlist, 900).collect()}
    assert got == {(1, "QVX"): (0, False), (1, "QMB"): (600, False), (2, "NEW"): (None, True)}
    later = F.lit(T0 + dt.timedelta(minutes=20)).cast("timestamp_ntz")
    got = {(r.feed_id, r.symbol): (r.age_s, r.stale) for r in an.stale_symbols(view, watchlist, 300, later).collect()}
    assert got == {(1, "QVX"): (600, True), (1, "QMB"): (1200, True), (2, "NEW"): (None, True)}
