"""Past boards, the symbol directory and history repair against plain loops and the batch tables."""

import random

import pytest
from pyspark.sql import functions as F
from quoteflow.operators import messages as ms
from quoteflow.operators import past
from quoteflow.operators.views import live_view


def _rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def _message(seq, symbol, **fields):
    names = ["symbol", *fields]
    return seq, "live-quotes", ",".join(names), ",".join(f'"{v}"' for v in (symbol, *fields.values()))


def _log(spark, rows):
    return spark.createDataFrame(rows, "seq long, topic string, msg_key string, msg_value string").withColumn(
        "ingest_ts", F.timestamp_add("SECOND", "seq", F.lit("2026-03-02 10:00:00").cast("timestamp_ntz")))


@pytest.mark.parametrize("chunk", [1 << 18, 5])
def test_symbol_master_equals_a_plain_loop(spark, monkeypatch, chunk):
    monkeypatch.setattr(past, "SEQ_CHUNK", chunk)
    rng = random.Random(chunk)
    rows, want = [], {}
    for seq in range(1, 200):
        symbol = rng.choice(["HOT", "HOT", "HOT", "ab"])
        said = {f: rng.choice(["", "x", "x", "x", "X", "x "]) for f in ("shortName", "currency", "exchange", "quoteType") if rng.random() < 0.3}
        rows.append(_message(seq, symbol, **said))
        versions = want.setdefault(symbol, [])
        known = dict(versions[-1][0]) if versions else {}
        news = {f: v for f, v in said.items() if v}
        if not versions or any(f in known and known[f] != v for f, v in news.items()):
            versions.append([{**known, **news}, seq])
        else:
            versions[-1][0].update(news)
    got = {(r.symbol, r.version): (r.name, r.currency, r.exchange, r.quote_type, r.valid_from, r.valid_to)
           for r in past.symbol_master(past.directory_writes(ms.accepted_messages(_log(spark, rows + rows[:9]), dedupe=False))).collect()}
    times = {r.seq: r.ingest_ts for r in _log(spark, rows).collect()}
    assert len(got) == sum(map(len, want.values())) > 20
    for symbol, versions in want.items():
        for i, (known, seq) in enumerate(versions):
            end = times[versions[i + 1][1]] if i + 1 < len(versions) else None
            assert got[symbol, i + 1] == (*[known.get(f) for f in ("shortName", "currency", "exchange", "quoteType")], times[seq], end)
