"""Jobs over several runs and streams over several batches against plain readings of the log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quoteflow import catalog
from quoteflow.operators.messages import accepted_messages
from quoteflow.operators.views import to_money
from quoteflow.plans.closes import load_closes
from quoteflow.sources.message_log import MESSAGE_SCHEMA
from quoteflow.streaming import jobs
from tests.brute import accepted, epoch_or_none
from tests.conftest import data_dir


def _rows(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _cuts(spark, root: str, parts: int) -> list:
    """The message log in consecutive parts by seq."""
    log = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{root}/quote_messages.parquet")
    edges = [-1, *log.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0), float("inf")]
    return [log.where((F.col("seq") > low) & (F.col("seq") <= high)) for low, high in zip(edges, edges[1:])]


def _stream(spark, folder):
    return (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder))


def _money(spark, texts: set) -> dict:
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_money(F.col("t")).alias("m")).collect()
    return {r.t: r.m for r in rows}


def test_preview_shows_the_first_ticks_of_each_batch(spark, tmp_path):
    root, folder = data_dir("odd"), str(tmp_path / "in")
    for i, part in enumerate(_cuts(spark, root, 3)):
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
    jobs.preview_stream(_stream(spark, folder), str(tmp_path / "out"), str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    shown = {}
    for r in jobs.read_previews(spark, str(tmp_path / "out")).collect():
        shown.setdefault(r.batch_id, []).append(r.seq)
    seqs = sorted(r["seq"] for r in accepted(root))
    firsts = [[r.seq for r in part.select("seq").distinct().collect()] for part in _cuts(spark, root, 3)]
    assert sorted(map(sorted, shown.values())) == sorted([s for s in seqs if s in set(part)][:20] for part in firsts)


def test_closes_over_several_runs(spark, tmp_path):
    root = data_dir("odd")
    groups = {}
    for r in sorted(accepted(root, "eod-quotes"), key=lambda r: r["seq"]):
        text = r["fields"].get("regularMarketTime")
        if text == (text or "").strip() and epoch_or_none(text) is not None:
            utc = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(text))
            day = (utc - dt.timedelta(hours=5 if utc < dt.datetime(2026, 3, 8, 7) else 4)).date()
            fields, n = groups.get((r["symbol"], day), ({}, 0))
            groups[r["symbol"], day] = ({**fields, **r["fields"]}, n + 1)
    money = _money(spark, {f.get("regularMarketPrice") for f, _ in groups.values()} | {""})
    want = sorted(((s, d, money.get(f.get("regularMarketPrice")), epoch_or_none(f.get("regularMarketVolume")), n) for (s, d), (f, n) in groups.items()), key=repr)
    for part in _cuts(spark, root, 3):
        table = load_closes(spark, part, str(tmp_path / "closes"))
    assert want and _rows(table.select("symbol", "trade_date", "close", "volume", "n_messages")) == want
    again = load_closes(spark, catalog._messages(spark, root), str(tmp_path / "closes"))
    assert _rows(again) == _rows(table) == _rows(catalog.daily_close_table(spark, root))


def test_every_polled_quote_is_accounted_for(spark):
    root = data_dir("odd")
    fates = catalog.quote_accounting(spark, root).collect()
    assert sum(r.n_quotes for r in fates) == catalog.flatten_quotes(spark, root).count()
    published = accepted_messages(catalog.poll_to_topic(spark, root).withColumns({"seq": F.monotonically_increasing_id(), "ingest_ts": F.lit(None).cast("timestamp_ntz")}))
    assert sum(r.n_history_rows for r in fates) == published.count()
    assert sum(r.n_quotes for r in fates if r.fate != "unlisted") == catalog.filter_watchlist(spark, root).count()
    assert {"unlisted", "closed", "stored"} <= {r.fate for r in fates}
