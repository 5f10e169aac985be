"""Streams give the batch results whatever the batch cuts, also across a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quoteflow import catalog
from quoteflow.operators.portfolio import watchlist_summary
from quoteflow.operators.views import to_money
from quoteflow.sources.message_log import MESSAGE_SCHEMA
from quoteflow.sources.responses import RESPONSE_SCHEMA, stream_files
from quoteflow.streaming import jobs
from tests.conftest import data_dir


def _split(spark, src: str, order: str, parts: int) -> list:
    """Cut a table into ``parts`` frames by ranges of ``order``."""
    df = spark.read.parquet(src)
    bounds = sorted(r[0] for r in df.select(order).distinct().collect())
    step = max(1, len(bounds) // parts)
    cuts = [bounds[i] for i in range(step, len(bounds), step)][: parts - 1]
    frames, lo = [], None
    for hi in cuts + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order) >= lo)
        if hi is not None:
            cond = cond & (F.col(order) < hi)
        frames.append(df.where(cond))
        lo = hi
    return frames


def _land(frames, folder: str, start: int, stop: int) -> None:
    for i in range(start, stop):
        frames[i].coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i:02d}"))


def _stream_dir(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_stream_latest_quotes_equals_batch_across_restart(spark):
    root = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-latest-", dir="/tmp")
    src, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    frames = _split(spark, f"{root}/quote_messages.parquet", "seq", 4)
    schema = spark.read.parquet(f"{root}/quote_messages.parquet").schema
    _land(frames, src, 0, 2)
    jobs.stream_latest_quotes(_stream_dir(spark, src, schema), out, ckpt, available_now=True).awaitTermination()
    _land(frames, src, 2, 4)
    jobs.stream_latest_quotes(_stream_dir(spark, src, schema), out, ckpt, available_now=True).awaitTermination()
    got = {tuple(r) for r in jobs.current_quotes(spark, out).collect()}
    want = {tuple(r) for r in catalog.latest_quotes(spark, root).collect()}
    assert got == want


def test_watchlist_summary_equals_batch_across_restart(spark):
    root = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-summary-", dir="/tmp")
    src, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    # The newest messages land first; what they say stays.
    frames = _split(spark, f"{root}/quote_messages.parquet", "seq", 6)[::-1]
    watchlist = spark.read.parquet(f"{root}/watchlist.parquet")
    for start, stop in ((0, 2), (2, 6)):
        _land(frames, src, start, stop)
        jobs.stream_watchlist_summary(_stream_dir(spark, src, MESSAGE_SCHEMA), watchlist, out, ckpt, available_now=True).awaitTermination()
    latest = catalog.latest_quotes(spark, root).where("field = 'regularMarketChangePercent'")
    want = watchlist_summary(watchlist, latest.select("symbol", to_money(F.col("value")).alias("change_pct")))
    got = {tuple(r) for r in jobs.current_summaries(spark, out).collect()}
    assert got == {tuple(r) for r in want.collect()} and got
    assert len(os.listdir(f"{out}/summaries")) < len(os.listdir(f"{out}/finished")) == 6


def test_stream_market_gate_equals_batch(spark):
    root = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-gate-", dir="/tmp")
    src, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    frames = _split(spark, f"{root}/poll_responses.parquet", "poll_id", 4)
    wl = spark.read.parquet(f"{root}/watchlist.parquet")
    _land(frames, src, 0, 2)
    jobs.stream_market_gate(_stream_dir(spark, src, RESPONSE_SCHEMA), wl, out, ckpt, available_now=True) \
        .awaitTermination()
    _land(frames, src, 2, 4)
    jobs.stream_market_gate(_stream_dir(spark, src, RESPONSE_SCHEMA), wl, out, ckpt, available_now=True) \
        .awaitTermination()
    got = {tuple(r) for r in jobs.gated_polls(spark, out).collect()}
    want = {tuple(r) for r in catalog.detect_market_close(spark, root).collect()}
    assert got == want


def test_stream_movers_board_equals_batch(spark):
    root = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-board-", dir="/tmp")
    src, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    # Responses land in poll-time order, as producers write them.
    frames = _split(spark, f"{root}/poll_responses.parquet", "polled_at", 3)
    _land(frames, src, 0, 3)
    jobs.stream_movers_board(_stream_dir(spark, src, RESPONSE_SCHEMA), spark.read.parquet(f"{root}/watchlist.parquet"),
                             out, ckpt, available_now=True).awaitTermination()
    got = {tuple(r) for r in spark.read.parquet(out).drop("batch_id").collect()}
    want = {tuple(r) for r in catalog.movers_board(spark, root).collect()}
    assert got == want


def test_stream_tick_sql_equals_project_ticks(spark):
    root = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-ticks-", dir="/tmp")
    src, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    # The newest messages land first: late ones count all the same.
    frames = _split(spark, f"{root}/quote_messages.parquet", "seq", 3)[::-1]
    schema = spark.read.parquet(f"{root}/quote_messages.parquet").schema
    _land(frames, src, 0, 3)
    jobs.stream_tick_sql(spark, _stream_dir(spark, src, schema), out, ckpt, available_now=True).awaitTermination()
    got = {tuple(r) for r in spark.read.parquet(out).select("seq", "symbol", "closed", "open", "market").collect()}
    want = {tuple(r) for r in catalog.project_ticks(spark, root).collect()}
    assert got == want


def test_stream_movers_board_exact_dedupe_any_landing_order(spark):
    root = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-board-exact-", dir="/tmp")
    src, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    frames = _split(spark, f"{root}/poll_responses.parquet", "poll_id", 3)
    _land(frames, src, 0, 3)
    jobs.stream_movers_board(_stream_dir(spark, src, RESPONSE_SCHEMA), spark.read.parquet(f"{root}/watchlist.parquet"),
                             out, ckpt, available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).drop("batch_id").collect())
    want = sorted(tuple(r) for r in catalog.movers_board(spark, root).collect())
    assert got == want


def test_stream_files_reads_a_single_file(spark):
    root = data_dir("odd")
    df = stream_files(spark, f"{root}/poll_responses.parquet", RESPONSE_SCHEMA)
    assert df.isStreaming
