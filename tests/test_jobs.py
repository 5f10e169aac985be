"""Writing jobs: export files, idempotent history appends and the polling job's resume."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from quoteflow import catalog
from quoteflow.plans import polling as pl
from quoteflow.sources import responses as rs
from tests.conftest import data_dir


def _log(df) -> set:
    return {tuple(r) for r in df.collect()}


def test_polling_runs_keep_one_log(spark):
    root = data_dir("odd")
    responses = rs.read_responses(spark, f"{root}/poll_responses.parquet")
    watchlist = spark.read.parquet(f"{root}/watchlist.parquet")
    whole = _log(pl.poll_to_topic(responses, watchlist)["messages"])
    out = catalog.scratch(spark, "polling_resume")
    ids = sorted(r.poll_id for r in responses.select("poll_id").distinct().collect())
    cut = ids[len(ids) // 2]
    first = _log(pl.run_polling_job(spark, responses.where(F.col("poll_id") < cut), watchlist, out))
    second = pl.run_polling_job(spark, responses, watchlist, out)
    assert _log(second.select(*pl.MESSAGE_COLUMNS)) == whole
    assert first and first < _log(second), "offsets of the first run must stay as they are"
    assert _log(pl.run_polling_job(spark, responses, watchlist, out)) == _log(second), "an idle run adds nothing"
    places, homes, feeds = {}, {}, {}
    for r in second.collect():
        places.setdefault((r.topic, r.partition), []).append(r.offset)
        homes.setdefault((r.topic, r.symbol), set()).add(r.partition)
        feeds.setdefault((r.topic, r.partition, r.feed_id), []).append((r.offset, r.poll_id, r.copy_no, r.pos))
    assert all(sorted(offsets) == list(range(len(offsets))) for offsets in places.values())
    assert all(len(partitions) == 1 for partitions in homes.values())
    for rows in feeds.values():
        assert [r[1:] for r in sorted(rows)] == sorted(r[1:] for r in rows)


# Made-up polls of one feed with a single symbol.
def _polls(spark, states: dict[int, str]):
    body = '{"quoteResponse":{"result":[{"symbol":"AB","marketState":"%s"}],"error":null}}'
    rows = [(poll, 1, body % state) for poll, state in states.items()]
    return spark.createDataFrame(rows, "poll_id long, feed_id long, body string").selectExpr(
        "poll_id", "feed_id", "timestamp_ntz'2026-03-02 10:00:00' AS polled_at", "body")


def test_late_poll_is_published_and_a_stopped_run_is_done_again(spark):
    watchlist = spark.createDataFrame([(1, 0, "ab")], "feed_id long, position int, symbol string")
    out = catalog.scratch(spark, "polling_late")
    pl.run_polling_job(spark, _polls(spark, {10: "REGULAR", 30: "CLOSED"}), watchlist, out)
    # A run that stopped before it was finished leaves rows that nobody reads.
    _polls(spark, {99: "REGULAR"}).write.parquet(f"{out}/messages/run=1/topic=live-quotes")
    log = pl.run_polling_job(spark, _polls(spark, {20: "CLOSED", 40: "CLOSED", 50: "POST"}), watchlist, out)
    got = sorted((r.poll_id, r.topic, r.copy_no) for r in log.collect())
    closing = [("eod-quotes", 1), ("live-quotes", 1), ("live-quotes", 2)]
    assert got == [(10, "live-quotes", 1), *[(20, *c) for c in closing], *[(30, *c) for c in closing], (50, "live-quotes", 1)]
