"""Ready-to-run queries over a folder of tables, one function per query.

Each function takes a SparkSession and the folder holding the five quote tables
(``poll_responses``, ``watchlist``, ``quote_messages``, ``quote_history``, ``live_quotes``,
one Parquet file or folder each) and returns a DataFrame. Parameters take the values a
dashboard or operator would use by default. Queries that write (exports, stored tables,
streams) write under the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster is shared storage, and return what they wrote as read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import analytics as an
from quoteflow.operators import board as bd
from quoteflow.operators import feed as fd
from quoteflow.operators import messages as ms
from quoteflow.operators import mixes as mx
from quoteflow.operators import monitoring as mo
from quoteflow.operators import past as ps
from quoteflow.operators import peers as pe
from quoteflow.operators import portfolio as pf
from quoteflow.operators import tables as tb
from quoteflow.operators import views as vw
from quoteflow.plans import dashboard as db
from quoteflow.plans import ingest as ig
from quoteflow.plans import polling as pl
from quoteflow.plans import repair as rp
from quoteflow.plans import whole_project as wp
from quoteflow.plans.closes import load_closes
from quoteflow.sources import message_log as ml
from quoteflow.sources import responses as rs
from quoteflow.sources.runs import RunTables
from quoteflow.sources.store import QuoteStore, compact_table, ensure_given_tables
from quoteflow.streaming import jobs as sj

LIVE_TOPIC, EOD_TOPIC = "live-quotes", "eod-quotes"
HOT_SYMBOLS = ["QVX", "QMB"]
RANGE_START, RANGE_END = "2026-03-05 13:30:00", "2026-03-20 21:00:00"
DAY_START, DAY_END = "2026-03-10 00:00:00", "2026-03-10 23:59:59"
MIRROR_TOPICS = ["live-quotes", "mirror-a", "mirror-b"]


# -- loading -------------------------------------------------------------------------------
def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a writing query.

    It lies under the session's checkpoint folder, or the warehouse folder when none is set;
    both name shared storage on a cluster.
    """
    base = (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/quoteflow_work")
    return f"{base.rstrip('/')}/quoteflow/{name}/{uuid.uuid4().hex}"


def _responses(spark, root):
    return rs.read_responses(spark, f"{root}/poll_responses.parquet")


def _parsed(spark, root):
    return rs.parse_responses(rs.distinct_polls(_responses(spark, root)))


def _quotes(spark, root):
    return rs.flatten_quotes(_parsed(spark, root))


def _kept(spark, root):
    return fd.filter_watchlist(_quotes(spark, root), table(spark, root, "watchlist"))


def _actions(spark, root):
    return fd.detect_market_close(fd.poll_market_state(_kept(spark, root)))


def _messages(spark, root):
    return spark.read.schema(ml.MESSAGE_SCHEMA).parquet(f"{root}/quote_messages.parquet")


def _validated(spark, root, topic=None, dedupe=True):
    m = _messages(spark, root)
    if topic is not None:
        m = m.where(F.col("topic") == topic)
    return ms.validate_messages(m, dedupe)


def _accepted(spark, root, topic=LIVE_TOPIC, dedupe=True):
    return ms.accepted(_validated(spark, root, topic, dedupe))


def _last_writes(spark, root):
    """Accepted live messages with repeated landings kept: per-field last writes ignore copies."""
    return _accepted(spark, root, LIVE_TOPIC, dedupe=False)


def _live(spark, root):
    return table(spark, root, "live_quotes")


def _history(spark, root):
    return table(spark, root, "quote_history")


def _live_view(spark, root):
    return vw.live_view(_live(spark, root))


def _history_view(spark, root):
    return vw.history_view(_history(spark, root))


# -- feed ----------------------------------------------------------------------------------
def _keep_unreadable_aside(spark, parsed, name):
    rs.unreadable_responses(parsed).write.mode("overwrite").parquet(scratch(spark, f"{name}_unreadable"))


def read_responses(spark, root):
    parsed = _parsed(spark, root)
    _keep_unreadable_aside(spark, parsed, "read_responses")
    return parsed.select("poll_id", "feed_id", "polled_at", "body", "readable", "n_results")


def flatten_quotes(spark, root):
    parsed = _parsed(spark, root)
    _keep_unreadable_aside(spark, parsed, "flatten_quotes")
    return rs.flatten_quotes(parsed)


def project_quote_fields(spark, root):
    return fd.project_fields(_quotes(spark, root)).select("poll_id", "pos", "field_no", "field", "value")


def filter_watchlist(spark, root):
    return _kept(spark, root).select("feed_id", "poll_id", "pos", "symbol")


def poll_market_state(spark, root):
    return fd.poll_market_state(_kept(spark, root))


def detect_market_close(spark, root):
    return _actions(spark, root)


def route_quotes(spark, root):
    kept = _kept(spark, root)
    actions = fd.detect_market_close(fd.poll_market_state(kept))
    return fd.route_quotes(kept, actions, [LIVE_TOPIC], [EOD_TOPIC]).select(
        "feed_id", "poll_id", "pos", "symbol", "topic", "copy_no")


def fan_out_topics(spark, root):
    m = ms.distinct_messages(_messages(spark, root).where(F.col("topic") == LIVE_TOPIC))
    return fd.fan_out_topics(m, MIRROR_TOPICS).select("seq", "topic", "msg_key", "msg_value")


def encode_messages(spark, root):
    return fd.encode_messages(_kept(spark, root)).select("poll_id", "pos", "symbol", "msg_key", "msg_value")


def _ranked(spark, root):
    return bd.ranked_quotes(_parsed(spark, root), table(spark, root, "watchlist"))


def rank_movers(spark, root):
    return _ranked(spark, root).select("poll_id", "pos", "symbol", "change_pct", "rank")


def display_names(spark, root):
    return bd.display_names(_kept(spark, root)).select("poll_id", "pos", "short_name", "long_name")


def price_direction(spark, root):
    return bd.price_direction(_kept(spark, root)).select("poll_id", "pos", "symbol", "change", "direction", "arrow")


def at_day_extreme(spark, root):
    return bd.at_day_extreme(_kept(spark, root)).select(
        "poll_id", "pos", "symbol", "price", "day_high", "day_low", "at_extreme")


def quote_staleness(spark, root):
    return bd.quote_staleness(_kept(spark, root)).select(
        "poll_id", "pos", "symbol", "quote_epoch", "delay_ms", "delay")


def movers_board(spark, root):
    return bd.movers_board(_ranked(spark, root))


def export_snapshots(spark, root):
    out = scratch(spark, "export_snapshots")
    bd.export_snapshots(_ranked(spark, root), out)
    return bd.read_snapshots(spark, out)


def feed_poll_health(spark, root):
    return mo.feed_poll_health(_responses(spark, root))


def watchlist_coverage(spark, root):
    return mo.watchlist_coverage(_parsed(spark, root), table(spark, root, "watchlist"))


def poll_to_topic(spark, root):
    out = scratch(spark, "poll_to_topic")
    return pl.run_polling_job(spark, _responses(spark, root), table(spark, root, "watchlist"), out).select(*pl.MESSAGE_COLUMNS)


def publish_log(spark, root, runs=3):
    """The lasting log after several runs of the polling job, each over the feeds' next polls."""
    out, responses = scratch(spark, "publish_log"), _responses(spark, root)
    low, high = responses.agg(F.min("poll_id"), F.max("poll_id")).first()
    size = ((high or 0) - (low or 0)) // runs + 1
    for run in range(runs):
        part = responses.where(F.expr(f"(poll_id - {low or 0}) div {size}") == run)
        log = pl.run_polling_job(spark, part, table(spark, root, "watchlist"), out)
    return log.drop("polled_at")


def polls_to_dashboard(spark, root):
    out = scratch(spark, "polls_to_dashboard")
    store = QuoteStore(spark, f"{out}/tables")
    seed_store(store, _live(spark, root), _history(spark, root))
    return wp.polls_to_dashboard(spark, _responses(spark, root), table(spark, root, "watchlist"), store, out)


def write_messages(spark, root):
    out = scratch(spark, "write_messages")
    plan = pl.poll_to_topic(_responses(spark, root), table(spark, root, "watchlist"))
    pl.write_messages(plan["messages"], out)
    return spark.read.parquet(out).select(*pl.MESSAGE_COLUMNS)


# -- messages ------------------------------------------------------------------------------
def read_messages(spark, root, topic=LIVE_TOPIC):
    return ml.read_messages(spark, f"{root}/quote_messages.parquet", topic).select(
        "seq", "msg_key", "msg_value", "ingest_ts")


def drop_null_messages(spark, root):
    return ms.drop_null_messages(_messages(spark, root)).select("seq", "topic", "msg_key", "msg_value", "ingest_ts")


def decode_messages(spark, root):
    m = ms.distinct_messages(ms.drop_null_messages(_messages(spark, root)))
    return ms.decode_messages(m).select("seq", "topic", "symbol", "fields", "n_names", "n_values", "ingest_ts")


def validate_messages(spark, root):
    """The verdict on every message; the rejected ones go to a quarantine table with their texts."""
    out = scratch(spark, "validate_messages")
    bad = F.col("reject_reason").isNotNull()
    texts = [F.when(bad, F.col(c)).alias(c) for c in ("msg_key", "msg_value")]
    (_validated(spark, root).select("seq", "topic", "symbol", "reject_reason", "ingest_ts", *texts).write.parquet(f"{out}/verdicts"))
    verdicts = spark.read.parquet(f"{out}/verdicts")
    ms.rejected(verdicts).write.parquet(f"{out}/quarantine")
    return verdicts.select("seq", "topic", "symbol", "reject_reason")


def project_ticks(spark, root):
    return ms.project_ticks(_accepted(spark, root)).select("seq", "symbol", "closed", "open", "market")


def history_record_ids(spark, root):
    return ms.history_record_ids(_accepted(spark, root)).select("seq", "symbol", "record_id")


def latest_quotes(spark, root):
    return tb.latest_quotes(_last_writes(spark, root))


def upsert_live(spark, root):
    store = QuoteStore(spark, scratch(spark, "upsert_live"))
    store.ensure_tables()
    store.write_live(_live(spark, root), 0)
    store.commit(0, 0)
    merged = tb.upsert_live(store.read_live(), _last_writes(spark, root))
    store.write_live(tb.entries_to_live(merged).withColumn("updated_at", F.lit(None).cast("timestamp_ntz")), 1)
    store.commit(1, 1)
    return ig.live_table_entries(store)


def append_history(spark, root):
    store = QuoteStore(spark, scratch(spark, "append_history"))
    store.ensure_tables()
    rows = ms.history_rows(_accepted(spark, root))
    store.append_history(rows.withColumnRenamed("ingest_ts", "written_at"), 0)
    return (store.read_history().select("seq", "record_id", "symbol", "fields",
                                        F.col("written_at").alias("ingest_ts"), "quote_epoch", "quote_date"))


def eod_closes(spark, root):
    return mo.eod_closes(_accepted(spark, root, EOD_TOPIC))


def daily_close_table(spark, root):
    return load_closes(spark, _messages(spark, root), scratch(spark, "daily_close_table"), EOD_TOPIC)


def double_publish_check(spark, root):
    return mo.double_publish_check(_messages(spark, root))


def quote_accounting(spark, root):
    out = scratch(spark, "quote_accounting")
    mo.quote_fates(_quotes(spark, root), table(spark, root, "watchlist")).write.parquet(out)
    return mo.quote_accounting(spark.read.parquet(out))


def past_boards(spark, root):
    out = scratch(spark, "past_boards")
    ps.daily_writes(_last_writes(spark, root)).write.parquet(out)
    writes = spark.read.parquet(out)
    first, last = writes.agg(F.min("as_of_date"), F.max("as_of_date")).first()
    live = _live(spark, root)
    return ps.past_boards(live if first else live.limit(0), writes, first, last)


def symbol_master(spark, root):
    out = scratch(spark, "symbol_master")
    ps.directory_writes(_last_writes(spark, root)).write.parquet(out)
    return ps.symbol_master(spark.read.parquet(out))


def repair_history(spark, root):
    store = QuoteStore(spark, scratch(spark, "repair_history"))
    seed_store(store, _live(spark, root), _history(spark, root))
    return rp.repair_history(store, _messages(spark, root), LIVE_TOPIC)


def reject_summary(spark, root):
    return mo.reject_summary(_validated(spark, root))


def late_messages(spark, root):
    return mo.late_messages(_accepted(spark, root), 60.0)


def ingest_lag_quantiles(spark, root):
    return mo.ingest_lag_quantiles(_accepted(spark, root, None))


def field_fill_rates(spark, root):
    return mo.field_fill_rates(_accepted(spark, root, None))


def distinct_symbols_daily(spark, root):
    return mo.distinct_symbols_daily(_accepted(spark, root, None))


def ensure_tables(spark, root):
    return ensure_given_tables(spark, f"{root}/live_quotes.parquet", f"{root}/quote_history.parquet")


def topic_to_tables(spark, root):
    store = QuoteStore(spark, scratch(spark, "topic_to_tables"))
    seed_store(store, _live(spark, root), _history(spark, root))
    return ig.topic_to_tables(spark, _messages(spark, root), store, LIVE_TOPIC)


def seed_store(store: QuoteStore, live: DataFrame, history: DataFrame) -> None:
    """Start a store from existing live and history tables, stored as batch -1."""
    store.ensure_tables()
    store.append_history(
        history.withColumn("seq", F.lit(None).cast("bigint"))
        .withColumn("quote_epoch", ms.quote_epoch(F.col("fields")))
        .withColumn("quote_date", ms.quote_date(F.col("quote_epoch"))), -1)
    store.write_live(live, -1)
    store.commit(-1, -1)


# -- stored tables and views ---------------------------------------------------------------
def live_raw(spark, root):
    return vw.live_raw(_live(spark, root))


def history_raw(spark, root):
    return vw.history_raw(_history(spark, root))


def live_snapshot(spark, root):
    return vw.live_snapshot(_live(spark, root))


def snapshot_query(spark, root):
    return db.snapshot_query(spark, _live(spark, root))


def live_view(spark, root):
    return _live_view(spark, root)


def live_view_truncated(spark, root):
    return vw.live_view(_live(spark, root), rounding="truncate")


def history_view(spark, root):
    return _history_view(spark, root)


def history_view_local(spark, root, tz="UTC"):
    return vw.history_view(_history(spark, root), tz=tz)


def preview_live(spark, root):
    return vw.preview(_live_view(spark, root), ["symbol"], 20)


def sql_over_views(spark, root):
    return vw.sql_over_views(spark, _live_view(spark, root), "live_stock", "SELECT * FROM live_stock")


def compact_history(spark, root):
    return compact_table(spark, _history(spark, root), scratch(spark, "compact_history"))


def rebuild_live_from_history(spark, root):
    work = scratch(spark, "rebuild_live")
    tb.rebuild_live_from_history(_history(spark, root)).write.parquet(f"{work}/entries")
    rebuilt = spark.read.parquet(f"{work}/entries")
    store = QuoteStore(spark, f"{work}/tables")
    store.ensure_tables()
    store.write_live(tb.entries_to_live(rebuilt, "written_at"), 0)
    store.commit(0, 0)
    return rebuilt


def history_duplicates(spark, root):
    return tb.history_duplicates(_history(spark, root))


# -- dashboard -----------------------------------------------------------------------------
def filter_symbol(spark, root):
    return an.filter_symbol(_history_view(spark, root), HOT_SYMBOLS)


def filter_time_range(spark, root):
    return an.filter_time_range(_history_view(spark, root), RANGE_START, RANGE_END)


def high_low_diff(spark, root):
    return an.high_low_diff(_history_view(spark, root)).select("record_id", "symbol", "high_low_diff")


def close_open_diff(spark, root):
    return an.close_open_diff(_history_view(spark, root)).select("record_id", "symbol", "close_open_diff")


def history_with_live(spark, root):
    j = an.history_with_live(_history_view(spark, root), _live_view(spark, root))
    return j.select("record_id", "symbol", "quote_ts", "price", "prev_close_live", "price_live",
                    "change_live", "change_pct_live", "currency_live", "quote_ts_live", "volume_live")


def history_for_live(spark, root):
    pred = F.col("symbol").isin(HOT_SYMBOLS) & (F.col("currency") == "USD")
    return an.history_for_live(_history_view(spark, root), _live_view(spark, root), pred)


def live_for_history(spark, root):
    return an.live_for_history(_live_view(spark, root), _history_view(spark, root), F.col("change_pct") >= 10)


def live_board(spark, root):
    return an.live_board(_live_view(spark, root))


def price_history(spark, root):
    return an.price_history(_history_view(spark, root), ["QVX"], RANGE_START, RANGE_END)


def intraday_prices(spark, root):
    return an.intraday_prices(_history_view(spark, root), "QVX", DAY_START, DAY_END)


def all_price_points(spark, root):
    return an.all_price_points(_history_view(spark, root))


def sum_spreads(spark, root):
    return an.sum_spreads(_history_view(spark, root))


def sum_prices(spark, root):
    return an.sum_prices(_history_view(spark, root))


def avg_low_open(spark, root):
    return an.avg_low_open(_history_view(spark, root))


def count_history(spark, root):
    return an.count_history(_history_view(spark, root))


def unique_price(spark, root):
    return an.unique_price(_history_view(spark, root))


def rollup_by_year(spark, root):
    return an.rollup_by_year(_history_view(spark, root))


def symbol_domain(spark, root):
    return an.symbol_domain(_history_view(spark, root), RANGE_START, RANGE_END)


def price_steps(spark, root):
    return an.price_steps(_history_view(spark, root))


def live_history_drift(spark, root):
    return an.live_history_drift(_live_view(spark, root), _history_view(spark, root))


def daily_price_range(spark, root):
    return an.daily_price_range(_history_view(spark, root))


def history_gaps(spark, root):
    return an.history_gaps(_history_view(spark, root))


def daily_ohlc(spark, root):
    return an.daily_ohlc(_history_view(spark, root))


def stale_symbols(spark, root):
    return an.stale_symbols(_history_view(spark, root), table(spark, root, "watchlist"), 900)


def top_movers_daily(spark, root):
    return an.top_movers_daily(_history_view(spark, root), 5)


def symbol_risk(spark, root):
    return pf.symbol_risk(_history_view(spark, root))


def watchlist_performance(spark, root):
    return pf.watchlist_performance(table(spark, root, "watchlist"), _history_view(spark, root))


def lowest_risk_weights(spark, root):
    return mx.lowest_risk_weights(table(spark, root, "watchlist"), _history_view(spark, root))


def correlated_peers(spark, root):
    return pe.correlated_peers(pf.daily_returns(pf.daily_closes(_history_view(spark, root))))


def crossover_backtest(spark, root):
    return pf.crossover_backtest(_history_view(spark, root))


def inconsistent_quotes(spark, root):
    return mo.inconsistent_quotes(_history_view(spark, root))


def dashboard_sheets(spark, root):
    return db.dashboard_sheets(_live_view(spark, root), _history_view(spark, root), "QVX", DAY_START,
                               DAY_END, ["QVX"], RANGE_START, RANGE_END)


def live_board_from_log(spark, root):
    return db.live_board_from_log(_last_writes(spark, root))


# -- streams -------------------------------------------------------------------------------
def _stream(spark, root, name, schema):
    return rs.stream_files(spark, f"{root}/{name}.parquet", schema)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest(spark, root):
    work = scratch(spark, "stream_ingest")
    store = QuoteStore(spark, f"{work}/tables")
    seed_store(store, _live(spark, root), _history(spark, root))
    msgs = _stream(spark, root, "quote_messages", _messages(spark, root).schema)
    _run(sj.stream_ingest(msgs, store, f"{work}/checkpoint", available_now=True))
    return store.read_history().select("record_id", "seq", "symbol", "fields",
                                       F.col("written_at").alias("ingest_ts"))


def stream_tick_sql(spark, root):
    work = scratch(spark, "stream_tick_sql")
    msgs = _stream(spark, root, "quote_messages", _messages(spark, root).schema)
    _run(sj.stream_tick_sql(spark, msgs, f"{work}/out", f"{work}/checkpoint", available_now=True))
    return spark.read.parquet(f"{work}/out").select("seq", "symbol", "closed", "market", "open")


def preview_stream(spark, root):
    work = scratch(spark, "preview_stream")
    msgs = _stream(spark, root, "quote_messages", ml.MESSAGE_SCHEMA)
    _run(sj.preview_stream(msgs, f"{work}/out", f"{work}/checkpoint", available_now=True))
    return sj.read_previews(spark, f"{work}/out")


def stream_price_alerts(spark, root):
    work = scratch(spark, "stream_price_alerts")
    msgs = _stream(spark, root, "quote_messages", ml.MESSAGE_SCHEMA)
    _run(sj.stream_price_alerts(msgs, f"{work}/out", f"{work}/checkpoint", available_now=True))
    return RunTables(spark, f"{work}/out").read("alerts", sj.ALERT_SCHEMA)


def stream_market_gate(spark, root):
    work = scratch(spark, "stream_market_gate")
    resp = rs.read_responses(spark, f"{root}/poll_responses.parquet", streaming=True)
    _run(sj.stream_market_gate(resp, table(spark, root, "watchlist"), f"{work}/out",
                               f"{work}/checkpoint", available_now=True))
    return sj.gated_polls(spark, f"{work}/out")


def stream_watchlist_summary(spark, root):
    work = scratch(spark, "stream_watchlist_summary")
    msgs = _stream(spark, root, "quote_messages", ml.MESSAGE_SCHEMA)
    _run(sj.stream_watchlist_summary(msgs, table(spark, root, "watchlist"), f"{work}/out", f"{work}/checkpoint", available_now=True))
    return sj.current_summaries(spark, f"{work}/out")


def stream_latest_quotes(spark, root):
    work = scratch(spark, "stream_latest_quotes")
    msgs = _stream(spark, root, "quote_messages", _messages(spark, root).schema)
    _run(sj.stream_latest_quotes(msgs, f"{work}/out", f"{work}/checkpoint", available_now=True))
    return sj.current_quotes(spark, f"{work}/out")


def stream_movers_board(spark, root):
    work = scratch(spark, "stream_movers_board")
    resp = rs.read_responses(spark, f"{root}/poll_responses.parquet", streaming=True)
    _run(sj.stream_movers_board(resp, table(spark, root, "watchlist"), f"{work}/out",
                                f"{work}/checkpoint", available_now=True))
    return spark.read.parquet(f"{work}/out").drop("batch_id")
