"""Streaming jobs: ingest, tick SQL and preview per batch, price alerts, market gate, latest quotes,
watchlist summaries, movers board.

Every job checkpoints its progress under a caller-given folder, so a stopped query resumes
where it left off. Sinks that are rewritten per batch replace only what that batch id wrote,
which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions.fields import CHANGE_PCT, PRICE, QUOTE_TIME
from quoteflow.functions.sequence import with_neighbor
from quoteflow.operators.board import movers_board, ranked_quotes
from quoteflow.operators.feed import detect_market_close, poll_states_from_responses
from quoteflow.operators.messages import accepted, accepted_messages, decode_messages, distinct_messages, last_value, project_ticks, reject_reason
from quoteflow.operators.portfolio import watchlist_summary
from quoteflow.operators.tables import latest_quotes
from quoteflow.operators.views import to_money, to_quote_ts
from quoteflow.plans.ingest import ingest_batch
from quoteflow.sources.responses import distinct_polls, parse_responses
from quoteflow.sources.runs import RunTables, delete_folder
from quoteflow.sources.store import QuoteStore

TICK_SQL = """
SELECT seq, symbol,
       get(`values`, array_position(names, 'regularMarketPreviousClose') - 1) AS closed,
       get(`values`, array_position(names, 'regularMarketPrice') - 1) AS market,
       get(`values`, array_position(names, 'regularMarketOpen') - 1) AS open
FROM livestock
"""


def _trigger(writer, trigger_seconds: float | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{trigger_seconds or 1} seconds")


def stream_ingest(messages: DataFrame, store: QuoteStore, checkpoint: str, topic: str = "live-quotes",
                  trigger_seconds: float = 1.0, available_now: bool = False) -> StreamingQuery:
    """Stream one topic of the log into the stored tables until stopped.

    Each micro-batch runs the batch ingest step: rejects quarantined, history appended first, live
    rewritten as a new snapshot, then the batch committed. The store knows which messages it has, so
    a replayed batch or a new checkpoint adds nothing twice and the stream itself keeps no state.
    """
    store.ensure_tables()
    m = messages.where(F.col("topic") == topic)

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(store, batch, topic)

    w = m.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()


def stream_tick_sql(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str,
                    topic: str = "live-quotes", trigger_seconds: float = 1.0,
                    available_now: bool = False) -> StreamingQuery:
    """Per batch: register the batch's decoded messages as ``livestock`` and select the ticks by SQL.

    Bad messages are rejected before the view, so they never stop the stream.
    """
    m = distinct_messages(messages.where(F.col("topic") == topic))

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch).withColumn("reject_reason", reject_reason())
        accepted(decoded).createOrReplaceTempView("livestock")
        ticks = batch.sparkSession.sql(TICK_SQL).withColumn("batch_id", F.lit(batch_id))
        (ticks.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out))

    w = m.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()


PREVIEW_SCHEMA = "seq long, symbol string, closed string, open string, market string"


def preview_stream(messages: DataFrame, out: str, checkpoint: str, n: int = 20, topic: str = "live-quotes",
                   trigger_seconds: float = 1.0, available_now: bool = False) -> StreamingQuery:
    """Keep the first ``n`` ticks of every arriving batch, by arrival number, under ``out``.

    A top-n keeps ``n`` rows a task, however many messages a batch brings. Bad messages are left out.
    """
    m = messages.where(F.col("topic") == topic)

    def write(batch: DataFrame, batch_id: int) -> None:
        ticks = project_ticks(accepted_messages(batch, topic)).orderBy("seq").limit(n)
        ticks.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    w = m.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()


def read_previews(spark: SparkSession, out: str) -> DataFrame:
    """The ticks shown of each batch: batch_id, then as in PREVIEW_SCHEMA."""
    return spark.read.schema(f"{PREVIEW_SCHEMA}, batch_id long").parquet(out).select("batch_id", "seq", "symbol", "closed", "open", "market")


ALERT_SCHEMA = ("seq long, symbol string, alert string, change_pct decimal(38,2), price decimal(38,2), quote_ts timestamp_ntz, "
                "ingest_ts timestamp_ntz")
MOOD_SCHEMA = "symbol string, seq long, mood string"
# Messages of a symbol are compared in chunks of this many arrival numbers.
ALERT_CHUNK = 1 << 18


READING_SCHEMA = ALERT_SCHEMA.replace("alert string", "mood string")


def change_readings(messages: DataFrame, limit: float = 5) -> DataFrame:
    """Typed change, price and times of accepted messages with a change for the day, and their mood.

    A message is ``up`` or ``down`` when the change reaches ``limit`` percent, else ``calm``.
    """
    value = lambda name: last_value(F.col("names"), F.col("values"), name)
    pct = F.col("change_pct")
    return (messages.select("seq", "symbol", to_money(value(CHANGE_PCT)).alias("change_pct"), to_money(value(PRICE)).alias("price"),
                            to_quote_ts(value(QUOTE_TIME)).alias("quote_ts"), "ingest_ts").where(pct.isNotNull())
            .select("seq", "symbol", F.when(pct >= limit, "up").when(pct <= -limit, "down").otherwise("calm").alias("mood"),
                    "change_pct", "price", "quote_ts", "ingest_ts"))


def price_alerts(readings: DataFrame, moods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alerts of one batch of ``change_readings``, and every symbol's mood after it.

    An ``up`` or ``down`` message raises an alert unless the symbol's message before it, in this batch
    or from ``moods``, had the same mood. Messages up to a symbol's last one are copies and don't count.
    """
    last = moods.select("symbol", F.col("seq").alias("_last"), F.col("mood").alias("_mood"))
    new = readings.join(last, "symbol", "left").where(F.col("_last").isNull() | (F.col("seq") > F.col("_last")))
    beside = with_neighbor(new, ["symbol"], ["seq"], ["mood"], "_before", F.floor(F.col("seq") / ALERT_CHUNK))
    before = F.coalesce(F.col("_before.mood"), F.col("_mood"), F.lit("calm"))
    alerts = beside.where((F.col("mood") != "calm") & (F.col("mood") != before)).withColumnRenamed("mood", "alert")
    after = (new.select("symbol", "seq", "mood").unionByName(moods).groupBy("symbol")
             .agg(F.max("seq").alias("seq"), F.max_by("mood", "seq").alias("mood")))
    return alerts.select("seq", "symbol", "alert", "change_pct", "price", "quote_ts", "ingest_ts"), after


def stream_price_alerts(messages: DataFrame, out: str, checkpoint: str, limit: float = 5, topic: str = "live-quotes",
                        trigger_seconds: float = 1.0, available_now: bool = False) -> StreamingQuery:
    """Raise an alert whenever a symbol's change for the day newly passes ``limit`` percent up or down.

    Messages arrive in seq order. Every batch appends its alerts under ``out`` with each symbol's mood,
    one small row a symbol, from which the next batch goes on; a batch that comes again after it was
    finished is passed over. ``out`` belongs to one ``checkpoint``.
    """
    tables = RunTables(messages.sparkSession, out)
    m = messages.where(F.col("topic") == topic)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.last_run():
            return
        # Messages are decoded once; what follows reads a few narrow columns.
        held = f"{out}/readings/run={batch_id}"
        change_readings(accepted_messages(batch, topic), limit).write.mode("overwrite").parquet(held)
        readings = batch.sparkSession.read.schema(READING_SCHEMA).parquet(held)
        alerts, moods = price_alerts(readings, tables.read("moods", MOOD_SCHEMA, latest=True))
        tables.write(alerts, "alerts", batch_id)
        tables.write_state(moods, "moods", batch_id)
        tables.finish(batch_id)
        delete_folder(batch.sparkSession, held)

    w = m.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()


GATE_SCHEMA = "feed_id long, poll_id long, market_state string, prev_state string, action string"
GATE_STATE = "feed_id long, poll_id long, market_state string"


def stream_market_gate(responses: DataFrame, watchlist: DataFrame, out: str, checkpoint: str,
                       trigger_seconds: float = 1.0, available_now: bool = False) -> StreamingQuery:
    """Gate polls by market state as they arrive, each feed going on from its last state.

    Every batch runs ``detect_market_close`` over its own polls and keeps one row a feed for the next
    batch. Copies of a gated poll are skipped. Each feed's polls must arrive in poll order across
    batches; bound the batch size with ``maxFilesPerTrigger``. ``out`` belongs to one ``checkpoint``.
    """
    tables = RunTables(responses.sparkSession, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.last_run():
            return
        last = tables.read("last", GATE_STATE, latest=True)
        polls = poll_states_from_responses(parse_responses(batch), watchlist).dropDuplicates(["feed_id", "poll_id"])
        new = (polls.join(last.select("feed_id", F.col("poll_id").alias("_last")), "feed_id", "left")
               .where(F.col("_last").isNull() | (F.col("poll_id") > F.col("_last"))).drop("_last"))
        tables.write(detect_market_close(new, last), "actions", batch_id)
        gated = tables.written("actions", GATE_SCHEMA, batch_id)
        after = (gated.select(*last.columns).unionByName(last).groupBy("feed_id")
                 .agg(F.max("poll_id").alias("poll_id"), F.max_by("market_state", "poll_id").alias("market_state")))
        tables.write_state(after, "last", batch_id)
        tables.finish(batch_id)

    w = responses.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()


def gated_polls(spark: SparkSession, out: str) -> DataFrame:
    """The polls that ``stream_market_gate`` has gated so far, with their actions."""
    return RunTables(spark, out).read("actions", GATE_SCHEMA)


ENTRY_SCHEMA = "symbol string, field string, value string, seq long"


def stream_latest_quotes(messages: DataFrame, out: str, checkpoint: str, topic: str = "live-quotes",
                         trigger_seconds: float = 1.0, available_now: bool = False) -> StreamingQuery:
    """Keep every symbol's fields current; each batch gives out the fields it changed.

    A batch is first reduced to the newest message per symbol and header, and only those are decoded.
    ``out`` holds the changes of every batch and the current values, from which the next batch goes
    on; it belongs to one ``checkpoint``.
    """
    tables = RunTables(messages.sparkSession, out)
    m = messages.where(F.col("topic") == topic)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.last_run():
            return
        current = tables.read("current", ENTRY_SCHEMA, latest=True)
        known = current.select("symbol", "field", F.col("seq").alias("_seq"))
        newer = (latest_quotes(accepted_messages(batch, topic, dedupe=False)).join(known, ["symbol", "field"], "left")
                 .where(F.col("_seq").isNull() | (F.col("seq") > F.col("_seq"))).drop("_seq"))
        tables.write(newer, "changes", batch_id)
        changes = tables.written("changes", ENTRY_SCHEMA, batch_id)
        tables.write_state(changes.unionByName(current.join(changes, ["symbol", "field"], "left_anti")), "current", batch_id)
        tables.finish(batch_id)

    w = m.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()


def current_quotes(spark: SparkSession, out: str) -> DataFrame:
    """The current value of every field of every symbol, as ``stream_latest_quotes`` keeps it."""
    return RunTables(spark, out).read("current", ENTRY_SCHEMA, latest=True)


CHANGE_SCHEMA = "symbol string, change_pct decimal(38,2), seq long"
SUMMARY_SCHEMA = ("feed_id long, n_symbols long, n_quoted long, gainers long, losers long, avg_change_pct decimal(38,2), "
                  "best string, worst string")


def stream_watchlist_summary(messages: DataFrame, watchlist: DataFrame, out: str, checkpoint: str, topic: str = "live-quotes",
                             trigger_seconds: float = 1.0, available_now: bool = False) -> StreamingQuery:
    """Keep a summary of every watchlist current; each batch gives out the summaries it changed.

    Only the newest percent change of each symbol is carried from batch to batch, whatever the number
    of messages. ``out`` belongs to one ``checkpoint``.
    """
    tables = RunTables(messages.sparkSession, out)
    m = messages.where(F.col("topic") == topic)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.last_run():
            return
        pct = last_value(F.col("names"), F.col("values"), CHANGE_PCT)
        new = (accepted_messages(batch, topic, dedupe=False).select("symbol", pct.alias("_text"), "seq").where("_text IS NOT NULL")
               .groupBy("symbol").agg(F.max_by("_text", "seq").alias("_text"), F.max("seq").alias("seq"))
               .select("symbol", to_money(F.col("_text")).alias("change_pct"), "seq"))
        both = new.unionByName(tables.read("changes", CHANGE_SCHEMA, latest=True))
        newest = both.groupBy("symbol").agg(F.max_by("change_pct", "seq").alias("change_pct"), F.max("seq").alias("seq"))
        changes = tables.write_state(newest, "changes", batch_id)
        before = tables.read("summaries", SUMMARY_SCHEMA, latest=True)
        now = tables.write_state(watchlist_summary(watchlist, changes), "summaries", batch_id)
        tables.write(now.exceptAll(before), "changed_summaries", batch_id)
        tables.finish(batch_id)

    w = m.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()


def current_summaries(spark: SparkSession, out: str) -> DataFrame:
    """One row per feed, as ``stream_watchlist_summary`` keeps it."""
    return RunTables(spark, out).read("summaries", SUMMARY_SCHEMA, latest=True)


def stream_movers_board(responses: DataFrame, watchlist: DataFrame, out: str, checkpoint: str,
                        trigger_seconds: float = 1.0, available_now: bool = False) -> StreamingQuery:
    """Movers report per poll as responses arrive; a poll's rows are written together, once."""
    polls = distinct_polls(responses)

    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = ranked_quotes(parse_responses(batch), watchlist)
        (movers_board(ranked).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))

    w = polls.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, trigger_seconds, available_now).start()
