"""From landed poll responses to the typed live table, over as many runs as there are.

Each run publishes the new polls to the lasting message log, gives the live messages their arrival
numbers, and ingests them into the stored tables. Every step knows what it has finished, so a stopped
run goes on where it was and a run without new polls changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.fields import epoch_millis
from quoteflow.functions.sequence import with_number
from quoteflow.operators.views import live_view
from quoteflow.plans.ingest import ingest_batch
from quoteflow.plans.polling import LOG_SCHEMA, run_polling_job
from quoteflow.sources.message_log import MESSAGE_SCHEMA
from quoteflow.sources.runs import RunTables
from quoteflow.sources.store import QuoteStore


def number_arrivals(messages: DataFrame, first: int) -> DataFrame:
    """Published messages as a message log, ``seq`` counting on from ``first`` without gaps.

    Messages arrive by poll time, then poll, copy and place in the poll. The minutes' totals give each
    minute its first number, so no task sorts them all.
    """
    minute = F.floor(epoch_millis(F.col("polled_at")) / 60_000)
    numbered = with_number(messages, [], ["polled_at", "poll_id", "copy_no", "pos"], {"minute": minute}, "seq")
    return (numbered.withColumn("seq", F.col("seq") + first).withColumnRenamed("polled_at", "ingest_ts")
            .select(*MESSAGE_SCHEMA.names))


def polls_to_dashboard(spark: SparkSession, responses: DataFrame, watchlist: DataFrame, store: QuoteStore, out: str,
                       topic: str = "live-quotes") -> DataFrame:
    """Run everything once over the new polls; returns the typed live table with ``n_history`` per symbol.

    ``out`` holds the message log and the arrivals, ``store`` the live and history tables.
    """
    run_polling_job(spark, responses, watchlist, f"{out}/log")
    log, arrivals = RunTables(spark, f"{out}/log"), RunTables(spark, f"{out}/arrivals")
    for run in range(arrivals.last_run() + 1, log.last_run() + 1):
        last = arrivals.read("messages", MESSAGE_SCHEMA).agg(F.max("seq")).first()[0]
        new = log.read("messages", LOG_SCHEMA, only=run).where(F.col("topic") == topic)
        arrivals.write(number_arrivals(new, 0 if last is None else last + 1), "messages", run)
        arrivals.finish(run)
    store.ensure_tables()
    stored = store.progress().seqs.get(topic, -1)
    ingest_batch(store, arrivals.read("messages", MESSAGE_SCHEMA).where(F.col("seq") > stored), topic)
    counts = store.read_history().groupBy("symbol").agg(F.count(F.lit(1)).alias("n_history"))
    return (live_view(store.read_live()).join(counts, "symbol", "left")
            .withColumn("n_history", F.coalesce("n_history", F.lit(0).cast("long"))))
