"""The polling job: landed poll responses in, gated and encoded quote messages out.

responses -> distinct polls -> parse (unreadable kept aside) -> flatten -> watchlist filter
-> per-poll market state -> close detection (state carried in from the previous run)
-> 57-field encoding -> topic copies. The movers board branches off after the filter.

``run_polling_job`` keeps one lasting log over many runs: every run adds the polls that no earlier
one has handled, and every message has its partition and its offset there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteflow.functions.fields import FEED_FIELDS
from quoteflow.functions.sequence import with_number
from quoteflow.operators.board import movers_board, ranked_quotes
from quoteflow.operators.feed import (detect_market_close, encode_messages, filter_watchlist,
                                      poll_market_state, route_quotes)
from quoteflow.sources.responses import distinct_polls, flatten_quotes, parse_responses
from quoteflow.sources.runs import RunTables, delete_folder

MESSAGE_COLUMNS = ["poll_id", "pos", "topic", "copy_no", "msg_key", "msg_value"]
LOG_SCHEMA = ("topic string, partition int, offset long, feed_id long, poll_id long, pos int, copy_no int, symbol string, "
              "msg_key string, msg_value string, polled_at timestamp_ntz")
POLL_SCHEMA = "feed_id long, poll_id long, market_state string"
NEXT_SCHEMA = "topic string, partition int, next_offset long"
# Offsets are counted over chunks of this many poll ids of a feed.
OFFSET_CHUNK = 256


def last_gate_state(actions: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """Each feed's state after its last gated poll, to carry into the next plan."""
    last = actions.groupBy("feed_id").agg(
        F.max_by("market_state", "poll_id").alias("market_state"), F.max("poll_id").alias("poll_id"))
    if carried is None:
        return last
    kept = carried.join(last.select("feed_id"), "feed_id", "left_anti")
    return last.unionByName(kept, allowMissingColumns=True)


def poll_to_topic(responses: DataFrame, watchlist: DataFrame, live_topics: Sequence[str] = ("live-quotes",),
                  eod_topics: Sequence[str] = ("eod-quotes",), repeat_close: bool = True,
                  carried: DataFrame | None = None, fields: Sequence[str] = FEED_FIELDS) -> dict[str, DataFrame]:
    """Plan the polling job; returns the frames it produces, nothing is executed yet.

    ``messages``: every published copy; ``unreadable``: polls whose body could not be read;
    ``board``: the movers report; ``actions``: the gate decision per poll.
    """
    parsed = parse_responses(distinct_polls(responses))
    return plan_from_parsed(parsed, watchlist, live_topics, eod_topics, repeat_close, carried, fields)


def plan_from_parsed(parsed: DataFrame, watchlist: DataFrame, live_topics: Sequence[str] = ("live-quotes",),
                     eod_topics: Sequence[str] = ("eod-quotes",), repeat_close: bool = True,
                     carried: DataFrame | None = None, fields: Sequence[str] = FEED_FIELDS) -> dict[str, DataFrame]:
    """The polling job's frames from already parsed, distinct responses."""
    kept = filter_watchlist(flatten_quotes(parsed), watchlist)
    actions = detect_market_close(poll_market_state(kept), carried)
    routed = route_quotes(kept, actions, live_topics, eod_topics, repeat_close)
    messages = encode_messages(routed, fields).select(*MESSAGE_COLUMNS)
    unreadable = parsed.where(~F.col("readable")).select("poll_id", "feed_id", "polled_at", "body")
    return {"messages": messages, "unreadable": unreadable, "board": movers_board(ranked_quotes(parsed, watchlist)),
            "actions": actions}


def write_messages(messages: DataFrame, path: str) -> None:
    """Publish messages to a folder per topic; a retried run replaces its output.

    Every task writes its own file per topic, so one busy topic is spread over all tasks.
    """
    messages.write.mode("overwrite").partitionBy("topic").parquet(path)


def write_messages_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publish to Kafka: key and value as text, one record per copy.

    The key is the header, which most messages share, so a ``partition`` column (see
    ``log_partition``) decides where a message goes and keeps a symbol's messages in order. Needs the
    Kafka connector on the class path; acks=all waits until every replica has a message.
    """
    placed = ["partition"] if "partition" in messages.columns else []
    (messages.select("topic", *placed, F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.acks", "all").option("kafka.retries", "100").option("kafka.linger.ms", "100")
     .save())


def log_partition(symbol: Column, partitions: int) -> Column:
    """The partition of a topic that holds all messages of a symbol."""
    return F.pmod(F.xxhash64(symbol), F.lit(partitions)).cast("int")


def new_polls(responses: DataFrame, handled: DataFrame) -> DataFrame:
    """Responses whose poll no earlier run has handled, however late they land.

    Only ids that occur on both sides are matched against the bodies: none in an ordinary run, so
    that adaptive execution sends them to every task and no body is shuffled.
    """
    again = handled.select("poll_id").join(responses.select("poll_id"), "poll_id", "left_semi")
    return responses.join(again, "poll_id", "left_anti")


def gate_new_polls(states: DataFrame, handled: DataFrame) -> DataFrame:
    """``detect_market_close`` for new polls, each against the feed's poll before it in any run.

    A poll that lands late is compared with its own predecessor; what was published stays.
    """
    first = states.groupBy("feed_id").agg(F.min("poll_id").alias("_first"))
    known = handled.where(F.col("market_state").isNotNull()).join(first, "feed_id")
    before = (known.where(F.col("poll_id") < F.col("_first")).groupBy("feed_id")
              .agg(F.max("poll_id").alias("poll_id"), F.max_by("market_state", "poll_id").alias("market_state")))
    since = known.where(F.col("poll_id") > F.col("_first")).select("feed_id", "poll_id", "market_state")
    old = before.unionByName(since)
    together = states.select("feed_id", "poll_id", "market_state").unionByName(old)
    return detect_market_close(together).join(old.select("feed_id", "poll_id"), ["feed_id", "poll_id"], "left_anti")


def with_offsets(messages: DataFrame, following: DataFrame, partitions: int) -> DataFrame:
    """Add each message's partition and its offset there, counting on from ``following``.

    In a partition one feed's messages stand by poll, copy and place in the poll, and a run's feeds
    one after another.
    """
    numbered = with_number(messages.withColumn("partition", log_partition(F.col("symbol"), partitions)), ["topic", "partition"],
                           ["poll_id", "copy_no", "pos"],
                           {"feed": F.col("feed_id"), "polls": F.floor(F.col("poll_id") / OFFSET_CHUNK)}, "offset")
    return (numbered.join(following, ["topic", "partition"], "left")
            .withColumn("offset", F.col("offset") + F.coalesce("next_offset", F.lit(0))).drop("next_offset"))


def run_polling_job(spark: SparkSession, responses: DataFrame, watchlist: DataFrame, out: str,
                    live_topics: Sequence[str] = ("live-quotes",), eod_topics: Sequence[str] = ("eod-quotes",),
                    repeat_close: bool = True, partitions: int = 4) -> DataFrame:
    """Publish the polls in ``responses`` that no earlier run has handled; returns the whole log.

    Under ``out``, every run adds to ``messages`` (by topic), ``unreadable``, ``board`` and ``polls``,
    the market state of every poll handled, from which the next run carries on. A run without new
    polls adds nothing, and one that is stopped half way is done again from its start. ``partitions``
    stays the same for the life of a log.
    """
    tables = RunTables(spark, out)
    run = tables.last_run() + 1
    handled = tables.read("polls", POLL_SCHEMA)
    fresh = distinct_polls(responses if run == 0 else new_polls(responses, handled))
    # Parsing is the dear step and four outputs need it, so it is written for the length of this run.
    held = f"{out}/parsed/run={run}"
    parse_responses(fresh).write.mode("overwrite").parquet(held)
    parsed = spark.read.parquet(held)
    if parsed.isEmpty():
        delete_folder(spark, held)
        return tables.read("messages", LOG_SCHEMA)
    kept = filter_watchlist(flatten_quotes(parsed), watchlist)
    states = parsed.select("feed_id", "poll_id").join(poll_market_state(kept), ["feed_id", "poll_id"], "left")
    tables.write(states.select("feed_id", "poll_id", "market_state"), "polls", run)
    states = spark.read.schema(POLL_SCHEMA).parquet(f"{out}/polls/run={run}").where(F.col("market_state").isNotNull())
    routed = route_quotes(kept, gate_new_polls(states, handled), live_topics, eod_topics, repeat_close)
    following = tables.read("offsets", NEXT_SCHEMA, latest=True)
    log = with_offsets(encode_messages(routed), following, partitions).select(*StructType.fromDDL(LOG_SCHEMA).names)
    tables.write(log, "messages", run, "topic")
    written = spark.read.schema(LOG_SCHEMA).parquet(f"{out}/messages/run={run}")
    reached = written.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    tables.write(reached.unionByName(following).groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset")), "offsets", run)
    tables.write(parsed.where(~F.col("readable")).select("poll_id", "feed_id", "polled_at", "body"), "unreadable", run)
    tables.write(movers_board(ranked_quotes(parsed, watchlist)), "board", run)
    tables.finish(run)
    delete_folder(spark, held)
    return tables.read("messages", LOG_SCHEMA)
