"""The table of official closes: the end-of-day topic loaded into one row per symbol and trading day.

Every run adds, per symbol and trading day it has messages of, the newest text of each field with its
seq. Readers put the runs together by the same rule, so a run writes only what is new, a close that
lands days late finds its own trading day, and the order of runs doesn't show in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.fields import DAY_HIGH, DAY_LOW, OPEN, PREV_CLOSE, PRICE, QUOTE_TIME, VOLUME
from quoteflow.operators.analytics import EXCHANGE_TZ
from quoteflow.operators.messages import accepted_messages
from quoteflow.operators.views import to_money, to_quote_ts, to_whole
from quoteflow.sources.runs import RunTables

CLOSE_FIELDS = {"close": PRICE, "prev_close": PREV_CLOSE, "open_price": OPEN, "day_low": DAY_LOW, "day_high": DAY_HIGH,
                "volume": VOLUME, "close_ts": QUOTE_TIME}
CLOSES_SCHEMA = ("symbol string, trade_date date, n_messages long, "
                 + ", ".join(f"{name} struct<seq:long,value:string>" for name in CLOSE_FIELDS))


def newest_closes(messages: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per symbol and trading day, the newest seq and text of every close field that a header names.

    ``messages`` are decoded and accepted. The trading day is that of the quote time; messages without
    one are left out.
    """
    def named(field: str) -> Column:
        return F.max(F.when(F.map_contains_key("fields", field), F.struct("seq", F.col("fields")[field].alias("value"))))

    day = F.to_date(to_quote_ts(F.col("fields")[QUOTE_TIME], tz))
    return (messages.withColumn("trade_date", day).where(F.col("trade_date").isNotNull()).groupBy("symbol", "trade_date")
            .agg(F.count(F.lit(1)).alias("n_messages"), *[named(field).alias(name) for name, field in CLOSE_FIELDS.items()]))


def load_closes(spark: SparkSession, messages: DataFrame, out: str, topic: str = "eod-quotes") -> DataFrame:
    """Load the messages of ``topic`` that have arrived since the last run; returns the table afterwards.

    Runs take the log in order of arrival: messages up to the highest seq loaded are known. Loading the
    same messages again changes nothing.
    """
    tables = RunTables(spark, out)
    reached = tables.read("reached", "seq long", latest=True).agg(F.max("seq")).first()[0]
    new = messages.where(F.col("topic") == topic)
    if reached is not None:
        new = new.where(F.col("seq") > reached)
    highest = new.agg(F.max("seq")).first()[0]
    if highest is not None:
        run = tables.last_run() + 1
        tables.write(newest_closes(accepted_messages(new, topic)), "closes", run)
        tables.write(spark.createDataFrame([(highest,)], "seq long"), "reached", run)
        tables.finish(run)
    return read_closes(tables)


def read_closes(tables: RunTables) -> DataFrame:
    """One typed closing quote per symbol and trading day; fields that no message named are null."""
    merged = (tables.read("closes", CLOSES_SCHEMA).groupBy("symbol", "trade_date")
              .agg(F.sum("n_messages").alias("n_messages"), *[F.max(name).alias(name) for name in CLOSE_FIELDS]))
    typed = {name: to_money for name in ("close", "prev_close", "open_price", "day_low", "day_high")} | {
        "volume": to_whole, "close_ts": to_quote_ts}
    return merged.select("symbol", "trade_date", *[cast(F.col(f"{name}.value")).alias(name) for name, cast in typed.items()], "n_messages")
