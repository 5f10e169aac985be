"""The past of the quote tables, from the message log: boards of past days and the symbol directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.fields import CURRENCY, QUOTE_TIME, VOLUME
from quoteflow.functions.sequence import with_neighbor, with_number
from quoteflow.operators.analytics import EXCHANGE_TZ
from quoteflow.operators.messages import distinct_messages, last_value
from quoteflow.operators.views import LIVE_DECIMALS, to_money, to_quote_ts, to_whole

BOARD_FIELDS = [*LIVE_DECIMALS.values(), CURRENCY, QUOTE_TIME, VOLUME]
# Columns of the symbol directory and the feed fields behind them.
DIRECTORY_FIELDS = {"name": "shortName", "currency": CURRENCY, "exchange": "exchange", "quote_type": "quoteType"}
# Messages of a symbol are compared in chunks of this many arrival numbers.
SEQ_CHUNK = 1 << 18


def daily_writes(records: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per symbol and exchange day of landing, the last write (seq, value) of each field of the board."""
    day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("ingest_ts")))
    values = {f: last_value(F.col("names"), F.col("values"), f) for f in BOARD_FIELDS}
    rows = records.select("symbol", day.alias("as_of_date"), "seq", *[v.alias(f) for f, v in values.items()])
    return rows.groupBy("symbol", "as_of_date").agg(
        *[F.max(F.when(F.col(f).isNotNull(), F.struct("seq", F.col(f).alias("value")))).alias(f) for f in BOARD_FIELDS])


def past_boards(live: DataFrame, writes: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The typed live table as it stood at the end of every day from ``first`` to ``last``.

    ``live`` is the table before the first day and ``writes`` are the ``daily_writes`` of those days. A
    symbol has at most one row a day before the gaps between its days are filled.
    """
    fields = F.col("fields")
    prior = live.select("symbol", F.lit(first).alias("as_of_date"), *[
        F.when(fields.getItem(f).isNotNull(), F.struct(F.lit(-1).cast("long").alias("seq"), fields.getItem(f).alias("value"))).alias(f)
        for f in BOARD_FIELDS])
    days = writes.unionByName(prior).groupBy("symbol", "as_of_date").agg(*[F.max(f).alias(f) for f in BOARD_FIELDS])
    series = Window.partitionBy("symbol").orderBy("as_of_date")
    until = F.coalesce(F.date_sub(F.lead("as_of_date").over(series), 1), F.lit(last))
    boards = days.select("symbol", F.sequence("as_of_date", until).alias("_days"), *[F.max(f).over(series)["value"].alias(f) for f in BOARD_FIELDS])
    return boards.select(F.explode("_days").alias("as_of_date"), "symbol", *[to_money(F.col(f)).alias(c) for c, f in LIVE_DECIMALS.items()],
                         F.col(CURRENCY).alias("currency"), to_quote_ts(F.col(QUOTE_TIME)).alias("quote_ts"), to_whole(F.col(VOLUME)).alias("volume"))


def directory_writes(records: DataFrame) -> DataFrame:
    """What each accepted message says for the symbol directory, null where it says nothing; one row per seq."""
    known = {c: F.nullif(last_value(F.col("names"), F.col("values"), f), F.lit("")) for c, f in DIRECTORY_FIELDS.items()}
    return distinct_messages(records.select("symbol", "seq", "ingest_ts", *[v.alias(c) for c, v in known.items()]))


def symbol_master(writes: DataFrame) -> DataFrame:
    """Name, currency, exchange and type of every symbol, with a new version whenever one of them changes.

    ``writes`` are the ``directory_writes``; they are read several times, so store them first.
    Empty values say nothing, and a first value is no change. A version shows what was known at its end
    and holds from the landing of its first message to that of the next version's.
    """
    names = list(DIRECTORY_FIELDS)
    chunk = F.floor(F.col("seq") / SEQ_CHUNK)
    rows = writes.withColumn("_part", chunk)

    # What was known before each message: from its own chunk, else from the chunks before.
    inside = Window.partitionBy("symbol", "_part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("symbol").orderBy("_part")
    parts = rows.groupBy("symbol", "_part").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in names])
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("symbol", "_part", F.row_number().over(across).alias("_nth"), *[F.last(c, True).over(earlier).alias(f"_carried_{c}") for c in names])
    placed = rows.select("*", F.count(F.lit(1)).over(inside).alias("_ahead"), *[F.last(c, True).over(inside).alias(f"_own_{c}") for c in names])
    before = placed.join(carried, ["symbol", "_part"]).withColumns({f"_was_{c}": F.coalesce(f"_own_{c}", f"_carried_{c}") for c in names})

    changed = F.greatest(*[F.coalesce(F.col(c) != F.col(f"_was_{c}"), F.lit(False)) for c in names])
    starts = (before.where(changed | ((F.col("_ahead") == 0) & (F.col("_nth") == 1)))
              .select("symbol", "seq", F.col("ingest_ts").alias("valid_from"), *[f"_was_{c}" for c in names]))
    beside = with_neighbor(starts, ["symbol"], ["seq"], ["valid_from", *[f"_was_{c}" for c in names]], "_next", chunk, direction="next")
    latest = parts.groupBy("symbol").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_part"))).alias(f"_last_{c}") for c in names])
    value = lambda c: F.when(F.col("_next").isNull(), F.col(f"_last_{c}")).otherwise(F.col(f"_next._was_{c}"))
    return with_number(beside, ["symbol"], ["seq"], {"chunk": chunk}, "_version").join(latest, "symbol").select(
        "symbol", (F.col("_version") + 1).cast("int").alias("version"), *[value(c).alias(c) for c in names],
        "valid_from", F.col("_next.valid_from").alias("valid_to"))
