"""The polling side: watchlist filter, market-close gate, topic routing and message encoding.

Every operator takes and returns DataFrames, so the same code serves a batch over landed
responses and each micro-batch of a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.fields import CLOSED, FEED_FIELDS, MARKET_STATE
from quoteflow.functions.sequence import with_neighbor

# Polls of one feed are cut into chunks of this many poll ids for the previous-poll lookup.
POLL_CHUNK = 65536


def clean_watchlist(watchlist: DataFrame) -> DataFrame:
    """Configured tickers per feed, trimmed and upper-cased, each once."""
    return (watchlist
            .select("feed_id", F.upper(F.trim("symbol")).alias("symbol"))
            .dropDuplicates(["feed_id", "symbol"]))


def filter_watchlist(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Quotes whose symbol is on the polling feed's watchlist; the quote symbol compares exactly.

    A semi join never multiplies quotes, even when a feed lists a ticker twice. The watchlist
    side is small, so adaptive execution turns this into a broadcast join once its measured
    size is under the broadcast threshold, and a shuffled join otherwise.
    """
    return quotes.where(F.col("symbol").isNotNull()).join(
        clean_watchlist(watchlist), ["feed_id", "symbol"], "left_semi")


def project_fields(quotes: DataFrame, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """One row per quote and configured field: ``field_no`` (1-based), ``field`` and ``value``.

    An absent key or a JSON null gives the empty string; keys outside the list are dropped.
    """
    # The list is a constant, and one short expression looks up whichever field a row is for.
    listed = F.array(*[F.struct(F.lit(i + 1).alias("field_no"), F.lit(f).alias("field")) for i, f in enumerate(fields)])
    return quotes.select("*", F.inline(listed)).withColumn("value", F.coalesce(F.col("quote")[F.col("field")], F.lit("")))


def poll_market_state(kept: DataFrame) -> DataFrame:
    """Market state per poll: the state of its first kept quote stands for the whole poll."""
    state = F.coalesce(F.col("quote").getItem(MARKET_STATE), F.lit(""))
    return (kept.groupBy("feed_id", "poll_id")
            .agg(F.min_by(state, F.col("pos")).alias("market_state"),
                 F.count(F.lit(1)).alias("n_quotes")))


def poll_states_from_responses(parsed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per readable poll with a kept quote: its market state and kept-quote count, one row per poll.

    Works on each response row alone (the watchlist joins as one ticker array per feed), so it
    needs no grouping and suits streams; equal to ``poll_market_state`` of the flattened quotes.
    """
    lists = clean_watchlist(watchlist).groupBy("feed_id").agg(F.collect_set("symbol").alias("_wl"))
    kept = F.filter("results", lambda q: q.getItem("symbol").isNotNull()
                    & F.array_contains(F.col("_wl"), q.getItem("symbol")))
    return (parsed.where(F.col("readable")).join(lists, "feed_id")
            .withColumn("_kept", kept)
            .where(F.size("_kept") > 0)
            .select("feed_id", "poll_id",
                    F.coalesce(F.col("_kept")[0].getItem(MARKET_STATE), F.lit("")).alias("market_state"),
                    F.size("_kept").cast("bigint").alias("n_quotes")))


def detect_market_close(states: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """Compare each poll's state with the feed's previous poll that had quotes.

    ``action`` is ``open`` unless the state is exactly CLOSED; the first CLOSED poll after a
    non-closed one (or at start-up) is the ``edge``, and later CLOSED polls are ``drop``.
    ``carried`` holds (feed_id, market_state) left by an earlier run; without a row a feed
    starts from the empty state.
    """
    with_prev = with_neighbor(states, ["feed_id"], ["poll_id"], ["market_state"], "_prev",
                              F.floor(F.col("poll_id") / POLL_CHUNK))
    if carried is not None:
        with_prev = with_prev.join(
            carried.select("feed_id", F.col("market_state").alias("_carried")), "feed_id", "left")
    else:
        with_prev = with_prev.withColumn("_carried", F.lit(None).cast("string"))
    prev = F.coalesce(F.col("_prev").getField("market_state"), F.col("_carried"), F.lit(""))
    return with_prev.select(
        "feed_id", "poll_id", "market_state", prev.alias("prev_state"),
        F.when(F.col("market_state") != CLOSED, "open")
         .when(prev != CLOSED, "edge")
         .otherwise("drop").alias("action"))


def _copies(topics: Sequence[str], copy_no: int) -> list:
    return [F.struct(F.lit(t).alias("topic"), F.lit(copy_no).alias("copy_no")) for t in topics]


def route_quotes(kept: DataFrame, actions: DataFrame, live_topics: Sequence[str] = ("live-quotes",),
                 eod_topics: Sequence[str] = ("eod-quotes",), repeat_close: bool = True) -> DataFrame:
    """One row per topic copy of each kept quote, by its poll's action.

    open: one copy per live topic; edge: two per live topic (one with ``repeat_close`` off)
    and one per end-of-day topic; drop: none.
    """
    open_copies = _copies(live_topics, 1)
    edge_copies = _copies(live_topics, 1) + (_copies(live_topics, 2) if repeat_close else []) \
        + _copies(eod_topics, 1)
    empty = F.array().cast("array<struct<topic:string,copy_no:int>>")
    routes = (F.when(F.col("action") == "open", F.array(*open_copies) if open_copies else empty)
               .when(F.col("action") == "edge", F.array(*edge_copies) if edge_copies else empty)
               .otherwise(empty))
    return (kept.join(actions.select("feed_id", "poll_id", "action"), ["feed_id", "poll_id"])
            .select("*", F.inline(routes)))


def fan_out_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Every message once per listed topic; a topic listed twice gives two copies."""
    return (messages.drop("topic")
            .withColumn("topic", F.explode(F.array(*[F.lit(t) for t in topics]))))


def encode_messages(quotes: DataFrame, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """Self-describing messages: the key lists the field names, the value their quoted text.

    Values are wrapped in double quotes and joined by commas without escaping, as on the wire. One short
    expression looks up whichever field is next; one for each field makes code too long to run fast.
    """
    names = F.array(*[F.lit(f) for f in fields])
    values = F.transform(names, lambda f: F.concat(F.lit('"'), F.coalesce(F.col("quote")[f], F.lit("")), F.lit('"')))
    return quotes.withColumn("msg_key", F.lit(",".join(fields))).withColumn("msg_value", F.array_join(values, ","))


# Reference SQL (DuckDB dialect) for the feed operators; the tests check the DataFrame
# versions against it. ``kept`` is the watchlist-filtered quotes.
def _feed_sql(body: str) -> str:
    from quoteflow.sources.responses import QUOTES_CTE
    return f"""WITH {QUOTES_CTE},
wl AS (SELECT DISTINCT feed_id, upper(trim(symbol)) AS symbol FROM watchlist),
kept AS (SELECT * FROM quotes q WHERE symbol IS NOT NULL
         AND EXISTS (SELECT 1 FROM wl WHERE wl.feed_id = q.feed_id AND wl.symbol = q.symbol)),
states AS (SELECT feed_id, poll_id, arg_min(coalesce(json_extract_string(q, '$.marketState'), ''), pos) AS market_state,
                  count(*) AS n_quotes FROM kept GROUP BY feed_id, poll_id),
actions AS (SELECT feed_id, poll_id, market_state, prev_state,
                   CASE WHEN market_state <> 'CLOSED' THEN 'open' WHEN prev_state <> 'CLOSED' THEN 'edge'
                        ELSE 'drop' END AS action
            FROM (SELECT *, coalesce(lag(market_state) OVER (PARTITION BY feed_id ORDER BY poll_id), '') AS prev_state
                  FROM states))
{body}"""


FILTER_WATCHLIST_SQL = _feed_sql("SELECT feed_id, poll_id, pos, symbol FROM kept")
POLL_MARKET_STATE_SQL = _feed_sql("SELECT * FROM states")
DETECT_MARKET_CLOSE_SQL = _feed_sql("SELECT * FROM actions")
ROUTE_QUOTES_SQL = _feed_sql("""
SELECT k.feed_id, k.poll_id, k.pos, k.symbol, c.topic, c.copy_no
FROM kept k JOIN actions a USING (feed_id, poll_id)
JOIN (VALUES ('open', 'live-quotes', 1), ('edge', 'live-quotes', 1), ('edge', 'live-quotes', 2),
             ('edge', 'eod-quotes', 1)) c(action, topic, copy_no) ON c.action = a.action""")
FAN_OUT_TOPICS_SQL = """
SELECT seq, t.topic, msg_key, msg_value
FROM (SELECT DISTINCT ON (seq) * FROM quote_messages WHERE topic = 'live-quotes') m,
     (VALUES ('live-quotes'), ('mirror-a'), ('mirror-b')) t(topic)"""
