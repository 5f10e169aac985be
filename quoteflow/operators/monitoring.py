"""Operating reports over the feed and the message log: poll health, coverage, rejects, lag.

Every report is a grouped aggregate whose output is tiny next to its input; Spark combines
partial aggregates before the shuffle, so the message log is never moved whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.fields import MARKET_STATE, PRICE
from quoteflow.functions.sequence import with_neighbor
from quoteflow.operators.feed import clean_watchlist, detect_market_close, encode_messages, poll_market_state
from quoteflow.operators.messages import decode_messages, distinct_messages, quote_epoch, reject_reason
from quoteflow.operators.views import HISTORY_VIEW_SQL
from quoteflow.sources.responses import flatten_quotes, parse_responses

# Messages are cut into chunks of this many arrival numbers for the next-message lookup.
SEQ_CHUNK = 1 << 20


def _epoch_seconds(ts: Column) -> Column:
    """Epoch seconds of a zone-less UTC timestamp, fraction kept."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            ts) / F.lit(1_000_000.0)


def feed_poll_health(responses: DataFrame) -> DataFrame:
    """Per feed and UTC day: rows, distinct polls, unreadable, empty and quote counts.

    Every landed row is parsed where it lies and only its small outcome (readable, number of
    quotes) is grouped by poll, so response bodies are never shuffled.
    """
    outcomes = parse_responses(responses).select(
        "poll_id", "feed_id", F.to_date("polled_at").alias("poll_date"), "readable", "n_results")
    per_poll = (outcomes.groupBy("poll_id", "feed_id", "poll_date")
                .agg(F.count(F.lit(1)).alias("_rows"), F.first("readable").alias("readable"),
                     F.first("n_results").alias("n_results")))
    return (per_poll.groupBy("feed_id", "poll_date").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_polls"),
        F.count(F.when(~F.col("readable"), 1)).alias("n_unreadable"),
        F.count(F.when(F.col("readable") & (F.col("n_results") == 0), 1)).alias("n_empty"),
        F.coalesce(F.sum("n_results"), F.lit(0)).cast("bigint").alias("n_quotes")))


def watchlist_coverage(parsed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per feed and configured ticker: readable polls, those carrying the ticker, and misses."""
    readable = parsed.where(F.col("readable"))
    feed_polls = readable.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_polls"))
    carried = (flatten_quotes(parsed).select("feed_id", "poll_id", "symbol").distinct()
               .groupBy("feed_id", "symbol").agg(F.count(F.lit(1)).alias("n_present")))
    wl = clean_watchlist(watchlist)
    return (wl.join(feed_polls, "feed_id", "left").join(carried, ["feed_id", "symbol"], "left")
            .select("feed_id", "symbol",
                    F.coalesce("n_polls", F.lit(0)).cast("bigint").alias("n_polls"),
                    F.coalesce("n_present", F.lit(0)).cast("bigint").alias("n_present"))
            .withColumn("n_missing", F.col("n_polls") - F.col("n_present")))


def reject_summary(validated: DataFrame) -> DataFrame:
    """Distinct messages per topic, landing day and reason (``accepted`` when accepted)."""
    counts = (validated.groupBy("topic", F.to_date("ingest_ts").alias("ingest_date"),
                                F.coalesce("reject_reason", F.lit("accepted")).alias("reject_reason"))
              .agg(F.count(F.lit(1)).alias("n_messages")))
    w = Window.partitionBy("topic", "ingest_date")
    return counts.withColumn("share", F.col("n_messages") / F.sum("n_messages").over(w))


def with_lag(accepted: DataFrame) -> DataFrame:
    """Accepted messages with ``quote_epoch`` and ``lag_s`` (landing minus quote time)."""
    return (accepted.withColumn("quote_epoch", quote_epoch(F.col("fields")))
            .where(F.col("quote_epoch").isNotNull())
            .withColumn("lag_s", _epoch_seconds(F.col("ingest_ts")) - F.col("quote_epoch")))


def late_messages(accepted: DataFrame, threshold_s: float = 60.0) -> DataFrame:
    return (with_lag(accepted).where(F.col("lag_s") > threshold_s)
            .select("seq", "symbol", "quote_epoch", "ingest_ts", "lag_s"))


def ingest_lag_quantiles(accepted: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentiles of landing lag per topic and day.

    ``percentile_approx`` keeps a bounded sketch per group, with rank error 1/accuracy.
    """
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy)
    return (with_lag(accepted)
            .groupBy("topic", F.to_date("ingest_ts").alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("n_messages"), q.alias("_q"), F.max("lag_s").alias("max_lag_s"))
            .select("topic", "ingest_date", "n_messages", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"), "max_lag_s"))


def field_fill_rates(accepted: DataFrame) -> DataFrame:
    """Per topic and field: how often accepted messages carry it, empty or blank-padded.

    One pass: every message contributes its entries plus one marker entry with a null name,
    so the same aggregate counts the messages per topic; a window over the small result
    attaches that count to each field.
    """
    marker = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    v = F.col("value")
    counts = (accepted.select("topic", F.inline(F.concat(F.map_entries("fields"), marker)))
              .groupBy("topic", F.col("key").alias("field")).agg(
                  F.count(F.lit(1)).alias("n_present"),
                  F.count(F.when(v == "", 1)).alias("n_empty"),
                  F.count(F.when((v != "") & (v != F.trim(v)), 1)).alias("n_blank_padded")))
    per_topic = Window.partitionBy("topic")
    total = F.max(F.when(F.col("field").isNull(), F.col("n_present"))).over(per_topic)
    return (counts.withColumn("n_messages", total).where(F.col("field").isNotNull())
            .select("topic", "field", "n_messages", "n_present", "n_empty", "n_blank_padded",
                    (F.col("n_present") / F.col("n_messages")).alias("present_share")))


def distinct_symbols_daily(accepted: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact message counts and a HyperLogLog estimate of distinct symbols per topic and day."""
    return (accepted.groupBy("topic", F.to_date("ingest_ts").alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.greatest(F.approx_count_distinct("symbol", rsd), F.lit(1)).cast("bigint")
                 .alias("approx_symbols")))


def eod_closes(accepted: DataFrame) -> DataFrame:
    """One decoded closing quote per end-of-day message: symbol, state, time and price."""
    f = F.col("fields")
    return accepted.select("seq", "symbol", f.getItem(MARKET_STATE).alias("market_state"),
                           quote_epoch(f).alias("quote_epoch"), f.getItem(PRICE).alias("price"))


def double_publish_check(messages: DataFrame, topics: Sequence[str] = ("live-quotes",)) -> DataFrame:
    """Pairs of consecutive messages (by seq, within a topic) with identical key and value.

    Only the digests of the texts are put in order, in chunks of the arrival numbers, so neither the
    texts nor the log as a whole pass through one task; the texts of pairs alone are fetched and decoded.
    """
    m = messages.where(F.col("topic").isin(list(topics)) & F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull())
    digest = F.sha2(F.concat(F.length("msg_key").cast("string"), F.lit(" "), "msg_key", "msg_value"), 256)
    order = distinct_messages(m.select("topic", "seq", digest.alias("_digest")))
    beside = with_neighbor(order, ["topic"], ["seq"], ["seq", "_digest"], "_next", F.floor(F.col("seq") / SEQ_CHUNK), direction="next")
    pairs = beside.where(F.col("_next._digest") == F.col("_digest")).select("seq", F.col("_next.seq").alias("second_seq"))
    decoded = decode_messages(distinct_messages(m.join(pairs, "seq")))
    return decoded.select(F.col("seq").alias("first_seq"), "second_seq", "symbol", F.col("fields").getItem(MARKET_STATE).alias("market_state"))


def quote_fates(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every polled quote with what its watchlist and its message make of it, whatever its poll's state.

    ``_fate`` is ``unlisted``, the reason for which the quote's message is rejected, or ``stored``. Of the
    quote itself only the market state is kept. The accounts read these rows several times, so they are
    meant to be written first: parsing, encoding and decoding are dear.
    """
    listed = clean_watchlist(watchlist).withColumn("_listed", F.lit(True))
    marked = quotes.join(listed, ["feed_id", "symbol"], "left")
    fate = F.when(F.col("_listed"), F.coalesce(reject_reason(), F.lit("stored"))).otherwise("unlisted")
    return decode_messages(encode_messages(marked)).select(
        "feed_id", "poll_id", "pos", F.to_date("polled_at").alias("poll_date"), fate.alias("_fate"),
        F.map_filter("quote", lambda name, _: name == MARKET_STATE).alias("quote"))


def quote_accounting(fates: DataFrame) -> DataFrame:
    """What became of every polled quote, per feed and UTC day: how many, and the history rows they add.

    ``fates`` has the rows of ``quote_fates``. A quote is ``unlisted``, else ``closed`` (polled after the
    close was published), else rejected for the reason its message gives, else ``stored``. Quotes are
    counted per poll before anything is joined.
    """
    actions = detect_market_close(poll_market_state(fates.where(F.col("_fate") != "unlisted")))
    per_poll = fates.groupBy("feed_id", "poll_id", "poll_date", "_fate").agg(F.count(F.lit(1)).alias("_n"))
    late = (F.col("_fate") != "unlisted") & (F.col("action") == "drop")
    copies = F.when(F.col("fate") == "stored", F.when(F.col("action") == "edge", 2).otherwise(1)).otherwise(0)
    return (per_poll.join(actions.select("feed_id", "poll_id", "action"), ["feed_id", "poll_id"], "left")
            .withColumn("fate", F.when(late, "closed").otherwise(F.col("_fate")))
            .groupBy("feed_id", "poll_date", "fate")
            .agg(F.sum("_n").alias("n_quotes"), F.sum(F.col("_n") * copies).alias("n_history_rows")))


def inconsistent_quotes(view: DataFrame, tolerance: str = "0.02") -> DataFrame:
    """Quotes of the typed history view whose numbers contradict each other, one row per failed check.

    A comparison with a missing number never fails, and doesn't keep the others from failing.
    """
    c = F.col
    off = F.abs(c("price") - c("prev_close") - c("change")) > F.lit(tolerance).cast("decimal(38,2)")
    checks = {"range": [c("day_low") > c("day_high")], "price": [c("price") < c("day_low"), c("price") > c("day_high")],
              "open": [c("open_price") < c("day_low"), c("open_price") > c("day_high")], "change": [off]}
    failed = F.array(*[F.when(reduce(Column.__or__, [F.coalesce(t, F.lit(False)) for t in tests]), name) for name, tests in checks.items()])
    return view.select("record_id", F.explode(F.array_compact(failed)).alias("failed_check"), "symbol", "quote_ts", "price")


INCONSISTENT_QUOTES_SQL = f"""
SELECT record_id, failed_check, symbol, quote_ts, price FROM (
  SELECT *, unnest(['range', 'price', 'open', 'change']) AS failed_check,
         unnest([day_low > day_high, coalesce(price < day_low, false) OR coalesce(price > day_high, false),
                 coalesce(open_price < day_low, false) OR coalesce(open_price > day_high, false),
                 abs(price - prev_close - change) > 0.02]) AS failed
  FROM ({HISTORY_VIEW_SQL})) WHERE failed"""


# Reference SQL (DuckDB dialect) for the poll reports, used by the tests.
FEED_POLL_HEALTH_SQL = """
WITH per_poll AS (
  SELECT poll_id, any_value(feed_id) AS feed_id, CAST(any_value(polled_at) AS DATE) AS poll_date,
         count(*) AS n_rows, any_value(body) AS body
  FROM poll_responses GROUP BY poll_id),
p AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS vb FROM per_poll),
r AS (SELECT *, coalesce(json_type(vb, '$.quoteResponse.result') = 'ARRAY', false) AS readable FROM p)
SELECT feed_id, poll_date, CAST(sum(n_rows) AS BIGINT) AS n_rows, count(*) AS n_polls,
       count(*) FILTER (WHERE NOT readable) AS n_unreadable,
       count(*) FILTER (WHERE readable AND json_array_length(vb, '$.quoteResponse.result') = 0) AS n_empty,
       CAST(coalesce(sum(CASE WHEN readable THEN json_array_length(vb, '$.quoteResponse.result') END), 0) AS BIGINT)
         AS n_quotes
FROM r GROUP BY feed_id, poll_date"""


def _coverage_sql() -> str:
    from quoteflow.sources.responses import QUOTES_CTE
    return f"""WITH {QUOTES_CTE},
wl AS (SELECT DISTINCT feed_id, upper(trim(symbol)) AS symbol FROM watchlist),
fp AS (SELECT feed_id, count(*) AS n FROM parsed WHERE readable GROUP BY feed_id),
pr AS (SELECT feed_id, symbol, count(DISTINCT poll_id) AS n FROM quotes GROUP BY feed_id, symbol)
SELECT wl.feed_id, wl.symbol, coalesce(fp.n, 0) AS n_polls, coalesce(pr.n, 0) AS n_present,
       coalesce(fp.n, 0) - coalesce(pr.n, 0) AS n_missing
FROM wl LEFT JOIN fp ON fp.feed_id = wl.feed_id
LEFT JOIN pr ON pr.feed_id = wl.feed_id AND pr.symbol = wl.symbol"""


WATCHLIST_COVERAGE_SQL = _coverage_sql()
