"""Dashboard sheets and measures over the typed views: filters, joins, aggregates and steps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.sequence import with_neighbor

EXCHANGE_TZ = "America/New_York"


def _ts(value: str | datetime) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def filter_symbol(view: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Rows whose symbol equals one of ``symbols`` exactly."""
    return view.where(F.col("symbol").isin(list(symbols)))


def filter_time_range(view: DataFrame, start: str | datetime | None = None,
                      end: str | datetime | None = None) -> DataFrame:
    """Rows with start <= quote_ts <= end; null times never qualify. Missing bounds are open."""
    cond = F.col("quote_ts").isNotNull()
    if start is not None:
        cond = cond & (F.col("quote_ts") >= _ts(start))
    if end is not None:
        cond = cond & (F.col("quote_ts") <= _ts(end))
    return view.where(cond)


def high_low_diff(view: DataFrame) -> DataFrame:
    return view.withColumn("high_low_diff", (F.col("day_high") - F.col("day_low")).cast("decimal(38,2)"))


def close_open_diff(view: DataFrame) -> DataFrame:
    return view.withColumn("close_open_diff",
                           (F.col("prev_close") - F.col("open_price")).cast("decimal(38,2)"))


def history_with_live(history: DataFrame, live: DataFrame, how: str = "left") -> DataFrame:
    """Each history row with its symbol's live quote; live columns get the suffix ``_live``.

    The live view holds one row per symbol, so no history row is multiplied. Its size grows
    with the symbol count only, and adaptive execution broadcasts it when it is small enough.
    """
    suffixed = live.select("symbol", *[F.col(c).alias(f"{c}_live") for c in live.columns if c != "symbol"])
    return history.join(suffixed, "symbol", how)


def history_for_live(history: DataFrame, live: DataFrame, predicate: Column) -> DataFrame:
    """History rows of the symbols of live rows matching ``predicate``; never multiplied."""
    symbols = live.where(predicate).select("symbol").distinct()
    return history.join(symbols, "symbol", "left_semi").select(*history.columns)


def live_for_history(live: DataFrame, history: DataFrame, predicate: Column) -> DataFrame:
    """Live rows of the symbols of history rows matching ``predicate``; each live row once.

    The matching history rows are reduced to distinct symbols (a partial aggregate on each
    task) before anything is shuffled or broadcast.
    """
    symbols = history.where(predicate).select("symbol").distinct()
    return live.join(symbols, "symbol", "left_semi").select(*live.columns)


LIVE_BOARD_COLUMNS = ["symbol", "prev_close", "change", "change_pct", "currency", "volume"]


def live_board(live_view: DataFrame) -> DataFrame:
    """The Live sheet: distinct symbol, previous close, change, percent, currency and volume."""
    return live_view.select(*LIVE_BOARD_COLUMNS).distinct()


def price_points(view: DataFrame) -> DataFrame:
    """Distinct (quote_ts, price) points; rows missing either are left out."""
    return (view.where(F.col("quote_ts").isNotNull() & F.col("price").isNotNull())
            .select("quote_ts", "price").distinct())


def price_history(view: DataFrame, symbols: Sequence[str], start, end) -> DataFrame:
    """The History sheet: distinct time and price points of the symbols within the bounds."""
    return price_points(filter_time_range(filter_symbol(view, symbols), start, end))


def intraday_prices(view: DataFrame, symbol: str, start, end) -> DataFrame:
    """The Day sheet: the same points for one symbol within one day's bounds."""
    return price_history(view, [symbol], start, end)


def all_price_points(view: DataFrame) -> DataFrame:
    return price_points(view)


def sum_spreads(view: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    return view.groupBy(*by).agg(
        F.sum(F.col("day_high") - F.col("day_low")).cast("decimal(38,2)").alias("sum_high_low"),
        F.sum(F.col("prev_close") - F.col("open_price")).cast("decimal(38,2)").alias("sum_close_open"))


def sum_prices(view: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    return view.groupBy(*by).agg(F.sum("prev_close").cast("decimal(38,2)").alias("sum_prev_close"),
                                 F.sum("price").cast("decimal(38,2)").alias("sum_price"))


def _mean(c: str) -> Column:
    """Mean of the non-null values as a double, from the exact decimal sum."""
    return F.sum(c).cast("double") / F.count(c)


def avg_low_open(view: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    return view.groupBy(*by).agg(_mean("day_low").alias("avg_day_low"), _mean("open_price").alias("avg_open"))


def count_history(view: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    return view.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"))


def unique_price(view: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """The price when all non-null prices of a group agree, else null with ``is_mixed``."""
    lo, hi = F.min("price"), F.max("price")
    return view.groupBy(*by).agg(F.when(lo == hi, lo).alias("price"),
                                 F.coalesce(lo != hi, F.lit(False)).alias("is_mixed"))


def rollup_by_year(view: DataFrame) -> DataFrame:
    """History measures per year of the quote time; null times form their own group."""
    return view.groupBy(F.year("quote_ts").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("prev_close").cast("decimal(38,2)").alias("sum_prev_close"),
        F.sum("price").cast("decimal(38,2)").alias("sum_price"),
        F.sum("volume").cast("bigint").alias("sum_volume"),
        _mean("price").alias("avg_price"))


def symbol_domain(view: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct symbols with a quote in the range; without bounds, every symbol of the view."""
    if start is None and end is None:
        return view.select("symbol").distinct()
    return filter_time_range(view, start, end).select("symbol").distinct()


def price_steps(view: DataFrame, symbols: Sequence[str] | None = None, start=None, end=None) -> DataFrame:
    """Each symbol's distinct price points as steps holding a price until the next point.

    The next point comes from a chunked lead (one chunk per symbol and day), so a symbol with
    a large share of all quotes is spread over many tasks instead of one.
    """
    v = view
    if symbols is not None:
        v = filter_symbol(v, symbols)
    if start is not None or end is not None:
        v = filter_time_range(v, start, end)
    points = (v.where(F.col("quote_ts").isNotNull() & F.col("price").isNotNull())
              .select("symbol", "quote_ts", "price").distinct())
    stepped = with_neighbor(points, ["symbol"], ["quote_ts", "price"], ["quote_ts"], "_next",
                            F.to_date("quote_ts"), direction="next")
    return stepped.select("symbol", F.col("quote_ts").alias("valid_from"), "price",
                          F.col("_next").getField("quote_ts").alias("valid_to"))


def live_history_drift(live_view: DataFrame, history_view: DataFrame) -> DataFrame:
    """Per symbol, the live quote against the newest stored history quote; flags a lagging live table.

    The history side is one grouped pass (partial aggregates before the shuffle): the newest
    (time, price) pair per symbol, null for a symbol whose rows all lack a time.
    """
    newest = F.max(F.when(F.col("quote_ts").isNotNull(), F.struct("quote_ts", "price")))
    hist = history_view.groupBy("symbol").agg(newest.alias("_h")).select(
        "symbol", F.col("_h.quote_ts").alias("hist_ts"), F.col("_h.price").alias("hist_price"))
    live = live_view.select("symbol", F.col("quote_ts").alias("live_ts"), F.col("price").alias("live_price"))
    both = live.join(hist, "symbol", "full")
    lags = F.coalesce((F.col("hist_ts") > F.col("live_ts"))
                      | (F.col("live_ts").isNull() & F.col("hist_ts").isNotNull()), F.lit(False))
    return both.select("symbol", "live_ts", "live_price", "hist_ts", "hist_price", lags.alias("lags"))


def daily_price_range(view: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per symbol and exchange trading day: stored quotes, lowest and highest price, first and last time."""
    day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("quote_ts")))
    return (view.where(F.col("quote_ts").isNotNull())
            .groupBy("symbol", day.alias("trade_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"), F.min("quote_ts").alias("first_ts"),
                 F.max("quote_ts").alias("last_ts")))


def history_gaps(view: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per symbol and trading day, the longest gap between consecutive distinct quote times.

    The lag runs per (symbol, trading day), so no task holds more than one symbol-day.
    """
    day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("quote_ts")))
    points = (view.where(F.col("quote_ts").isNotNull())
              .select("symbol", day.alias("trade_date"), "quote_ts").distinct())
    w = Window.partitionBy("symbol", "trade_date").orderBy("quote_ts")
    prev = F.lag("quote_ts").over(w)
    gaps = points.withColumn("_prev", prev).withColumn(
        "_gap", F.timestamp_diff("SECOND", F.col("_prev"), F.col("quote_ts")))
    # Largest gap, the earliest on ties: max over (gap, -start).
    best = F.max(F.when(F.col("_gap").isNotNull(),
                        F.struct(F.col("_gap").alias("g"),
                                 (-F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"),
                                                    F.col("_prev"))).alias("neg"),
                                 F.col("_prev").alias("start"))))
    return (gaps.groupBy("symbol", "trade_date")
            .agg(F.count(F.lit(1)).alias("n_points"), best.alias("_best"),
                 F.min("quote_ts").alias("first_ts"), F.max("quote_ts").alias("last_ts"))
            .select("symbol", "trade_date", "n_points", F.col("_best.g").cast("bigint").alias("max_gap_s"),
                    F.col("_best.start").alias("gap_start"), "first_ts", "last_ts"))



def daily_ohlc(view: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per symbol and exchange trading day: open, high, low and close of the stored prices.

    Open and close are the prices of the earliest and latest quote time (the lower, resp.
    higher, price on a tie), so the result does not depend on row order; volume is the last
    one reported that day. All measures are
    partial aggregates, combined on each task before the shuffle.
    """
    day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("quote_ts")))
    return (view.where(F.col("quote_ts").isNotNull() & F.col("price").isNotNull())
            .groupBy("symbol", day.alias("trade_date"))
            .agg(F.min_by("price", F.struct("quote_ts", "price")).alias("open"),
                 F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max_by("price", F.struct("quote_ts", "price")).alias("close"),
                 F.count(F.lit(1)).alias("n_points"),
                 F.max_by("volume", F.when(F.col("volume").isNotNull(), F.struct("quote_ts", "volume")))
                 .alias("volume")))


def top_movers_daily(view: DataFrame, k: int = 5, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per trading day, the ``k`` biggest gainers and losers by their last percent change of the day.

    Each symbol's day is first reduced to its last quote (a partial aggregate); only those
    few rows per day are ranked, so the window never sees more than one row per symbol.
    """
    day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("quote_ts")))
    last = F.max_by(F.struct("change_pct", "price"), F.struct("quote_ts", "change_pct", "price"))
    closes = (view.where(F.col("quote_ts").isNotNull() & F.col("change_pct").isNotNull())
              .groupBy("symbol", day.alias("trade_date")).agg(last.alias("_l"))
              .select("symbol", "trade_date", F.col("_l.change_pct").alias("change_pct"),
                      F.col("_l.price").alias("price")))
    up = Window.partitionBy("trade_date").orderBy(F.col("change_pct").desc(), "symbol")
    down = Window.partitionBy("trade_date").orderBy(F.col("change_pct").asc(), "symbol")
    gainers = (closes.where(F.col("change_pct") > 0).withColumn("rank", F.row_number().over(up))
               .withColumn("side", F.lit("gainer")))
    losers = (closes.where(F.col("change_pct") < 0).withColumn("rank", F.row_number().over(down))
              .withColumn("side", F.lit("loser")))
    return (gainers.unionByName(losers).where(F.col("rank") <= k)
            .select("trade_date", "side", F.col("rank").cast("int").alias("rank"), "symbol", "change_pct", "price"))

def stale_symbols(view: DataFrame, watchlist: DataFrame, max_age_s: int = 900,
                  as_of: Column | None = None) -> DataFrame:
    """Per feed and watched symbol, its newest stored quote time, age and whether it is stale.

    A symbol is stale when its newest quote is more than ``max_age_s`` seconds older than
    ``as_of``, or when the store holds no quote for it at all. ``as_of`` defaults to the newest
    quote time in the store, taken as a scalar subquery so no row meets every other row.
    The store is reduced to one row per symbol with partial aggregates before the shuffle,
    so the outer join with the (trimmed, upper-cased, de-duplicated) watchlist sees one row
    per symbol however many quotes a hot symbol has.
    """
    from quoteflow.operators.feed import clean_watchlist
    quoted = view.where(F.col("quote_ts").isNotNull())
    clock = quoted.select(F.max("quote_ts")).scalar() if as_of is None else as_of
    newest = quoted.groupBy("symbol").agg(F.max("quote_ts").alias("last_quote_ts"))
    watched = clean_watchlist(watchlist).where(F.col("symbol").isNotNull())
    age = F.timestamp_diff("SECOND", F.col("last_quote_ts"), clock)
    return (watched.join(newest, "symbol", "left")
            .select("feed_id", "symbol", "last_quote_ts", age.alias("age_s"),
                    (F.col("last_quote_ts").isNull() | (age > max_age_s)).alias("stale")))


# Reference SQL (DuckDB dialect) for the dashboard queries, over the typed history view
# ``hv`` and live view ``lv`` of the stored tables; used by the tests.
def _with_views(body: str) -> str:
    from quoteflow.operators.views import HISTORY_VIEW_SQL, LIVE_VIEW_SQL
    return f"WITH hv AS ({HISTORY_VIEW_SQL}),\nlv AS ({LIVE_VIEW_SQL})\n{body}"


_RANGE = "quote_ts BETWEEN TIMESTAMP '2026-03-05 13:30:00' AND TIMESTAMP '2026-03-20 21:00:00'"
_DAY = "quote_ts BETWEEN TIMESTAMP '2026-03-10 00:00:00' AND TIMESTAMP '2026-03-10 23:59:59'"
_NY_DATE = "CAST(timezone('America/New_York', timezone('UTC', quote_ts)) AS DATE)"

FILTER_SYMBOL_SQL = _with_views("SELECT * FROM hv WHERE symbol IN ('QVX', 'QMB')")
FILTER_TIME_RANGE_SQL = _with_views(f"SELECT * FROM hv WHERE {_RANGE}")
HIGH_LOW_DIFF_SQL = _with_views(
    "SELECT record_id, symbol, CAST(day_high - day_low AS DECIMAL(38,2)) AS high_low_diff FROM hv")
CLOSE_OPEN_DIFF_SQL = _with_views(
    "SELECT record_id, symbol, CAST(prev_close - open_price AS DECIMAL(38,2)) AS close_open_diff FROM hv")
HISTORY_WITH_LIVE_SQL = _with_views(
    "SELECT h.record_id, h.symbol, h.quote_ts, h.price, l.prev_close AS prev_close_live, "
    "l.price AS price_live, l.change AS change_live, l.change_pct AS change_pct_live, "
    "l.currency AS currency_live, l.quote_ts AS quote_ts_live, l.volume AS volume_live "
    "FROM hv h LEFT JOIN lv l ON h.symbol = l.symbol")
HISTORY_FOR_LIVE_SQL = _with_views(
    "SELECT * FROM hv WHERE symbol IN (SELECT symbol FROM lv WHERE symbol IN ('QVX', 'QMB') "
    "AND currency = 'USD')")
LIVE_FOR_HISTORY_SQL = _with_views(
    "SELECT * FROM lv WHERE symbol IN (SELECT symbol FROM hv WHERE change_pct >= 10)")
LIVE_BOARD_SQL = _with_views(
    "SELECT DISTINCT symbol, prev_close, change, change_pct, currency, volume FROM lv")
PRICE_HISTORY_SQL = _with_views(
    f"SELECT DISTINCT quote_ts, price FROM hv WHERE symbol = 'QVX' AND {_RANGE} AND price IS NOT NULL")
INTRADAY_PRICES_SQL = _with_views(
    f"SELECT DISTINCT quote_ts, price FROM hv WHERE symbol = 'QVX' AND {_DAY} AND price IS NOT NULL")
ALL_PRICE_POINTS_SQL = _with_views(
    "SELECT DISTINCT quote_ts, price FROM hv WHERE quote_ts IS NOT NULL AND price IS NOT NULL")
SUM_SPREADS_SQL = _with_views(
    "SELECT symbol, CAST(sum(day_high - day_low) AS DECIMAL(38,2)) AS sum_high_low, "
    "CAST(sum(prev_close - open_price) AS DECIMAL(38,2)) AS sum_close_open FROM hv GROUP BY symbol")
SUM_PRICES_SQL = _with_views(
    "SELECT symbol, CAST(sum(prev_close) AS DECIMAL(38,2)) AS sum_prev_close, "
    "CAST(sum(price) AS DECIMAL(38,2)) AS sum_price FROM hv GROUP BY symbol")
AVG_LOW_OPEN_SQL = _with_views(
    "SELECT symbol, CAST(sum(day_low) AS DOUBLE) / count(day_low) AS avg_day_low, "
    "CAST(sum(open_price) AS DOUBLE) / count(open_price) AS avg_open FROM hv GROUP BY symbol")
COUNT_HISTORY_SQL = _with_views("SELECT symbol, count(*) AS n_rows FROM hv GROUP BY symbol")
UNIQUE_PRICE_SQL = _with_views(
    "SELECT symbol, CASE WHEN min(price) = max(price) THEN min(price) END AS price, "
    "coalesce(min(price) <> max(price), false) AS is_mixed FROM hv GROUP BY symbol")
ROLLUP_BY_YEAR_SQL = _with_views(
    "SELECT CAST(year(quote_ts) AS INTEGER) AS year, count(*) AS n_rows, "
    "CAST(sum(prev_close) AS DECIMAL(38,2)) AS sum_prev_close, CAST(sum(price) AS DECIMAL(38,2)) AS sum_price, "
    "CAST(sum(volume) AS BIGINT) AS sum_volume, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price "
    "FROM hv GROUP BY 1")
SYMBOL_DOMAIN_SQL = _with_views(f"SELECT DISTINCT symbol FROM hv WHERE {_RANGE}")
PRICE_STEPS_SQL = _with_views(
    "SELECT symbol, quote_ts AS valid_from, price, "
    "lead(quote_ts) OVER (PARTITION BY symbol ORDER BY quote_ts, price) AS valid_to "
    "FROM (SELECT DISTINCT symbol, quote_ts, price FROM hv WHERE quote_ts IS NOT NULL AND price IS NOT NULL)")
LIVE_HISTORY_DRIFT_SQL = _with_views(
    "SELECT coalesce(l.symbol, h.symbol) AS symbol, l.quote_ts AS live_ts, l.price AS live_price, "
    "h.hist_ts, h.hist_price, coalesce(h.hist_ts > l.quote_ts OR (l.quote_ts IS NULL AND h.hist_ts IS NOT NULL), "
    "false) AS lags FROM lv l FULL JOIN (SELECT s.symbol, m.hist_ts, m.hist_price FROM "
    "(SELECT DISTINCT symbol FROM hv) s LEFT JOIN (SELECT symbol, max(quote_ts) AS hist_ts, "
    "max(price) FILTER (WHERE quote_ts = mx) AS hist_price FROM (SELECT *, max(quote_ts) OVER "
    "(PARTITION BY symbol) AS mx FROM hv WHERE quote_ts IS NOT NULL) GROUP BY symbol) m "
    "ON s.symbol IS NOT DISTINCT FROM m.symbol) h ON l.symbol = h.symbol")
DAILY_PRICE_RANGE_SQL = _with_views(
    f"SELECT symbol, {_NY_DATE} AS trade_date, count(*) AS n_rows, min(price) AS min_price, "
    "max(price) AS max_price, min(quote_ts) AS first_ts, max(quote_ts) AS last_ts "
    "FROM hv WHERE quote_ts IS NOT NULL GROUP BY 1, 2")
HISTORY_GAPS_SQL = _with_views(
    "SELECT symbol, trade_date, count(*) AS n_points, max(gap) AS max_gap_s, "
    "min(prev_ts) FILTER (WHERE gap = mg) AS gap_start, min(quote_ts) AS first_ts, max(quote_ts) AS last_ts "
    "FROM (SELECT *, max(gap) OVER (PARTITION BY symbol, trade_date) AS mg FROM "
    "(SELECT *, CAST(epoch(quote_ts) - epoch(prev_ts) AS BIGINT) AS gap FROM "
    "(SELECT *, lag(quote_ts) OVER (PARTITION BY symbol, trade_date ORDER BY quote_ts) AS prev_ts FROM "
    f"(SELECT DISTINCT symbol, {_NY_DATE} AS trade_date, quote_ts FROM hv WHERE quote_ts IS NOT NULL)))) "
    "GROUP BY symbol, trade_date")
DASHBOARD_SHEETS_SQL = _with_views(
    "SELECT 'live' AS sheet, symbol, NULL::TIMESTAMP AS quote_ts, NULL::DECIMAL(38,2) AS price, prev_close, "
    "change, change_pct, currency, volume FROM (SELECT DISTINCT symbol, prev_close, change, change_pct, "
    "currency, volume FROM lv) "
    "UNION ALL SELECT DISTINCT 'day', symbol, quote_ts, price, NULL, NULL, NULL, NULL, NULL FROM hv "
    f"WHERE symbol = 'QVX' AND {_DAY} AND price IS NOT NULL "
    "UNION ALL SELECT DISTINCT 'history', symbol, quote_ts, price, NULL, NULL, NULL, NULL, NULL FROM hv "
    f"WHERE symbol = 'QVX' AND {_RANGE} AND price IS NOT NULL")

DAILY_OHLC_SQL = _with_views(
    f"SELECT symbol, {_NY_DATE} AS trade_date, arg_min(price, (quote_ts, price)) AS open, max(price) AS high, "
    "min(price) AS low, arg_max(price, (quote_ts, price)) AS close, count(*) AS n_points, "
    "arg_max(volume, (quote_ts, volume)) FILTER (WHERE volume IS NOT NULL) AS volume FROM hv WHERE quote_ts IS NOT NULL AND price IS NOT NULL "
    "GROUP BY 1, 2")
TOP_MOVERS_DAILY_SQL = _with_views(
    "SELECT trade_date, side, CAST(rank AS INTEGER) AS rank, symbol, change_pct, price FROM ("
    "SELECT *, 'gainer' AS side, row_number() OVER (PARTITION BY trade_date ORDER BY change_pct DESC, symbol) AS rank "
    "FROM c WHERE change_pct > 0 UNION ALL "
    "SELECT *, 'loser', row_number() OVER (PARTITION BY trade_date ORDER BY change_pct, symbol) FROM c "
    "WHERE change_pct < 0) WHERE rank <= 5").replace(
    "lv AS (", f"c AS (SELECT symbol, {_NY_DATE} AS trade_date, "
    "arg_max(change_pct, (quote_ts, change_pct, price)) AS change_pct, "
    "arg_max(price, (quote_ts, change_pct, price)) AS price FROM hv "
    "WHERE quote_ts IS NOT NULL AND change_pct IS NOT NULL GROUP BY 1, 2),\nlv AS (", 1)
STALE_SYMBOLS_SQL = _with_views(
    "SELECT feed_id, symbol, last_quote_ts, age_s, last_quote_ts IS NULL OR age_s > 900 AS stale FROM ("
    "SELECT w.feed_id, w.symbol, n.last_quote_ts, "
    "(epoch_us((SELECT max(quote_ts) FROM hv)) - epoch_us(n.last_quote_ts)) // 1000000 AS age_s "
    "FROM (SELECT DISTINCT feed_id, upper(trim(symbol)) AS symbol FROM watchlist WHERE symbol IS NOT NULL) w "
    "LEFT JOIN (SELECT symbol, max(quote_ts) AS last_quote_ts FROM hv WHERE quote_ts IS NOT NULL GROUP BY symbol) n "
    "ON w.symbol = n.symbol)")
