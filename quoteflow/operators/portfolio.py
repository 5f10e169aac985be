"""Daily returns from stored history, and the risk and performance figures built on them.

Quotes are reduced to one close per symbol and exchange day first, by an aggregate that combines
before its shuffle. Everything after that works on one row per symbol and day, so however many quotes
a hot symbol has, its series is only as long as the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.analytics import EXCHANGE_TZ
from quoteflow.operators.feed import clean_watchlist
from quoteflow.operators.views import HISTORY_VIEW_SQL


def daily_closes(view: DataFrame, tz: str = EXCHANGE_TZ) -> DataFrame:
    """Per symbol and exchange day the price above 0 at the latest quote time, the highest of several."""
    day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("quote_ts")))
    last = F.max(F.struct("quote_ts", "price"))
    return (view.where(F.col("quote_ts").isNotNull() & (F.col("price") > 0))
            .groupBy("symbol", day.alias("trade_date")).agg(last.alias("_last"))
            .select("symbol", "trade_date", F.col("_last.price").cast("double").alias("close")))


def daily_returns(closes: DataFrame) -> DataFrame:
    """Add ``day_return``: the close over the symbol's previous one, minus 1; null on its first day."""
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    return closes.withColumn("day_return", F.col("close") / before - 1)


def symbol_risk(view: DataFrame) -> DataFrame:
    """Per symbol: returns counted, daily volatility, beta against the market and the worst fall.

    The market's return of a day is the plain mean of all symbols' returns. Volatility and beta need
    two returns; beta is null where the market didn't move. The worst fall is the largest loss from
    the highest close so far.
    """
    returns = daily_returns(daily_closes(view))
    market = returns.where("day_return IS NOT NULL").groupBy("trade_date").agg(F.avg("day_return").alias("market"))
    peak = F.max("close").over(Window.partitionBy("symbol").orderBy("trade_date"))
    # A day on which no symbol has a return has no market return either.
    days = returns.withColumn("fall", 1 - F.col("close") / peak).join(market, "trade_date", "left")
    enough = F.count("day_return") >= 2
    moved = F.when(F.col("day_return").isNotNull(), F.col("market"))
    return days.groupBy("symbol").agg(
        F.count("day_return").alias("n_returns"),
        F.when(enough, F.stddev_samp("day_return")).alias("volatility"),
        F.when(enough & (F.var_samp(moved) > 0), F.covar_samp("day_return", moved) / F.var_samp(moved)).alias("beta"),
        F.max("fall").alias("max_drawdown"))


def watchlist_performance(watchlist: DataFrame, view: DataFrame) -> DataFrame:
    """Per feed and day the mean return of its watched symbols, and the index level that results from 100.

    Case, padding and repeats in the watchlist don't matter. Days without any return have no row.
    """
    returns = daily_returns(daily_closes(view)).where("day_return IS NOT NULL")
    days = (clean_watchlist(watchlist).join(returns, "symbol").groupBy("feed_id", "trade_date")
            .agg(F.count(F.lit(1)).alias("n_symbols"), F.avg("day_return").alias("avg_return")))
    so_far = Window.partitionBy("feed_id").orderBy("trade_date")
    return days.withColumn("level", 100 * F.product(F.col("avg_return") + 1).over(so_far))


def watchlist_summary(watchlist: DataFrame, changes: DataFrame) -> DataFrame:
    """Per feed: its symbols, those with a percent change, gainers, losers, mean, best and worst.

    ``changes`` has one row per symbol (symbol, change_pct). The mean is rounded half away from zero; of
    several best or worst symbols the first in binary order counts.
    """
    pct, symbol = F.col("change_pct"), F.col("symbol")
    # In whole hundredths, so that the mean is rounded once only.
    total, n = (F.sum(pct) * 100).cast("decimal(38,0)"), F.count(pct)
    mean = F.signum(total).cast("int") * F.floor((F.abs(total) * 2 + n) / (n * 2))
    quoted = lambda order: F.min(F.when(pct.isNotNull(), F.struct(order.alias("by"), symbol.alias("symbol"))))["symbol"]
    return clean_watchlist(watchlist).join(changes, "symbol", "left").groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_symbols"), n.alias("n_quoted"), F.count(F.when(pct > 0, 1)).alias("gainers"),
        F.count(F.when(pct < 0, 1)).alias("losers"), F.when(n > 0, mean / 100).cast("decimal(38,2)").alias("avg_change_pct"),
        quoted(-pct).alias("best"), quoted(pct).alias("worst"))


CROSSOVERS = tuple((short, long) for short in (2, 3, 5) for long in (5, 8, 10) if short < long)


def crossover_backtest(view: DataFrame, pairs: Sequence[tuple[int, int]] = CROSSOVERS) -> DataFrame:
    """Growth from holding a symbol only while its short average close is above the long one.

    Every pair of lengths is tried from the long average's first day on, against holding the symbol all
    the time. Averages are compared exactly, in hundredths. Symbols without a step have no row.
    """
    series = Window.partitionBy("symbol").orderBy("trade_date")
    closes = (daily_closes(view).withColumn("_cents", F.round(F.col("close") * 100).cast("long"))
              .withColumn("_day", F.row_number().over(series)).withColumn("_next", F.lead("close").over(series)))
    sums = {n: F.sum("_cents").over(series.rowsBetween(1 - n, 0)) for n in sorted({n for pair in pairs for n in pair})}
    days = closes.withColumns({f"_sum{n}": total for n, total in sums.items()})
    # A day's answer for every pair: whether the short average is above the long one.
    above = lambda short, long: F.col(f"_sum{short}") * long > F.col(f"_sum{long}") * short
    tried = days.select("symbol", "trade_date", "_day", "close", "_next", F.inline(F.array(*[
        F.struct(F.lit(short).alias("short_n"), F.lit(long).alias("long_n"), above(short, long).alias("_held")) for short, long in pairs])))
    steps = tried.where((F.col("_day") >= F.col("long_n")) & F.col("_next").isNotNull())
    before = F.lag("_held", 1, False).over(Window.partitionBy("symbol", "short_n", "long_n").orderBy("trade_date"))
    return steps.withColumn("_before", before).groupBy("symbol", "short_n", "long_n").agg(
        F.product(F.when(F.col("_held"), F.col("_next") / F.col("close")).otherwise(1.0)).alias("rule_growth"),
        (F.max_by("_next", "_day") / F.min_by("close", "_day")).alias("hold_growth"),
        F.count(F.when(F.col("_held") & ~F.col("_before"), 1)).alias("n_buys"))


# Reference SQL (DuckDB dialect) of the same figures, used by the tests.
RETURNS_SQL = f"""closes AS (
  SELECT symbol, CAST(timezone('America/New_York', timezone('UTC', quote_ts)) AS DATE) AS trade_date,
         CAST(arg_max(price, (quote_ts, price)) AS DOUBLE) AS close
  FROM ({HISTORY_VIEW_SQL}) WHERE quote_ts IS NOT NULL AND price > 0 GROUP BY ALL),
returns AS (
  SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS r,
         1 - close / max(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS fall FROM closes)"""

SYMBOL_RISK_SQL = f"""
WITH {RETURNS_SQL},
market AS (SELECT trade_date, avg(r) AS m FROM returns GROUP BY trade_date)
SELECT symbol, count(r) AS n_returns, stddev_samp(r) AS volatility,
       CASE WHEN count(r) >= 2 AND var_samp(m) FILTER (r IS NOT NULL) > 0
            THEN covar_samp(r, m) / var_samp(m) FILTER (r IS NOT NULL) END AS beta,
       max(fall) AS max_drawdown
FROM returns JOIN market USING (trade_date) GROUP BY symbol"""

WATCHLIST_PERFORMANCE_SQL = f"""
WITH {RETURNS_SQL},
days AS (
  SELECT feed_id, trade_date, count(*) AS n_symbols, avg(r) AS avg_return
  FROM (SELECT DISTINCT feed_id, upper(trim(symbol)) AS symbol FROM watchlist) JOIN returns USING (symbol)
  WHERE r IS NOT NULL GROUP BY feed_id, trade_date)
SELECT *, 100 * product(1 + avg_return) OVER (PARTITION BY feed_id ORDER BY trade_date) AS level FROM days"""
