"""Which symbols move alike: every symbol's closest peers by the correlation of daily returns.

Symbols are spread over a fixed number of blocks. Every two blocks meet in one task, which compares
their symbols by matrix products over the calendar and keeps only each symbol's best peers, so what is
shuffled afterwards grows with the symbols and not with their pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.portfolio import RETURNS_SQL

BLOCKS, TILE = 16, 512
PEER_SCHEMA = "symbol string, peer string, correlation double, n_dates long"


def _matrix(rows: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by symbol and day, 0 where there is none, and where there is one."""
    values, there = np.zeros((len(rows), len(days))), np.zeros((len(rows), len(days)))
    for i, (when, returns) in enumerate(zip(rows["days"], rows["returns"])):
        at = np.searchsorted(days, when)
        values[i, at], there[i, at] = returns, 1
    return values, there


def correlations(a: tuple, b: tuple, least_dates: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of each row of ``a`` with each of ``b`` over their common days, and how many those are.

    Pairs with too few days, or with one side flat on them, have minus infinity.
    """
    (x, in_x), (y, in_y) = a, b
    n = in_x @ in_y.T
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    square_x, square_y = n * (x ** 2 @ in_y.T), n * (in_x @ (y ** 2).T)
    spread_x, spread_y = square_x - sum_x ** 2, square_y - sum_y ** 2
    with np.errstate(divide="ignore", invalid="ignore"):
        result = (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    enough = n >= least_dates
    # Differences of nearly equal sums are not exact enough: these pairs are worked out one by one.
    for i, j in np.argwhere(enough & ((spread_x <= 1e-6 * square_x) | (spread_y <= 1e-6 * square_y))):
        both = (in_x[i] * in_y[j]) > 0
        flat = np.ptp(x[i, both]) == 0 or np.ptp(y[j, both]) == 0
        result[i, j] = -np.inf if flat else np.corrcoef(x[i, both], y[j, both])[0, 1]
    return np.where(enough, np.round(result, 9), -np.inf), n


def _best(names: np.ndarray, peers: np.ndarray, values: np.ndarray, dates: np.ndarray, k: int) -> pd.DataFrame:
    """Each row's ``k`` highest values; of equal ones those of the first peers, which stand in binary order."""
    order = np.argsort(-values, axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(names)), order.shape[1])
    at = order.ravel()
    found = pd.DataFrame({"symbol": names[row], "peer": peers[at], "correlation": values[row, at], "n_dates": dates[row, at].astype(np.int64)})
    return found[np.isfinite(found["correlation"])]


def correlated_peers(returns: DataFrame, k: int = 5, least_dates: int = 10) -> DataFrame:
    """Per symbol the ``k`` others whose daily returns (symbol, trade_date, day_return) went most like its own.

    Correlations are rounded to nine places before they are compared; ties go to the first peer in binary
    order. Pairs with fewer than ``least_dates`` common days, or with one side flat on them, are left out.
    """
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol")
        days = np.unique(np.concatenate(rows["days"].to_list()))
        first, second = (rows[rows["block"] == block] for block in key)
        names, peers, a, b = first["symbol"].to_numpy(), second["symbol"].to_numpy(), _matrix(first, days), _matrix(second, days)
        parts = [correlations((a[0][i:i + TILE], a[1][i:i + TILE]), b, least_dates) for i in range(0, len(names), TILE)]
        if not parts or not len(peers):
            return pd.DataFrame({"symbol": names[:0], "peer": names[:0], "correlation": np.zeros(0), "n_dates": np.zeros(0, np.int64)})
        values, dates = (np.concatenate(p) for p in zip(*parts))
        if key[0] == key[1]:
            # Each pair counts once, so that both sides show the same figure.
            upper = np.triu(np.ones(values.shape, bool), 1)
            values = np.where(upper, values, np.where(upper.T, values.T, -np.inf))
            return _best(names, peers, values, dates, k)
        return pd.concat([_best(names, peers, values, dates, k), _best(peers, names, values.T, dates.T, k)])

    day = F.struct(F.unix_date("trade_date").alias("day"), F.col("day_return").alias("r"))
    series = (returns.where("day_return IS NOT NULL").groupBy("symbol").agg(F.array_sort(F.collect_list(day)).alias("_days"))
              .select("symbol", F.pmod(F.xxhash64("symbol"), F.lit(BLOCKS)).cast("int").alias("block"),
                      F.col("_days.day").alias("days"), F.col("_days.r").alias("returns")))
    other = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    meetings = series.withColumn("_other", other).select(
        "*", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high")).drop("_other")
    best = meetings.groupBy("low", "high").applyInPandas(compare, PEER_SCHEMA)
    place = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("symbol", "rank", "peer", "correlation", "n_dates")


# Reference SQL (DuckDB dialect) of the same peers, used by the tests.
CORRELATED_PEERS_SQL = f"""
WITH {RETURNS_SQL},
pairs AS (
  SELECT a.symbol, b.symbol AS peer, round(corr(a.r, b.r), 9) AS correlation, count(*) AS n_dates
  FROM returns a JOIN returns b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
  WHERE a.r IS NOT NULL AND b.r IS NOT NULL GROUP BY a.symbol, b.symbol
  HAVING count(*) >= 10 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS INTEGER) AS rank,
       peer, correlation, n_dates
FROM pairs QUALIFY rank <= 5"""
