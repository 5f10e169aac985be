"""The mix of a watchlist's symbols whose value swings least from day to day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.feed import clean_watchlist
from quoteflow.operators.portfolio import daily_closes, daily_returns

#: A mix is good enough once its risk is proven to lie within this share of the least one, or this far above it.
SHARE, SLACK = 1e-4, 1e-8


def least_norm_mix(points: np.ndarray) -> np.ndarray:
    """Weights, none negative and adding up to 1, that bring the weighted sum of the columns nearest to zero.

    Wolfe's method: the mix moves to the nearest point of the plane through its columns, columns whose
    weight would turn negative leave, and the column that lies furthest towards zero enters. That column
    also bounds what any mix can reach, which tells when to stop.
    """
    size = np.sqrt((points ** 2).sum(0))
    scaled = points / (size.max() or 1.0)
    inside, weights = np.array([size.argmin()]), np.ones(1)
    least = np.inf
    while True:
        at = scaled[:, inside] @ weights
        norm = np.sqrt(at @ at)
        ahead = at @ scaled
        if norm <= SLACK or norm - ahead.min() / norm <= max(SHARE * norm, SLACK) or norm >= least:
            break
        least = norm
        inside, weights = np.append(inside, ahead.argmin()), np.append(weights, 0.0)
        while True:
            plane = np.linalg.lstsq(scaled[:, inside].T @ scaled[:, inside] + 1, np.ones(len(inside)), rcond=None)[0]
            plane /= plane.sum()
            out = plane <= 1e-12
            if not out.any():
                weights = plane
                break
            part = (weights[out] / np.maximum(weights[out] - plane[out], 1e-300)).min()
            weights = np.maximum(weights + min(part, 1.0) * (plane - weights), 0)
            stay = weights > 1e-12
            inside, weights = inside[stay], weights[stay] / weights[stay].sum()
    mix = np.zeros(points.shape[1])
    mix[inside] = weights
    return mix


def _feed_mix(rows: pd.DataFrame) -> pd.DataFrame:
    days = rows.pivot(index="trade_date", columns="symbol", values="day_return").sort_index().sort_index(axis=1).fillna(0.0)
    made = pd.DataFrame({"feed_id": rows["feed_id"].iloc[0], "symbol": days.columns, "weight": 0.0, "daily_risk": 0.0, "equal_risk": 0.0})
    if len(days) < 2:
        return made.iloc[:0]
    returns = days.to_numpy()
    made["weight"] = least_norm_mix((returns - returns.mean(0)) / np.sqrt(len(days) - 1))
    made["daily_risk"] = (returns @ made["weight"].to_numpy()).std(ddof=1)
    made["equal_risk"] = returns.mean(1).std(ddof=1)
    return made


def lowest_risk_weights(watchlist: DataFrame, view: DataFrame) -> DataFrame:
    """Per feed and watched symbol its share of the steadiest mix, with that mix's risk and that of equal shares.

    Risk is the sample standard deviation of the mix's daily return; a symbol without a return on a
    day counts as unmoved. Feeds with fewer than two days have no row. One task holds one feed's table
    of days by symbols, which the calendar and the watchlist bound, however many quotes there are.
    """
    returns = daily_returns(daily_closes(view)).where("day_return IS NOT NULL")
    rows = clean_watchlist(watchlist).join(returns, "symbol").select("feed_id", "symbol", "trade_date", "day_return")
    mixes = rows.groupBy("feed_id").applyInPandas(_feed_mix, "feed_id long, symbol string, weight double, daily_risk double, equal_risk double")
    return mixes.withColumns({c: F.round(c, 6) for c in ("daily_risk", "equal_risk")})
