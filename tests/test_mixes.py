"""The steadiest mix against a search over all mixes in small steps, and its laws on made-up histories."""

import datetime as dt
import itertools

import numpy as np
import pytest

from quoteflow import catalog
from quoteflow.operators.mixes import least_norm_mix, lowest_risk_weights
from tests.conftest import data_dir


@pytest.mark.parametrize("seed", range(20))
def test_no_mix_on_a_grid_is_better(seed):
    rng = np.random.default_rng(seed)
    points = rng.normal(scale=0.02, size=(rng.integers(2, 12), 4)) + rng.normal(scale=0.02 * (seed % 3), size=(1, 4))
    if seed % 4 == 0:
        points[:, 2] = points[:, 0]
    mix = least_norm_mix(points)
    assert mix.min() >= 0 and abs(mix.sum() - 1) < 1e-9
    grid = np.array([(*g, 20 - sum(g)) for g in itertools.product(range(21), repeat=3) if sum(g) <= 20]) / 20
    assert np.linalg.norm(points @ mix) <= np.linalg.norm(grid @ points.T, axis=1).min() * 1.001 + 1e-7


@pytest.mark.parametrize("days,symbols", [(250, 400), (20, 400), (400, 60), (2, 3)])
def test_wide_tables_reach_their_bound(days, symbols):
    rng = np.random.default_rng(days)
    points = rng.normal(scale=0.02, size=(days, symbols)) + rng.normal(scale=0.01, size=(days, 1))
    mix = least_norm_mix(points)
    at = points @ mix
    norm = np.linalg.norm(at)
    assert abs(mix.sum() - 1) < 1e-9 and (norm < 1e-7 or norm - (at @ points).min() / norm <= max(1e-3 * norm, 1e-7))


def test_columns_without_any_move():
    assert least_norm_mix(np.zeros((3, 2))).sum() == 1


def _quotes(spark, closes):
    rows = [(s, dt.datetime(2026, 3, 2 + day, 15), f"{price:.2f}") for s, prices in closes.items() for day, price in enumerate(prices) if price]
    return spark.createDataFrame(rows, "symbol string, quote_ts timestamp_ntz, price string").selectExpr("symbol", "quote_ts", "CAST(price AS decimal(38,2)) AS price")


def test_feeds_and_days(spark):
    view = _quotes(spark, {"UP": (100, 110, 99, 108.9), "DOWN": (100, 90, 99, 89.1), "GAP": (100, None, 120, 120), "NEW": (None, None, 5, 6), "ONE": (1,)})
    lists = [(1, 0, " up"), (1, 1, "DOWN"), (1, 2, "UP"), (1, 3, "ONE"), (2, 0, "DOWN"), (2, 1, "UP"), (3, 0, "NEW"), (4, 0, "GAP"), (5, 0, "none")]
    got = {}
    for r in lowest_risk_weights(spark.createDataFrame(lists, "feed_id long, position int, symbol string"), view).collect():
        got.setdefault(r.feed_id, {})[r.symbol] = (r.weight, r.daily_risk, r.equal_risk)
    # Feed 3 has a single day with a return.
    assert set(got) == {1, 2, 4} and got[1] == got[2] and set(got[1]) == {"UP", "DOWN"}
    assert got[1]["UP"] == pytest.approx((0.5, 0, 0), abs=1e-6)
    assert got[4]["GAP"] == pytest.approx((1, 0.141421, 0.141421))


def test_whole_table(spark):
    rows = catalog.lowest_risk_weights(spark, data_dir("sf0.01")).toPandas()
    assert len(rows) and (rows.weight >= 0).all() and (rows.daily_risk <= rows.equal_risk).all()
    assert np.allclose(rows.groupby("feed_id").weight.sum(), 1, atol=1e-6)
