"""Risk and performance figures against plain loops over small made-up histories, and against SQL."""

import datetime as dt
import math
import random
import statistics

import pytest

from quoteflow import catalog
from quoteflow.operators import portfolio as pf
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def _view(spark, rows):
    return spark.createDataFrame(rows, "symbol string, quote_ts timestamp_ntz, price decimal(38,2)")


def _history(rng: random.Random) -> list[tuple]:
    """Several prices a day for a few symbols, some days without any, one symbol with many more."""
    rows = []
    for symbol, quotes in (("HOT", 60), ("AB", 3), ("CD", 2), ("ONE", 1)):
        for day in range(1 if symbol == "ONE" else 12):
            if rng.random() < 0.8 or symbol == "ONE":
                # 03:30 UTC is still the day before in New York.
                start = dt.datetime(2026, 3, 2 + day, 3, 30)
                rows += [(symbol, start + dt.timedelta(minutes=rng.randrange(5)), round(rng.uniform(5, 20), 2)) for _ in range(quotes)]
    return [(s, t, f"{p:.2f}") for s, t, p in rows] + [("AB", None, "3.00"), ("AB", dt.datetime(2026, 3, 30), "0.00"), ("AB", dt.datetime(2026, 3, 30), None)]


def _returns(rows) -> tuple[dict, dict]:
    closes = {}
    for symbol, ts, price in rows:
        if ts and price and float(price) > 0:
            key = (symbol, (ts - dt.timedelta(hours=5 if ts < dt.datetime(2026, 3, 8, 7) else 4)).date())
            closes[key] = max(closes.get(key, (dt.datetime.min, 0)), (ts, float(price)))
    series = {}
    for (symbol, day), (_, close) in sorted(closes.items()):
        series.setdefault(symbol, []).append((day, close))
    returns = {s: {d: c / p - 1 for (_, p), (d, c) in zip(days, days[1:])} for s, days in series.items()}
    return series, returns


def test_symbol_risk_equals_a_plain_loop(spark):
    rows = _history(random.Random(3))
    series, returns = _returns(rows)
    market = {d: statistics.fmean(r[d] for r in returns.values() if d in r) for r in returns.values() for d in r}
    df = spark.createDataFrame(rows * 2, "symbol string, quote_ts timestamp_ntz, price string").selectExpr("symbol", "quote_ts", "CAST(price AS decimal(38,2)) AS price")
    got = {r.symbol: r for r in pf.symbol_risk(df).collect()}
    assert set(got) == set(series)
    for symbol, days in series.items():
        mine, row, peak, fall = returns[symbol], got[symbol], 0, 0
        for _, close in days:
            peak = max(peak, close)
            fall = max(fall, 1 - close / peak)
        assert row.n_returns == len(mine) and math.isclose(row.max_drawdown, fall, abs_tol=1e-12)
        if len(mine) < 2:
            assert row.volatility is None and row.beta is None
        else:
            pairs = list(zip(*[(r, market[d]) for d, r in mine.items()]))
            assert math.isclose(row.volatility, statistics.stdev(pairs[0]))
            assert math.isclose(row.beta, statistics.covariance(*pairs) / statistics.variance(pairs[1]))


def test_watchlist_performance_equals_a_plain_loop(spark):
    rows = _history(random.Random(5))
    _, returns = _returns(rows)
    df = spark.createDataFrame(rows, "symbol string, quote_ts timestamp_ntz, price string").selectExpr("symbol", "quote_ts", "CAST(price AS decimal(38,2)) AS price")
    lists = [(1, 0, " hot"), (1, 1, "AB"), (1, 2, "ab "), (2, 0, "AB"), (2, 1, "HOT"), (3, 0, "ONE"), (4, 0, "none")]
    got = {(r.feed_id, r.trade_date): (r.n_symbols, r.avg_return, r.level) for r in pf.watchlist_performance(
        spark.createDataFrame(lists, "feed_id long, position int, symbol string"), df).collect()}
    want, level = {}, 100
    for day in sorted({*returns["HOT"], *returns["AB"]}):
        day_returns = [returns[s][day] for s in ("HOT", "AB") if day in returns[s]]
        level *= 1 + statistics.fmean(day_returns)
        want[day] = (len(day_returns), statistics.fmean(day_returns), level)
    assert {f for f, _ in got} == {1, 2} and len(got) == 2 * len(want)
    for (_, day), row in got.items():
        assert row == pytest.approx(want[day])


def test_crossover_backtest_equals_a_plain_loop(spark):
    rows = _history(random.Random(8))
    series, _ = _returns(rows)
    df = spark.createDataFrame(rows * 2, "symbol string, quote_ts timestamp_ntz, price string").selectExpr("symbol", "quote_ts", "CAST(price AS decimal(38,2)) AS price")
    got = {(r.symbol, r.short_n, r.long_n): (r.rule_growth, r.hold_growth, r.n_buys) for r in pf.crossover_backtest(df).collect()}
    want = {}
    for symbol, days in series.items():
        closes = [round(close * 100) for _, close in days]
        for short, long in pf.CROSSOVERS:
            growth, buys, held = 1.0, 0, False
            for i in range(long - 1, len(closes) - 1):
                now = sum(closes[i - short + 1:i + 1]) * long > sum(closes[i - long + 1:i + 1]) * short
                growth *= closes[i + 1] / closes[i] if now else 1
                buys += now and not held
                held = now
            if len(closes) > long:
                want[symbol, short, long] = growth, closes[-1] / closes[long - 1], buys
    assert set(got) == set(want) and want
    for key, row in got.items():
        assert row == pytest.approx(want[key])


def test_watchlist_summary_of_ties_and_gaps(spark):
    lists = [(1, 0, " ab"), (1, 1, "AB"), (1, 2, "CD"), (1, 3, "EF"), (1, 4, "GH"), (2, 0, "none")]
    changes = spark.sql("SELECT * FROM VALUES ('AB', 1.00BD), ('CD', 1.00BD), ('EF', -2.01BD), ('GH', NULL) AS t(symbol, change_pct)")
    changes = changes.withColumn("change_pct", changes.change_pct.cast("decimal(38,2)"))
    got = {r.feed_id: tuple(r)[1:] for r in pf.watchlist_summary(spark.createDataFrame(lists, "feed_id long, position int, symbol string"), changes).collect()}
    # The mean is -0.00333.
    assert got == {1: (4, 3, 2, 1, 0, "AB", "EF"), 2: (1, 0, 0, 0, None, None, None)}
    halves = changes.where("symbol != 'CD'").selectExpr("symbol", "CAST(IF(symbol = 'AB', -0.02, -0.03) AS decimal(38,2)) AS change_pct").where("symbol != 'GH'")
    row = pf.watchlist_summary(spark.createDataFrame(lists, "feed_id long, position int, symbol string"), halves).where("feed_id = 1").first()
    assert str(row.avg_change_pct) == "-0.03"


@pytest.mark.parametrize("name", ["symbol_risk", "watchlist_performance"])
def test_sql_agrees(spark, name):
    root = data_dir("sf0.01")
    assert_same(getattr(catalog, name)(spark, root).collect(), duck(root, getattr(pf, f"{name.upper()}_SQL")))
