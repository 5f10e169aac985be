"""Each query with reference SQL equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from quoteflow import catalog
from quoteflow.operators import analytics as an
from quoteflow.operators import views as vw
from tests.compare import assert_same, duck

CASES = {
    "live_view": (catalog.live_view, vw.LIVE_VIEW_SQL),
    "live_view_truncated": (catalog.live_view_truncated, vw.LIVE_VIEW_TRUNCATED_SQL),
    "history_view": (catalog.history_view, vw.HISTORY_VIEW_SQL),
    "history_view_local": (catalog.history_view_local, vw.HISTORY_VIEW_SQL),
    "live_raw": (catalog.live_raw, vw.LIVE_RAW_SQL),
    "history_raw": (catalog.history_raw, vw.HISTORY_RAW_SQL),
    "live_snapshot": (catalog.live_snapshot, vw.LIVE_SNAPSHOT_SQL),
    "preview_live": (catalog.preview_live, vw.PREVIEW_LIVE_SQL),
    "sql_over_views": (catalog.sql_over_views, vw.LIVE_VIEW_SQL),
    "snapshot_query": (catalog.snapshot_query, vw.SNAPSHOT_QUERY_SQL),
    "filter_symbol": (catalog.filter_symbol, an.FILTER_SYMBOL_SQL),
    "filter_time_range": (catalog.filter_time_range, an.FILTER_TIME_RANGE_SQL),
    "high_low_diff": (catalog.high_low_diff, an.HIGH_LOW_DIFF_SQL),
    "close_open_diff": (catalog.close_open_diff, an.CLOSE_OPEN_DIFF_SQL),
    "history_with_live": (catalog.history_with_live, an.HISTORY_WITH_LIVE_SQL),
    "history_for_live": (catalog.history_for_live, an.HISTORY_FOR_LIVE_SQL),
    "live_for_history": (catalog.live_for_history, an.LIVE_FOR_HISTORY_SQL),
    "live_board": (catalog.live_board, an.LIVE_BOARD_SQL),
    "price_history": (catalog.price_history, an.PRICE_HISTORY_SQL),
    "intraday_prices": (catalog.intraday_prices, an.INTRADAY_PRICES_SQL),
    "all_price_points": (catalog.all_price_points, an.ALL_PRICE_POINTS_SQL),
    "sum_spreads": (catalog.sum_spreads, an.SUM_SPREADS_SQL),
    "sum_prices": (catalog.sum_prices, an.SUM_PRICES_SQL),
    "avg_low_open": (catalog.avg_low_open, an.AVG_LOW_OPEN_SQL),
    "count_history": (catalog.count_history, an.COUNT_HISTORY_SQL),
    "unique_price": (catalog.unique_price, an.UNIQUE_PRICE_SQL),
    "rollup_by_year": (catalog.rollup_by_year, an.ROLLUP_BY_YEAR_SQL),
    "symbol_domain": (catalog.symbol_domain, an.SYMBOL_DOMAIN_SQL),
    "price_steps": (catalog.price_steps, an.PRICE_STEPS_SQL),
    "live_history_drift": (catalog.live_history_drift, an.LIVE_HISTORY_DRIFT_SQL),
    "daily_price_range": (catalog.daily_price_range, an.DAILY_PRICE_RANGE_SQL),
    "history_gaps": (catalog.history_gaps, an.HISTORY_GAPS_SQL),
    "dashboard_sheets": (catalog.dashboard_sheets, an.DASHBOARD_SHEETS_SQL),
    "daily_ohlc": (catalog.daily_ohlc, an.DAILY_OHLC_SQL),
    "top_movers_daily": (catalog.top_movers_daily, an.TOP_MOVERS_DAILY_SQL),
    "stale_symbols": (catalog.stale_symbols, an.STALE_SYMBOLS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    from tests.conftest import data_dir
    root = data_dir(folder)
    query, sql = CASES[name]
    df = query(spark, root)
    assert_same(df.collect(), duck(root, sql))
