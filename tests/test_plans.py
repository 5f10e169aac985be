"""Physical plans: filters reach the scans, and Python stays out of batch queries."""

from __future__ import annotations

import contextlib
import io

import pytest

from quoteflow import catalog
from tests.conftest import data_dir

BATCH_QUERIES = [
    "flatten_quotes", "filter_watchlist", "detect_market_close", "route_quotes", "movers_board",
    "validate_messages", "latest_quotes", "live_view", "history_view", "price_history", "price_steps",
    "live_history_drift", "field_fill_rates", "double_publish_check", "history_gaps", "rebuild_live_from_history",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_symbol_filter_reaches_the_scan(spark):
    text = plan_text(catalog.price_history(spark, data_dir("sf0.01")))
    assert "EqualTo(symbol,QVX)" in text


def test_message_topic_filter_reaches_the_scan(spark):
    text = plan_text(catalog.latest_quotes(spark, data_dir("sf0.01")))
    assert "EqualTo(topic,live-quotes)" in text
    assert "ReadSchema: struct<seq:bigint,topic:string,msg_key:string,msg_value:string>" in text


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_batch_plans(spark, name):
    text = plan_text(getattr(catalog, name)(spark, data_dir("sf0.01")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text
