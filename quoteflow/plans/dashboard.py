"""Dashboard runs: the three sheets in one job, the batch snapshot entry and a log-only board."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators.analytics import (LIVE_BOARD_COLUMNS, filter_symbol, filter_time_range,
                                           live_board)
from quoteflow.operators.tables import latest_quotes
from quoteflow.operators.views import live_snapshot, live_view

SHEET_COLUMNS = ["sheet", "symbol", "quote_ts", "price", "prev_close", "change", "change_pct",
                 "currency", "volume"]


def _points(view: DataFrame, symbols: Sequence[str], start, end, sheet: str) -> DataFrame:
    v = filter_time_range(filter_symbol(view, symbols), start, end).where(F.col("price").isNotNull())
    return v.select("symbol", "quote_ts", "price").distinct().withColumn("sheet", F.lit(sheet))


def dashboard_sheets(live: DataFrame, history: DataFrame, day_symbol: str, day_start, day_end,
                     hist_symbols: Sequence[str], hist_start, hist_end) -> DataFrame:
    """The Live board, the Day chart and the History chart as one result, tagged by ``sheet``.

    Both charts read the same history view, so Spark scans the history table once per chart
    with the symbol filter pushed into each scan.
    """
    board = live_board(live).withColumn("sheet", F.lit("live"))
    day = _points(history, [day_symbol], day_start, day_end, "day")
    hist = _points(history, hist_symbols, hist_start, hist_end, "history")
    return (board.unionByName(day, allowMissingColumns=True)
            .unionByName(hist, allowMissingColumns=True).select(*SHEET_COLUMNS))


def snapshot_query(spark: SparkSession, live_table: DataFrame, name: str = "live_stock", n: int = 20) -> DataFrame:
    """Register the four-column live snapshot under ``name``, query it by SQL, first ``n`` rows."""
    live_snapshot(live_table).createOrReplaceTempView(name)
    return spark.sql(
        f"SELECT CAST(row_number() OVER (ORDER BY symbol) AS INT) AS rank, symbol, open, closed, price "
        f"FROM (SELECT * FROM {name} ORDER BY symbol LIMIT {int(n)})")


def live_board_from_log(accepted: DataFrame) -> DataFrame:
    """The Live board straight from accepted messages: per-field latest values, typed, distinct."""
    entries = latest_quotes(accepted)
    live = entries.groupBy("symbol").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields"))
    return live_board(live_view(live)).select(*LIVE_BOARD_COLUMNS)
