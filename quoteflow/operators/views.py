"""Fixed-schema reads of the stored tables: the all-string mappings and the typed views.

The stored tables keep every field in a string map (dynamic on write); these views fix the
schema on read. Casts never fail: text that is not a clean number becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.fields import (CHANGE, CHANGE_PCT, CURRENCY, DAY_HIGH, DAY_LOW, OPEN,
                                        PREV_CLOSE, PRICE, QUOTE_TIME, VOLUME)

# Numbers as stored text: no surrounding blanks allowed; a bare trailing point ("2.") is fine.
_STRICT_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_STRICT_INTEGER = r"^[+-]?\d+\z"

# Column name of the all-string live mapping -> feed field.
LIVE_RAW_MAPPING = {
    "previous_close": PREV_CLOSE, "market_price": PRICE, "change": CHANGE,
    "change_percent": CHANGE_PCT, "currency": CURRENCY, "market_time": QUOTE_TIME,
    "volume": VOLUME,
}
# Column name of the all-string history mapping -> feed field.
HISTORY_RAW_MAPPING = {
    "previous_close": PREV_CLOSE, "change": CHANGE, "currency": CURRENCY,
    "order_time": QUOTE_TIME, "day_low": DAY_LOW, "day_high": DAY_HIGH, "open_price": OPEN,
    "volume": VOLUME,
}
# Four-column mapping of the batch live snapshot.
SNAPSHOT_MAPPING = {"open": OPEN, "closed": PREV_CLOSE, "price": PRICE}

LIVE_VIEW_COLUMNS = ["symbol", "prev_close", "price", "change", "change_pct", "currency",
                     "quote_ts", "volume"]
HISTORY_VIEW_COLUMNS = ["record_id", "symbol", "prev_close", "change", "change_pct", "price",
                        "currency", "quote_ts", "day_low", "day_high", "open_price", "volume"]
LIVE_DECIMALS = {"prev_close": PREV_CLOSE, "price": PRICE, "change": CHANGE, "change_pct": CHANGE_PCT}
HISTORY_DECIMALS = {"prev_close": PREV_CLOSE, "change": CHANGE, "change_pct": CHANGE_PCT,
                    "price": PRICE, "day_low": DAY_LOW, "day_high": DAY_HIGH, "open_price": OPEN}


# Feed fields the typed views read; a stored table may carry them as ``f_<field>`` columns.
VIEW_FIELDS = sorted({PREV_CLOSE, PRICE, CHANGE, CHANGE_PCT, CURRENCY, QUOTE_TIME, DAY_LOW, DAY_HIGH, OPEN, VOLUME})


def _field(df: DataFrame, name: str) -> Column:
    """A field's stored text: its own column when the table has one, else the map entry."""
    own = f"f_{name}"
    return F.col(own) if own in df.columns else F.col("fields").getItem(name)


def to_money(text: Column, rounding: str = "half_up") -> Column:
    """Stored text as decimal(38,2): rounded half away from zero, or cut toward zero.

    Empty, blank-padded or non-numeric text gives null.
    """
    # One cast rounds from all digits of the text; a step between would round twice.
    if rounding == "half_up":
        cut = text
    elif rounding == "truncate":
        exact = text.try_cast("decimal(38,18)")
        small = F.when(exact >= 0, F.floor(exact, 2)).otherwise(F.ceil(exact, 2)).cast("string")
        cut = F.when(text.rlike("[eE]"), small).otherwise(F.regexp_extract(text, r"^[+-]?\d*\.?\d{0,2}", 0))
    else:
        raise ValueError("rounding must be 'half_up' or 'truncate'")
    return F.when(text.rlike(_STRICT_NUMBER), cut.try_cast("decimal(38,2)"))


def to_whole(text: Column) -> Column:
    """Integer text as bigint, null for fractions, blanks and other text."""
    return F.when(text.rlike(_STRICT_INTEGER), text.try_cast("bigint"))


def to_quote_ts(text: Column, tz: str = "UTC") -> Column:
    """Epoch-seconds text as wall-clock time in ``tz`` (zone-less timestamp), else null."""
    utc = F.timestamp_add("SECOND", to_whole(text), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return utc if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def mapped(df: DataFrame, key: Column, key_name: str, mapping: dict[str, str]) -> DataFrame:
    """Select map entries as string columns; a missing key gives null."""
    return df.select(key.alias(key_name),
                     *[F.col("fields").getItem(f).alias(c) for c, f in mapping.items()])


def live_raw(live: DataFrame) -> DataFrame:
    """The live table through its fixed eight-column all-string mapping."""
    return mapped(live, F.col("symbol"), "id", LIVE_RAW_MAPPING)


def history_raw(history: DataFrame) -> DataFrame:
    """The history table through its fixed ten-column all-string mapping."""
    return history.select("record_id", F.col("fields").getItem("symbol").alias("sym"),
                          *[F.col("fields").getItem(f).alias(c)
                            for c, f in HISTORY_RAW_MAPPING.items()])


def live_snapshot(live: DataFrame) -> DataFrame:
    """Symbol, open, previous close and price of the live table as stored text."""
    return mapped(live, F.col("symbol"), "symbol", SNAPSHOT_MAPPING)


def live_view(live: DataFrame, tz: str = "UTC", rounding: str = "half_up") -> DataFrame:
    """Typed live view: four decimals, currency, quote time and volume per symbol."""
    f = F.col("fields")
    return live.select(
        "symbol", *[to_money(f.getItem(src), rounding).alias(c) for c, src in LIVE_DECIMALS.items()],
        f.getItem(CURRENCY).alias("currency"), to_quote_ts(f.getItem(QUOTE_TIME), tz).alias("quote_ts"),
        to_whole(f.getItem(VOLUME)).alias("volume")).select(*LIVE_VIEW_COLUMNS)


def history_view(history: DataFrame, tz: str = "UTC", rounding: str = "half_up") -> DataFrame:
    """Typed history view: one typed quote per stored history row.

    Over a stored table with per-field columns, the map column is never read.
    """
    def f(name):
        return _field(history, name)
    return history.select(
        "record_id", "symbol",
        *[to_money(f(src), rounding).alias(c) for c, src in HISTORY_DECIMALS.items()],
        f(CURRENCY).alias("currency"), to_quote_ts(f(QUOTE_TIME), tz).alias("quote_ts"),
        to_whole(f(VOLUME)).alias("volume")).select(*HISTORY_VIEW_COLUMNS)


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-n, planned as a bounded sort)."""
    return df.orderBy(*order_by).limit(n)


def sql_over_views(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` under ``name`` and answer ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)


# Reference SQL (DuckDB dialect) stating what the views return, over tables registered under
# their own names; used by the tests to check the DataFrame versions.
def _sql_number(x: str) -> str:
    return f"regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _sql_money(x: str, rounding: str = "half_up") -> str:
    exact = f"TRY_CAST({x} AS DECIMAL(38,18))"
    cut = f"round({exact}, 2)" if rounding == "half_up" else f"trunc({exact} * 100) / 100"
    return f"CASE WHEN {_sql_number(x)} THEN CAST({cut} AS DECIMAL(38,2)) END"


def _sql_whole(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def _sql_ts(x: str) -> str:
    return f"make_timestamp({_sql_whole(x)} * 1000000)"


def _sql_live_view(rounding: str) -> str:
    cols = ",\n       ".join(f"{_sql_money(f'fields[{chr(39)}{src}{chr(39)}]', rounding)} AS {c}"
                             for c, src in LIVE_DECIMALS.items())
    return (f"SELECT symbol,\n       {cols},\n       fields['currency'] AS currency,\n"
            f"       {_sql_ts(chr(39).join(['fields[', QUOTE_TIME, ']']))} AS quote_ts,\n"
            f"       {_sql_whole(chr(39).join(['fields[', VOLUME, ']']))} AS volume\nFROM live_quotes")


LIVE_VIEW_SQL = _sql_live_view("half_up")
LIVE_VIEW_TRUNCATED_SQL = _sql_live_view("truncate")
HISTORY_VIEW_SQL = (
    "SELECT record_id, symbol,\n       "
    + ",\n       ".join(f"{_sql_money(chr(39).join(['fields[', HISTORY_DECIMALS[c], ']']))} AS {c}"
                        for c in ["prev_close", "change", "change_pct", "price"])
    + ",\n       fields['currency'] AS currency,\n"
    + f"       {_sql_ts(chr(39).join(['fields[', QUOTE_TIME, ']']))} AS quote_ts,\n       "
    + ",\n       ".join(f"{_sql_money(chr(39).join(['fields[', HISTORY_DECIMALS[c], ']']))} AS {c}"
                        for c in ["day_low", "day_high", "open_price"])
    + f",\n       {_sql_whole(chr(39).join(['fields[', VOLUME, ']']))} AS volume\nFROM quote_history")
LIVE_RAW_SQL = ("SELECT symbol AS id, " + ", ".join(f"fields['{f}'] AS {c}" for c, f in LIVE_RAW_MAPPING.items())
                + " FROM live_quotes")
HISTORY_RAW_SQL = ("SELECT record_id, fields['symbol'] AS sym, "
                   + ", ".join(f"fields['{f}'] AS {c}" for c, f in HISTORY_RAW_MAPPING.items())
                   + " FROM quote_history")
LIVE_SNAPSHOT_SQL = ("SELECT symbol, " + ", ".join(f"fields['{f}'] AS {c}" for c, f in SNAPSHOT_MAPPING.items())
                     + " FROM live_quotes")
PREVIEW_LIVE_SQL = f"SELECT * FROM ({LIVE_VIEW_SQL}) ORDER BY symbol LIMIT 20"
SNAPSHOT_QUERY_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS rank, * "
                      f"FROM ({LIVE_SNAPSHOT_SQL}) ORDER BY symbol LIMIT 20")
