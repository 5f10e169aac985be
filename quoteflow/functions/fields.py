"""Feed field names and the column expressions that read and format quote values.

Every quote value travels as text. These helpers turn that text into numbers the way the
board and the views need it, without leaving the JVM: regular expressions decide what
counts as a number, and casts do the conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 57 fields the producer publishes for every quote, in wire order (symbol is the 51st).
FEED_FIELDS = [
    "language", "region", "quoteType", "quoteSourceName", "triggerable", "currency",
    "exchange", "shortName", "longName", "exchangeTimezoneName", "exchangeTimezoneShortName",
    "gmtOffSetMilliseconds", "market", "regularMarketChange", "regularMarketChangePercent",
    "regularMarketTime", "regularMarketPrice", "regularMarketDayHigh", "regularMarketDayRange",
    "regularMarketDayLow", "regularMarketVolume", "regularMarketPreviousClose",
    "regularMarketOpen", "averageDailyVolume3Month", "averageDailyVolume10Day",
    "fiftyTwoWeekLowChange", "fiftyTwoWeekLowChangePercent", "fiftyTwoWeekRange",
    "fiftyTwoWeekHighChange", "fiftyTwoWeekHighChangePercent", "marketState",
    "fiftyTwoWeekLow", "fiftyTwoWeekHigh", "epsTrailingTwelveMonths", "sharesOutstanding",
    "bookValue", "fiftyDayAverage", "fiftyDayAverageChange", "fiftyDayAverageChangePercent",
    "twoHundredDayAverage", "twoHundredDayAverageChange", "twoHundredDayAverageChangePercent",
    "marketCap", "priceToBook", "sourceInterval", "exchangeDataDelayedBy", "tradeable",
    "firstTradeDateMilliseconds", "priceHint", "displayName", "symbol", "bid", "ask",
    "bidSize", "askSize", "fullExchangeName", "financialCurrency",
]

# Feed field behind each typed view column.
SYMBOL = "symbol"
PREV_CLOSE = "regularMarketPreviousClose"
CHANGE = "regularMarketChange"
CHANGE_PCT = "regularMarketChangePercent"
PRICE = "regularMarketPrice"
CURRENCY = "currency"
QUOTE_TIME = "regularMarketTime"
DAY_LOW = "regularMarketDayLow"
DAY_HIGH = "regularMarketDayHigh"
OPEN = "regularMarketOpen"
VOLUME = "regularMarketVolume"
MARKET_STATE = "marketState"
SHORT_NAME = "shortName"
LONG_NAME = "longName"

CLOSED = "CLOSED"

# A decimal number as JSON or a person writes it: optional sign, digits, fraction, exponent.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_INTEGER = r"^\s*[+-]?\d+\s*$"


def as_double(text: Column) -> Column:
    """The text as a double when it is a decimal number, else null."""
    return F.when(text.rlike(_NUMBER), F.trim(text).try_cast("double"))


def as_decimal(text: Column) -> Column:
    """The text as an exact decimal(38,18) when it is a decimal number, else null."""
    return F.when(text.rlike(_NUMBER), F.trim(text).try_cast("decimal(38,18)"))


def as_whole(text: Column) -> Column:
    """The text as a bigint when it is a whole number, else null."""
    return F.when(text.rlike(_INTEGER), F.trim(text).try_cast("bigint"))


def fmt2(text: Column) -> Column:
    """A numeric text with exactly two decimals, rounded half up; null when not a number.

    Rounding works on the exact decimal written in the text, so float noise such as
    0.4299999999999997 gives 0.43. A negative number keeps its sign even when it rounds
    to zero (-0.001 gives -0.00), as printf-style formatting does.
    """
    d = as_decimal(text)
    mag = F.round(F.abs(d), 2).cast("decimal(38,2)").cast("string")
    return F.when(d.isNotNull(), F.concat(F.when(d < 0, F.lit("-")).otherwise(F.lit("")), mag))


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of a zone-less UTC timestamp, cut to whole milliseconds."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                           ts.cast("timestamp_ntz"))


def field(name: str, col: str = "quote") -> Column:
    """One entry of a field map."""
    return F.col(col).getItem(name)
