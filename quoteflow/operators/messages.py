"""Self-describing quote messages: decoding, validation and the tick projection.

A message key lists field names joined by commas; its value holds the field texts, each
wrapped in double quotes and joined by commas, without escaping. Decoding is pure column
expressions, so it runs inside whole-stage code generation on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.copies import once, spread
from quoteflow.functions.fields import OPEN, PREV_CLOSE, PRICE, QUOTE_TIME, as_whole

# Marks the commas that part values while a text is split. The text's own mark characters are followed by _OWN meanwhile.
_MARK, _OWN = "\u0001", "\u0002"
_CUT = "\u0001\u0003"

REJECT_REASONS = ["null_key", "null_value", "no_symbol_field", "too_few_values", "empty_symbol"]


def drop_null_messages(messages: DataFrame) -> DataFrame:
    """Messages whose key and value are both present; nothing is de-duplicated."""
    return messages.where(F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull())


def split_outside_quotes(value: Column) -> Column:
    """Pieces between the commas that an even number of double quotes follows.

    The text is cut at its quotes; counted from the end, every other part lies outside them.
    """
    def marked(parts: Column) -> Column:
        outside = lambda i: (F.size(parts) - 1 - i) % 2 == 0
        return F.array_join(F.transform(parts, lambda p, i: F.when(outside(i), F.replace(p, F.lit(","), F.lit(_CUT))).otherwise(p)), '"')
    own = F.replace(value, F.lit(_MARK), F.lit(_MARK + _OWN))
    pieces = F.split(F.transform(F.array(F.split(own, '"', -1)), marked)[0], _CUT, -1)
    return F.transform(pieces, lambda p: F.replace(p, F.lit(_MARK + _OWN), F.lit(_MARK)))


def split_on_separator(value: Column) -> Column:
    """The text between the outer quotes, split on the three-character separator."""
    return F.split(F.substring(value, 2, F.greatest(F.length(value) - 2, F.lit(0))), '","', -1)


def split_values(value: Column, fast: Column | None = None) -> Column:
    """The value texts of a message, outer quote pairs removed, empty pieces kept.

    Well-formed values (every double quote sits at a piece boundary, so there are exactly two
    per piece) take the literal split ``fast`` (see ``split_on_separator``); any other text is cut
    quote by quote, which is dearer and gives the same pieces for well-formed text.
    """
    fast = split_on_separator(value) if fast is None else fast
    n_quotes = F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))
    well_formed = (value.startswith('"') & value.endswith('"') & (F.length(value) >= 2)
                   & (n_quotes == F.size(fast) * 2))
    slow = F.transform(
        split_outside_quotes(value),
        lambda p: F.when((F.length(p) >= 2) & p.startswith('"') & p.endswith('"'),
                         F.substring(p, 2, F.length(p) - 2)).otherwise(p))
    return F.when(well_formed, fast).otherwise(slow)


def _pair_map(names: Column, values: Column) -> Column:
    """Map name i to value i; names without a value are left out, a repeated name keeps its last."""
    n = F.least(F.size(names), F.size(values))
    k = F.slice(names, 1, n)
    v = F.slice(values, 1, n)
    entries = F.arrays_zip(k.alias("key"), v.alias("value"))
    last_only = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(k, i + 2, F.greatest(n - i - 1, F.lit(1))),
                               lambda x: (x == e.getField("key")) & (i + 1 < n)))
    return F.when(F.size(F.array_distinct(k)) == n, F.map_from_arrays(k, v)) \
        .otherwise(F.map_from_entries(last_only))


def first_value(names: Column, values: Column, name: str) -> Column:
    """The value paired with the first occurrence of ``name`` in the header, else null."""
    pos = F.array_position(names, name)
    return F.when(pos > 0, F.get(values, (pos - 1).cast("int")))


def last_value(names: Column, values: Column, name: str) -> Column:
    """The value paired with the last occurrence of ``name`` in an accepted message's header, else null.

    The same as the field map's entry, without building the map.
    """
    back = F.array_position(F.reverse(names), name)
    return F.when(back > 0, F.get(values, (F.size(names) - back).cast("int")))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message into ``names``, ``values``, the field map and the symbol.

    Adds ``names``, ``values`` (kept for callers that need the first of a repeated name),
    ``fields``, ``n_names``, ``n_values`` and ``symbol``. Null keys or values decode to nulls.
    Each split array leaves a generator, past which no later filter or column is moved down, so
    every text is split once however many of them read the arrays.
    """
    split = once(once(messages, names=F.split("msg_key", ",", -1), _fast=split_on_separator(F.col("msg_value"))),
                 values=split_values(F.col("msg_value"), F.col("_fast"))).drop("_fast")
    return (split
            .withColumn("n_names", F.size("names"))
            .withColumn("n_values", F.size("values"))
            .withColumn("n_names", F.when(F.col("names").isNotNull(), F.col("n_names")))
            .withColumn("n_values", F.when(F.col("values").isNotNull(), F.col("n_values")))
            .withColumn("fields", _pair_map(F.col("names"), F.col("values")))
            .withColumn("symbol", first_value(F.col("names"), F.col("values"), "symbol")))


def reject_reason() -> Column:
    """The first rule a decoded message breaks, or null when it is accepted."""
    return (F.when(F.col("msg_key").isNull(), "null_key")
            .when(F.col("msg_value").isNull(), "null_value")
            .when(F.array_position("names", "symbol") == 0, "no_symbol_field")
            .when(F.size("values") < F.size("names"), "too_few_values")
            .when(first_value(F.col("names"), F.col("values"), "symbol") == "", "empty_symbol"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per seq; rows sharing a seq are exact copies of one landing.

    A stream remembers every seq, so a message counts once however late it or a copy lands. A batch is
    dealt out by seq first: copies are rare, and looking for them before would sort all the texts of a
    file in one task.
    """
    return (messages if messages.isStreaming else messages.repartition("seq")).dropDuplicates(["seq"])


def validate_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decoded messages with ``reject_reason`` (null when accepted); one row per seq.

    ``dedupe=False`` keeps repeated landings of a seq, which saves the shuffle of the whole
    log for results that exact copies cannot change (per-field last writes).
    """
    m = distinct_messages(messages) if dedupe else spread(messages, "seq")
    return decode_messages(m).withColumn("reject_reason", reject_reason())


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    """Rejects with their reason and original key and value, for the quarantine table."""
    return validated.where(F.col("reject_reason").isNotNull()).select(
        "seq", "topic", "msg_key", "msg_value", "ingest_ts", "reject_reason")


def accepted_messages(messages: DataFrame, topic: str | None = "live-quotes", dedupe: bool = True) -> DataFrame:
    """Decoded, accepted messages of one topic (every topic when ``topic`` is None)."""
    m = messages if topic is None else messages.where(F.col("topic") == topic)
    return accepted(validate_messages(m, dedupe))


TICK_FIELDS = {"closed": PREV_CLOSE, "open": OPEN, "market": PRICE}


def project_ticks(decoded: DataFrame) -> DataFrame:
    """Symbol, previous close, open and price by header name, the first of a repeated name."""
    names, values = F.col("names"), F.col("values")
    return decoded.select("seq", F.col("symbol"),
                          *[first_value(names, values, f).alias(c) for c, f in TICK_FIELDS.items()])


def record_id(symbol: Column, ts: Column) -> Column:
    """History row key: symbol followed by the write time to the millisecond.

    The fraction loses trailing zeros but keeps one digit: .000 -> .0, .120 -> .12.
    """
    # The text of a zone-less timestamp doesn't depend on the session's time zone.
    text = ts.cast("timestamp_ntz").cast("string")
    frac = F.regexp_replace(F.rpad(F.substring(text, 21, 3), 3, "0"), "0{1,2}$", "")
    return F.concat(symbol, F.substring(text, 1, 19), F.lit("."), frac)


def history_record_ids(records: DataFrame) -> DataFrame:
    return records.withColumn("record_id", record_id(F.col("symbol"), F.col("ingest_ts")))


def quote_epoch(fields: Column) -> Column:
    """The quote time of a field map as whole epoch seconds, null when not a whole number."""
    return as_whole(fields.getItem(QUOTE_TIME))


def quote_date(epoch: Column) -> Column:
    """The UTC calendar date of epoch seconds, whatever the session time zone."""
    return F.to_date(F.timestamp_add("SECOND", epoch, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))


def history_rows(records: DataFrame) -> DataFrame:
    """Accepted records shaped as history rows: key, fields, quote time and quote date."""
    return (history_record_ids(records)
            .withColumn("quote_epoch", quote_epoch(F.col("fields")))
            .withColumn("quote_date", quote_date(F.col("quote_epoch")))
            .select("seq", "record_id", "symbol", "fields", "ingest_ts", "quote_epoch", "quote_date"))



# Reference SQL (DuckDB dialect) for the plain log reads, used by the tests.
DROP_NULL_MESSAGES_SQL = """
SELECT seq, topic, msg_key, msg_value, ingest_ts FROM quote_messages
WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL"""

READ_MESSAGES_SQL = """
SELECT DISTINCT ON (seq) seq, msg_key, msg_value, ingest_ts FROM quote_messages WHERE topic = 'live-quotes'"""
