"""Landed poll responses: one JSON document per poll, read with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, MapType, StringType, StructField,
                               StructType, TimestampNTZType)

from quoteflow.functions.copies import drop_copies, once, spread

RESPONSE_SCHEMA = StructType([
    StructField("poll_id", LongType()),
    StructField("feed_id", LongType()),
    StructField("polled_at", TimestampNTZType()),
    StructField("body", StringType()),
])

# Only the envelope is typed; each quote object stays a map of its keys to their text, so
# numbers keep the exact text they have in the body and no key is lost.
BODY_SCHEMA = StructType([
    StructField("quoteResponse", StructType([
        StructField("result", ArrayType(MapType(StringType(), StringType()))),
    ])),
])


def read_responses(spark: SparkSession, path: str, streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed poll response files as a batch or a file stream, never inferring the schema."""
    if streaming:
        return stream_files(spark, path, RESPONSE_SCHEMA, max_files_per_trigger)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def stream_files(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, or over one local file by its name in its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def distinct_polls(responses: DataFrame) -> DataFrame:
    """One row per poll_id; repeated landings of a poll are exact copies.

    In a batch, bodies of polls landed once are not shuffled (see ``drop_copies``).
    A stream remembers every poll id, so a poll counts once however late it or a copy lands.
    """
    if responses.isStreaming:
        return responses.dropDuplicates(["poll_id"])
    return drop_copies(spread(responses, "poll_id"), "poll_id")


# A JSON string (kept whole, so digits inside it are never touched) or a bare JSON number.
# Possessive quantifiers keep the scan linear on long names.
_JSON_STRING_OR_NUMBER = ('("(?:[^"\\\\]++|\\\\.)*+")'
                          '|(-?(?:0|[1-9][0-9]*+)(?:\\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)')


def quote_numbers(body: Column) -> Column:
    """The body with every bare JSON number turned into a JSON string of the same text.

    Spark's JSON reader prints numbers read into a string field in Java's form (``1.50``
    becomes ``1.5``, ``0.0006`` becomes ``6.0E-4``); quoting them first keeps the exact text
    the feed wrote. Numbers are marked with two control characters, which a valid JSON
    string cannot hold unescaped, and strings leave an empty mark that is then removed.
    Invalid bodies stay invalid.
    """
    marked = F.regexp_replace(body, _JSON_STRING_OR_NUMBER, "$1\u0001$2\u0002")
    return F.translate(F.replace(marked, F.lit("\u0001\u0002"), F.lit("")), "\u0001\u0002", '""')


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``results`` (the quote array), ``readable`` and ``n_results`` to each response.

    A body is readable when it is present, parses as JSON and holds an array at
    quoteResponse.result; an empty array is readable. Quote values keep their body text. An entry that
    isn't an object counts, and has a null quote.
    """
    # The reader takes single quotes, NaN and text after the document unless told otherwise.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    responses = once(responses, _whole=F.when(F.col("body").rlike(r"\}\s*\z"), quote_numbers(F.col("body"))))
    whole = F.col("_whole")
    # An array that holds anything but objects and nulls fails as a whole; its entries are then read one by one.
    entries = F.from_json(whole, "quoteResponse struct<result:array<string>>", strict).getField("quoteResponse").getField("result")
    mixed = F.transform(entries, lambda entry: F.from_json(entry, "map<string,string>"))
    results = F.coalesce(F.from_json(whole, BODY_SCHEMA, strict).getField("quoteResponse").getField("result"), mixed)
    return (once(responses, results=results).drop("_whole")
            .withColumn("readable", F.col("results").isNotNull())
            .withColumn("n_results", F.size("results"))
            .withColumn("n_results", F.when(F.col("readable"), F.col("n_results"))))


def unreadable_responses(parsed: DataFrame) -> DataFrame:
    """The polls whose body could not be read, kept aside with their poll_id."""
    return parsed.where(~F.col("readable")).select("poll_id", "feed_id", "polled_at", "body")


def flatten_quotes(parsed: DataFrame) -> DataFrame:
    """One row per quote object of every readable poll, with its zero-based place ``pos``.

    ``quote`` maps each key of the object to its text; ``symbol`` is its symbol entry.
    """
    return (parsed.where(F.col("readable"))
            .select("feed_id", "poll_id", "polled_at", F.posexplode("results").alias("pos", "quote"))
            .withColumn("pos", F.col("pos").cast("int"))
            .withColumn("symbol", F.col("quote").getItem("symbol"))
            .select("feed_id", "poll_id", "polled_at", "pos", "symbol", "quote"))


def load_quotes(responses: DataFrame) -> DataFrame:
    """Distinct polls, parsed and flattened: the quotes every feed job starts from."""
    return flatten_quotes(parse_responses(distinct_polls(responses)))


# Reference SQL (DuckDB dialect) for reading and flattening poll responses; the tests check
# the DataFrame versions against it. ``quotes`` has one row per quote object with its JSON.
READ_RESPONSES_SQL = """
SELECT poll_id, feed_id, polled_at, body, readable,
       CASE WHEN readable THEN CAST(json_array_length(vb, '$.quoteResponse.result') AS INTEGER) END AS n_results
FROM (SELECT *, coalesce(json_type(vb, '$.quoteResponse.result') = 'ARRAY', false) AS readable
      FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS vb
            FROM (SELECT DISTINCT ON (poll_id) * FROM poll_responses)))
"""

QUOTES_CTE = f"""parsed AS ({READ_RESPONSES_SQL}),
quotes AS (
  SELECT feed_id, poll_id, polled_at, CAST(i AS INTEGER) AS pos,
         json_extract(vb, '$.quoteResponse.result[' || i || ']') AS q,
         json_extract_string(vb, '$.quoteResponse.result[' || i || '].symbol') AS symbol
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS vb FROM parsed), range(coalesce(n_results, 0)) t(i)
  WHERE readable)"""
