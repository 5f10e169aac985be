"""The quote message log: one topic of string keys and values with their arrival number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from quoteflow.operators.messages import distinct_messages
from quoteflow.sources.responses import stream_files

MESSAGE_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("topic", StringType()),
    StructField("msg_key", StringType()),
    StructField("msg_value", StringType()),
    StructField("ingest_ts", TimestampNTZType()),
])
# Partitions that a topic may have at most.
MOST_PARTITIONS = 1 << 16


def read_messages(spark: SparkSession, path: str, topic: str = "live-quotes", streaming: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of one topic from landed log files, each seq once; the arrival number is kept."""
    if streaming:
        log = stream_files(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)
    else:
        log = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return distinct_messages(log.where(F.col("topic") == topic))


def read_messages_kafka(spark: SparkSession, bootstrap_servers: str, topic: str = "live-quotes",
                        starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to one Kafka topic as a stream with the log's columns.

    Kafka orders messages only within a partition, which holds all messages of a symbol, and counts
    offsets for each partition anew. The arrival number therefore joins the two: it is unique in the
    topic and orders a symbol's messages. Needs the Kafka connector.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select((F.col("offset") * MOST_PARTITIONS + F.col("partition")).alias("seq"), F.col("topic"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"),
                      F.col("timestamp").cast("timestamp_ntz").alias("ingest_ts"))
