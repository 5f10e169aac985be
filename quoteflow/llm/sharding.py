"""Contiguous shards of near-equal size, cut from global prefix sums of row sizes.

Rows are put in one global order, each range of that order sums up its own sizes, and a running
total over the ranges (one row each) gives every range its starting offset. A row's offset in
the whole data then follows inside its range alone, and equal steps of the grand total cut the
shards. Nothing but one row per range ever meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.workspace import Workspace, without


def assign_shards(rows: DataFrame, size: str, order: Sequence[str], shards: int = 16) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, gapless from 0).

    ``size`` names a column of positive whole numbers; a null counts as 0. Shards are contiguous
    in the given order and a row goes where its middle lies, so the sizes of two shards differ by
    about the largest row at most. Rows equal in all order columns keep any order among
    themselves. An empty table gives an empty result. Columns of ``rows`` named shard or slot
    are replaced.
    """
    work = Workspace(rows.sparkSession, "shards")
    narrow = without(rows, "shard", "slot")
    ranged = (narrow
              .select(F.struct(*[F.col(f"`{c}`") for c in narrow.columns]).alias("row"),
                      F.coalesce(F.col(f"`{size}`").cast("long"), F.lit(0)).alias("bytes"),
                      *[F.col(f"`{c}`").alias(f"key{i}") for i, c in enumerate(order)]))
    keys = [f"key{i}" for i in range(len(order))]
    # Written once: the ranges are sampled, so a second computation could cut them elsewhere.
    ranged = work.keep(ranged.repartitionByRange(*keys).withColumn("range", F.spark_partition_id()), "ranged")

    running = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = (ranged.groupBy("range").agg(F.sum("bytes").alias("own"))
              .select("range", (F.sum("own").over(running) - F.col("own")).alias("before"),
                      F.sum("own").over(everything).alias("total")))
    inside = Window.partitionBy("range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per range is broadcast, here and below.
    placed = (ranged.withColumn("upto", F.sum("bytes").over(inside)).withColumn("nth", F.row_number().over(
                  Window.partitionBy("range").orderBy(*keys)))
              .join(F.broadcast(totals), "range")
              .withColumn("shard", F.expr(
                  f"cast(least({shards} - 1, (2 * (before + upto) - bytes) * {shards} div greatest(1, 2 * total)) as int)")))
    pieces = placed.groupBy("range", "shard").agg(F.count("*").alias("n"), F.min("nth").alias("first"))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = pieces.select("range", "shard", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"))
    return (placed.join(F.broadcast(pieces), ["range", "shard"])
            .select("row.*", "shard", (F.col("nth") + F.col("shift")).cast("long").alias("slot")))


def write_shards(rows: DataFrame, path: str, size: str, order: Sequence[str], shards: int = 16) -> None:
    """Write ``rows`` as Parquet under ``path``, one folder ``shard=N`` per shard, in slot order."""
    placed = assign_shards(rows, size, order, shards)
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of 16, balanced by UTF-8 bytes; equal texts lie side by side."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    return (assign_shards(rows, "size", ["text_hash", "doc_id"], 16)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
