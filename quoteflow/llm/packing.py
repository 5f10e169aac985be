"""Packing of tokenised documents into sequences of a fixed length, by rounds of best fit.

Only texts longer than a sequence are cut. Each task packs its own items into bins by best fit,
longest first. Full and nearly full bins are finished; the underfull ones become the items of
the next round, which brings those of several tasks together, until one task holds them all or
a round no longer saves bins. A task never holds more than a fixed number of items.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quoteflow.llm.bpe import default_vocabulary, encoder, read_definition, slices
from quoteflow.llm.workspace import Workspace

#: Items per task of a round, tasks of one round that meet in one of the next, and the unused
#: tokens that a finished bin may have.
ITEMS, FAN_IN, SLACK = 1 << 19, 8, 2


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item; the longest come first, each into the fullest bin with room.

    One bit per possible remaining room tells which rooms exist, so that an item finds its bin
    in one step, however many bins are open.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fits = rooms >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            mine = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, mine, count = capacity, count, count + 1
        bins[i], offsets[i] = mine, capacity - room
        room -= need
        if room:
            open_bins[room].append(mine)
            rooms |= 1 << room
    return bins, offsets


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, id_column: str = "doc_id", text: str = "text",
                  end: int = 0) -> DataFrame:
    """The pieces of each document's token ids, the id ``end`` closing every document.

    Returns the id column, piece (from 0), start, length, ids_crc32 (of the ids as unsigned
    little-endian 32-bit numbers) and a number ``item`` of its own. A null text counts as empty
    and has one piece of length 1.
    """
    definition = read_definition(docs.sparkSession, vocabulary)
    rows = docs.select(F.col(f"`{id_column}`"), F.col(f"`{text}`").alias("_text"))
    names = ["piece", "start", "length", "ids_crc32", "item"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, closing, made = encoder(definition.value), np.array([end], "<u4").tobytes(), 0
        task = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, _, texts in slices(batch.column(1)):
                row, number, length, crc = [], [], [], []
                flat, ends = bpe.encode(texts)
                flat, ends = flat.tobytes(), (4 * ends).tolist()
                for i, (a, b) in enumerate(zip(ends, ends[1:]), first):
                    ids = flat[a:b] + closing
                    for k in range(0, len(ids), 4 * capacity):
                        part = ids[k:k + 4 * capacity]
                        row.append(i)
                        number.append(k // (4 * capacity))
                        length.append(len(part) // 4)
                        crc.append(zlib.crc32(part))
                number = np.array(number)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(number), pa.array(number * capacity), pa.array(length, pa.int64()),
                     pa.array(crc, pa.int64()), pa.array(np.arange(task + made, task + made + len(row)))],
                    [id_column, *names])
                made += len(row)

    return rows.mapInArrow(run, StructType([rows.schema[0], *[StructField(n, LongType()) for n in names]]))


def _pack_task(capacity: int):
    """New bin and offset for all items of one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy() for c in b.columns] for b in batches if b.num_rows]
        if parts:
            item, length = (np.concatenate(c) for c in zip(*parts))
            bins, offsets = best_fit(length, capacity)
            # A bin takes the number of its first item, which is unique in the whole table.
            first = np.full(bins.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(first, bins, item)
            total = np.bincount(bins, length).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (item, first[bins], offsets, total[bins])],
                                             ["item", "bin", "shift", "total"])
    return run


def pack_items(items: DataFrame, capacity: int = 2048) -> DataFrame:
    """``items`` (item: unique number; length: 1 to capacity) with sequence_id and offset.

    Offsets are gapless from 0 within a sequence. An empty table gives an empty result; other
    columns stay, but for input columns of these two names.
    """
    work = Workspace(items.sparkSession, "packing")
    left = items.where(F.col("length") < capacity).select("item", "length")
    count, tasks, moves = left.count(), None, []
    while count:
        # At first as many tasks as items ask for, at least FAN_IN to use the cluster; then fewer.
        fewest = -(-count // ITEMS)
        tasks = max(fewest, FAN_IN if tasks is None else tasks // FAN_IN, 1)
        packed = work.keep(left.repartition(tasks, "item").mapInArrow(_pack_task(capacity), "item long, bin long, shift long, total long"),
                           "packed")
        moves.append(packed)
        bins = packed.where(F.col("total") < capacity - SLACK).select(F.col("bin").alias("item"), F.col("total").alias("length")).distinct()
        before, count, left = count, bins.count(), bins
        if tasks == 1 or (len(moves) > 1 and count > 0.99 * before):
            break
    placed = items.select(*[F.col(f"`{c}`") for c in items.columns if c.lower() not in ("sequence_id", "offset")],
                          F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    for packed in moves:
        step = packed.select(F.col("item").alias("sequence_id"), "bin", "shift")
        placed = (placed.join(step, "sequence_id", "left")
                  .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
                  .withColumn("sequence_id", F.coalesce("bin", "sequence_id")).drop("bin", "shift"))
    return placed


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents with the sequence and offset that each is packed to."""
    pieces = Workspace(docs.sparkSession, "pieces").keep(cut_documents(docs, vocabulary, capacity, id_column, text), "pieces")
    return (pack_items(pieces, capacity)
            .select(id_column, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), default_vocabulary())
