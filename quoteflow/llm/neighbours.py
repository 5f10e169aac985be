"""Nearest neighbours by inner product, with an inverted multi-index.

A vector is cut into two halves, each half is assigned to its nearest centroid, and the pair of
centroids is the vector's cell. A query ranks the centroids of either half by inner product and
walks over the pairs from the best sum down, with a heap, until the cells passed hold the share
of all vectors asked for. Its vector then travels to these cells, where the entries are scored
exactly; cells are stored in blocks of bounded size, so a crowded cell is spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.workspace import Workspace

#: Centroids per half, vectors that these are fitted on, entries of a block, and queries scored at once.
CENTROIDS, SAMPLE, BLOCK, AT_ONCE = 8, 16_384, 4096, 256


def _centroids(half: np.ndarray, rounds: int = 15) -> np.ndarray:
    """k-means on one half of the sample, started from evenly spaced different vectors."""
    different = np.unique(half, axis=0)
    centres = different[np.linspace(0, len(different) - 1, min(CENTROIDS, len(different))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(half, centres)
        for k in range(len(centres)):
            if (nearest == k).any():
                centres[k] = half[nearest == k].mean(0)
    return centres


def _nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (half @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, width)


def walk(left: np.ndarray, right: np.ndarray, counts: np.ndarray, needed: float) -> list[int]:
    """Cells by falling sum of the two halves' scores, until they hold ``needed`` entries."""
    a, b = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    heap, seen, cells, held = [(-(left[a[0]] + right[b[0]]), 0, 0)], {(0, 0)}, [], 0
    while heap and held < needed:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if counts[cell]:
            cells.append(cell)
            held += counts[cell]
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (-(left[a[x]] + right[b[y]]), x, y))
    return cells


def _score_blocks(width: int, k: int):
    """The k nearest entries of a block for each query that came to it; rows arrive sorted, entries first."""
    def best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, entries: np.ndarray) -> list[np.ndarray]:
        rough = vectors @ entries.T
        rough[queries[:, None] == ids] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
        # Summed again in one order, so that equal vectors have equal scores whatever block they are in.
        q, e = np.nonzero((rough >= least[:, None] - 1e-9 * (1 + np.abs(np.maximum(least, -1e300)))[:, None]) & (rough > -np.inf))
        score = np.concatenate([(vectors[q[i:i + 65_536]] * entries[e[i:i + 65_536]]).sum(1) for i in range(0, max(1, len(q)), 65_536)])
        order = np.lexsort((ids[e], -score, q))
        q, e, score = q[order], e[order], score[order]
        kept = np.arange(len(q)) - np.searchsorted(q, q) < k
        return [queries[q[kept]], ids[e[kept]], score[kept]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, entries = None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            cell, part, kind, number = (batch.column(i).to_numpy() for i in range(4))
            vectors, found = _matrix(batch.column(4), width), []
            cuts = np.flatnonzero((np.diff(cell, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0) | (np.diff(kind, prepend=-1) != 0))
            for a, b in zip(cuts, [*cuts[1:], len(cell)]):
                if (cell[a], part[a]) != block:
                    block, ids, entries = (cell[a], part[a]), [], []
                if kind[a] == 0:
                    ids.append(number[a:b])
                    entries.append(vectors[a:b])
                elif ids:
                    ids, entries = [np.concatenate(ids)], [np.concatenate(entries)]
                    found += [best(number[i:min(b, i + AT_ONCE)], vectors[i:min(b, i + AT_ONCE)], ids[0], entries[0])
                              for i in range(a, b, AT_ONCE)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, share: float = 0.75, id_column: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest inner product found for each query.

    ``queries`` is a condition that picks query rows; every other row is a candidate. ``share``
    is the part of all vectors that a query is compared with: small where vectors form clusters,
    large where they fill the space evenly. Ties go to the smaller id, ranks start at 1.

    Centroids are fitted on SAMPLE vectors, chosen by a hash of the id; all rows are indexed.
    Rows with a null id and vectors that are null, empty, zero, of another length than most,
    or that hold null or non-finite components take no part.
    """
    work, spark = Workspace(vectors.sparkSession, "neighbours"), vectors.sparkSession
    value = F.col(f"`{embedding}`").cast("array<double>")
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), value.alias("v"), queries.alias("asks")).where(
        F.col("id").isNotNull() & F.forall("v", fine) & F.exists("v", lambda x: x != 0))
    length = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = length["width"]
    rows = rows.where(F.size("v") == width)
    sample = rows.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    points = np.array(sample["v"].tolist())
    cut = width // 2
    halves = _centroids(points[:, :cut]), _centroids(points[:, cut:])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy().reshape(-1, width)
            cell = _nearest(flat[:, :cut], halves[0]) * len(halves[1]) + _nearest(flat[:, cut:], halves[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in flat], pa.binary()), batch.column(2),
                                              pa.array(cell.astype(np.int32))], ["id", "v", "asks", "cell"])

    index = work.keep(rows.mapInArrow(assign, "id long, v binary, asks boolean, cell int"), "index")
    # One number per pair of centroids.
    counts = np.zeros(len(halves[0]) * len(halves[1]), np.int64)
    for cell, n in index.groupBy("cell").count().collect():
        counts[cell] = n
    blocks = -(-counts // BLOCK)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, cells, parts = [], [], []
            for i, v in enumerate(_matrix(batch.column(1), width)):
                # One more than the share, as the query's own vector is among the entries.
                for cell in walk(halves[0] @ v[:cut], halves[1] @ v[cut:], counts, max(share * counts.sum(), k + 1)):
                    at += [i] * int(blocks[cell])
                    cells += [cell] * int(blocks[cell])
                    parts += range(int(blocks[cell]))
            taken = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(parts, pa.int32()), pa.array(np.ones(len(at), np.int32)),
                                              taken.column(0), taken.column(1)], ["cell", "part", "kind", "id", "v"])

    schema = "cell int, part int, kind int, id long, v binary"
    parts = F.get(F.array(*[F.lit(int(b)) for b in blocks]), F.col("cell"))
    entries = index.select("cell", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"), F.lit(0).alias("kind"), "id", "v")
    asking = index.where("asks").select("id", "v").repartition("id").mapInArrow(route, schema)
    found = (entries.unionByName(asking).repartition("cell", "part").sortWithinPartitions("cell", "part", "kind")
             .mapInArrow(_score_blocks(width, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
