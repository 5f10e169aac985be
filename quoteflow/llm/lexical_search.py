"""Ranked keyword search: the best documents for each query text, exactly, by a k2-treap.

Documents are reduced once to the counts of the terms that queries use. Each task lays its
documents (columns) and the terms (rows) out as a grid of impacts and stores it as a compressed
quadtree whose cells hold the greatest impact below them. A query walks down the rows of its terms
together: the document range with the greatest possible score is halved first, and a range that
can't reach the best scores found so far is left alone. The best of all tasks are ranked at last.

Terms are runs of ASCII letters, digits and all other non-ASCII characters, A-Z lower-cased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.hashing import text_slices, words_of
from quoteflow.llm.workspace import Workspace

#: Bytes that part terms: all of ASCII but digits and letters.
TERM_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Characters of query texts answered in one pass over the documents, documents of one grid, and
#: document ranges halved in one step.
QUERY_CHARS, GRID_DOCUMENTS, STEP = 1 << 23, 1 << 15, 512


def term_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of all terms, where each text's terms start and end) for runs of rows."""
    for first, data, offsets in text_slices(texts):
        starts, _, hashes = words_of(data, offsets, TERM_BREAKS)
        yield first, hashes, np.searchsorted(starts, offsets)


def term_counts(docs: DataFrame, vocabulary: np.ndarray, id_column: str, text: str) -> DataFrame:
    """Per document its number of terms and the counts of those in the sorted ``vocabulary``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in term_hashes(batch.column(1)):
                n = len(bounds) - 1
                near = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[near] == hashes)
                row = np.searchsorted(bounds, known, "right") - 1
                pairs, counts = np.unique(row * len(vocabulary) + near[known], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(n + 1) * len(vocabulary)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(np.diff(bounds).astype(np.int64)),
                     pa.ListArray.from_arrays(cuts, pa.array((pairs % len(vocabulary)).astype(np.int32))),
                     pa.ListArray.from_arrays(cuts, pa.array(counts.astype(np.int32)))],
                    ["doc_id", "n_terms", "terms", "counts"])

    rows = docs.select(F.col(f"`{id_column}`").cast("long"), F.col(f"`{text}`"))
    return rows.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _spaced(x: np.ndarray) -> np.ndarray:
    """The low 32 bits of each number with a zero bit before every one of them."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


_ONES = np.array([bin(i).count("1") for i in range(16)])


class Treap:
    """A compressed quadtree over (row, column, value) cells; node 0 is the empty one, node 1 the root.

    ``best`` holds the greatest value below a node, ``kids`` four bits for its quarters that hold
    anything, and ``first`` the number of the first such quarter; the others follow it.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int):
        self.height = height
        codes = (_spaced(rows) << np.uint64(1)) | _spaced(columns)
        order = np.argsort(codes)
        codes, best = codes[order], values[order]
        levels = [(best, np.zeros(len(best), np.uint8), np.zeros(len(best), np.int64))]
        for _ in range(height):
            quarter, codes = np.left_shift(1, codes & np.uint64(3)).astype(np.uint8), codes >> np.uint64(2)
            starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
            best = np.maximum.reduceat(best, starts)
            levels.append((best, np.bitwise_or.reduceat(quarter, starts), starts))
            codes = codes[starts]
        levels.reverse()
        below = np.cumsum([1, *[len(level[0]) for level in levels]])[1:]
        self.best = np.concatenate([[0], *[level[0] for level in levels]])
        self.kids = np.concatenate([np.zeros(1, np.uint8), *[level[1] for level in levels]])
        self.first = np.concatenate([[0], *[level[2] + base for level, base in zip(levels, below)]])

    def child(self, nodes: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        kids = self.kids[nodes]
        return np.where(kids >> quarter & 1, self.first[nodes] + _ONES[kids & ((1 << quarter) - 1)], 0)

    def top(self, rows: np.ndarray, times: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], limit: int) -> list[tuple[int, int]]:
        """``best`` with the columns of the greatest sums over ``rows``, each counted ``times``.

        ``ids`` ascend and name the columns; ``best`` lists (-sum, id), least first, at most ``limit``.
        """
        nodes, depth = np.ones((1, len(rows)), np.int64), np.zeros(1, np.int64)
        column, bound = np.zeros(1, np.int64), np.array([int(self.best[1]) * int(times.sum())])
        while len(bound):
            if len(best) == limit:
                worst, last = -best[-1][0], best[-1][1]
                hopeful = (bound > worst) | ((bound == worst) & (ids[column] < last))
                nodes, depth, column, bound = nodes[hopeful], depth[hopeful], column[hopeful], bound[hopeful]
            now = np.zeros(len(bound), bool)
            now[np.argpartition(-bound, STEP)[:STEP] if len(bound) > STEP else slice(None)] = True
            shift = self.height - 1 - depth[now]
            half = rows >> shift[:, None] & 1
            halves = [(self.child(nodes[now], half * 2 + side), column[now] + (side << shift)) for side in (0, 1)]
            found = np.concatenate([h[0] for h in halves])
            where, deep = np.concatenate([h[1] for h in halves]), np.tile(depth[now] + 1, 2)
            sums = self.best[found] @ times
            ends = (deep == self.height) & (sums > 0)
            if ends.any():
                best = sorted(best + list(zip((-sums[ends]).tolist(), ids[where[ends]].tolist())))[:limit]
            more = (deep < self.height) & (sums > 0)
            nodes, depth = np.concatenate([nodes[~now], found[more]]), np.concatenate([depth[~now], deep[more]])
            column, bound = np.concatenate([column[~now], where[more]]), np.concatenate([bound[~now], sums[more]])
        return best


def _search_task(queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, limit: int):
    """The best documents of one task for every query, grid by grid."""
    def grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, count = [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, GRID_DOCUMENTS):
                held.append(batch.slice(first, GRID_DOCUMENTS))
                count += held[-1].num_rows
                if count >= GRID_DOCUMENTS:
                    yield pa.Table.from_batches(held)
                    held, count = [], 0
        if count:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for table in grids(batches):
            table = table.sort_by("doc_id").combine_chunks()
            ids, length = (table.column(c).to_numpy() for c in ("doc_id", "n_terms"))
            terms, counts = (table.column(c).combine_chunks() for c in ("terms", "counts"))
            column = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
            row, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            if not len(row):
                continue
            norm = 100 - 25 + 25 * length * n_docs // n_terms
            impact = weights[row] * (1000000000 * tf // (1000 * tf + 12 * norm[column]))
            height = max(len(ids) - 1, len(weights) - 1, 1).bit_length()
            treap = Treap(row, column, impact, height)
            for i, (rows, times) in enumerate(queries):
                if len(rows):
                    best[i] = treap.top(rows, times, ids, best[i], limit)
        found = [(i, doc, -score) for i, docs in enumerate(best) for score, doc in docs]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["query", "doc_id", "score"])
    return run


def _search_part(docs: DataFrame, queries: list, id_column: str, text: str, limit: int, work: Workspace) -> DataFrame:
    spark = docs.sparkSession
    texts = pa.array([q[1] for q in queries], pa.string())
    per_query = [hashes[a:b] for _, hashes, bounds in term_hashes(texts) for a, b in zip(bounds[:-1], bounds[1:])]
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *per_query]))
    counted = work.keep(term_counts(docs, vocabulary, id_column, text), "counts")
    n_docs, n_terms = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    # One number for each term of the queries in hand, so its size is bounded by QUERY_CHARS.
    holders = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) if df else 0 for df in holders.tolist()], np.int64)
    rows = [np.unique(np.searchsorted(vocabulary, q), return_counts=True) for q in per_query]
    found = (counted.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
             .mapInArrow(_search_task(rows, weights, n_docs, n_terms or 1, limit), "query long, doc_id long, score long"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    names = spark.createDataFrame([(i, q[0]) for i, q in enumerate(queries)], "query long, item_id long")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, limit: int = 20, id_column: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``limit`` highest-scoring documents of each query: item_id, rank (from 1), doc_id, score.

    Every document counts towards the statistics; rows without an id can't be returned. Null and
    empty texts have no terms. Equal scores rank by ascending doc_id. A repeated query row is
    answered again each time. Ids are whole numbers. Large query sets are answered in parts, each
    with one pass over the documents.
    """
    work = Workspace(docs.sparkSession, "search")
    asked = queries.select(F.col(f"`{query_id}`").cast("long").alias("id"), F.col(f"`{query_text}`").alias("text"))
    parts = max(1, -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS))
    answers = None
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        answer = _search_part(docs, rows, id_column, text, limit, work)
        answers = answer if answers is None else answers.unionByName(answer)
    return answers


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
