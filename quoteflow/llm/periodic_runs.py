"""Periodic runs: stretches of a text in which the same few words come again and again.

A run repeats its first ``period`` words at least four times over, or five times for a single word.
Texts are cut into overlapping tiles, one set of tiles for each octave of periods (1, 2-3, 4-7, ...).
The border in the middle of a tile lies well inside any run of that octave that passes it, so how
far the words before and after the border agree at a distance (their Z-function) gives the run
within the tile. Every tile is solved by itself. The fragments are then dealt by text and period
and stitched to whole runs; only texts that have any travel there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from quoteflow.llm.hashing import mix, text_slices, words_of
from quoteflow.llm.workspace import Workspace

#: A run has at least this many words, and at least this many times its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Pairs of a border and a period compared at once.
PAIRS = 1 << 20
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_PRIMES = np.array([2147483629, 2147483587], np.uint64)
_BASES = np.array([1103515245, 1566083941], np.uint64)


class Prefixes:
    """Hashes of all prefixes of a word sequence, by which two equally long stretches compare at once."""

    def __init__(self, words: np.ndarray):
        self.powers, self.sums = [], []
        for prime, base in zip(_PRIMES, _BASES):
            powers = np.ones(len(words) + 1, np.uint64)
            done, factor = 1, base
            while done < len(powers):
                powers[done:2 * done] = powers[:min(done, len(powers) - done)] * factor % prime
                done, factor = 2 * done, factor * factor % prime
            total = np.cumsum(mix(words) % prime * powers[:-1] % prime, dtype=np.uint64) % prime
            self.powers.append(powers)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), total]))

    def equal(self, first: np.ndarray, length: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether the stretch from ``first`` on is the same as the one ``distance`` words later."""
        same = np.ones(len(first), bool)
        for prime, powers, sums in zip(_PRIMES, self.powers, self.sums):
            here = sums[first + length] + prime - sums[first]
            there = sums[first + length + distance] + prime - sums[first + distance]
            same &= here % prime * powers[distance] % prime == there % prime
        return same


def least_factors(limit: int) -> np.ndarray:
    """The smallest prime factor of every number up to ``limit``."""
    least = np.arange(limit + 1)
    for i in range(2, int(limit ** 0.5) + 1):
        if least[i] == i:
            multiples = least[i * i::i]
            multiples[multiples == np.arange(i * i, limit + 1, i)] = i
    return least


def _whole_periods(prefixes: Prefixes, border: np.ndarray, period: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which squares around a border have no period that divides theirs."""
    whole, rest = np.ones(len(border), bool), period.copy()
    while (rest > 1).any():
        factor = np.maximum(least[rest], 1)
        part = np.where(rest > 1, period // factor, 0)
        tried = np.flatnonzero(part)
        short = part[tried]
        whole[tried] &= ~prefixes.equal(border[tried] - period[tried], 2 * period[tried] - short, short)
        rest = np.where(rest > 1, rest // factor, 1)
    return whole


def fragments(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(text, period, start, end) of the parts of runs that each tile of the texts holds.

    ``words`` are the word hashes of all texts and ``bounds`` says where each text starts and ends.
    Parts that end inside their tile are whole runs; they are left out if too short.
    """
    lengths, out = np.diff(bounds), []
    longest = int(lengths.max(initial=0))
    if longest < LEAST_WORDS:
        return out
    prefixes, least = Prefixes(words), least_factors(max(2, longest // LEAST_TIMES + 1) * 2)
    padded = np.concatenate([words, np.zeros(longest, np.uint64)])
    size = 1
    while longest >= max(LEAST_WORDS, LEAST_TIMES * size):
        step = 2 * size
        texts = np.flatnonzero(lengths >= max(LEAST_WORDS, LEAST_TIMES * size))
        count = (lengths[texts] - size) // step
        text = np.repeat(texts, count)
        border = bounds[text] + step * (1 + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
        ahead = np.lib.stride_tricks.sliding_window_view(padded, size)
        for k in range(0, len(border), max(1, PAIRS // size)):
            b = border[k:k + max(1, PAIRS // size)]
            # The last word before the border and the one at the end of the period after it.
            where, extra = np.nonzero(ahead[b + size - 1] == words[b - 1][:, None])
            near, period, owner = b[where], size + extra, text[k + where]
            inside = (near - period >= bounds[owner]) & (near + period <= bounds[owner + 1])
            near, period, owner = near[inside], period[inside], owner[inside]
            square = prefixes.equal(near - period, period, period)
            near, period, owner = near[square], period[square], owner[square]
            own = _whole_periods(prefixes, near, period, least)
            for b1, q, t in zip(near[own].tolist(), period[own].tolist(), owner[own].tolist()):
                first, last = int(bounds[t]), int(bounds[t + 1])
                low, high = max(first, b1 - 2 * step), min(last, b1 + 2 * step)
                differ = np.flatnonzero(words[low:high - q] != words[low + q:high])
                place = int(np.searchsorted(differ, b1 - q - low))
                start = low + (int(differ[place - 1]) + 1 if place else 0)
                end = q + (low + int(differ[place]) if place < len(differ) else high - q)
                open_end = (start == low > first) or (end == high < last)
                if end - start >= 2 * q and (open_end or end - start >= max(LEAST_WORDS, LEAST_TIMES * q)):
                    out.append((t, q, start - first, end - first))
        size *= 2
    return out


_FRAGMENTS = "array<struct<period:bigint,start:bigint,end:bigint>>"
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the number of words and the run fragments of every tile."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            starts, _, words = words_of(data, offsets, lower=False)
            bounds, n = np.searchsorted(starts, offsets), len(offsets) - 1
            found = np.array(sorted(fragments(words, bounds)), np.int64).reshape(-1, 4)
            cuts = pa.array(np.searchsorted(found[:, 0], np.arange(n + 1)).astype(np.int32))
            parts = pa.StructArray.from_arrays([pa.array(found[:, c]) for c in (1, 2, 3)], ["period", "start", "end"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), batch.column(1).slice(first, n), pa.array(np.diff(bounds)),
                 pa.ListArray.from_arrays(cuts, parts)], ["id", "text", "n_words", "fragments"])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that a run holds after its first period, joined by single spaces."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            words = _WORD.findall((text.as_py() or "").encode())
            keep = np.ones(len(words), bool)
            for run in runs.as_py() or ():
                keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
            texts.append(b" ".join([words[i] for i in np.flatnonzero(keep).tolist()]).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column("n_words"), batch.column("runs"), pa.array(texts, pa.string())],
                                         ["id", "n_words", "runs", "collapsed"])


def stitch(parts: DataFrame) -> DataFrame:
    """Whole runs (row, start, length, period) from fragments (row, period, start, end).

    Fragments of one run overlap by its period or more, those of two runs never do.
    """
    along = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce((F.col("start") > reached - F.col("period")).cast("int"), F.lit(1))
    return (parts.withColumn("new", new).withColumn("run", F.sum("new").over(along))
            .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .withColumn("length", F.col("end") - F.col("start"))
            .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_TIMES * F.col("period")))
            .groupBy("row", "start", "length").agg(F.min("period").alias("period")))


def find_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs`` its id, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists start (word number from 0), length and smallest period of every maximal run, by
    start and period. ``collapsed`` is the text without the words that a run holds after its first
    period, joined by single spaces. Words are parted by ASCII white space and compare exactly. Null
    and blank texts have no words. Repeated rows and ids keep a row each; other columns play no part.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
    tiled = rows.mapInArrow(_tile, StructType([
        StructField("id", rows.schema["id"].dataType), StructField("text", StringType()),
        *StructType.fromDDL(f"n_words bigint, fragments {_FRAGMENTS}").fields]))
    plain = tiled.where(F.size("fragments") == 0).select(
        "id", "n_words", F.array().cast(_RUNS).alias("runs"),
        F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")).alias("collapsed"))
    held = Workspace(docs.sparkSession, "runs").keep(
        tiled.where(F.size("fragments") > 0).withColumn("row", F.monotonically_increasing_id()), "repeating")
    runs = (stitch(held.select("row", F.inline("fragments"))).groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs")))
    # Of two runs with one start, the longer one has the longer period, so this order is that of start and period.
    joined = held.select("id", "text", "n_words", "row").join(runs, "row", "left").select(
        "id", "text", "n_words", F.coalesce("runs", F.array().cast(_RUNS)).alias("runs"))
    repeating = joined.mapInArrow(_collapse, plain.schema)
    return plain.unionByName(repeating).withColumnRenamed("id", id_column)


def run_digests(found: DataFrame) -> DataFrame:
    """``find_runs`` rows with the number of runs, the longest one, and digests of the runs and the collapsed text.

    The longest run comes first by start, then period, among equals; without runs its columns are null.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (found.withColumn("_best", best)
            .withColumn("n_runs", F.size("runs").cast("long")).withColumn("start", -F.col("_best.start"))
            .withColumn("length", F.col("_best.length")).withColumn("period", -F.col("_best.period"))
            .withColumn("exponent_milli", F.expr("1000 * length div period"))
            .withColumn("runs_sha256", F.sha2(text, 256)).withColumn("collapsed_sha256", F.sha2("collapsed", 256)).drop("_best"))
