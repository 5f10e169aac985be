"""Text quality as one probability, by a small convolutional network over the bytes of a text.

Each byte has a short learned vector, and another one inside a word that repeats the word before
it. Learned filters look at overlapping chunks of bytes that
cover the whole text, the strongest answer of each filter is kept, and a logistic unit joins
them. Forward and backward pass are numpy. The network is fitted on a bounded sample of labelled
texts and is a few kilobytes, so every task gets a copy and scores its own texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quoteflow.llm.hashing import text_slices, words_of
from quoteflow.llm.workspace import without

#: Bytes of a chunk, bytes from one chunk to the next, numbers per byte, filters, chunks worked on at once.
WIDTH, STEP, DEPTH, FILTERS, AT_ONCE = 12, 4, 6, 24, 1 << 14
_NOTHING, _SYMBOLS = 512, 513
#: A score from here on counts as good.
THRESHOLD = 0.3


class ByteNetwork:
    """The network's weights; ``values`` holds them by name."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.values = {"bytes": rng.normal(0, 0.5, (_SYMBOLS, DEPTH)).astype(np.float32),
                       "filters": rng.normal(0, (WIDTH * DEPTH) ** -0.5, (WIDTH * DEPTH, FILTERS)).astype(np.float32),
                       "join": np.zeros(FILTERS, np.float32), "bias": np.zeros(1, np.float32)}

    def _pooled(self, data: np.ndarray, offsets: np.ndarray, places: bool) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
        """Strongest answer of each filter per text, where it was, and the bytes with padding between texts."""
        lengths = np.diff(offsets)
        chunks = np.maximum(1, -(-(lengths - WIDTH) // STEP) + 1)
        room = (chunks - 1) * STEP + WIDTH
        begins = np.cumsum(room) - room
        symbols = data.astype(np.int16)
        starts, size, word = words_of(data, offsets)
        again = np.flatnonzero(word[1:] == word[:-1]) + 1
        inside = np.repeat(starts[again] - np.cumsum(size[again]) + size[again], size[again]) + np.arange(size[again].sum())
        symbols[inside] += 256
        padded = np.full(int(room.sum()), _NOTHING, np.int16)
        padded[np.arange(len(data)) + np.repeat(begins - offsets[:-1], lengths)] = symbols
        first = np.cumsum(chunks) - chunks
        start = (np.arange(int(chunks.sum())) - np.repeat(first, chunks)) * STEP + np.repeat(begins, chunks)
        owner = np.repeat(np.arange(len(chunks)), chunks)
        best = np.full((len(chunks), FILTERS), -np.inf, np.float32)
        where = np.zeros((len(chunks), FILTERS), np.int64) if places else None
        for a in range(0, len(start), AT_ONCE):
            at, mine = start[a:a + AT_ONCE], owner[a:a + AT_ONCE]
            base = int(at[0])
            vectors = self.values["bytes"][padded[base:int(at[-1]) + WIDTH]]
            windows = np.lib.stride_tricks.sliding_window_view(vectors.reshape(-1), WIDTH * DEPTH)[(at - base) * DEPTH]
            answers = windows @ self.values["filters"]
            cuts = np.flatnonzero(np.diff(mine, prepend=-1))
            top = np.maximum.reduceat(answers, cuts, axis=0)
            docs = mine[cuts]
            if places:
                for doc, low, high in zip(docs, cuts, [*cuts[1:], len(mine)]):
                    arg = answers[low:high].argmax(0)
                    better = answers[low + arg, np.arange(FILTERS)] > best[doc]
                    where[doc, better] = at[low + arg[better]]
            best[docs] = np.maximum(best[docs], top)
        return best, where, padded

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of good quality for each text of a slice."""
        best, _, _ = self._pooled(data, offsets, False)
        return 1 / (1 + np.exp(-(np.maximum(best, 0).astype(np.float64) @ self.values["join"] + self.values["bias"][0])))

    def _gradients(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        best, where, padded = self._pooled(data, offsets, True)
        active = np.maximum(best, 0)
        error = (1 / (1 + np.exp(-(active @ self.values["join"] + self.values["bias"]))) - labels).astype(np.float32) / len(labels)
        back = error[:, None] * self.values["join"] * (best > 0)
        # Only the chunks that won pass an error on.
        seen = padded[where[:, :, None] + np.arange(WIDTH)]
        vectors = self.values["bytes"][seen].reshape(len(labels), FILTERS, -1)
        by_byte = np.zeros_like(self.values["bytes"])
        np.add.at(by_byte, seen, (back[:, :, None] * self.values["filters"].T).reshape(*seen.shape, DEPTH))
        return {"bytes": by_byte, "filters": np.einsum("df,dfw->wf", back, vectors), "join": active.T @ error,
                "bias": error.sum(keepdims=True)}

    def fit(self, texts: list[str], labels: np.ndarray, steps: int = 1500, group: int = 32, rate: float = 0.01) -> ByteNetwork:
        """Adam over shuffled groups of texts."""
        rng, step, passes = np.random.default_rng(1), 0, -(-steps * group // len(texts))
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.values.items()}
        raw = [np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8) for t in texts]
        for number in range(passes):
            order = rng.permutation(len(raw))
            for a in range(0, len(order), group):
                some, step = order[a:a + group], step + 1
                offsets = np.cumsum([0, *[len(raw[i]) for i in some]])
                for k, g in self._gradients(np.concatenate([raw[i] for i in some]), offsets, labels[some]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.values[k] -= rate * (1 - number / passes) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, rows: Column | None = None, sample: int = 6000, most_bytes: int = 1 << 17,
                id_column: str = "doc_id", text: str = "text") -> ByteNetwork:
    """A network fitted on up to ``sample`` labelled texts, chosen by a hash of the id.

    ``labels`` has the id and ``quality``, 0 or 1; other values and nulls are left out. ``rows``
    is a condition on the id column that learning keeps to. Texts over ``most_bytes`` aren't
    learned from, so the driver holds a bounded amount. Without any label every text scores 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col(f"`{id_column}`").alias("id"), "quality").where("id is not null")
    if rows is not None:
        known = known.join(labels.where(rows).select(F.col(f"`{id_column}`").alias("id")).distinct(), "id", "left_semi")
    chosen = known.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample)
    found = (docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text")).where(F.octet_length("text") <= most_bytes)
             .join(F.broadcast(chosen), "id").dropDuplicates(["id"]).select("id", "text", "quality").toPandas().sort_values("id"))
    network = ByteNetwork()
    return network.fit(found["text"].tolist(), found["quality"].to_numpy(np.float32)) if len(found) else network


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is good; null counts as empty.

    An input column named score is replaced.
    """
    rows = without(docs, "score")
    weights, at = network.values, rows.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = ByteNetwork()
        net.values = weights
        for batch in batches:
            scores = [net.score(data, offsets) for _, data, offsets in text_slices(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                                             [*batch.schema.names, "score"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("score", DoubleType())]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"), ~held_out)
    return score_quality(docs, network).select("doc_id", held_out.alias("held_out"), "score",
                                               (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
