"""Byte-pair encoding and decoding of whole texts with a given word vocabulary.

Text is cut at white space, and Arrow numbers the distinct runs of a slice of texts, so that Python
handles each of them once. All new ones are encoded together, equally wide pieces in step as rows of
one numpy array. Every step merges the leftmost pair of lowest rank in each piece. Short pieces, nearly
all, look at all their pairs for it. A long one has a segment tree over the ranks of its pairs: a
merge changes three leaves, so three paths are updated, and the root names the next merge.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

#: Runs of text remembered by a worker, bytes of text handled together, and entries of one array of pieces.
REMEMBERED, SLICE_BYTES, TREE_CELLS = 300_000, 1 << 21, 1 << 16
#: Bytes of a piece that needs no tree.
SHORT = 32
_NONE = np.int64(1) << np.int64(60)
_NO_PAIR = np.int32(np.iinfo(np.int32).max)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary entries: printable bytes stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a vocabulary file: lower-cased text, ``</w>`` after each piece."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        end = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = np.array([t for t, _ in sorted([*vocab.items(), *self.special.items()], key=lambda x: x[1])], object)
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        # Ranks of all pairs of bytes, inside a piece and at its end.
        self.first_ranks = np.stack([self._rank(self.inner[:, None], right) for right in (self.inner, self.last)])
        self.pieces = regex.compile(r"\p{L}+|\p{N}|'s|'t|'re|'ve|'m|'ll|'d|[^\s\p{L}\p{N}]+")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # Runs of text whose ids are known; special tokens always are.
        self.fixed = self.known = pa.array(["", *self.special], pa.string())
        self.fixed_ids = self.known_ids = pa.array([b"", *[np.array([i], "<u4").tobytes() for i in self.special.values()]], pa.binary())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], _NONE)

    def _merge_short(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
        """As ``_merge``, for pieces of at most ``SHORT`` bytes; one column of the arrays is one piece."""
        rows, places = len(starts), np.arange(width)[:, None]
        letters = data[np.minimum(starts + places, len(data) - 1)]
        end = places == lengths - 1
        symbols = np.full((width + 1, rows), -1)
        symbols[:-1] = np.where(places < lengths, np.where(end, self.last[letters], self.inner[letters]), -1)
        # A pair's rank and place in one number; the last row stays without a pair.
        pairs = np.full((width + 1, rows), _NO_PAIR)
        rank = self.first_ranks[end[1:].astype(np.int8), letters[:-1], letters[1:]]
        pairs[:width - 1] = np.where((rank < _NONE) & (places[1:] < lengths), rank * width + places[:-1], _NO_PAIR)
        following = np.repeat(np.minimum(np.arange(1, width + 2), width)[:, None], rows, 1)
        before = np.repeat(np.arange(-1, width)[:, None], rows, 1)
        while True:
            best = pairs.min(0)
            live = np.flatnonzero(best < _NO_PAIR)
            if not len(live):
                return symbols[:width].T
            rank, at = np.divmod(best[live], width)
            gone, new = following[at, live], self.merged[rank]
            after, prior = following[gone, live], before[at, live]
            symbols[at, live], symbols[gone, live] = new, -1
            following[at, live], before[after, live] = after, at
            pairs[gone, live] = _NO_PAIR
            # Before the first symbol stands the last row, which holds none.
            right, left = self._rank(new, symbols[after, live]), self._rank(symbols[prior, live], new)
            pairs[at, live] = np.where(right < _NONE, right * width + at, _NO_PAIR)
            pairs[prior, live] = np.where(left < _NONE, left * width + prior, _NO_PAIR)

    def _merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
        """Symbols left in each piece, -1 where one has been merged away; ``width`` is a power of two."""
        rows, places = len(starts), np.arange(width)
        inside = places < lengths[:, None]
        letters = data[np.minimum(starts[:, None] + places, len(data) - 1)]
        symbols = np.full((rows, width + 1), -1)
        symbols[:, :width] = np.where(inside, np.where(places == lengths[:, None] - 1, self.last[letters], self.inner[letters]), -1)
        rank = self._rank(symbols[:, :-1], symbols[:, 1:])
        tree = np.full((rows, 2 * width), _NONE)
        tree[:, width:] = np.where(rank < _NONE, rank * width + places, _NONE)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        following = np.tile(np.arange(1, width + 2), (rows, 1))
        before = np.tile(np.arange(-1, width), (rows, 1))
        live = np.arange(rows)
        while True:
            best = tree[live, 1]
            live, best = live[best < _NONE], best[best < _NONE]
            if not len(live):
                return symbols[:, :width]
            at = best % width
            gone = following[live, at]
            after = np.minimum(following[live, gone], width)
            new = self.merged[best // width]
            symbols[live, at], symbols[live, gone] = new, -1
            following[live, at], before[live, after] = after, at
            prior = before[live, at]
            right = self._rank(new, symbols[live, after])
            left = np.where(prior >= 0, self._rank(symbols[live, prior], new), _NONE)
            prior = np.where(prior >= 0, prior, gone)
            tree[live, width + gone] = _NONE
            tree[live, width + at] = np.where(right < _NONE, right * width + at, _NONE)
            tree[live, width + prior] = np.where(left < _NONE, left * width + prior, _NONE)
            nodes = [width + gone, width + at, width + prior]
            for _ in range(width.bit_length() - 1):
                nodes = [n >> 1 for n in nodes]
                for n in nodes:
                    tree[live, n] = np.minimum(tree[live, 2 * n], tree[live, 2 * n + 1])

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Ids of each piece as 32-bit numbers, one binary value a piece."""
        if not len(pieces):
            return pa.array([], pa.binary())
        ends = _ends(pieces).astype(np.int64)
        data, starts, lengths = np.frombuffer(pieces.buffers()[2], np.uint8), ends[:-1], np.diff(ends)
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 8))).astype(np.int64)
        order, made = [], []
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            for some in np.array_split(rows, -(-len(rows) * width // TREE_CELLS)):
                symbols = (self._merge_short if width <= SHORT else self._merge)(data, starts[some], lengths[some], width)
                left = symbols >= 0
                order.append(some)
                made.append(_binary(4 * np.cumsum([0, *left.sum(1)]), symbols[left].astype("<u4")))
        return pa.concat_arrays(made).take(pa.array(np.argsort(np.concatenate(order))))

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        """Ids of each run without white space: most are one piece, the others join the ids of several."""
        # As one text, all are put in lower case at once.
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(runs)], pa.int32()), runs), "\n")[0].as_py()
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        texts = pc.split_pattern(pa.array([text]), "\n").flatten()
        whole = pc.match_substring_regex(texts, "^[a-zß-öø-ÿ]+$")
        parts = list(map(self.pieces.findall, texts.filter(pc.invert(whole)).to_numpy(zero_copy_only=False)))
        pieces = pa.concat_arrays([texts.filter(whole), pa.array(list(chain.from_iterable(parts)), pa.string())]).dictionary_encode()
        ids = self.encode_pieces(pieces.dictionary).take(pieces.indices)
        order = np.argsort(~whole.to_numpy(zero_copy_only=False), kind="stable")
        ends = np.cumsum([0] + [1] * (len(runs) - len(parts)) + [len(p) for p in parts])
        return _binary(_ends(ids)[ends], ids.buffers()[2]).take(pa.array(np.argsort(order)))

    def _runs(self, text: str) -> list[str]:
        # The separators 1C to 1F are white space to str.split but not to the vocabulary's rule.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return regex.findall(r"[^\p{White_Space}]+", text)
        return text.split()

    def _split(self, text: str | None) -> list[str]:
        if not text:
            return []
        # A special token's own text is that token, whatever surrounds it.
        parts = self.specials.split(text) if self.specials else [text]
        return [r for i, p in enumerate(parts) for r in ([p] if i % 2 else self._runs(p))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids start (one more entry at the end).

        A null text counts as empty.
        """
        texts = texts.fill_null("")
        if pc.any(pc.match_substring_regex(texts, r"<\||[\x1c-\x1f]")).as_py():
            split = pa.array([self._split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            split = pc.utf8_split_whitespace(texts)
        runs = split.flatten().dictionary_encode()
        distinct, count = runs.dictionary, len(self.known)
        at = pc.index_in(distinct, self.known)
        if at.null_count:
            new = distinct.filter(at.is_null())
            self.known = pa.concat_arrays([self.known, new])
            self.known_ids = pa.concat_arrays([self.known_ids, self._encode_runs(new)])
            at = pc.replace_with_mask(at, at.is_null(), pa.array(np.arange(count, len(self.known), dtype=np.int32)))
        ids = self.known_ids.take(at.take(runs.indices))
        if len(self.known) > REMEMBERED:
            # The runs of the last texts, among them all common ones, stay known.
            self.known = pa.concat_arrays([self.fixed, distinct])
            self.known_ids = pa.concat_arrays([self.fixed_ids, self.known_ids.take(at)])
        ends = _ends(ids) // 4
        flat = np.frombuffer(ids.buffers()[2], "<u4", ends[-1]) if ends[-1] else np.zeros(0, "<u4")
        return flat, ends[split.offsets.to_numpy() - split.offsets[0].as_py()]

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.tokens[ids].tolist())


def _binary(ends: np.ndarray, data) -> pa.Array:
    """Binary values that lie one after another in ``data``."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def _ends(values: pa.Array) -> np.ndarray:
    """Where each text or binary value starts, and the end of the last one."""
    return np.frombuffer(values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset) if len(values) else np.zeros(1, np.int32)


@lru_cache(1)
def encoder(definition: str) -> WordBpe:
    """One encoder per worker, so that runs of text stay known from task to task."""
    return WordBpe(definition)


def slices(column: pa.Array) -> Iterator[tuple[int, int, pa.Array]]:
    """Runs of texts with about SLICE_BYTES, as (first, last, texts)."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE_BYTES, "right")))
        yield first, last, column.slice(first, last - first)
        first = last


def default_vocabulary() -> str:
    """word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_definition(spark: SparkSession, path: str):
    """The vocabulary file, read once and sent to every executor; its size is fixed."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _with_made(docs: DataFrame, source: str, name: str, kind: DataType, run) -> DataFrame:
    """``docs`` with a column ``name`` that ``run`` makes, batch by batch, from the column ``source``."""
    kept = [c for c in docs.columns if c.lower() != name.lower()]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{source}`").alias(name))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first, last, made in run(part.column(len(kept))):
                others = part.slice(first, last - first).columns[:-1]
                yield pa.RecordBatch.from_arrays([*others, made], part.schema.names)

    return rows.mapInArrow(batches, StructType([*rows.schema.fields[:-1], StructField(name, kind)]))


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with an array ``name`` of the token ids of each whole text, none for a null or empty one.

    ``vocabulary`` is the path of the vocabulary file, which only the driver reads. An input
    column called ``name`` is replaced, so naming the text column itself drops the texts.
    """
    definition = read_definition(docs.sparkSession, vocabulary)

    def run(values: pa.Array):
        bpe = encoder(definition.value)
        for first, last, texts in slices(values):
            ids, ends = bpe.encode(texts)
            yield first, last, pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.view("<i4")))

    return _with_made(docs, text, name, ArrayType(IntegerType()), run)


def decode_ids(docs: DataFrame, vocabulary: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the text of each array of token ids: its tokens joined by spaces; null for null."""
    definition = read_definition(docs.sparkSession, vocabulary)

    def run(values: pa.Array):
        bpe = encoder(definition.value)
        ends, flat, null = values.offsets.to_numpy(), values.values.to_numpy(), values.is_null().to_pylist()
        for first in range(0, len(values), 1000):
            last = min(len(values), first + 1000)
            yield first, last, pa.array([None if null[i] else bpe.decode(flat[ends[i]:ends[i + 1]]) for i in range(first, last)],
                                        pa.string())

    return _with_made(docs, ids, name, StringType(), run)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    vocabulary = default_vocabulary()
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.col("text").alias("ids"))
    encoded = encode_texts(docs, vocabulary, "ids", "ids").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), "ids")
    return (decode_ids(encoded, vocabulary, "ids", "ids")
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("ids", 256).alias("decoded_sha256")))
