"""Log probability of whole texts under a hashed maximum-entropy language model.

A token's probability mixes two parts. One belongs to the pair of the word before and the word
itself, if the learned texts hold that pair often; each such pair takes its discounted share of what
follows the first word. What these pairs leave is shared out by two factors. The first is the probability of its class given the words
before it: a softmax over CLASSES classes whose scores add up weights of hashed features, namely
the word before, the words two and three back (skips) and the pair before. The second is the
probability of the word within its class, from counts over all learned texts; words never seen
share a part of every class.

Classes join word endings that keep the same company. The weights are learned by gradient steps
over every training text: each task follows its own texts and the results are averaged by tokens.
Word counts are a table of the corpus's size. The most frequent words, a fixed number, travel to
every task; the others are looked up by a join. Pairs are counted over all learned texts too. The
most frequent ones, again a fixed number, travel along, and those of the others that occur more than once are looked up by a
join, which adds what each one's share gives beyond the rest of the token's probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, LongType, StructField, StructType

from quoteflow.llm.hashing import mix, text_slices, words_of
from quoteflow.llm.workspace import Workspace, without

#: Classes (0 is the end of a text), groups of word endings, neighbour groups that tell endings apart.
CLASSES, ENDINGS, COMPANY = 32, 1024, 64
#: Kinds of features and weights of each, words and pairs that every task knows, tokens counted at once.
FEATURES, BUCKETS, FREQUENT, PAIRS, COUNTED = 4, 1 << 12, 1 << 20, 1 << 21, 1 << 22
#: Bits that tell most pairs that no join would find; when they fill up, more pairs are looked up and none is lost.
MAYBE = 1 << 26
#: What a count is of: a word, neighbouring endings, a pair of words.
WORD, NEIGHBOURS, PAIR = 0, 1, 2
#: Part of a count that each seen word leaves to unseen ones, length of a gradient step, and tokens that it sums over.
DISCOUNT, RATE, GROUP = 0.75, 0.1, 1 << 13
_ENDING = np.uint64(ENDINGS - 1)
_END = np.uint64(ENDINGS)
_HALF, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token of a slice, and where each text's tokens start.

    Every text has its words and then one end. The low bits of a hash are the word's ending, 0
    for the end of a text.
    """
    starts, lengths, words = words_of(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    place = np.arange(len(words)) + np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    hashes = np.full(len(words) + len(offsets) - 1, _END)
    last = starts + lengths - 1
    letters = _LOWER[data[last]] | np.where(lengths > 1, _LOWER[data[last - 1]], np.uint64(0)) << np.uint64(8)
    hashes[place] = words & ~_ENDING | np.uint64(1) + mix(letters * _FACTOR) % np.uint64(ENDINGS - 1)
    return hashes, bounds + np.arange(len(offsets))


def endings(words: np.ndarray) -> np.ndarray:
    return (words & _ENDING).astype(np.int64)


def pairs_of(words: np.ndarray) -> np.ndarray:
    """Each token with the one before it, half a hash each; the end of a text stands before the next one's start."""
    before = np.concatenate([[_END], words[:-1]])
    return before >> _HALF << _HALF | words >> _HALF


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(kind, key, n) for the words and pairs of a task, then its counts of neighbouring endings."""
    company, waiting, held = np.zeros(ENDINGS * COMPANY, np.int64), [], 0

    def counts(kind: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(n)], ["kind", "key", "n"])

    def counted() -> Iterator[pa.RecordBatch]:
        for kind, parts in zip((WORD, PAIR), zip(*waiting)):
            keys, n = np.unique(np.concatenate(parts), return_counts=True)
            yield counts(kind, keys.view(np.int64), n)

    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            words, _ = tokens(data, offsets)
            waiting.append((words, pairs_of(words)))
            ends = endings(words)
            for back in (1, 2):
                company += np.bincount(ends[back:] * COMPANY + ends[:-back] % COMPANY, minlength=len(company))
            held += len(words)
            if held >= COUNTED:
                yield from counted()
                waiting, held = [], 0
    if waiting:
        yield from counted()
    used = np.flatnonzero(company)
    yield counts(NEIGHBOURS, used, company[used])


def pair_shares(pairs: np.ndarray, n: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of known words in order, each one's share of what follows its first word, and what each known word leaves."""
    halves, group = np.unique(words >> _HALF, return_inverse=True)
    total = np.bincount(group, counts, len(halves))
    first, second = (np.minimum(np.searchsorted(halves, half), max(0, len(halves) - 1)) for half in (pairs >> _HALF, pairs & _LOW))
    known = (halves[first] == pairs >> _HALF) & (halves[second] == pairs & _LOW) if len(halves) else np.zeros(len(pairs), bool)
    pairs, n, first = pairs[known], n[known], first[known]
    order = np.argsort(pairs)
    shares = (n - DISCOUNT) / total[first]
    left = 1 - np.bincount(first, shares, len(halves))
    return pairs[order], shares[order], left[group]


def ending_classes(company: np.ndarray) -> np.ndarray:
    """Class of each ending, by k-means on what stands before its words; the end of a text is alone."""
    size = company.sum(1)
    points = np.sqrt(company / np.maximum(size, 1)[:, None])
    centres = points[1 + np.argsort(-size[1:], kind="stable")[:CLASSES - 1]]
    for _ in range(20):
        nearest = (points @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
        for k in range(len(centres)):
            mine = (nearest == k) & (size > 0)
            if mine[1:].any():
                centres[k] = np.average(points[1:][mine[1:]], axis=0, weights=size[1:][mine[1:]])
    classes = np.where(size > 0, 1 + nearest, 1 + np.arange(ENDINGS) % (CLASSES - 1))
    classes[0] = 0
    return classes


def _features(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One weight row per token and kind of feature; before a text's start stand zeros."""
    place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
    before = []
    for back in (1, 2, 3):
        word = np.zeros(len(words), np.uint64)
        word[back:] = words[:-back]
        word[place < back] = 0
        before.append(word)
    kinds = [*before, mix(before[0] * _FACTOR + before[1])]
    return np.stack([(k >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32) + i * BUCKETS for i, k in enumerate(kinds)])


def class_chances(weights: np.ndarray, rows: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Probability of every class for each token; without weights, that of ``prior``, its logarithm anywhere."""
    scores = weights.take(rows[0], 0)
    scores += prior
    for row in rows[1:]:
        scores += weights.take(row, 0)
    scores -= scores.max(1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def _learn(classes: np.ndarray, prior: np.ndarray):
    """A task's weights after gradient steps over its texts, multiplied by its tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((FEATURES * BUCKETS, CLASSES), np.float32)
        # Classes first, as the sums of a step are made class by class.
        squares, seen = np.full((FEATURES, CLASSES, BUCKETS), 1e-2, np.float32), 0
        step = np.empty((CLASSES, BUCKETS), np.float32)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                words, starts = tokens(data, offsets)
                every, right = _features(words, starts), classes[endings(words)]
                for a in range(0, len(words), GROUP):
                    rows = every[:, a:a + GROUP]
                    error = class_chances(weights, rows, prior)
                    error[np.arange(len(error)), right[a:a + GROUP]] -= 1
                    by_class = error.T.astype(np.float64, order="C")
                    for i, row in enumerate(rows.astype(np.intp)):
                        row -= i * BUCKETS
                        for c, wrong in enumerate(by_class):
                            step[c] = np.bincount(row, wrong, BUCKETS)
                        squares[i] += step * step
                        step /= np.sqrt(squares[i])
                        weights[i * BUCKETS:(i + 1) * BUCKETS] -= np.float32(RATE) * step.T
                seen += len(words)
        used = np.flatnonzero(weights.any(1))
        share = weights[used].astype(np.float64) * seen
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.full(len(used), seen)), *[pa.array(c) for c in share.T.copy()]],
                                         ["row", "seen", *[f"w{c}" for c in range(CLASSES)]])
    return run


def _ending_of(word: str) -> Column:
    return F.col(word).bitwiseAND(ENDINGS - 1).cast("int")


def _level() -> Column:
    """Counts in steps of a twelfth or so."""
    return F.floor(F.log2("n") * 8).cast("int")


def _by_class(classes: np.ndarray, values: np.ndarray, word: str = "word") -> Column:
    """The value of a word's class."""
    return F.get(F.array(*[F.lit(float(values[c])) for c in classes]), _ending_of(word))


def _maybe_bit() -> Column:
    return F.expr(f"(key ^ shiftrightunsigned(key, 23)) & {MAYBE - 1}")


def _may_be(bits: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Whether each pair can be among those that ``bits`` was made of."""
    at = (pairs ^ pairs >> np.uint64(23)) & np.uint64(MAYBE - 1)
    return (bits[(at >> np.uint64(6)).astype(np.intp)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _least_level(sizes: pd.Series, most: int) -> int:
    """The lowest level from which on no more than ``most`` keys have their counts."""
    above = sizes.sort_index(ascending=False).cumsum()
    return int(above.index[above <= most].min()) if (above <= most).any() else 10_000


class LanguageModel:
    """What scoring needs: ``words`` (word, n) as a table, the rest of fixed size."""

    def __init__(self, training: DataFrame, text: str, work: Workspace):
        texts = training.select(F.col(f"`{text}`"))
        # Pairs seen once are the bulk and never among the frequent ones.
        counted = work.keep(texts.mapInArrow(_count_words, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))
                            .where((F.col("kind") != PAIR) | (F.col("n") > 1)), "words")
        company = np.zeros(ENDINGS * COMPANY)
        near = counted.where(F.col("kind") == NEIGHBOURS).select("key", "n").toArrow()
        company[near["key"].to_numpy()] = near["n"].to_numpy()
        self.classes = ending_classes(company.reshape(ENDINGS, COMPANY))
        self.words = counted.where(F.col("kind") == WORD).select(F.col("key").alias("word"), "n")

        # Tokens and different words of each class, and the counts that frequent words have.
        sums = self.words.groupBy(_ending_of("word").alias("ending"), _level().alias("level")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow().to_pandas()
        self.tokens, self.different = int(sums["n"].sum()), int(sums["words"].sum())
        own = self.classes[sums["ending"].to_numpy(np.int64)]
        self.class_tokens = np.bincount(own, sums["n"], CLASSES)
        self.class_words = np.bincount(own, sums["words"], CLASSES)
        self.prior = np.log((self.class_tokens + 1) / (self.class_tokens + 1).sum()).astype(np.float32)
        least = _least_level(sums.groupby("level")["words"].sum(), FREQUENT)
        self.rare = self.words.where(_level() < least).select("word", "n")
        frequent = self.words.where(_level() >= least).select("word", "n").toArrow()
        word, n = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
        order = np.argsort(word)
        word, n = word[order], n[order]

        pairs = counted.where(F.col("kind") == PAIR).select("key", "n")
        sizes = pairs.groupBy(_level().alias("level")).agg(F.count("*").alias("pairs")).toArrow().to_pandas()
        lowest = _least_level(sizes.set_index("level")["pairs"], PAIRS)
        often = pairs.where(_level() >= lowest).toArrow()
        keys = often["key"].to_numpy().view(np.uint64)
        *self.pairs, left = pair_shares(keys, often["n"].to_numpy(), word, n)
        self.gains, self.maybe = None, None
        if sizes["pairs"].sum() > len(self.pairs[0]):
            # Frequent pairs of rarer words stay behind too.
            behind = often.filter(pa.array(~_find(self.pairs[0], keys)[1]))
            rest = pairs.where(_level() < lowest)
            left = left - self._look_up(rest.unionByName(training.sparkSession.createDataFrame(behind)) if len(behind) else rest, least, word, work)
        self.frequent = word, n, left

        columns = [f"w{c}" for c in range(CLASSES)]
        learned = texts.mapInArrow(_learn(self.classes, self.prior), "row long, seen long, " + ", ".join(f"{c} double" for c in columns))
        means = (learned.groupBy("row").agg(*[(F.sum(c) / F.sum("seen")).cast("float").alias(c) for c in columns])).toArrow()
        self.weights = np.zeros((FEATURES * BUCKETS, CLASSES), np.float32)
        self.weights[means["row"].to_numpy()] = np.stack([means[c].to_numpy() for c in columns], 1)

    def _look_up(self, rest: DataFrame, least: int, frequent: np.ndarray, work: Workspace) -> np.ndarray:
        """Prepare the pairs that don't travel; returns the part that they take of what follows each frequent word.

        ``gains`` (key, gain) has each pair's share, divided by what its rare words give to the probability without it.
        """
        taken = rest.groupBy(F.shiftrightunsigned("key", 32).alias("half")).agg(F.sum(F.col("n") - DISCOUNT).alias("taken"))
        words = work.keep(self.words.where("n > 1").groupBy(F.shiftrightunsigned("word", 32).alias("half"))
                          .agg(F.sum("n").alias("total"), F.max_by("word", "n").alias("word"), F.max("n").alias("n")).join(taken, "half", "left")
                          .withColumn("taken", F.coalesce(F.col("taken") / F.col("total"), F.lit(0.0))), "followed")
        rare = _level() < least
        first = words.select("half", "total", F.when(rare, 1 - F.col("taken")).otherwise(1).alias("left"))
        second = words.select("half", F.when(rare, (F.col("n") - DISCOUNT) / _by_class(self.classes, self.class_tokens + 1)).otherwise(1).alias("within"))
        self.gains = work.keep(
            rest.withColumn("half", F.shiftrightunsigned("key", 32)).join(first, "half")
            .withColumn("half", F.col("key").bitwiseAND(int(_LOW))).join(second, "half")
            .select("key", ((F.col("n") - DISCOUNT) / F.col("total") / F.col("left") / F.col("within")).alias("gain")), "gains")
        self.rare = self.rare.join(words.where(rare & (F.col("taken") > 0)).select("word", (1 - F.col("taken")).alias("left")), "word", "left")

        bits = (rest.select(_maybe_bit().alias("bit")).groupBy(F.shiftright("bit", 6).alias("at"))
                .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))).toArrow()
        self.maybe = np.zeros(MAYBE >> 6, np.uint64)
        self.maybe[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
        known = words.where(~rare & (F.col("taken") > 0)).select("half", "taken").toArrow().sort_by("half")
        at, found = _find(known["half"].to_numpy().view(np.uint64), frequent >> _HALF)
        return np.where(found, known["taken"].to_numpy()[at], 0) if len(known) else np.zeros(len(frequent))


def _find(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key among the sorted ``known`` ones, and whether it is there."""
    # Looking keys up in their order is several times as fast.
    order = np.argsort(keys)
    at = np.empty(len(keys), np.intp)
    at[order] = np.minimum(np.searchsorted(known, keys[order]), max(0, len(known) - 1))
    return at, known[at] == keys if len(known) else np.zeros(len(keys), bool)


def _score(shared, id_count: int):
    """Per text what its frequent words give, and the rare words and pairs that are still to look up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, prior, classes, (known, counts, left), (pairs, shares), maybe, total, class_tokens = shared.value
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(id_count)):
                words, starts = tokens(data, offsets)
                own = classes[endings(words)]
                chance = class_chances(weights, _features(words, starts), prior)[np.arange(len(words)), own]
                # An end stands before a slice's first text too.
                every, found = _find(known, np.concatenate([[_END], words]))
                at, hit = every[1:], found[1:]
                n = np.where(hit, counts[at], 1) if len(known) else np.ones(len(words))
                base = np.where(hit, np.log10((n + 1) / total), 0)
                chance = (chance.astype(np.float64) + 1e-30) * (np.where(found[:-1], left[every[:-1]], 1) if len(known) else 1)
                keys = pairs_of(words)
                pair, often = _find(pairs, keys)
                share = np.where(often, shares[pair], 0) if len(pairs) else 0
                chance = np.log10(np.where(hit, chance * (n - DISCOUNT) / (class_tokens[own] + 1) + share, chance))
                rare = np.flatnonzero(~hit)
                tail = pa.array(np.searchsorted(rare, starts).astype(np.int32))
                unsure = np.flatnonzero(~often & _may_be(maybe, keys)) if maybe is not None else np.zeros(0, np.intp)
                cuts = pa.array(np.searchsorted(unsure, starts).astype(np.int32))
                others = pa.StructArray.from_arrays([pa.array(keys[unsure].view(np.int64)), pa.array(chance[unsure].astype(np.float32))], ["key", "chance"])
                docs = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(first, docs) for c in batch.columns[:id_count]], pa.array(np.arange(number, number + docs)),
                     pa.array(np.diff(starts)), pa.array(np.add.reduceat(hit.astype(np.int64), starts[:-1])),
                     pa.array(np.add.reduceat(base, starts[:-1])), pa.array(np.add.reduceat(chance, starts[:-1])),
                     pa.ListArray.from_arrays(tail, pa.array(words[rare].view(np.int64))), pa.ListArray.from_arrays(cuts, others)],
                    [*batch.schema.names[:id_count], "_row", "n_tokens", "n_known", "base_score", "score", "_words", "_pairs"])
                number += docs
    return run


def score_texts(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """``docs`` without the text and with n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the rows that the condition ``training`` picks. Scores are log10
    probabilities of the whole text: ``score`` by the model, ``base_score`` by word counts alone,
    each raised by one. A null text counts as empty, which is one token, the end. Input columns
    of these names are replaced.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession, "language")
    model = LanguageModel(docs.where(F.coalesce(training, F.lit(False))), text, work)
    total = model.tokens + model.different + 1
    others = without(docs, text, "n_tokens", "n_known", "train_tokens", "base_score", "score").columns
    rows = docs.select(*[F.col(f"`{c}`").alias(f"own{i}") for i, c in enumerate(others)], F.col(f"`{text}`").alias("_text"))
    shared = spark.sparkContext.broadcast((model.weights, model.prior, model.classes, model.frequent, model.pairs, model.maybe, total, model.class_tokens))
    made = [StructField(n, t) for n, t in (("_row", LongType()), ("n_tokens", LongType()), ("n_known", LongType()), ("base_score", DoubleType()),
                                           ("score", DoubleType()), ("_words", ArrayType(LongType())),
                                           ("_pairs", ArrayType(StructType([StructField("key", LongType()), StructField("chance", FloatType())]))))]
    scored = work.keep(rows.mapInArrow(_score(shared, len(others)), StructType([*rows.schema.fields[:-1], *made])), "scored")

    rare = scored.select("_row", F.explode("_words").alias("word")).join(model.rare, "word", "left")
    within = F.when(F.col("n").isNull(), _by_class(model.classes, DISCOUNT * model.class_words + 1)).otherwise(F.col("n") - DISCOUNT)
    # A rare word also has its part in the word after it: what its pairs leave.
    left = F.coalesce("left", F.lit(1.0)) if "left" in model.rare.columns else F.lit(1.0)
    more = rare.select("_row", F.col("n").isNotNull().cast("long").alias("known"), F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total))).alias("base"),
                       F.log10(within * left / _by_class(model.classes, model.class_tokens + 1)).alias("score"))
    if model.gains is not None:
        pairs = scored.select("_row", F.inline("_pairs")).join(model.gains, "key")
        more = more.unionByName(pairs.select("_row", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"),
                                             F.log10(1 + F.col("gain") / F.pow(F.lit(10.0), "chance")).alias("score")))
    sums = more.groupBy("_row").agg(F.sum("known").alias("_known"), F.sum("base").alias("_base"), F.sum("score").alias("_score"))
    added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(sums, "_row", "left").select(
        *[F.col(f"own{i}").alias(c) for i, c in enumerate(others)], "n_tokens", added("n_known", "_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        added("base_score", "_base"), added("score", "_score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs.withColumn("held_out", held_out), ~held_out)
