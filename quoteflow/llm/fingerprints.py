"""Document fingerprints: one-permutation MinHash over word shingles, in Spark functions alone.

Each shingle is hashed once. The top bits of the hash choose one of BINS bins, and the smallest
hash of a bin stands for it. An empty bin borrows from a full one: it probes the bins in an order
of its own until one is full (optimal densification), so that equal bins stay as likely as shared
shingles. Four low-order bits of every bin are stored, one hexadecimal digit each; the likeness
of two fingerprints subtracts the digits that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bins of a fingerprint, and bins that an empty one probes before all full ones are ranked by its order.
BINS, PROBES = 256, 12
_MASK = BINS - 1
#: Ranges of ids per shuffle partition, so that partitions hold several and come out even.
_RANGES_EACH = 4


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, although the body names it often."""
    return F.transform(F.array(value), body)[0]


def _probe_orders() -> tuple[list[int], list[int], list[int]]:
    """For bin i the order of probes (step * t + start) mod BINS, and the inverse of its odd step."""
    state, steps, starts = 1, [], []
    for _ in range(BINS):
        state = (state * 6364136223846793005 + 1442695040888963407) % (1 << 64)
        steps.append((state >> 33) & _MASK | 1)
        starts.append((state >> 48) & _MASK)
    return steps, starts, [pow(s, -1, BINS) for s in steps]


def shingle_hashes(text: Column, width: int = 5) -> Column:
    """Sorted hashes of the ``width``-word shingles, lower-cased; with fewer words, of the whole sequence."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def of(w: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
        return (F.when(F.size(w) >= width, each)
                .when(F.size(w) > 0, F.array(F.xxhash64(w)))
                .otherwise(F.expr("cast(array() as array<bigint>)")))
    return F.sort_array(_let(words, of))


def _bin(value: Column) -> Column:
    """0 to BINS - 1 in the order of the sorted hashes."""
    return (F.shiftright(value, 64 - _MASK.bit_length()) + BINS // 2).cast("int")


def fingerprint(text: Column, width: int = 5) -> Column:
    """BINS hexadecimal digits; the empty string for a text without words."""
    steps, starts, inverses = (F.array(*map(F.lit, x)) for x in _probe_orders())

    def dense(least: Column) -> Column:
        # The bins in order, with nulls between the full ones.
        gaps = F.transform(least, lambda x, i: F.concat(
            F.array_repeat(F.lit(None).cast("bigint"),
                           _bin(x) - F.when(i == 0, -1).otherwise(_bin(F.get(least, i - 1))) - 1), F.array(x)))
        bins = F.concat(F.flatten(gaps), F.array_repeat(F.lit(None).cast("bigint"), _MASK - _bin(F.element_at(least, -1))))

        def filled(full: Column) -> Column:
            def borrow(i: Column) -> Column:
                probes = [F.get(full, ((F.get(steps, i) * t + F.get(starts, i)).bitwiseAND(_MASK))) for t in range(PROBES)]
                # After that, of all full bins the one that the same order reaches first.
                turn = lambda x: ((_bin(x) - F.get(starts, i)) * F.get(inverses, i)).bitwiseAND(_MASK)
                first = F.array_min(F.transform(least, lambda x: F.struct(turn(x).alias("turn"), x.alias("x"))))["x"]
                return F.coalesce(*probes, first)
            digit = lambda x: F.substring(F.lit("0123456789abcdef"), x.bitwiseAND(15).cast("int") + 1, F.lit(1))
            return F.array_join(F.transform(full, lambda x, i: digit(F.coalesce(x, borrow(i)))), "")
        return _let(bins, filled)

    least = _let(shingle_hashes(text, width), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1)))))
    return _let(least, lambda s: F.when(F.size(s) > 0, dense(s)).otherwise(F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets, 0 to 1. Two texts without words are alike."""
    equal = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))))
    chance = 1 / 16
    return (F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0)
            .otherwise(F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))))


def _range_of(value: Column, cuts: list[int]) -> Column:
    """How many of the sorted cuts lie below a value, found in two steps."""
    if not cuts:
        return F.lit(0)
    each = int(len(cuts) ** 0.5) + 1
    groups = [cuts[i:i + each] for i in range(0, len(cuts), each)]
    below = lambda some: F.size(F.filter(some, lambda c: c < value))
    return _let(below(F.array(*[F.lit(g[-1]) for g in groups])), lambda g: g * each + F.coalesce(
        below(F.get(F.array(*[F.array(*map(F.lit, x)) for x in groups]), g)), F.lit(0)) - F.greatest(F.lit(0), g * each - len(cuts)))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that follows in descending order of ``key``.

    The last row takes the values of the first. Rows are dealt out by ranges of the key, and each
    range also gets the first row of the range below, so that no range needs another. ``key``
    must be a number without nulls and repeats.
    """
    spark = docs.sparkSession
    ranges = _RANGES_EACH * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0] or []))
    dealt = docs.withColumn("range", _range_of(F.col(key), cuts))
    # One key per range: the largest, which the range above also takes, and the lowest range the topmost one's.
    tops = sorted(dealt.groupBy("range").agg(F.max(key)).collect())
    above = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    edges = docs.join(F.broadcast(spark.createDataFrame(above, f"{key} long, range int")), key)
    order = Window.partitionBy("range").orderBy("edge", F.col(key).desc())
    every = dealt.withColumn("edge", F.lit(False)).unionByName(edges.withColumn("edge", F.lit(True)))
    return (every.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where("not edge").drop("edge", "range"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every text and of its copy whose second half is the next document's beginning."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    pairs = (with_next(docs.withColumn("fingerprint", fingerprint(F.col("text"))), "doc_id", ["text", "fingerprint"])
             .withColumn("n_chars", F.length("text").cast("long"))
             .withColumn("edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                                            F.substring("next_text", F.lit(1), half))))
    return (pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                         fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
            .withColumn("near_edited", likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
            .withColumn("near_next", likeness(F.col("fingerprint"), F.col("next_fingerprint"))).drop("next_fingerprint"))
