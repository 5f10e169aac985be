"""Dropping exact copies of rows without shuffling every row, spreading small inputs, and computing dear columns once.

When rows sharing a key are promised to be exact copies and copies are rare, shuffling the
whole table to de-duplicate it moves far more data than needed. Instead the key column
alone is counted (a narrow scan), and only rows of repeated keys are de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, where rows sharing a key are exact copies.

    Rows with a key of their own pass an anti join with the repeated keys, and only the others are
    de-duplicated. Nothing runs until the result is used; adaptive execution then sends the repeated
    keys to every task if their measured size allows.
    """
    repeated = df.groupBy(key).count().where(F.col("count") > 1).select(key)
    single = df.join(repeated, key, "left_anti")
    copies = df.join(repeated, key, "left_semi").dropDuplicates([key])
    return single.unionByName(copies)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Give CPU-heavy row-local work at least the session's default parallelism.

    A large input already arrives in many file splits and passes through unchanged; a small
    one stored as a few big row groups is hash-partitioned on ``key`` (deterministic, so a
    retried task gets the same rows without the sort a round-robin spread needs) so parsing
    is not left to a handful of tasks.
    """
    if df.isStreaming:
        return df
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want, key)


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, whatever reads them later.

    They leave a generator. Spark moves filters and joined columns down to where a plain column is made,
    and would compute it again for each of them; past a generator it moves none.
    """
    return df.drop(*columns).select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
