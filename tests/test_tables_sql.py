"""History, log and poll reports against their reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from quoteflow import catalog
from tests.conftest import data_dir


def test_compact_history_keeps_every_row(spark):
    root = data_dir("odd")
    from pyspark.sql import functions as F

    def rows(df):
        return df.withColumn("fields", F.array_sort(F.map_entries("fields")))

    before = rows(spark.read.parquet(f"{root}/quote_history.parquet"))
    after = rows(catalog.compact_history(spark, root))
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
