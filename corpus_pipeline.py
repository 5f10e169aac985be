"""From raw documents to packed training sequences, in four stages.

Each stage takes what the one before it kept: documents of poor quality go, later copies of
passages that repeat line by line are taken out, one document of each group of near copies stays,
and the rest is tokenised and packed. The documents need doc_id, text and n_chars; other columns,
whatever they are called, pass through as they are. ``run`` writes every stage's result as Parquet in the session's shared
folder, so a lost executor costs part of one stage only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import jaccard, line_runs, packing, quality
from quoteflow.llm.bpe import default_vocabulary
from quoteflow.llm.workspace import Workspace


def _keeping(columns: list[str], name: str, stage: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """``stage`` of ``docs``, where a column that is called like the stage's result ``name`` waits under another name."""
    own = {c: f"own_{c}" for c in columns if c.lower() == name}
    return stage(docs.withColumnsRenamed(own)).select(*[F.col(f"`{own.get(c, c)}`").alias(c) for c in columns])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a network fitted on the labelled ones doesn't reject."""
    network = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _keeping(docs.columns, "score", lambda rows: quality.score_quality(rows, network).where(F.col("score") >= quality.THRESHOLD), docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less later copies of runs of lines with 50 words and more; those that were nothing else go.

    Passages inside longer lines stay: cut out here, they would leave fragments of near copies that
    the next stage no longer knows.
    """
    def stage(rows: DataFrame) -> DataFrame:
        left = line_runs.drop_repeated_runs(rows).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        return left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return _keeping(docs.columns, "removed_lines", stage, docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return jaccard.keep_one_per_group(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality", good_documents),
    ("repeated passages", without_repeated_passages),
    ("near copies", without_near_copies),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, sf_dir), f"stage{number}")
    return docs
