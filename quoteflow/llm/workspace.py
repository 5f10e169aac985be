"""Intermediate tables in the folder that a session's driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Whether Spark deletes the shuffle files of a query as soon as it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; only a local session gets a new one when none is set."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="quoteflow-"))
    return context.getCheckpointDir().rstrip("/")


class Workspace:
    """Parquet tables written by one run of one operator.

    Writing a table and reading it back cuts the lineage, so a lost executor costs the tasks of
    one step and not the whole job. Tables that a returned DataFrame still reads stay where they
    are; ``drop`` removes the others as soon as the next step is written.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        self.tables: dict[str, str] = {}
        self.written = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        self.written += 1
        path = f"{self.root}/{name}-{self.written}"
        # Once a table is written, nothing reads the shuffle files behind it; left alone, those of all steps pile up on disk.
        before = self.spark.conf.get(_CLEANUP, "false")
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_CLEANUP, before)
        self.tables[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.tables.pop(name))
            path.getFileSystem(conf).delete(path, True)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns that an operator's own result columns of these names replace."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])
