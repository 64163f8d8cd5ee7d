"""Corpus tables in, intermediate results out to storage that every executor shares."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share: ``spark.checkpoint.dir``,
    else the session's checkpoint folder. A local session that has neither gets a
    temporary folder, which it keeps as its checkpoint folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


class RunFolder:
    """A new folder of one run on shared storage.

    Results written here cut the lineage: an executor that is lost costs the tasks it
    ran, not the steps before the last written table.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.path = f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the table ``name`` and return the written table."""
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run saved and no longer reads."""
        jvm = self.spark._jvm
        for name in names:
            if name in self._made:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
                conf = self.spark._jsc.hadoopConfiguration()
                path.getFileSystem(conf).delete(path, True)
                self._made.remove(name)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
