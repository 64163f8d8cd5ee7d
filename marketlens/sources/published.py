"""Lasting tables that change all at once.

A publication first writes its files to a new folder. Then it writes one small manifest, which
names for every part of every table the folder that holds it. Readers follow the newest manifest,
so they see the complete old or the complete new tables, whatever fails in between. Parts that a
publication doesn't write keep their files, so an update costs what it touches.

Files that no manifest names any more stay for readers that still use them; the owner of the output
folder removes them. One job at a time publishes to a location: a second one that writes the same
manifest fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "table string, part string, path string, batch long"


class PublishedTables:
    """The tables kept at ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def _manifest(self) -> tuple[int, list[Row]]:
        """The number and rows of the newest manifest, which has one row per part."""
        files = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.location}/manifests/*/part-*.parquet")
        found = files.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(files)
        if not found:
            return 0, []
        newest = max(file.getPath().toString() for file in found)
        return int(newest.split("/")[-2]), self.spark.read.schema(MANIFEST).parquet(newest).collect()

    def batch(self) -> int:
        """The last batch that was published, -1 if there is none."""
        return max((row["batch"] for row in self._manifest()[1]), default=-1)

    def read(self, table: str, schema: StructType | str, parts: list[str] | None = None) -> DataFrame:
        """The table as last published, or those ``parts`` of it; empty if there are none."""
        paths = [row["path"] for row in self._manifest()[1]
                 if row["table"] == table and (parts is None or row["part"] in parts)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def begin(self) -> Publication:
        return Publication(self)


class Publication:
    """Changes to some tables, which readers see together once they are published."""

    def __init__(self, tables: PublishedTables):
        self._tables = tables
        self._folder = f"{tables.location}/data/{uuid.uuid4().hex}"
        self._written: dict[tuple[str, str], str] = {}

    def write(self, table: str, df: DataFrame, part: str | None = None) -> DataFrame:
        """Write a whole table, or, with a column ``part`` of short plain texts, new contents of the
        parts that ``df`` has rows of. Returns the written rows."""
        path, read = f"{self._folder}/{table}", self._tables.spark.read
        if part is None:
            df.write.parquet(path)
            self._written[table, ""] = path
        else:
            written = Observation()
            df.observe(written, F.collect_set(part).alias("parts")).write.partitionBy(part).parquet(path)
            for value in written.get["parts"]:
                self._written[table, value] = f"{path}/{part}={value}"
        return read.schema(df.schema).parquet(path)

    def publish(self, batch: int = -1) -> None:
        """Let readers see what was written; ``batch`` is noted with it."""
        number, rows = self._tables._manifest()
        paths = {(row["table"], row["part"]): row["path"] for row in rows} | self._written
        rows = [(table, part, path, batch) for (table, part), path in sorted(paths.items())]
        manifest = self._tables.spark.createDataFrame(rows, MANIFEST).coalesce(1)
        manifest.write.parquet(f"{self._tables.location}/manifests/{number + 1:012d}")
