"""Saving results: tables registered in the catalog, text reports and TSV files.

A rerun replaces earlier output instead of appending to it.  Each run writes a table to a
new folder and then points the table's name at it, so results that an earlier run returned
stay readable.  Tables are external: dropping or replacing one keeps its files, which the
owner of the output folder removes when nobody reads them any more.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting naming the folder where jobs save their tables and reports.
OUTPUT_DIR_CONF = "marketlens.output.dir"


def output_root(spark: SparkSession) -> str:
    """The shared folder for saved tables and reports.

    In order of preference: ``marketlens.output.dir``; a ``marketlens`` folder in
    the cluster's checkpoint folder (``spark.checkpoint.dir``).  Both must be storage that
    every executor sees.  A local session that has neither uses its warehouse
    (``spark.sql.warehouse.dir``).  None changes between sessions, so streams find their
    progress again.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {OUTPUT_DIR_CONF} to a folder that all executors share")
        shared = spark.conf.get("spark.sql.warehouse.dir")
    return f"{shared.rstrip('/')}/marketlens"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A location under :func:`output_root`."""
    return "/".join([output_root(spark), *parts])


def save_table(df: DataFrame, name: str, path: str,
               partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` stored at ``path``, replacing
    any earlier table of that name, and return the saved table.

    One ``saveAsTable`` call writes the files and registers the table (with its
    partitions) in the catalog.  The table is external, so dropping it keeps the
    files.  The returned DataFrame reads the written files, so later steps start
    from the saved result instead of recomputing its lineage, and keeps reading them
    when the name comes to stand for another run's files.
    """
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    spark = df.sparkSession
    return spark.read.schema(spark.table(name).schema).parquet(path)


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row, replacing earlier output.

    A sorted DataFrame keeps its order: Spark's range-partitioned sort writes part
    files whose concatenation in name order is the result order.
    """
    lines.select(column).write.mode("overwrite").text(path)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write tab-separated lines without a header, replacing earlier output.

    Every value is written as its own text, blanks and quotes included; NULL is empty.
    """
    values = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in df.columns]
    write_lines(df.select(F.concat_ws("\t", *values).alias("line")), path)


def save_result(df: DataFrame, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Save a job result as the table ``name`` under the output folder, replacing
    an earlier run's copy, and return the saved table."""
    spark = df.sparkSession
    path = output_path(spark, "tables", name, uuid.uuid4().hex)
    return save_table(df, name, path, partition_by)


def save_step(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result of this run to shared storage and return the written rows.

    What builds on them starts there: neither a later step nor a lost executor repeats the
    steps before.
    """
    path = output_path(df.sparkSession, "steps", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(lines: DataFrame, name: str, column: str = "line") -> str:
    """Write report lines under the output folder and return their location."""
    path = output_path(lines.sparkSession, "reports", name)
    write_lines(lines, path, column)
    return path


def write_tsv_report(df: DataFrame, name: str) -> str:
    """Write a tab-separated report under the output folder; return its location."""
    path = output_path(df.sparkSession, "reports", name)
    write_tsv(df, path)
    return path


def register_view(df: DataFrame, name: str) -> None:
    """Name a DataFrame for SQL in this session."""
    df.createOrReplaceTempView(name)
