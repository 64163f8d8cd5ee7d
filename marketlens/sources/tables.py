"""Scans of the stored tables and of delimited vendor files.

Parquet tables are read lazily, so Catalyst pushes date filters into the scan and
reads only the columns a job uses.  CSV files are bound by position to an explicit
schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of the stored table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prices: ticker, open, close, adj_close, low, high, volume, date."""
    return spark.read.parquet(table_path(data_dir, "quotes"))


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company table: ticker, exchange, name, sector, industry."""
    return spark.read.parquet(table_path(data_dir, "listings"))


def load_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price files, one text line per row: source, line_no, line."""
    return spark.read.parquet(table_path(data_dir, "quote_lines"))


def load_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw company files, one text line per row: source, line_no, line."""
    return spark.read.parquet(table_path(data_dir, "listing_lines"))


def read_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan price CSV files (a file, directory or glob) with a header row.

    Fields are bound by position.  Unparseable fields become NULL (PERMISSIVE), and
    the jobs drop rows whose needed fields are NULL, so junk in unused columns is
    harmless.
    """
    return spark.read.csv(
        path,
        schema=schemas.PRICES,
        header=True,
        mode="PERMISSIVE",
        dateFormat="yyyy-MM-dd",
        enforceSchema=True,
    )


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan company CSV files: ``"`` encloses fields, ``\\"`` escapes a quote."""
    return spark.read.csv(
        path,
        schema=schemas.LISTINGS,
        header=True,
        mode="PERMISSIVE",
        quote='"',
        escape="\\",
        enforceSchema=True,
    )
