"""Schemas of the price and company tables, bound by column position."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

PRICES = StructType([
    StructField("ticker", StringType()),
    StructField("open", DoubleType()),
    StructField("close", DoubleType()),
    StructField("adj_close", DoubleType()),
    StructField("low", DoubleType()),
    StructField("high", DoubleType()),
    StructField("volume", LongType()),
    StructField("date", DateType()),
])

LISTINGS = StructType([
    StructField("ticker", StringType()),
    StructField("exchange", StringType()),
    StructField("name", StringType()),
    StructField("sector", StringType()),
    StructField("industry", StringType()),
])

RAW_LINES = StructType([
    StructField("source", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

PRICE_COLUMNS = [f.name for f in PRICES.fields]
LISTING_COLUMNS = [f.name for f in LISTINGS.fields]
