"""CSV scans bound by position, and external table registration."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from marketlens.functions.sql import register_table
from marketlens.operators.cleaning import drop_invalid_prices
from marketlens.sources.tables import read_listings_csv, read_prices_csv


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_price_csv_keeps_needed_fields_and_nulls_junk(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # Made-up vendor rows: junk in an unused field, a bad close and a bad date.
    _write(folder, "prices.csv",
           "ticker,open,close,adj_close,low,high,volume,date\n"
           "AAA,junk,10.5,10.1,10,11,1200,2012-03-05\n"
           "BBB,1,x,1,1,1,5,2012-03-05\n"
           "CCC,1,2,1,1,1,5,oops\n")
    rows = {r["ticker"]: r for r in read_prices_csv(spark, folder).collect()}
    assert rows["AAA"]["open"] is None
    assert rows["AAA"]["close"] == 10.5
    assert rows["AAA"]["volume"] == 1200
    assert rows["AAA"]["date"] == dt.date(2012, 3, 5)
    assert rows["BBB"]["close"] is None
    assert rows["CCC"]["date"] is None
    kept = [r["ticker"] for r in drop_invalid_prices(read_prices_csv(spark, folder)).collect()]
    assert kept == ["AAA"]


def test_listing_csv_quotes_and_escapes(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # Made-up company rows with a quoted comma and an escaped quote.
    _write(folder, "companies.csv",
           "ticker,exchange,name,sector,industry\n"
           'AAA,NXB,"ALPHA, INC.",FINANCE,BANKS\n'
           'BBB,QDX,"THE \\"BEST\\" CO.",N/A,N/A\n')
    rows = [(r["ticker"], r["name"], r["sector"]) for r in
            read_listings_csv(spark, folder).orderBy("ticker").collect()]
    assert rows == [("AAA", "ALPHA, INC.", "FINANCE"), ("BBB", 'THE "BEST" CO.', "N/A")]


def test_register_table_keeps_files_on_drop(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="table-", dir="/tmp")
    path = os.path.join(folder, "listings.parquet")
    shutil.copyfile(os.path.join(sf0001, "listings.parquet"), path)
    register_table(spark, "listing_copy", path)
    n = spark.sql("SELECT count(*) FROM listing_copy").first()[0]
    assert n == spark.read.parquet(path).count()
    spark.sql("DROP TABLE listing_copy")
    assert os.path.exists(path)


def test_output_folder_precedence(spark):
    from marketlens.sources.sinks import OUTPUT_DIR_CONF, output_root

    chosen = spark.conf.get(OUTPUT_DIR_CONF)
    assert output_root(spark) == chosen.rstrip("/")
    spark.conf.unset(OUTPUT_DIR_CONF)
    try:
        checkpoint = (spark.conf.get("spark.checkpoint.dir", None)
                      or spark.sparkContext.getCheckpointDir())
        assert output_root(spark) == f"{checkpoint.rstrip('/')}/marketlens"
    finally:
        spark.conf.set(OUTPUT_DIR_CONF, chosen)
