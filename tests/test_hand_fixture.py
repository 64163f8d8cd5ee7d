"""End to end on a small hand-made price and company file with answers worked
out by hand: CSV scan, Parquet tables, then the three headline jobs and their
options."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketlens.operators.cleaning import drop_invalid_prices
from marketlens.plans import companies, prices, sectors
from marketlens.sources.tables import read_listings_csv, read_prices_csv

# Made-up prices and companies for the test.
PRICES_CSV = """ticker,open,close,adj_close,low,high,volume,date
AAA,1,5,1,1,1,999,2007-12-31
AAA,1,100,1,1,1,100,2016-01-04
AAA,1,110.5,1,1,1,200,2016-12-30
AAA,1,120.25,1,1,1,400,2017-12-29
AAA,1,100,1,1,1,300,2017-01-03
AAA,1,100,1,1,1,500,2018-01-02
AAA,1,94.25,1,1,1,600,2018-12-31
BBB,1,200,1,1,1,10,2016-01-04
BBB,1,250,1,1,1,20,2016-06-01
BBB,1,220.5,1,1,1,30,2016-12-30
BBB,1,200,1,1,1,40,2017-01-03
BBB,1,240.5,1,1,1,50,2017-12-29
BBB,1,200,1,1,1,60,2018-01-02
BBB,1,188.5,1,1,1,70,2018-12-31
DU1,1,100,1,1,1,10,2016-01-04
DU1,1,105,1,1,1,10,2016-12-30
DU1,1,100,1,1,1,10,2017-01-03
DU1,1,110,1,1,1,10,2017-12-29
DU1,1,100,1,1,1,10,2018-01-02
DU1,1,90,1,1,1,10,2018-12-31
DU2,1,100,1,1,1,30,2016-01-04
DU2,1,115.5,1,1,1,30,2016-12-30
DU2,1,100,1,1,1,30,2017-01-03
DU2,1,130.5,1,1,1,30,2017-12-29
DU2,1,100,1,1,1,30,2018-01-02
DU2,1,98.5,1,1,1,30,2018-12-31
GAP,1,10,1,1,1,5,2012-06-01
GAP,1,11,1,1,1,5,2013-06-03
GAP,1,12,1,1,1,5,2014-06-02
GAP,1,13,1,1,1,5,2016-06-01
GAP,1,15,1,1,1,5,2018-06-01
GAP,1,99,1,1,1,5,2019-01-01
ORP,1,8,1,1,1,7,2008-01-01
"""

COMPANIES_CSV = """ticker,exchange,name,sector,industry
AAA,NYSE,"ALPHA, INC.",TECHNOLOGY,SOFTWARE
BBB,NASDAQ,BETA CORP,TECHNOLOGY,"CHIPS, BOARDS"
DU1,NYSE,DUAL PLC,FINANCE,BANKS
DU2,NYSE,DUAL PLC,FINANCE,BANKS
GAP,NYSE,GAPPY FUND,N/A,N/A
NOP,NYSE,NO PRICES LTD,ENERGY,OIL
"""

# Made-up rows with junk in each field the jobs need.
DIRTY_CSV = """ticker,open,close,adj_close,low,high,volume,date
OK,1,10,1,1,1,100,2016-01-04
BADOPEN,x,10,1,1,1,100,2016-01-04
BADCLOSE,1,x,1,1,1,100,2016-01-04
NOCLOSE,1,,1,1,1,100,2016-01-04
BADDATE,1,10,1,1,1,100,oops
ROLL,1,10,1,1,1,100,2016-02-30
BIGVOL,1,10,1,1,1,3000000000,2016-01-04
SHORT,1,10
X-Y,1,10,1,1,1,100,2016-01-04
ZERO,1,0,1,1,1,100,2016-01-04
ZERO,1,5,1,1,1,100,2016-12-30
"""


def _csv_folder(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


@pytest.fixture(scope="module")
def hand_dir(spark) -> str:
    data_dir = tempfile.mkdtemp(prefix="hand-", dir="/tmp")
    read_prices_csv(spark, _csv_folder(PRICES_CSV)).write.parquet(
        os.path.join(data_dir, "quotes.parquet"))
    read_listings_csv(spark, _csv_folder(COMPANIES_CSV)).write.parquet(
        os.path.join(data_dir, "listings.parquet"))
    return data_dir


def test_stock_statistics(spark, hand_dir):
    rows = [tuple(r) for r in prices.stock_statistics(spark, hand_dir, save=False).collect()]
    assert rows == [
        ("GAP", 10.0, 15.0, 5.0, 50.0),
        ("ORP", 8.0, 8.0, 7.0, 0.0),
        ("DU2", 98.5, 130.5, 30.0, -1.5),
        ("AAA", 94.25, 120.25, 350.0, -5.75),
        ("BBB", 188.5, 250.0, 40.0, -5.75),
        ("DU1", 90.0, 110.0, 10.0, -10.0),
    ]


# sector, year: mean_volume, mean_pct_change, mean_close, change on the last
# close, pooled mean close.
SECTOR_EXPECTED = {
    ("FINANCE", 2016): (40, 10.25, 105.125, 9.0909, 105.125),
    ("FINANCE", 2017): (40, 20.25, 110.125, 16.2313, 110.125),
    ("FINANCE", 2018): (40, -5.75, 97.125, -6.3170, 97.125),
    ("N/A", 2012): (5, 0, 10, 0, 10),
    ("N/A", 2013): (5, 0, 11, 0, 11),
    ("N/A", 2014): (5, 0, 12, 0, 12),
    ("N/A", 2016): (5, 0, 13, 0, 13),
    ("N/A", 2018): (5, 0, 15, 0, 15),
    ("TECHNOLOGY", 2016): (180, 10.375, 164.375, 9.3997, 176.2),
    ("TECHNOLOGY", 2017): (395, 20.25, 165.1875, 16.8399, 165.1875),
    ("TECHNOLOGY", 2018): (615, -5.75, 145.6875, -6.1008, 145.6875),
}


def _by_key(df):
    return {(r["sector"], r["year"]): r for r in df.collect()}


def test_sector_trends_and_options(spark, hand_dir):
    base = _by_key(sectors.sector_trends(spark, hand_dir, save=False))
    last = _by_key(sectors.sector_trends(spark, hand_dir, base="last", save=False))
    pooled = _by_key(sectors.sector_trends(spark, hand_dir, close_mean="pooled", save=False))
    assert base.keys() == SECTOR_EXPECTED.keys() == last.keys() == pooled.keys()
    for key, (volume, change, close, change_last, close_pooled) in SECTOR_EXPECTED.items():
        got = base[key]
        assert got["mean_volume"] == pytest.approx(volume)
        assert got["mean_pct_change"] == pytest.approx(change, abs=1e-9)
        assert got["mean_close"] == pytest.approx(close)
        assert last[key]["mean_pct_change"] == pytest.approx(change_last, abs=5e-5)
        assert pooled[key]["mean_close"] == pytest.approx(close_pooled)


def _groups(df):
    return sorted((r["companies"], r["year"], r["change_latest"], r["change_middle"],
                   r["change_earliest"]) for r in df.collect())


def test_same_trend_and_options(spark, hand_dir):
    pair = (["ALPHA, INC.", "BETA CORP"], 2018, -5, 20, 10)
    assert _groups(companies.same_trend_companies(spark, hand_dir, save=False)) == [pair]
    singles = companies.same_trend_companies(spark, hand_dir, min_companies=1, save=False)
    assert _groups(singles) == [pair, (["GAPPY FUND"], 2014, 0, 0, 0)]
    half_up = companies.same_trend_companies(spark, hand_dir, rounding="half_up", save=False)
    assert _groups(half_up) == []


def test_dual_listed_company_has_no_run(spark, hand_dir):
    breaks = {r["name"]: r["reason"]
              for r in companies.company_run_breaks(spark, hand_dir).collect()}
    assert breaks["DUAL PLC"] == "repeated_middle_year"


def test_dirty_rows_dropped(spark):
    rows = drop_invalid_prices(read_prices_csv(spark, _csv_folder(DIRTY_CSV))).collect()
    assert sorted(r["ticker"] for r in rows) == ["BADOPEN", "BIGVOL", "OK", "X-Y", "ZERO",
                                                 "ZERO"]
    zero = {r["ticker"]: r for r in
            prices.statistics_frame(drop_invalid_prices(
                read_prices_csv(spark, _csv_folder(DIRTY_CSV)))).collect()}["ZERO"]
    assert zero["pct_change"] is None
