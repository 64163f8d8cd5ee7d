"""Raw price and company lines: validation, typing, quarantine and the counting
laws between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.plans import ingest
from marketlens.sources import raw_listings, raw_prices

LINES = "source string, line_no bigint, line string"

# Made-up vendor lines covering each rule.
PRICE_LINES = [
    ("f.csv", 1, "﻿ticker,open,close,adj_close,low,high,volume,date"),
    ("f.csv", 2, "AAA,1.0,2.50,2.4,1,3,100,2016-02-29"),
    ("f.csv", 3, "   "),
    ("f.csv", 4, "TICKER,open,close,adj_close,low,high,volume,date"),
    ("f.csv", 5, "BBB,junk, 1.2E3 ,x,,,-5,2016-03-01\r"),
    ("f.csv", 6, '"CCC",1,2,3,4,5,6,2016-03-01,extra'),
    ("f.csv", 7, "DDD,1,2,3,4,5,6"),
    ("f.csv", 8, ",1,2,3,4,5,6,2016-03-01"),
    ("f.csv", 9, "EEE,1,N/A,3,4,5,6,2016-03-01"),
    ("f.csv", 10, "EEE,1,2,3,4,5,1.5e3,2016-03-01"),
    ("f.csv", 11, "EEE,1,2,3,4,5,99999999999999999999,2016-03-01"),
    ("f.csv", 12, "EEE,1,2,3,4,5,6,2016-02-30"),
    ("f.csv", 13, "EEE,1,2,3,4,5,6,2016/03/01"),
    ("f.csv", 14, "EEE,1,inf,3,4,5,6,2016-03-01"),
    ("f.csv", 15, "eee ,1,0,3,4,5,3000000000,2016-03-01"),
    ("g.csv", 1, ""),
    ("g.csv", 2, "AAA,1.0,2.50,2.4,1,3,100,2016-02-29"),
]


def _classified(spark):
    return raw_prices.classify_price_lines(spark.createDataFrame(PRICE_LINES, LINES))


def test_valid_rows_are_typed(spark):
    rows = {(r["source"], r["line_no"]): r for r in
            raw_prices.valid_price_rows(_classified(spark)).collect()}
    assert sorted(rows) == [("f.csv", 2), ("f.csv", 5), ("f.csv", 6), ("f.csv", 15),
                            ("g.csv", 2)]
    assert rows[("f.csv", 2)]["date"] == dt.date(2016, 2, 29)
    bbb = rows[("f.csv", 5)]
    assert (bbb["ticker"], bbb["open"], bbb["close"], bbb["adj_close"], bbb["volume"]) == (
        "BBB", None, 1200.0, None, -5)
    assert rows[("f.csv", 6)]["ticker"] == "CCC"
    assert rows[("f.csv", 15)]["ticker"] == "eee"
    assert rows[("f.csv", 15)]["volume"] == 3000000000


def test_rejections_carry_first_failed_check(spark):
    got = {r["line_no"]: r["reason"] for r in
           raw_prices.rejected_price_lines(_classified(spark)).collect()}
    assert got == {7: "short_line", 8: "bad_ticker", 9: "bad_close", 10: "bad_volume",
                   11: "bad_volume", 12: "bad_date", 13: "bad_date", 14: "bad_close"}


def test_summary_law(spark):
    rows = {r["source"]: r for r in
            raw_prices.validation_summary(_classified(spark)).collect()}
    assert (rows["f.csv"]["lines"], rows["f.csv"]["skipped"], rows["f.csv"]["valid"],
            rows["f.csv"]["rejected"]) == (15, 3, 4, 8)
    assert (rows["g.csv"]["skipped"], rows["g.csv"]["valid"]) == (1, 1)


def test_laws_on_raw_files(spark, sf001):
    classified = ingest.classified_lines(spark, sf001)
    summary = raw_prices.validation_summary(classified)
    assert summary.where(
        F.col("lines") != F.col("skipped") + F.col("valid") + F.col("rejected")
    ).count() == 0
    valid = raw_prices.valid_price_rows(classified).select("source", "line_no")
    rejected = raw_prices.rejected_price_lines(classified).select("source", "line_no")
    assert valid.join(rejected, ["source", "line_no"]).count() == 0
    skipped = classified.where(F.col("status") == "skipped").count()
    assert valid.count() + rejected.count() + skipped == classified.count()


# Made-up company lines with quotes, escaped quotes and short lines.
LISTING_LINES = [
    ("c.csv", 1, "ticker,exchange,name,sector,industry"),
    ("c.csv", 2, 'AAA,NXB,"ALPHA, INC.",FINANCE,BANKS'),
    ("c.csv", 3, 'BBB , QDX ,"THE \\"BEST\\"  CO. ",TECH'),
    ("c.csv", 4, ""),
    ("c.csv", 5, ',NXB,NONAME,X,Y'),
    ("c.csv", 6, 'CCC,AMB,SÅRVIRIS,N/A,N/A,extra'),
]


def test_listing_lines(spark):
    rows = raw_listings.parse_listing_lines(
        spark.createDataFrame(LISTING_LINES, LINES)).collect()
    got = [(r["line_no"], r["ticker"], r["exchange"], r["name"], r["sector"],
            r["industry"]) for r in rows]
    assert got == [
        (2, "AAA", "NXB", "ALPHA, INC.", "FINANCE", "BANKS"),
        (3, "BBB", "QDX", 'THE "BEST"  CO. ', "TECH", None),
        (6, "CCC", "AMB", "SÅRVIRIS", "N/A", "N/A"),
    ]


def test_very_long_quoted_field(spark):
    from marketlens.sources.raw_listings import FIELD_PATTERN

    line = 'ABC,NXB,"' + 'x\\"' * 350_000 + '",Energy,Oil'
    df = spark.createDataFrame([(line,)], "line string")
    fields = df.select(F.regexp_extract_all("line", F.lit(FIELD_PATTERN), 1)).first()[0]
    assert list(map(len, fields)) == [3, 3, 1_050_002, 6, 3]


def test_reports_from_csv_files(spark, tmp_path):
    # Made-up files: any names, any split of the lines, a quoted name, a bad price line.
    for folder, files in {
        "prices": {"a.csv": ["ticker,open,close,adj_close,low,high,volume,date",
                             "AA,1,10,1,1,1,100,2016-01-04", "AA,1,x,1,1,1,100,2016-01-05"],
                   "b.txt": ["AA,1,15,1,1,1,300,2016-12-30"]},
        "companies": {"c.csv": ["ticker,exchange,name,sector,industry",
                                'AA,NYSE,"A, ""Inc"" ",TECH,CHIPS'.replace('""', '\\"')]},
    }.items():
        (tmp_path / folder).mkdir()
        for name, lines in files.items():
            (tmp_path / folder / name).write_text("".join(f"{line}\n" for line in lines))
    for _ in range(2):  # a rerun replaces the reports
        rows = ingest.reports_from_csv(spark, f"{tmp_path}/prices", f"{tmp_path}/companies",
                                       f"{tmp_path}/out").collect()
    assert {(r.report, r.line) for r in rows} == {
        ("stock_statistics", "AA,10.00,15.00,200.00,50.00"),
        ("sector_trends", "TECH,2016,400.00,50.00,12.50")}
    written = [p.read_text() for p in (tmp_path / "out" / "stock_statistics").glob("part-*")]
    assert "".join(written) == "AA,10.00,15.00,200.00,50.00\n"
