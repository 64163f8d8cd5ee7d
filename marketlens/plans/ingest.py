"""Ingestion of the vendor's raw CSV files and the headline jobs run from them.

Raw files arrive as one text line per row (source file, line number, line).  Each
line is classified by a chain of projections inside the scan's stage: skipped
(blank or header), valid (typed into a price row) or rejected (with the first
failed check).  All lines are written once, partitioned by status, and the
headline jobs read the valid partition of that table, so the raw text is parsed
once.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import rankings, reports, summaries
from marketlens.operators.cleaning import usable_prices
from marketlens.plans.common import TICKER_PERIOD_SQL, TICKER_YEAR_SQL
from marketlens.plans.companies import (
    GROUPS_SQL,
    TRUNCATE_SQL,
    groups_frame,
    save_groups,
)
from marketlens.plans.prices import STATISTICS_COLUMNS
from marketlens.plans.sectors import TREND_COLUMNS, trends_frame
from marketlens.sources import raw_listings, raw_prices
from marketlens.sources.published import PublishedTables
from marketlens.sources.sinks import (
    output_path,
    register_view,
    save_result,
    save_step,
    write_lines,
    write_report,
)
from marketlens.sources.tables import load_listing_lines, load_quote_lines

CHECKED_LINES = "checked_price_lines"
PRICE_TABLE = "ingested_prices"
QUARANTINE_TABLE = "price_quarantine"
LISTING_TABLE = "ingested_listings"
UPDATED_COLUMNS = ["ticker", "date", "open", "close", "adj_close", "low", "high", "volume",
                   "source", "line_no", "n_deliveries"]


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw price line with its status, reason and typed fields."""
    return raw_prices.classify_price_lines(load_quote_lines(spark, data_dir))


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files at ``path`` as source and line.  Only line feeds end a
    line; a file's lines have no numbers, for large files are read in parts."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("source"), F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"))


def ingest_prices(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw price lines once and save every line, replacing earlier
    output, as the table ``checked_price_lines`` partitioned by status:
    ``valid`` rows carry the typed price fields, ``rejected`` rows the line and
    the reason, ``skipped`` rows (blank and header lines) only their position.

    The whole classification is written without a filter: a filter on the
    computed status would be pushed below the parsing projections and inline
    them into one oversized expression.  Readers select their status partition
    instead, which Spark prunes to that folder.

    The typed rows are registered for SQL as the view ``ingested_prices`` and the rejected lines as ``price_quarantine``.  Returns the typed
    rows and the quarantined lines.
    """
    classified = raw_prices.classify_price_lines(lines)
    rejected = F.col("status") == "rejected"
    checked = classified.select(
        "source", "line_no",
        F.when(rejected, F.col("line")).alias("line"),
        "reason", *raw_prices.PRICE_FIELDS, "status",
    )
    saved = save_result(checked, CHECKED_LINES, partition_by=["status"])
    prices = saved.where(F.col("status") == "valid").select(
        "source", "line_no", *raw_prices.PRICE_FIELDS
    )
    quarantine = saved.where(rejected).select("source", "line_no", "line", "reason")
    register_view(prices, PRICE_TABLE)
    register_view(quarantine, QUARANTINE_TABLE)
    return prices, quarantine


def price_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price rows of the valid raw lines, keyed by source and line number."""
    prices, _ = ingest_prices(load_quote_lines(spark, data_dir))
    return prices


def price_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price lines that fail validation, with the first failed check."""
    _, quarantine = ingest_prices(load_quote_lines(spark, data_dir))
    return quarantine


def update_price_table(lines: DataFrame, tables: PublishedTables) -> DataFrame:
    """Load those raw price files into a lasting table that it doesn't hold yet.

    Per ticker and date the table has the row delivered last, by file name and line number, and
    the number of rows delivered. Files can be loaded in any order and over any number of runs.
    The table, the rejected lines with their reasons (``quarantine``) and the names of the loaded
    files (``files``) change together. Only months with new rows are rewritten.
    """
    files = tables.read("files", "source string")
    new = lines.join(files, "source", "left_anti")
    checked = save_step(raw_prices.classify_price_lines(new), "checked-lines")
    valid = raw_prices.valid_price_rows(checked).withColumn("n_deliveries", F.lit(1).cast("long"))

    def last_delivered(rows: DataFrame) -> DataFrame:
        fields = [c for c in UPDATED_COLUMNS if c not in ("ticker", "date", "n_deliveries")]
        order = ["source", "line_no", *(c for c in fields if c not in ("source", "line_no"))]
        return rows.groupBy("ticker", "date").agg(
            F.max(F.struct(*order)).alias("_last"), F.sum("n_deliveries").alias("n_deliveries")
        ).select("ticker", "date", "_last.*", "n_deliveries").select(*UPDATED_COLUMNS)

    new_rows = save_step(last_delivered(valid), "new-prices")
    month = F.date_format("date", "yyyy-MM")
    if not checked.isEmpty():
        months = [value for value, in new_rows.select(month).distinct().collect()]
        known = tables.read("prices", new_rows.schema, months)
        load = F.lit(uuid.uuid4().hex)
        publication = tables.begin()
        publication.write("prices", last_delivered(known.unionByName(new_rows)).withColumn(
            "part", month), "part")
        publication.write("quarantine", raw_prices.rejected_price_lines(checked).withColumn(
            "part", load), "part")
        publication.write("files", checked.select("source").distinct().withColumn("part", load), "part")
        publication.publish()
    return tables.read("prices", new_rows.schema)


def lasting_price_table(spark: SparkSession, data_dir: str) -> PublishedTables:
    """The lasting tables prices, quarantine and files that belong to the raw files of a data
    folder; any later session finds them here."""
    tag = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return PublishedTables(spark, output_path(spark, "price_table", tag))


def price_table_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the lasting price table up to date with the raw price files, where a later delivery
    of a ticker's day replaces the earlier one."""
    return update_price_table(load_quote_lines(spark, data_dir), lasting_price_table(spark, data_dir))


def price_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: lines, skipped, valid and rejected counts."""
    return raw_prices.validation_summary(classified_lines(spark, data_dir))


def listing_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed company rows of the raw company files, written as a table."""
    rows = raw_listings.parse_listing_lines(load_listing_lines(spark, data_dir))
    return save_result(rows, LISTING_TABLE)


def _file_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    prices, _ = ingest_prices(load_quote_lines(spark, data_dir))
    return usable_prices(prices)


def _file_listings(spark: SparkSession, data_dir: str, required: str) -> DataFrame:
    listings = listing_file_ingest(spark, data_dir)
    return listings.where(F.col(required).isNotNull())


def stock_statistics_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker statistics run end to end from the raw price files; saved with its
    text report."""
    stats = summaries.ticker_period_summary(_file_prices(spark, data_dir)).select(
        *STATISTICS_COLUMNS)
    saved = rankings.order_by_change(save_result(stats, "stock_statistics_from_files"))
    write_report(reports.statistics_lines(saved), "stock_statistics_from_files")
    return saved


def sector_trends_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector trends run end to end from the raw price and company files."""
    summary = summaries.ticker_year_summary(_file_prices(spark, data_dir))
    result = trends_frame(summary, _file_listings(spark, data_dir, "sector"))
    return save_result(result.select(*TREND_COLUMNS), "sector_trends_from_files")


def same_trend_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-trend groups run end to end from the raw price and company files."""
    summary = summaries.ticker_year_summary(_file_prices(spark, data_dir))
    groups = groups_frame(summary, _file_listings(spark, data_dir, "name"))
    return save_groups(groups, "same_trend_from_files")


def reports_from_csv(spark: SparkSession, prices_path: str, companies_path: str,
                     output_dir: str) -> DataFrame:
    """Run the three headline jobs on price and company CSV files.

    Each report is written as text lines to its own subfolder of ``output_dir``, replacing
    earlier output.  Returns every line with the report's name: columns report, line.
    """
    prices = usable_prices(ingest_prices(text_lines(spark, prices_path))[0])
    listings = save_result(
        raw_listings.parse_listing_lines(text_lines(spark, companies_path)), LISTING_TABLE)
    summary = summaries.ticker_year_summary(prices)
    stats = rankings.order_by_change(summaries.ticker_period_summary(prices))
    lines = {
        "stock_statistics": reports.statistics_lines(stats),
        "sector_trends": reports.sector_lines(
            trends_frame(summary, listings.where("sector IS NOT NULL"))),
        "same_trend_companies": reports.trend_lines(
            groups_frame(summary, listings.where("name IS NOT NULL"))),
    }
    for name, report in lines.items():
        write_lines(report, f"{output_dir.rstrip('/')}/{name}")
    named = [report.select(F.lit(name).alias("report"), "line") for name, report in lines.items()]
    return named[0].unionByName(named[1]).unionByName(named[2])


# The jobs of this module that run with a session and a data folder alone.
JOBS = [
    "price_file_ingest",
    "price_quarantine",
    "price_table_update",
    "price_validation_summary",
    "listing_file_ingest",
    "stock_statistics_from_files",
    "sector_trends_from_files",
    "same_trend_from_files",
]


# Reference SQL (DuckDB) stating each result directly.

# c: every raw price line with its cleaned fields f (1-based list) and status.
_CLASSIFIED_LINES_SQL = r"""
WITH r AS (
  SELECT source, line_no, line,
         regexp_replace(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2)
                             ELSE line END, '\r$', '') AS l
  FROM quote_lines),
s AS (
  SELECT *, list_transform(string_split(l, ','), lambda x: CASE
              WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '"')
                   AND ends_with(trim(x), '"')
              THEN substr(trim(x), 2, length(trim(x)) - 2) ELSE trim(x) END) AS f
  FROM r),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END AS close_v,
    CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS volume_v,
    CASE WHEN regexp_full_match(f[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(f[8] AS DATE) END AS date_v
  FROM s),
c AS (
  SELECT *,
    CASE WHEN trim(regexp_replace(l, '\s', ' ', 'g')) = '' OR lower(f[1]) = 'ticker'
           THEN 'skipped'
         WHEN len(f) < 8 THEN 'short_line'
         WHEN f[1] = '' THEN 'bad_ticker'
         WHEN close_v IS NULL THEN 'bad_close'
         WHEN volume_v IS NULL THEN 'bad_volume'
         WHEN date_v IS NULL THEN 'bad_date'
         ELSE 'valid' END AS status
  FROM t)"""


def _number_sql(i: int) -> str:
    return (f"CASE WHEN regexp_full_match(f[{i}], "
            r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST(f[{i}] AS DOUBLE)) THEN TRY_CAST(f[{i}] AS DOUBLE) END")


# v: typed rows of the valid lines.
_VALID_ROWS_SQL = _CLASSIFIED_LINES_SQL + f""",
v AS (
  SELECT source, line_no, f[1] AS ticker, {_number_sql(2)} AS open, close_v AS close,
         {_number_sql(4)} AS adj_close, {_number_sql(5)} AS low, {_number_sql(6)} AS high,
         volume_v AS volume, date_v AS date
  FROM c WHERE status = 'valid')"""

PRICE_FILE_INGEST_SQL = _VALID_ROWS_SQL + """
SELECT * FROM v"""

PRICE_TABLE_UPDATE_SQL = _VALID_ROWS_SQL + """
SELECT ticker, date, open, close, adj_close, low, high, volume, source, line_no,
       count(*) OVER (PARTITION BY ticker, date) AS n_deliveries
FROM v QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY source DESC, line_no DESC) = 1"""

PRICE_QUARANTINE_SQL = _CLASSIFIED_LINES_SQL + """
SELECT source, line_no, line, status AS reason FROM c
WHERE status NOT IN ('skipped', 'valid')"""

PRICE_VALIDATION_SUMMARY_SQL = _CLASSIFIED_LINES_SQL + """
SELECT source, count(*) AS lines, count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       count(*) FILTER (WHERE status NOT IN ('skipped', 'valid')) AS rejected
FROM c GROUP BY source"""

# lr: company rows of the raw company lines.  Fields are quoted strings (with \"
# escapes) or runs of non-commas, each at the line start or after a comma.
_LISTING_ROWS_CTES = r"""
lr_raw AS (
  SELECT source, line_no,
         regexp_replace(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2)
                             ELSE line END, '\r$', '') AS l
  FROM listing_lines),
lr_fields AS (
  SELECT *, list_transform(
           regexp_extract_all(l, '(?:^|,)(\s*"(?:[^"\\]|\\.)*"\s*|[^,]*)', 1),
           lambda x: CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '"')
                          AND ends_with(trim(x), '"')
                     THEN replace(substr(trim(x), 2, length(trim(x)) - 2), '\"', '"')
                     ELSE trim(x) END) AS f
  FROM lr_raw),
lr AS (
  SELECT source, line_no, f[1] AS ticker, f[2] AS exchange, f[3] AS name,
         f[4] AS sector, f[5] AS industry
  FROM lr_fields
  WHERE trim(regexp_replace(l, '\s', ' ', 'g')) <> '' AND lower(f[1]) <> 'ticker'
    AND f[1] <> '')"""

LISTING_FILE_INGEST_SQL = "WITH" + _LISTING_ROWS_CTES + """
SELECT * FROM lr"""

# p: the valid ingested price rows of the default period.
_FILE_PRICES_SQL = """,
p AS (SELECT ticker, date, close, volume FROM v
      WHERE date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31')"""

STOCK_STATISTICS_FROM_FILES_SQL = (_VALID_ROWS_SQL + _FILE_PRICES_SQL + ","
                                   + TICKER_PERIOD_SQL + """
SELECT * FROM stats ORDER BY pct_change DESC NULLS LAST, ticker""")


def _from_files_sql(listing_filter: str, tail: str) -> str:
    """Both raw feeds: valid price rows v and company rows named listings."""
    return (_VALID_ROWS_SQL + "," + _LISTING_ROWS_CTES + """,
listings AS (SELECT * FROM lr WHERE """ + listing_filter + """)""" + _FILE_PRICES_SQL
            + "," + TICKER_YEAR_SQL + tail)


SECTOR_TRENDS_FROM_FILES_SQL = _from_files_sql("sector IS NOT NULL", """,
j AS (SELECT t.*, l.sector FROM tys t JOIN listings l ON t.ticker = l.ticker)
SELECT sector, year, avg(total_volume) AS mean_volume, avg(pct_change) AS mean_pct_change,
       avg(mean_close) AS mean_close FROM j GROUP BY sector, year""")

SAME_TREND_FROM_FILES_SQL = _from_files_sql("name IS NOT NULL", """,
cc AS (SELECT l.name, t.ticker, t.year, t.pct_change
       FROM tys t JOIN listings l ON t.ticker = l.ticker WHERE t.pct_change IS NOT NULL),
cy AS (SELECT name, year, count(*) AS entries, min(ticker) AS ticker,
              arg_min(pct_change, ticker) AS pct_change FROM cc GROUP BY name, year),
cw AS (SELECT name, year, entries, """ + TRUNCATE_SQL.replace("x", "pct_change") + """ AS pct
       FROM cy),
runs AS (SELECT a.name, a.year, a.pct AS change_latest, b.pct AS change_middle,
                c.pct AS change_earliest
         FROM cw a JOIN cw b ON b.name = a.name AND b.year = a.year - 1 AND b.entries = 1
                   JOIN cw c ON c.name = a.name AND c.year = a.year - 2),
latest AS (SELECT * FROM runs
           QUALIFY row_number() OVER (PARTITION BY name ORDER BY year DESC) = 1)"""
    + GROUPS_SQL.format(min_companies=2))
