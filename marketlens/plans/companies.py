"""Company jobs: yearly changes per company, each company's latest run of three
consecutive years, and groups of companies that share a run.

The chain is ticker-year summary -> join to company names -> one row per
company-year -> one run per company -> one row per shared run.  Each step
shrinks the data before the next shuffle, and no step gathers more than one
company's years in one place except the final member list of a shared run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_END, DEFAULT_START, MIN_COMPANIES
from marketlens.functions.sql import register_trend_label
from marketlens.operators import identities, reports, summaries, trends
from marketlens.operators.nearest import nearest_neighbours
from marketlens.plans.common import (
    ALL_PRICES_SQL,
    PERIOD_PRICES_SQL,
    TICKER_YEAR_SQL,
    Bound,
    company_table,
    period_prices,
)
from marketlens.plans.prices import saved_annual_summary
from marketlens.sources.sinks import save_result, save_step, write_report

GROUP_COLUMNS = trends.TREND_KEY + ["companies", "n_companies"]


def year_changes_frame(summary: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per company and year: entries, lowest ticker and its change."""
    return trends.company_year_changes(trends.company_changes(summary, listings))


def runs_frame(summary: DataFrame, listings: DataFrame,
               rounding: str = "truncate") -> DataFrame:
    """Each company's latest three-year run with whole-percent changes."""
    return trends.latest_runs(year_changes_frame(summary, listings), rounding)


def groups_frame(summary: DataFrame, listings: DataFrame, rounding: str = "truncate",
                 min_companies: int = MIN_COMPANIES) -> DataFrame:
    """Runs shared by at least ``min_companies`` companies, with the members."""
    runs = runs_frame(summary, listings, rounding)
    return trends.group_by_trend(runs, min_companies).select(*GROUP_COLUMNS)


def _summary(spark: SparkSession, data_dir: str, start: Bound = DEFAULT_START,
             end: Bound = DEFAULT_END) -> DataFrame:
    return summaries.ticker_year_summary(period_prices(spark, data_dir, start, end))


def save_groups(groups: DataFrame, name: str = "same_trend_companies") -> DataFrame:
    """Replace the saved groups table and its text report; return the table."""
    saved = save_result(groups, name)
    write_report(reports.trend_lines(saved), name)
    return saved


def same_trend_companies(spark: SparkSession, data_dir: str, start: Bound = DEFAULT_START,
                         end: Bound = DEFAULT_END, rounding: str = "truncate",
                         min_companies: int = MIN_COMPANIES,
                         save: bool = True) -> DataFrame:
    """Groups of companies whose latest run of three consecutive years shows the
    same whole-number annual changes.

    ``rounding`` is ``truncate`` (toward zero) or ``half_up``; ``start`` or
    ``end`` of ``None`` lifts that period bound; ``min_companies`` is the
    smallest group reported.  With ``save`` the groups replace the
    ``same_trend_companies`` table and its ``{names}:year:change,...`` report.
    """
    groups = groups_frame(_summary(spark, data_dir, start, end),
                          company_table(spark, data_dir), rounding, min_companies)
    return save_groups(groups) if save else groups


def same_trend_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-trend groups with changes rounded half up (to 2 decimals, then whole)."""
    return same_trend_companies(spark, data_dir, rounding="half_up", save=False)


def same_trend_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-trend groups over every year in the prices, with no period bounds."""
    return same_trend_companies(spark, data_dir, start=None, end=None, save=False)


def same_trend_singletons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-trend groups including runs held by a single company."""
    return same_trend_companies(spark, data_dir, min_companies=1, save=False)


def same_trend_from_annual(spark: SparkSession, data_dir: str,
                           summary: DataFrame | None = None) -> DataFrame:
    """The same-trend job chained after the sector job: it starts from the saved
    ticker-year ``summary`` and saves its groups.  Without one, it computes and saves
    the summary first."""
    if summary is None:
        summary = saved_annual_summary(spark, data_dir)
    groups = groups_frame(summary, company_table(spark, data_dir))
    return save_groups(groups, "same_trend_from_annual")


def company_year_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and year: number of ticker entries, lowest ticker and its
    unrounded annual change."""
    return year_changes_frame(_summary(spark, data_dir), company_table(spark, data_dir))


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: (year, entries, whole-percent change) for each year, newest
    first."""
    return trends.company_history(company_year_changes(spark, data_dir))


def company_latest_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company with a run: its latest three consecutive years and their
    whole-percent changes."""
    return runs_frame(_summary(spark, data_dir), company_table(spark, data_dir))


def company_trend_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: its latest trend as ``{2018:-5,2017:20,2016:10}``, or ``{}``.

    The label comes from the session SQL function ``latest_trend_label``, called
    from SQL on each company's gathered years, entry counts and changes.
    """
    fn = register_trend_label(spark)
    year_changes = company_year_changes(spark, data_dir)
    view = "company_year_changes_for_labels"
    year_changes.createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT name,
               {fn}(transform(h, e -> e.year), transform(h, e -> e.pct_change),
                    transform(h, e -> e.entries)) AS label
        FROM (SELECT name, collect_list(named_struct('year', year, 'entries', entries,
                                                      'pct_change', pct_change)) AS h
              FROM {view} GROUP BY name)
    """)


def company_run_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that drop out of the same-trend job, with the reason: fewer than
    three years, no three consecutive years, or a repeated middle year."""
    return trends.run_breaks(company_year_changes(spark, data_dir))


def nearest_trend_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each company, the company whose latest three-year trend is closest.

    Runs are comparable when they end in the same year. The distance is the largest difference
    between their changes in a year, in percentage points; ties go to the lowest name.
    """
    runs = save_step(trends.latest_consecutive_years(company_year_changes(spark, data_dir)), "runs")
    axes = ["latest", "middle", "earliest"]
    points = runs.select("name", "year", *(F.col("changes")[i].alias(a) for i, a in enumerate(axes)))
    return nearest_neighbours(points, "name", "year", axes)


def shared_trend_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest stretches of consecutive years, of any length and in any part of the period,
    over which companies show the same whole-percent changes."""
    spans = trends.shared_spans(company_year_changes(spark, data_dir))
    years = F.transform("changes", lambda pct, i: F.concat_ws(":", F.col("last_year") - i, pct))
    return spans.select("first_year", "last_year",
                        F.concat(F.lit("{"), F.array_join(years, ","), F.lit("}")).alias("trend"),
                        "companies", "n_companies")


def trend_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company in a shared run, with the run and its size."""
    runs = runs_frame(_summary(spark, data_dir), company_table(spark, data_dir))
    return trends.trend_members(runs)


def trend_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many runs are held by exactly s companies, for each size s."""
    runs = runs_frame(_summary(spark, data_dir), company_table(spark, data_dir))
    return trends.trend_group_sizes(runs)


def multi_ticker_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies listed under at least two distinct tickers."""
    return trends.multi_ticker_companies(company_table(spark, data_dir))


def company_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies listed under varying spellings, each with one common name; the other jobs tell
    companies apart by their exact name."""
    return identities.company_identities(company_table(spark, data_dir))


def same_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-trend groups as ``{A,B}:2018:-5,2017:20,2016:10`` lines; also written."""
    lines = reports.trend_lines(same_trend_companies(spark, data_dir, save=False))
    write_report(lines, "same_trend_report")
    return lines


def same_trend_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-trend groups as ``{A,B}<TAB>2016:10,2017:20,2018:-5`` lines (oldest
    first); also written."""
    lines = reports.trend_tsv_lines(same_trend_companies(spark, data_dir, save=False))
    write_report(lines, "same_trend_tsv")
    return lines


# The jobs of this module that run with a session and a data folder alone.
JOBS = [
    "same_trend_companies",
    "same_trend_half_up",
    "same_trend_all_years",
    "same_trend_singletons",
    "same_trend_from_annual",
    "company_year_changes",
    "company_history",
    "company_latest_trend",
    "company_trend_labels",
    "company_run_breaks",
    "nearest_trend_companies",
    "shared_trend_spans",
    "trend_group_members",
    "trend_group_sizes",
    "multi_ticker_companies",
    "company_identities",
    "same_trend_report",
    "same_trend_tsv",
]


# Reference SQL (DuckDB) stating each result directly.


def _company_sql(prices_sql: str, whole: str) -> str:
    """CTEs up to ``latest``: each company's latest run, changes made whole by the
    SQL expression ``whole`` of ``x``."""
    return "WITH" + prices_sql + "," + TICKER_YEAR_SQL + """,
cc AS (SELECT l.name, t.ticker, t.year, t.pct_change
       FROM tys t JOIN listings l ON t.ticker = l.ticker WHERE t.pct_change IS NOT NULL),
cy AS (SELECT name, year, count(*) AS entries, min(ticker) AS ticker,
              arg_min(pct_change, ticker) AS pct_change FROM cc GROUP BY name, year),
cw AS (SELECT name, year, entries, pct_change, """ + whole.replace("x", "pct_change") + """ AS pct
       FROM cy),
runs AS (SELECT a.name, a.year, a.pct AS change_latest, b.pct AS change_middle,
                c.pct AS change_earliest
         FROM cw a JOIN cw b ON b.name = a.name AND b.year = a.year - 1 AND b.entries = 1
                   JOIN cw c ON c.name = a.name AND c.year = a.year - 2),
latest AS (SELECT * FROM runs
           QUALIFY row_number() OVER (PARTITION BY name ORDER BY year DESC) = 1)"""


TRUNCATE_SQL = "CAST(trunc(x) AS BIGINT)"
HALF_UP_SQL = "CAST(round(round(x, 2), 0) AS BIGINT)"

GROUPS_SQL = """
SELECT year, change_latest, change_middle, change_earliest,
       list(name ORDER BY name) AS companies, count(*) AS n_companies
FROM latest GROUP BY year, change_latest, change_middle, change_earliest
HAVING count(*) >= {min_companies}"""

SAME_TREND_COMPANIES_SQL = (_company_sql(PERIOD_PRICES_SQL, TRUNCATE_SQL)
                            + GROUPS_SQL.format(min_companies=2))
SAME_TREND_HALF_UP_SQL = (_company_sql(PERIOD_PRICES_SQL, HALF_UP_SQL)
                          + GROUPS_SQL.format(min_companies=2))
SAME_TREND_ALL_YEARS_SQL = (_company_sql(ALL_PRICES_SQL, TRUNCATE_SQL)
                            + GROUPS_SQL.format(min_companies=2))
SAME_TREND_SINGLETONS_SQL = (_company_sql(PERIOD_PRICES_SQL, TRUNCATE_SQL)
                             + GROUPS_SQL.format(min_companies=1))

COMPANY_YEAR_CHANGES_SQL = _company_sql(PERIOD_PRICES_SQL, TRUNCATE_SQL) + """
SELECT name, year, entries, ticker, pct_change FROM cy"""

COMPANY_HISTORY_SQL = _company_sql(PERIOD_PRICES_SQL, TRUNCATE_SQL) + """
SELECT name, list({'year': year, 'entries': entries, 'pct': pct} ORDER BY year DESC)
       AS history FROM cw GROUP BY name"""

COMPANY_LATEST_TREND_SQL = _company_sql(PERIOD_PRICES_SQL, TRUNCATE_SQL) + """
SELECT name, year, change_latest, change_middle, change_earliest FROM latest"""

COMPANY_TREND_LABELS_SQL = _company_sql(PERIOD_PRICES_SQL, TRUNCATE_SQL) + """
SELECT n.name, coalesce('{' || l.year || ':' || l.change_latest || ',' || (l.year - 1) || ':'
                        || l.change_middle || ',' || (l.year - 2) || ':' || l.change_earliest
                        || '}', '{}') AS label
FROM (SELECT DISTINCT name FROM cy) n LEFT JOIN latest l ON n.name = l.name"""

TREND_GROUP_MEMBERS_SQL = _company_sql(PERIOD_PRICES_SQL, TRUNCATE_SQL) + """,
g AS (SELECT year, change_latest, change_middle, change_earliest, count(*) AS n_companies
      FROM latest GROUP BY ALL HAVING count(*) >= 2)
SELECT l.name, l.year, l.change_latest, l.change_middle, l.change_earliest, g.n_companies
FROM latest l JOIN g USING (year, change_latest, change_middle, change_earliest)"""

TREND_GROUP_SIZES_SQL = _company_sql(PERIOD_PRICES_SQL, TRUNCATE_SQL) + """,
g AS (SELECT count(*) AS group_size FROM latest
      GROUP BY year, change_latest, change_middle, change_earliest)
SELECT group_size, count(*) AS n_trends, group_size * count(*) AS n_companies
FROM g GROUP BY group_size"""

MULTI_TICKER_COMPANIES_SQL = """
SELECT name, list(DISTINCT ticker ORDER BY ticker) AS tickers,
       count(DISTINCT ticker) AS n_tickers
FROM listings GROUP BY name HAVING count(DISTINCT ticker) >= 2"""

COMPANY_RUN_BREAKS_SQL = _company_sql(PERIOD_PRICES_SQL, TRUNCATE_SQL) + """,
tri AS (SELECT a.name, bool_or(b.entries = 1) AS has_run
        FROM cw a JOIN cw b ON b.name = a.name AND b.year = a.year - 1
                  JOIN cw c ON c.name = a.name AND c.year = a.year - 2
        GROUP BY a.name),
per AS (SELECT name, count(*) AS n_years, max(year) AS latest_year FROM cw GROUP BY name)
SELECT per.name, per.n_years, per.latest_year,
       CASE WHEN per.n_years < 3 THEN 'too_few_years'
            WHEN tri.name IS NULL THEN 'no_consecutive_years'
            ELSE 'repeated_middle_year' END AS reason
FROM per LEFT JOIN tri ON per.name = tri.name
WHERE tri.has_run IS NOT TRUE"""

SAME_TREND_REPORT_SQL = ("WITH g AS (" + SAME_TREND_COMPANIES_SQL + """)
SELECT '{' || array_to_string(companies, ',') || '}:' || year || ':' || change_latest
       || ',' || (year - 1) || ':' || change_middle || ',' || (year - 2) || ':'
       || change_earliest AS line
FROM g""")

SAME_TREND_TSV_SQL = ("WITH g AS (" + SAME_TREND_COMPANIES_SQL + """)
SELECT '{' || array_to_string(companies, ',') || '}' || chr(9) || (year - 2) || ':'
       || change_earliest || ',' || (year - 1) || ':' || change_middle || ',' || year
       || ':' || change_latest AS line
FROM g""")

NEAREST_TREND_COMPANIES_SQL = _company_sql(PERIOD_PRICES_SQL, TRUNCATE_SQL) + """,
r AS (SELECT l.name, l.year, a.pct_change AS x, b.pct_change AS y, c.pct_change AS z
      FROM latest l JOIN cy a ON a.name = l.name AND a.year = l.year
                    JOIN cy b ON b.name = l.name AND b.year = l.year - 1
                    JOIN cy c ON c.name = l.name AND c.year = l.year - 2)
SELECT r.name, r.year, o.name AS nearest,
       greatest(abs(r.x - o.x), abs(r.y - o.y), abs(r.z - o.z)) AS distance
FROM r JOIN r o ON o.year = r.year AND o.name <> r.name
QUALIFY row_number() OVER (PARTITION BY r.name ORDER BY distance, o.name) = 1"""

SHARED_TREND_SPANS_SQL = _company_sql(PERIOD_PRICES_SQL, TRUNCATE_SQL) + """,
s AS (SELECT a.name, a.year AS first_year, b.year AS last_year,
             '{' || string_agg(c.year || ':' || c.pct, ',' ORDER BY c.year DESC) || '}' AS trend
      FROM cw a JOIN cw b ON b.name = a.name AND b.year > a.year
                JOIN cw c ON c.name = a.name AND c.year BETWEEN a.year AND b.year
      GROUP BY a.name, a.year, b.year
      HAVING count(*) = b.year - a.year + 1
         AND bool_and(c.entries = 1 OR c.year = a.year OR c.year = b.year)),
g AS (SELECT first_year, last_year, trend, list(name ORDER BY name) AS companies,
             count(*) AS n_companies
      FROM s GROUP BY first_year, last_year, trend HAVING count(*) >= 2)
SELECT * FROM g WHERE NOT EXISTS (
    FROM g AS l WHERE l.companies = g.companies AND l.first_year <= g.first_year
                  AND l.last_year >= g.last_year AND l.trend <> g.trend)"""

# Words of a name: runs of letters and digits, in lower case without accents.
COMPANY_IDENTITIES_SQL = r"""
WITH RECURSIVE n AS (
  SELECT DISTINCT name, regexp_extract_all(strip_accents(lower(name)), '[\p{L}\p{N}]+') AS words
  FROM listings WHERE name IS NOT NULL),
m AS (
  SELECT a.name, b.name AS other FROM n a JOIN n b ON
    len(a.words) > 0 AND len(b.words) > 0
    AND (array_to_string(a.words, '') = array_to_string(b.words, '')
      OR len(a.words) = len(b.words) AND len(list_filter(list_zip(a.words, b.words), lambda w: w[1] <> w[2])) = 1
         AND len(list_filter(list_zip(a.words, b.words), lambda w: w[1] <> w[2]
             AND levenshtein(w[1], w[2]) = 1 AND regexp_full_match(w[1], '\p{L}{6,}')
             AND regexp_full_match(w[2], '\p{L}{6,}'))) = 1)),
c AS (SELECT name, name AS other FROM n
      UNION SELECT c.name, m.other FROM c JOIN m ON m.name = c.other)
SELECT c.name, min(c.other) AS company, count(DISTINCT c.other) AS n_names,
       list(DISTINCT l.ticker ORDER BY l.ticker) AS tickers
FROM c JOIN listings l ON l.name = c.other GROUP BY c.name"""
