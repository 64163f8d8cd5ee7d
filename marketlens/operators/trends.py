"""Company trends: yearly changes per company, the latest run of consecutive
years, and groups of companies that share a run.

A company is identified by its exact name and may hold several tickers.  Its
entries in a year are the joined ticker-year rows; the year's change is that of
the lowest ticker.  A run ending in year y needs entries in y, y-1 and y-2 and
exactly one entry in y-1.  Every step keeps one row per company-year or per
company, so no group ever holds more than a company's years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import MIN_COMPANIES, TREND_YEARS
from marketlens.functions.expressions import whole_pct

TREND_KEY = ["year", "change_latest", "change_middle", "change_earliest"]


def company_changes(summary: DataFrame, listings: DataFrame) -> DataFrame:
    """Ticker-year changes joined to every company row of the ticker.

    Ticker-years with a NULL change (first close 0) are dropped first.
    Columns: name, ticker, year, pct_change.
    """
    changes = summary.where(F.col("pct_change").isNotNull()).select(
        "ticker", "year", "pct_change"
    )
    return changes.join(listings.select("ticker", "name"), "ticker", "inner")


def company_year_changes(changes: DataFrame) -> DataFrame:
    """One row per company and year: entries, lowest ticker and its change."""
    lowest = F.min(F.struct(F.col("ticker").alias("t"), F.col("pct_change").alias("p")))
    # Aggregated before the shuffle: a name that very many tickers share sends one row
    # per year and task.
    return changes.groupBy("name", "year").agg(
        F.count(F.lit(1)).alias("entries"), lowest.alias("_low")
    ).select(
        "name",
        "year",
        "entries",
        F.col("_low.t").alias("ticker"),
        F.col("_low.p").alias("pct_change"),
    )


def company_history(year_changes: DataFrame, rounding: str = "truncate") -> DataFrame:
    """One row per company: array of (year, entries, pct), newest year first."""
    entry = F.struct(
        F.col("year"), F.col("entries"), whole_pct("pct_change", rounding).alias("pct")
    )
    return year_changes.groupBy("name").agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("history")
    )


def latest_consecutive_years(year_changes: DataFrame, years: int = TREND_YEARS) -> DataFrame:
    """Each company's latest run of ``years`` consecutive years whose inner years have exactly
    one entry: name, year (the latest) and changes (unrounded, newest first).

    Years without a gap between them share the difference of year and row number. A window over
    each company's years, at most one row per calendar year, then looks for the latest repeated
    year before this one: a run must not reach beyond it.
    """
    if years < 2:
        raise ValueError("a run has two years or more")
    by_year = Window.partitionBy("name").orderBy("year")
    unbroken = year_changes.withColumn("_block", F.col("year") - F.row_number().over(by_year))
    in_block = Window.partitionBy("name", "_block").orderBy("year")
    run = in_block.rowsBetween(1 - years, 0)
    repeated = F.max(F.when(F.col("entries") != 1, F.col("year"))).over(
        in_block.rowsBetween(Window.unboundedPreceding, -1))
    runs = unbroken.select("name", "year", F.collect_list("pct_change").over(run).alias("_changes"),
                           repeated.alias("_repeated")).where(
        (F.size("_changes") == years)
        & (F.col("_repeated").isNull() | (F.col("_repeated") <= F.col("year") - years + 1)))
    latest = runs.groupBy("name").agg(F.max(F.struct("year", "_changes")).alias("_run"))
    return latest.select("name", "_run.year", F.reverse("_run._changes").alias("changes"))


def latest_runs(year_changes: DataFrame, rounding: str = "truncate") -> DataFrame:
    """Each company's latest three-year run with whole-percent changes: name, year,
    change_latest, change_middle, change_earliest."""
    runs = latest_consecutive_years(year_changes, len(TREND_KEY) - 1)
    return runs.select("name", "year", *(whole_pct(F.col("changes")[i], rounding).alias(c)
                                         for i, c in enumerate(TREND_KEY[1:])))


def shared_spans(year_changes: DataFrame, min_companies: int = MIN_COMPANIES) -> DataFrame:
    """The longest stretches of consecutive years over which companies show the same
    whole-percent changes.

    A company holds a stretch if it has every year of it, with one entry in each inner year. A
    stretch that is part of a longer one held by exactly the same companies is left out. As
    whoever holds the longer one also holds the shorter, equal counts tell that, and stretches
    longer by one year suffice. Columns: first_year, last_year, changes (newest first),
    companies, n_companies.
    """
    span = ["first_year", "last_year", "changes"]
    history = company_history(year_changes)  # newest first; at most one entry per calendar year
    ends = history.select("name", "history", F.posexplode("history").alias("_to", "_last")).select(
        "*", F.posexplode("history").alias("_from", "_first")).where(
        (F.col("_from") > F.col("_to"))
        & (F.col("_last.year") - F.col("_first.year") == F.col("_from") - F.col("_to")))
    inner = F.slice("history", F.col("_to") + 2, F.col("_from") - F.col("_to") - 1)
    whole = F.slice("history", F.col("_to") + 1, F.col("_from") - F.col("_to") + 1)
    held = ends.where(F.forall(inner, lambda e: e["entries"] == 1)).select(
        "name", F.col("_first.year").alias("first_year"), F.col("_last.year").alias("last_year"),
        F.transform(whole, lambda e: e["pct"]).alias("changes"))

    shared = held.groupBy(*span).agg(F.count(F.lit(1)).alias("n_companies")).where(
        F.col("n_companies") >= min_companies)
    length = F.size("changes")
    newest_cut = F.struct("first_year", (F.col("last_year") - 1).alias("last_year"),
                          F.slice("changes", 2, length - 1).alias("changes"))
    oldest_cut = F.struct((F.col("first_year") + 1).alias("first_year"), "last_year",
                          F.slice("changes", 1, length - 1).alias("changes"))
    covered = shared.where(length > 2).select(
        F.explode(F.array(newest_cut, oldest_cut)).alias("_part"), "n_companies").select(
        "_part.*", "n_companies").distinct()
    longest = shared.join(covered, [*span, "n_companies"], "left_anti")
    return held.join(longest, span).groupBy(*span, "n_companies").agg(
        F.array_sort(F.collect_list("name")).alias("companies"))


def run_breaks(year_changes: DataFrame) -> DataFrame:
    """Companies with no three-year run and the reason, one row each.

    Reasons, checked in order: ``too_few_years`` (under three years with
    entries), ``no_consecutive_years`` (no year y with y-1 and y-2 also present)
    and ``repeated_middle_year`` (every such run has several entries in its
    middle year, as when a company trades under two tickers throughout).
    Columns: name, n_years, latest_year, reason.
    """
    by_year = Window.partitionBy("name").orderBy("year")
    steps = year_changes.select(
        "name",
        "year",
        ((F.lag("year", 1).over(by_year) == F.col("year") - 1)
         & (F.lag("year", 2).over(by_year) == F.col("year") - 2)).alias("_triple"),
        F.lag("entries", 1).over(by_year).alias("_middle"),
    )
    per_company = steps.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.max("year").alias("latest_year"),
        F.max(F.coalesce(F.col("_triple"), F.lit(False))).alias("_any_triple"),
        F.max(F.coalesce(F.col("_triple") & (F.col("_middle") == 1), F.lit(False)))
        .alias("_any_run"),
    )
    reason = (
        F.when(F.col("n_years") < 3, F.lit("too_few_years"))
        .when(~F.col("_any_triple"), F.lit("no_consecutive_years"))
        .otherwise(F.lit("repeated_middle_year"))
    )
    return per_company.where(~F.col("_any_run")).select(
        "name", "n_years", "latest_year", reason.alias("reason")
    )


def group_by_trend(runs: DataFrame, min_companies: int = MIN_COMPANIES) -> DataFrame:
    """One row per shared run: the companies (ascending by code point) and their
    count, kept when at least ``min_companies`` hold it.

    Each company has one run, so names are already distinct per group; the
    aggregate collects them with a map-side partial step.
    """
    grouped = runs.groupBy(*TREND_KEY).agg(
        F.array_sort(F.collect_list("name")).alias("companies"),
        F.count(F.lit(1)).alias("n_companies"),
    )
    return grouped.where(F.col("n_companies") >= F.lit(min_companies))


def trend_members(runs: DataFrame, min_companies: int = MIN_COMPANIES) -> DataFrame:
    """One row per company in a shared run, with the run's size.

    Group sizes are a partial-aggregated count joined back on the run key, so no
    member list is ever gathered in one place.
    """
    sizes = runs.groupBy(*TREND_KEY).agg(F.count(F.lit(1)).alias("n_companies"))
    sizes = sizes.where(F.col("n_companies") >= F.lit(min_companies))
    return runs.join(sizes, TREND_KEY, "inner").select(
        "name", *TREND_KEY, "n_companies"
    )


def trend_group_sizes(runs: DataFrame) -> DataFrame:
    """How many runs are held by exactly s companies, for each size s."""
    sizes = runs.groupBy(*TREND_KEY).agg(F.count(F.lit(1)).alias("group_size"))
    return sizes.groupBy("group_size").agg(F.count(F.lit(1)).alias("n_trends")).select(
        "group_size",
        "n_trends",
        (F.col("group_size") * F.col("n_trends")).alias("n_companies"),
    )


def multi_ticker_companies(listings: DataFrame) -> DataFrame:
    """Companies listed under at least two distinct tickers."""
    pairs = listings.select("name", "ticker").distinct()
    return (
        pairs.groupBy("name")
        .agg(
            F.array_sort(F.collect_list("ticker")).alias("tickers"),
            F.count(F.lit(1)).alias("n_tickers"),
        )
        .where(F.col("n_tickers") >= 2)
    )
