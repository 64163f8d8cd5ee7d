"""Company runs on hand-built company-year rows, the SQL label function, and the
same-trend grouping."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.sql import register_trend_label
from marketlens.operators import summaries, trends

YEAR_CHANGES = "name string, year int, entries bigint, pct_change double"


def _runs(spark, rows, rounding="truncate"):
    df = spark.createDataFrame(rows, YEAR_CHANGES)
    return {r["name"]: (r["year"], r["change_latest"], r["change_middle"],
                        r["change_earliest"])
            for r in trends.latest_runs(df, rounding).collect()}


def test_run_may_end_before_latest_year(spark):
    rows = [("A", y, 1, float(y - 2000)) for y in (2018, 2016, 2014, 2013, 2012)]
    assert _runs(spark, rows) == {"A": (2014, 14, 13, 12)}


def test_repeated_latest_year_still_runs(spark):
    rows = [("A", 2018, 2, 5.5), ("A", 2017, 1, -3.9), ("A", 2016, 1, 0.2)]
    assert _runs(spark, rows) == {"A": (2018, 5, -3, 0)}


def test_repeated_middle_years_break_every_run(spark):
    rows = [("A", 2018, 2, 1.0), ("A", 2017, 2, 1.0), ("A", 2016, 2, 1.0)]
    assert _runs(spark, rows) == {}


def test_gap_breaks_run(spark):
    rows = [("A", 2018, 2, 1.0), ("A", 2016, 1, 1.0)]
    assert _runs(spark, rows) == {}


def test_truncation_and_half_up(spark):
    rows = [("A", 2018, 1, -5.75), ("A", 2017, 1, 10.496), ("A", 2016, 1, -2.5)]
    assert _runs(spark, rows) == {"A": (2018, -5, 10, -2)}
    assert _runs(spark, rows, "half_up") == {"A": (2018, -6, 11, -3)}


def test_negative_zero_is_zero_half_up(spark):
    rows = [("A", 2018, 1, -0.3), ("A", 2017, 1, 0.2), ("A", 2016, 1, 0.0),
            ("B", 2018, 1, 0.1), ("B", 2017, 1, -0.2), ("B", 2016, 1, 0.0)]
    runs = spark.createDataFrame(rows, YEAR_CHANGES)
    groups = trends.group_by_trend(trends.latest_runs(runs, "half_up")).collect()
    assert [(g["companies"], g["n_companies"]) for g in groups] == [(["A", "B"], 2)]


def test_label_function_agrees_with_window_route(spark):
    rows = [
        ("A", 2018, 1, 1.5), ("A", 2016, 1, 2.5), ("A", 2015, 1, -3.5), ("A", 2014, 3, 9.9),
        ("B", 2018, 2, 1.0), ("B", 2017, 2, 1.0), ("B", 2016, 2, 1.0),
        ("C", 2018, 1, 28.999999999999996), ("C", 2017, 1, 0.0), ("C", 2016, 4, -1.0),
        ("D", 2010, 1, 7.0),
    ]
    df = spark.createDataFrame(rows, YEAR_CHANGES)
    fn = register_trend_label(spark)
    df.createOrReplaceTempView("label_input")
    labels = {r["name"]: r["label"] for r in spark.sql(f"""
        SELECT name, {fn}(collect_list(year), collect_list(pct_change),
                          collect_list(entries)) AS label
        FROM label_input GROUP BY name""").collect()}
    assert labels == {
        "A": "{2016:2,2015:-3,2014:9}",
        "B": "{}",
        "C": "{2018:28,2017:0,2016:-1}",
        "D": "{}",
    }
    runs = _runs(spark, rows)
    for name, (y, a, b, c) in runs.items():
        assert labels[name] == f"{{{y}:{a},{y - 1}:{b},{y - 2}:{c}}}"


@pytest.mark.parametrize("years,changes,label", [
    ("2016, 2018, 2017", "1.9D, -0.5D, 3D", "{2018:0,2017:3,2016:1}"),
    ("2018, 2017, 2017, 2016", "1D, 2D, 3D, 4D", "{}"),
    ("2018, 2017, 2016, 2015", "1D, 2D, 3D", "{2018:1,2017:2,2016:3}"),
    ("2018, 2017", "1D, 2D, 3D", "{}"),
])
def test_label_function_on_years_and_changes(spark, years, changes, label):
    fn = register_trend_label(spark)
    assert spark.sql(f"SELECT {fn}(array({years}), array({changes}))").first()[0] == label


def test_no_company_in_two_groups(spark, sf001):
    from marketlens.plans import companies

    members = companies.trend_group_members(spark, sf001)
    assert members.count() == members.select("name").distinct().count()


def test_lowest_ticker_gives_the_change(spark):
    summary = spark.createDataFrame(
        [("BB", 2018, 10.0), ("AA", 2018, -20.0), ("AA", 2017, None)],
        "ticker string, year int, pct_change double",
    )
    listings = spark.createDataFrame(
        [("AA", "X"), ("BB", "X")], "ticker string, name string"
    )
    rows = trends.company_year_changes(trends.company_changes(summary, listings)).collect()
    assert [(r["name"], r["year"], r["entries"], r["ticker"], r["pct_change"])
            for r in rows] == [("X", 2018, 2, "AA", -20.0)]


@pytest.mark.parametrize("factor", [2.0, 0.37])
def test_scaling_prices_keeps_changes(spark, sf0001, factor):
    from marketlens.plans.common import period_prices

    prices = period_prices(spark, sf0001)
    scaled = prices.withColumn("close", F.col("close") * factor)

    def changes(df):
        return {(r["ticker"], r["year"]): r["pct_change"]
                for r in summaries.ticker_year_summary(df).collect()}

    base, other = changes(prices), changes(scaled)
    assert base.keys() == other.keys()
    for key, value in base.items():
        if value is None:
            assert other[key] is None
        else:
            assert other[key] == pytest.approx(value, rel=1e-9, abs=1e-9)


def test_one_day_year_and_zero_first_close(spark):
    prices = spark.createDataFrame(
        [("A", dt.date(2010, 5, 3), 10.0, 5), ("B", dt.date(2010, 1, 4), 0.0, 1),
         ("B", dt.date(2010, 6, 1), 3.0, 1)],
        "ticker string, date date, close double, volume bigint",
    )
    got = {r["ticker"]: r["pct_change"]
           for r in summaries.ticker_year_summary(prices).collect()}
    assert got == {"A": 0.0, "B": None}


def test_run_break_reasons(spark):
    rows = [
        ("FEW", 2018, 1, 1.0), ("FEW", 2017, 1, 1.0),
        ("GAP", 2018, 1, 1.0), ("GAP", 2016, 1, 1.0), ("GAP", 2014, 1, 1.0),
        ("TWIN", 2018, 2, 1.0), ("TWIN", 2017, 2, 1.0), ("TWIN", 2016, 2, 1.0),
        ("RUN", 2012, 1, 1.0), ("RUN", 2011, 1, 1.0), ("RUN", 2010, 1, 1.0),
    ]
    df = spark.createDataFrame(rows, YEAR_CHANGES)
    got = {r["name"]: (r["n_years"], r["latest_year"], r["reason"])
           for r in trends.run_breaks(df).collect()}
    assert got == {
        "FEW": (2, 2018, "too_few_years"),
        "GAP": (3, 2018, "no_consecutive_years"),
        "TWIN": (3, 2018, "repeated_middle_year"),
    }


def test_boundary_pairs_agree_with_single_aggregation(spark, sf001):
    from marketlens.plans.common import period_prices

    prices = period_prices(spark, sf001)
    once = prices.dropDuplicates(["ticker", "date"])
    paired = summaries.pair_boundaries(summaries.boundary_rows(once, ["ticker"]), ["ticker"])
    stats = summaries.ticker_period_summary(once)
    volumes = once.groupBy("ticker").agg(F.avg("volume").alias("mean_volume"))
    combined = summaries.combine_metrics([paired, volumes], ["ticker"])
    got = {r["ticker"]: (r["first_close"], r["last_close"], r["mean_volume"])
           for r in combined.collect()}
    want = {r["ticker"]: (r["first_close"], r["last_close"], r["mean_volume"])
            for r in stats.collect()}
    assert got.keys() == want.keys()
    for ticker, (first, last, volume) in want.items():
        assert got[ticker][:2] == (first, last)
        assert got[ticker][2] == pytest.approx(volume)


def test_zip_history_stops_at_shorter(spark):
    from marketlens.functions.expressions import zip_history

    df = spark.createDataFrame([([2018, 2017, 2016], [1.5, -2.0])],
                               "years array<int>, changes array<double>")
    got = df.select(zip_history("years", "changes").alias("z")).first()["z"]
    assert [(e["year"], e["change"]) for e in got] == [(2018, 1.5), (2017, -2.0)]


def test_repeated_days_use_smallest_first_and_largest_last_close(spark):
    prices = spark.createDataFrame(
        [("A", dt.date(2010, 1, 4), 10.0, 1), ("A", dt.date(2010, 1, 4), 8.0, 1),
         ("A", dt.date(2010, 6, 1), 50.0, 1),
         ("A", dt.date(2010, 12, 30), 12.0, 1), ("A", dt.date(2010, 12, 30), 14.0, 1)],
        "ticker string, date date, close double, volume bigint",
    )
    row = summaries.ticker_year_summary(prices).first()
    assert (row["first_close"], row["last_close"], row["trading_days"]) == (8.0, 14.0, 5)
    assert row["pct_change"] == pytest.approx(75.0)


def test_highest_close_when_no_close_is_positive(spark):
    prices = spark.createDataFrame(
        [("Z", dt.date(2010, 1, 4), 0.0, 1), ("Z", dt.date(2010, 2, 1), 0.0, 1)],
        "ticker string, date date, close double, volume bigint",
    )
    row = summaries.ticker_period_summary(prices).first()
    assert (row["min_close"], row["max_close"], row["pct_change"]) == (0.0, 0.0, None)


def _brute_force_run(history):
    """The latest year y with y, y-1 and y-2 present and one entry in y-1."""
    by_year = {year: (entries, change) for year, entries, change in history}
    for y in sorted(by_year, reverse=True):
        if y - 1 in by_year and y - 2 in by_year and by_year[y - 1][0] == 1:
            return (y, int(by_year[y][1]), int(by_year[y - 1][1]), int(by_year[y - 2][1]))
    return None


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(
    st.sampled_from(["A", "B", "C", "D"]),
    st.dictionaries(st.integers(2008, 2018),
                    st.tuples(st.integers(1, 3),
                              st.floats(-150, 150, allow_nan=False, allow_infinity=False)),
                    max_size=11),
    max_size=4,
))
def test_runs_match_brute_force(spark, companies):
    rows = [(name, year, entries, change)
            for name, years in companies.items()
            for year, (entries, change) in years.items()]
    want = {name: _brute_force_run([(y, e, c) for y, (e, c) in years.items()])
            for name, years in companies.items()}
    want = {k: v for k, v in want.items() if v is not None}
    assert _runs(spark, rows) == want


@settings(max_examples=10, deadline=None)
@given(st.dictionaries(
    st.sampled_from(["A", "B", "C", "D"]),
    st.dictionaries(st.integers(2008, 2018), st.integers(1, 3), min_size=1, max_size=11),
    max_size=4,
))
def test_run_breaks_match_brute_force(spark, companies):
    rows = [(name, year, entries, 1.0)
            for name, years in companies.items() for year, entries in years.items()]
    want = {}
    for name, years in companies.items():
        triples = [y for y in years if y - 1 in years and y - 2 in years]
        if any(years[y - 1] == 1 for y in triples):
            continue
        reason = ("too_few_years" if len(years) < 3 else
                  "no_consecutive_years" if not triples else "repeated_middle_year")
        want[name] = (len(years), max(years), reason)
    df = spark.createDataFrame(rows, YEAR_CHANGES)
    got = {r["name"]: (r["n_years"], r["latest_year"], r["reason"])
           for r in trends.run_breaks(df).collect()}
    assert got == want
