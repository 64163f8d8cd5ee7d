"""Jobs on settled days, runs of years and company names, on rows built for the case."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from marketlens.operators import histories, identities, peers, summaries, trends
from marketlens.operators.nearest import nearest_neighbours
from marketlens.operators.quantiles import exact_quantiles
from marketlens.plans.daily import settle_days
from marketlens.plans.screening import fact_sheet
from marketlens.sources import schemas

MONDAY = dt.date(2015, 3, 2)
DAYS = "ticker string, date date, close double, adj_close double, volume long"


def _days(spark, closes: dict[str, dict[int, float]], adjusted: dict[str, float] | None = None):
    """Prices by ticker and number of the day; adjusted closes are a share of the closes."""
    rows = [(ticker, MONDAY + dt.timedelta(n), float(close), close * (adjusted or {}).get(ticker, 1.0), 100)
            for ticker, days in closes.items() for n, close in days.items()]
    return spark.createDataFrame(rows, DAYS)


@pytest.mark.parametrize("years", [2, 3, 4, 5, 6])
def test_runs_of_any_length(spark, years):
    random = np.random.default_rng(years)
    rows, want = [], {}
    for company in range(60):
        entries = {y: int(random.integers(1, 3) if random.random() < 0.3 else 1)
                   for y in range(2000, 2012) if random.random() < 0.85}
        rows += [(f"c{company}", y, n, "T", float(100 * company + y)) for y, n in entries.items()]
        for last in sorted(entries, reverse=True):
            run = range(last, last - years, -1)
            if all(y in entries for y in run) and all(entries[y] == 1 for y in run[1:-1]):
                want[f"c{company}"] = (last, [float(100 * company + y) for y in run])
                break
    changes = spark.createDataFrame(rows, "name string, year int, entries long, ticker string, pct_change double")
    got = trends.latest_consecutive_years(changes, years).collect()
    assert {r["name"]: (r["year"], r["changes"]) for r in got} == want


def test_one_year_is_no_run(spark):
    with pytest.raises(ValueError, match="two years"):
        trends.latest_consecutive_years(spark.range(1), 1)


def test_nearest_neighbours_equal_brute_force(spark):
    random = np.random.default_rng(1)
    points = [(f"p{i:03}", int(random.integers(3)), *(float(round(x, 1)) for x in random.normal(0, 3, 3)))
              for i in range(150)]
    # A place with many copies, far and lonely points, and a group with one point only.
    points += [(f"same{i}", 1, 5.0, 5.0, 5.0) for i in range(30)]
    points += [("far", 1, 1e6, 0.0, 0.0), ("farther", 1, 1e6, 9e5, 0.0), ("alone", 9, 0.0, 0.0, 0.0)]
    frame = spark.createDataFrame(points, "name string, year int, a double, b double, c double")
    got = {r["name"]: (r["distance"], r["nearest"]) for r in
           nearest_neighbours(frame, "name", "year", ["a", "b", "c"]).collect()}
    want = {}
    for name, year, *place in points:
        others = [(max(abs(x - y) for x, y in zip(place, p[2:])), p[0])
                  for p in points if p[1] == year and p[0] != name]
        if others:
            want[name] = min(others)
    assert got == want
    assert nearest_neighbours(frame.limit(0), "name", "year", ["a", "b", "c"]).collect() == []


def test_quantiles_equal_a_full_sort(spark):
    random = np.random.default_rng(2)
    groups = {"one": [4.5], "two": [1.0, 2.0], "same": [7.0] * 50, "wide": [-1e9, 0.001, 0.002, 5e12],
              "many": random.lognormal(0, 3, 3000).tolist(), "ties": random.integers(0, 5, 500).astype(float).tolist()}
    frame = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    for row in exact_quantiles(frame, ["g"], "v", {"q1": 0.25, "half": 0.5, "top": 1.0}).collect():
        want = np.quantile(groups[row["g"]], [0.25, 0.5, 1.0])
        assert np.allclose([row["q1"], row["half"], row["top"]], want, rtol=1e-12)


def test_halts_count_market_days(spark):
    market = {n: 1 for n in range(30) if n not in (8, 9)}
    days = _days(spark, {"M": market, "LONG": {0: 10, 6: 12, 7: 12, 20: 0, 29: 3}, "SHORT": {0: 1, 5: 1}})
    got = {(r.ticker, (r.last_date - MONDAY).days): (r.missed_days, r.pct_change)
           for r in histories.trading_halts(days).collect()}
    assert got == {("LONG", 0): (5, pytest.approx(20)), ("LONG", 7): (10, pytest.approx(-100)),
                   ("LONG", 20): (8, None)}


def test_planted_splits_are_found_and_dividends_are_not(spark):
    rows = []
    for n in range(40):
        # Adjusted closes are restated backwards: two for one on day 20, one for three on day 30.
        later = (2 if n < 20 else 1) * (1 / 3 if n < 30 else 1)
        rows.append(("SPLIT", MONDAY + dt.timedelta(n), 60.0 * later, 60.0, 100))
        rows.append(("SMOOTH", MONDAY + dt.timedelta(n), 50.0 + n, (50.0 + n) * (1 - 0.001 * (40 - n)), 100))
    got = histories.split_adjusted(spark.createDataFrame(rows, DAYS)).collect()
    splits = {(r.date - MONDAY).days: r.split for r in got if r.split != 1}
    assert splits == {20: pytest.approx(2), 30: pytest.approx(1 / 3)}
    assert all(math.isclose(r.adjusted_close, 60) for r in got if r.ticker == "SPLIT")
    assert all(r.adjusted_close == r.close and r.factor == 1 for r in got if r.ticker == "SMOOTH")


def test_days_settle_alike_with_fewer_columns(spark):
    # ticker, open, close, adj_close, low, high, volume, date
    rows = [("A", 1.0, 2.0, None, 1.0, 3.0, 5, MONDAY), ("A", None, 2.0, 4.0, None, 9.0, 5, MONDAY),
            ("A", 9.0, 3.0, 8.0, 0.0, 9.0, 5, MONDAY), ("B", 1.0, 2.0, 1.0, 1.0, 3.0, 5, MONDAY),
            ("B", 0.0, 2.5, 7.0, 1.0, 3.0, 5, MONDAY), ("B", 5.0, 1.0, 6.0, 1.0, 3.0, 4, MONDAY),
            ("C", 1.0, -0.0, 1.0, 1.0, 1.0, 0, MONDAY), ("C", 2.0, 0.0, 2.0, 2.0, 2.0, 0, MONDAY),
            ("D", None, 1.0, None, None, None, 1, MONDAY)]
    prices = spark.createDataFrame(rows, schemas.PRICES)
    kept = ["ticker", "date", "close", "adj_close", "volume", "n_rows", "n_versions"]
    few = settle_days(prices.select("ticker", "date", "close", "volume", "adj_close"))
    assert few.columns == kept
    got = sorted(tuple(r) for r in few.collect())
    assert got == sorted(tuple(r) for r in settle_days(prices).select(*kept).collect())
    assert got == [("A", MONDAY, 2.0, 4.0, 5, 3, 2), ("B", MONDAY, 2.5, 7.0, 5, 3, 3),
                   ("C", MONDAY, 0.0, 2.0, 0, 2, 1), ("D", MONDAY, 1.0, None, 1, 1, 1)]


def test_last_known_price_with_gaps_and_ties(spark):
    known = _days(spark, {"A": {3: 30, 5: 50}, "B": {4: 4}})
    wanted = _days(spark, {"A": dict.fromkeys(range(8), 0), "C": {1: 0}}).union(_days(spark, {"A": {5: 0}}))
    got = {(r.ticker, (r.date - MONDAY).days): r.close
           for r in histories.last_known(wanted, known, "ticker", "close").collect()}
    assert got == {("A", n): {3: 30, 4: 30}.get(n, 50 if n >= 5 else None) for n in range(8)} | {("C", 1): None}


def test_index_weighs_tickers_the_same(spark):
    days = _days(spark, {"A": {0: 10, 1: 11, 3: 11}, "B": {1: 200, 2: 100, 3: 100}, "OTHER": {5: 1}})
    members = spark.createDataFrame([("s", "A"), ("s", "B")], "sector string, ticker string")
    got = [(r.n_tickers, round(r.index_value, 6)) for r in
           histories.equal_weight_index(days, members, "sector").orderBy("date").collect()]
    # On day 2, A has no price and counts with no change.
    assert got == [(0, 100), (1, 110), (2, 82.5), (2, 82.5)]


def test_peers_equal_plain_correlations(spark, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK_TICKERS", 7)
    random = np.random.default_rng(4)
    common = random.normal(size=(3, 60))
    series = {f"T{i:02}": {m: float(common[i % 3][m] + random.normal()) for m in range(60)
                           if random.random() < 0.8} for i in range(25)}
    series |= {"FLAT": dict.fromkeys(range(60), 1.5), "FEW": dict.fromkeys(range(10), 2.0)}
    rows = [(t, m, c) for t, months in series.items() for m, c in months.items()]
    got = peers.closest_peers(spark.createDataFrame(rows, "ticker string, month int, change double")).collect()
    best = {}
    for a, b in itertools.permutations(series, 2):
        months = sorted(series[a].keys() & series[b].keys())
        if len(months) >= 24 and "FLAT" not in (a, b):
            pair = np.corrcoef([series[a][m] for m in months], [series[b][m] for m in months])[0, 1]
            best[a] = max(best.get(a, (-2, "", 0)), (pair, b, len(months)))
    assert {r.ticker: (r.peer, r.n_months) for r in got} == {a: x[1:] for a, x in best.items()}
    assert all(abs(r.correlation - best[r.ticker][0]) < 1e-9 for r in got)


# Invented names.
SPELLINGS = [
    {"SÅRVIRIS Group", "Sarviris  group", "SARVIRIS-GROUP", "Sarvris Group", "SARVIRIT GROUP"},
    {"Fund II"}, {"Fund III"}, {"Fund 1"}, {"Fund 2"}, {"Branox 12 Ltd"}, {"Branox 13 Ltd"},
    {"Nordal Holdings", "NORDAL HOLDING", "Nor-dal Holdings"}, {"Nordal Holding AB"},
    {"...", }, {"!!", }, {"Short"}, {"Shorts"}, {"Two Changes Milbra"}, {"Two Changed Milbro"},
]


def test_spellings_of_one_company(spark):
    rows = [(name, f"T{i}") for i, name in enumerate(n for group in SPELLINGS for n in sorted(group))]
    tickers = dict(rows)
    listings = spark.createDataFrame([*rows, *rows[:5], ("...", None), (None, "X")], "name string, ticker string")
    got = {r["name"]: (r.company, r.n_names, r.tickers) for r in
           identities.company_identities(listings).collect()}
    assert got == {name: (min(group), len(group), sorted(tickers[n] for n in group))
                   for group in SPELLINGS for name in group}


def test_volumes_beyond_64_bits(spark):
    large = 6 * 10**18
    prices = spark.createDataFrame([("A", MONDAY, 1.0, 1.0, large), ("A", MONDAY, 2.0, 1.0, large),
                                    ("B", MONDAY, 2.0, 1.0, -5), ("B", MONDAY, 2.0, 1.0, 7)], DAYS)
    got = {r.ticker: (r.total_volume, r.annual_volume) for r in
           summaries.ticker_year_summary(prices).collect()}
    assert got == {"A": (None, 1.2e19), "B": (2, 2.0)}


def test_fact_sheet_keeps_every_listed_ticker_once(spark):
    listings = spark.createDataFrame(
        [("A", "QDX", "One", "Energy"), ("A", "NXB", "One", "Energy"), ("A", "NXB", "One", "Energy"),
         ("B", "NXB", "One", "Mining"), ("C", "NXB", "Two", "Energy")],
        "ticker string, exchange string, name string, sector string")
    statistics = spark.createDataFrame([("A", 10.0, 5.0), ("B", None, 7.0), ("X", 1.0, 1.0)],
                                       "ticker string, pct_change double, mean_volume double")
    risks = spark.createDataFrame([("C", 1.0, 2.0, 3.0)], "ticker string, annual_growth_pct double, "
                                  "volatility_pct double, max_drawdown_pct double")
    labels = spark.createDataFrame([("One", "{}")], "name string, label string")
    sectors = spark.createDataFrame([("Energy", 4.0)], "sector string, mean_pct_change double")
    sheet = fact_sheet(listings, statistics, risks, labels, sectors).orderBy("ticker")
    assert [tuple(r) for r in sheet.collect()] == [
        ("A", "One", "Energy", ["NXB", "QDX"], 10.0, 5.0, None, None, None, "{}", 4.0, 6.0),
        ("B", "One", "Mining", ["NXB"], None, 7.0, None, None, None, "{}", None, None),
        ("C", "Two", "Energy", ["NXB"], None, None, 1.0, 2.0, 3.0, None, 4.0, None)]
