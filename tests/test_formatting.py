"""Two-decimal text of doubles, report layouts and labels."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.functions.formatting import fixed2
from marketlens.operators import reports


def _fixed(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return [r[0] for r in df.select(fixed2("x")).collect()]


def test_exact_binary_value_decides(spark):
    values = [-0.0, 1.005, 0.125, -0.125, 2.675, 10.0, -3.14159, 0.0, 43.119998931884766,
              271467928.55177665, 1e-9, -1e-9, 0.995, 123456789.125]
    got = _fixed(spark, values)
    want = ["0.00", "1.00", "0.13", "-0.13", "2.67", "10.00", "-3.14", "0.00", "43.12",
            "271467928.55", "0.00", "-0.00", "0.99", "123456789.13"]
    assert got == want


def test_null_stays_null(spark):
    assert _fixed(spark, [None]) == [None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False), min_size=1,
                max_size=50))
def test_matches_decimal_rounding(spark, values):
    got = _fixed(spark, values)
    for v, g in zip(values, got):
        want = str(Decimal(abs(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        if v < 0:
            want = "-" + want
        assert g == want, v


def test_statistics_line_with_null_change(spark):
    stats = spark.createDataFrame(
        [("GAP", 10.0, 15.0, 5.0, 50.0), ("ZERO", 0.0, 1.0, 2.0, None)],
        "ticker string, min_close double, max_close double, mean_volume double, "
        "pct_change double",
    )
    lines = [r[0] for r in reports.statistics_lines(stats).collect()]
    assert lines == ["GAP,10.00,15.00,5.00,50.00", "ZERO,0.00,1.00,2.00,"]


def test_trend_lines_both_layouts(spark):
    groups = spark.createDataFrame(
        [(2018, -5, 20, 10, ["ALPHA, INC.", "BETA CORP"], 2)],
        "year int, change_latest bigint, change_middle bigint, change_earliest bigint, "
        "companies array<string>, n_companies bigint",
    )
    assert reports.trend_lines(groups).first()[0] == (
        "{ALPHA, INC.,BETA CORP}:2018:-5,2017:20,2016:10")
    assert reports.trend_tsv_lines(groups).first()[0] == (
        "{ALPHA, INC.,BETA CORP}\t2016:10,2017:20,2018:-5")


def test_sector_lines_both_layouts(spark):
    trends = spark.createDataFrame(
        [("FINANCE", 2016, 40.0, 10.25, 105.125)],
        "sector string, year int, mean_volume double, mean_pct_change double, "
        "mean_close double",
    )
    assert reports.sector_lines(trends).first()[0] == "FINANCE,2016,40.00,10.25,105.13"
    assert reports.sector_tsv_lines(trends).first()[0] == (
        "FINANCE-2016\t40.00\t10.25\t105.13")


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
    st.integers(min_value=-10**6, max_value=10**6).map(lambda k: k / 8),
), min_size=1, max_size=40))
def test_reference_sql_formatter_agrees(spark, values):
    import duckdb

    from marketlens.plans.common import fixed2_sql

    con = duckdb.connect()
    want = [r[0] for r in con.execute(
        f"SELECT {fixed2_sql('x')} FROM unnest(?::DOUBLE[]) AS t(x)", [values]).fetchall()]
    got = [g or "" for g in _fixed(spark, values)]
    assert got == want


def test_large_values_keep_their_digits(spark):
    assert _fixed(spark, [1e15, -2.5e14, 123456789012345.67]) == [
        "1000000000000000.00", "-250000000000000.00", "123456789012345.67"]


def test_ties_round_away_from_zero_at_every_size(spark):
    values = [70368744177664.125, 10000000000000.125, -1000000000000000.125, 0.995, 2.0**62, 9.999]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(fixed2("x")).collect()] == [
        "70368744177664.13", "10000000000000.13", "-1000000000000000.13", "0.99",
        "4611686018427387904.00", "10.00"]
