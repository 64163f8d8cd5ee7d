"""Every job with an exactly stated result agrees with its reference SQL, run by
DuckDB over the same tables."""

from __future__ import annotations

import pytest

from marketlens.plans import companies, daily, histories, ingest, prices, quality, screening, sectors
from tests.compare import assert_same, duckdb_rows

CASES = [
    (prices.stock_statistics, prices.STOCK_STATISTICS_SQL, True),
    (prices.top_movers, prices.TOP_MOVERS_SQL, True),
    (prices.ticker_year_statistics, prices.TICKER_YEAR_STATISTICS_SQL, False),
    (prices.annual_summary, prices.ANNUAL_SUMMARY_SQL, False),
    (prices.largest_annual_moves, prices.LARGEST_ANNUAL_MOVES_SQL, True),
    (prices.annual_volume_leaders, prices.ANNUAL_VOLUME_LEADERS_SQL, False),
    (prices.yearly_market_trends, prices.YEARLY_MARKET_TRENDS_SQL, False),
    (prices.ticker_boundary_rows, prices.TICKER_BOUNDARY_ROWS_SQL, False),
    (prices.ticker_year_boundary_rows, prices.TICKER_YEAR_BOUNDARY_ROWS_SQL, False),
    (prices.ticker_year_gaps, prices.TICKER_YEAR_GAPS_SQL, False),
    (prices.volume_spikes, prices.VOLUME_SPIKES_SQL, False),
    (prices.stock_statistics_report, prices.STOCK_STATISTICS_REPORT_SQL, True),
    (sectors.sector_trends_report, sectors.SECTOR_TRENDS_REPORT_SQL, False),
    (sectors.sector_trends_tsv, sectors.SECTOR_TRENDS_TSV_SQL, False),
    (companies.same_trend_report, companies.SAME_TREND_REPORT_SQL, False),
    (companies.same_trend_tsv, companies.SAME_TREND_TSV_SQL, False),
    (prices.stock_statistics_tsv, prices.STOCK_STATISTICS_TSV_SQL, True),
    (sectors.sector_trends, sectors.SECTOR_TRENDS_SQL, False),
    (sectors.sector_trends_last_base, sectors.SECTOR_TRENDS_LAST_BASE_SQL, False),
    (sectors.sector_trends_pooled_close, sectors.SECTOR_TRENDS_POOLED_CLOSE_SQL, False),
    (sectors.industry_trends, sectors.INDUSTRY_TRENDS_SQL, False),
    (sectors.ticker_year_sectors, sectors.TICKER_YEAR_SECTORS_SQL, False),
    (sectors.sector_trends_from_annual, sectors.SECTOR_TRENDS_SQL, False),
    (sectors.sector_top_movers, sectors.SECTOR_TOP_MOVERS_SQL, False),
    (sectors.sector_period_trends, sectors.SECTOR_PERIOD_TRENDS_SQL, False),
    (companies.same_trend_companies, companies.SAME_TREND_COMPANIES_SQL, False),
    (companies.same_trend_half_up, companies.SAME_TREND_HALF_UP_SQL, False),
    (companies.same_trend_all_years, companies.SAME_TREND_ALL_YEARS_SQL, False),
    (companies.same_trend_singletons, companies.SAME_TREND_SINGLETONS_SQL, False),
    (companies.same_trend_from_annual, companies.SAME_TREND_COMPANIES_SQL, False),
    (companies.company_year_changes, companies.COMPANY_YEAR_CHANGES_SQL, False),
    (companies.company_history, companies.COMPANY_HISTORY_SQL, False),
    (companies.company_latest_trend, companies.COMPANY_LATEST_TREND_SQL, False),
    (companies.company_trend_labels, companies.COMPANY_TREND_LABELS_SQL, False),
    (companies.trend_group_members, companies.TREND_GROUP_MEMBERS_SQL, False),
    (companies.trend_group_sizes, companies.TREND_GROUP_SIZES_SQL, False),
    (companies.multi_ticker_companies, companies.MULTI_TICKER_COMPANIES_SQL, False),
    (companies.company_run_breaks, companies.COMPANY_RUN_BREAKS_SQL, False),
    (sectors.sector_volume_share, sectors.SECTOR_VOLUME_SHARE_SQL, False),
    (sectors.exchange_trends, sectors.EXCHANGE_TRENDS_SQL, False),
    (sectors.industry_top_movers, sectors.INDUSTRY_TOP_MOVERS_SQL, False),
    (sectors.sector_breadth, sectors.SECTOR_BREADTH_SQL, False),
    (sectors.sector_rolling_trends, sectors.SECTOR_ROLLING_TRENDS_SQL, False),
    (daily.one_price_per_day, daily.ONE_PRICE_PER_DAY_SQL, False),
    (daily.monthly_price_bars, daily.MONTHLY_PRICE_BARS_SQL, False),
    (daily.ticker_risk_report, daily.TICKER_RISK_REPORT_SQL, False),
    (daily.sector_return_correlations, daily.SECTOR_RETURN_CORRELATIONS_SQL, False),
    (daily.ticker_peers, daily.TICKER_PEERS_SQL, False),
    (screening.ticker_fact_sheet, screening.TICKER_FACT_SHEET_SQL, False),
    (prices.stock_statistics_from_parts, prices.STOCK_STATISTICS_FROM_PARTS_SQL, True),
    (companies.nearest_trend_companies, companies.NEAREST_TREND_COMPANIES_SQL, False),
    (companies.shared_trend_spans, companies.SHARED_TREND_SPANS_SQL, False),
    (companies.company_identities, companies.COMPANY_IDENTITIES_SQL, False),
    (histories.trading_halts, histories.TRADING_HALTS_SQL, False),
    (histories.split_adjusted_prices, histories.SPLIT_ADJUSTED_PRICES_SQL, False),
    (histories.market_relative_changes, histories.MARKET_RELATIVE_CHANGES_SQL, False),
    (histories.sector_price_index, histories.SECTOR_PRICE_INDEX_SQL, False),
    (histories.annual_change_outliers, histories.ANNUAL_CHANGE_OUTLIERS_SQL, False),
    (quality.duplicate_price_days, quality.DUPLICATE_PRICE_DAYS_SQL, False),
    (quality.duplicate_listings, quality.DUPLICATE_LISTINGS_SQL, False),
    (quality.unlisted_tickers, quality.UNLISTED_TICKERS_SQL, False),
    (quality.listings_without_prices, quality.LISTINGS_WITHOUT_PRICES_SQL, False),
    (ingest.price_file_ingest, ingest.PRICE_FILE_INGEST_SQL, False),
    (ingest.price_quarantine, ingest.PRICE_QUARANTINE_SQL, False),
    (ingest.price_validation_summary, ingest.PRICE_VALIDATION_SUMMARY_SQL, False),
    (ingest.listing_file_ingest, ingest.LISTING_FILE_INGEST_SQL, False),
    (ingest.stock_statistics_from_files, ingest.STOCK_STATISTICS_FROM_FILES_SQL, True),
    (ingest.sector_trends_from_files, ingest.SECTOR_TRENDS_FROM_FILES_SQL, False),
    (ingest.same_trend_from_files, ingest.SAME_TREND_FROM_FILES_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql, ordered):
    data_dir = f"{data_root}/{scale}"
    assert_same(job(spark, data_dir).collect(), duckdb_rows(data_dir, sql), ordered)
