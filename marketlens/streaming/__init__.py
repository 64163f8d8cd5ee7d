"""Structured Streaming jobs: raw price ingestion and continuously maintained
ticker, ticker-year and sector-year results."""
