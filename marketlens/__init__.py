"""marketlens: daily stock price analytics on Apache Spark.

The library answers yearly and whole-period questions over a price history and a
company (ticker dimension) table: per-ticker statistics, sector trends and groups of
companies whose latest three years moved alike, plus the ingestion, validation,
reporting and streaming jobs around them.  Every job is a DataFrame plan built from
Spark's own functions, so Catalyst prunes, pushes down and plans the shuffles.
"""

from marketlens.config import DEFAULT_END, DEFAULT_START

__all__ = ["DEFAULT_START", "DEFAULT_END"]
