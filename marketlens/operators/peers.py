"""The ticker whose monthly returns moved most closely with each ticker's own.

Which ticker is closest can't be told from any part of the returns, as every pair has its own common
months. All pairs are therefore compared, but never made as rows: tickers are packed into blocks of
bounded size, and one task gets all correlations of two blocks from a few matrix products and
returns the best peer of each of their tickers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.sinks import save_step

# Fewer common months don't make two tickers comparable.
LEAST_MONTHS = 24
BLOCK_TICKERS = 512


def _correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common months and correlations of all rows of ``a`` with all rows of ``b``; NaN is a month
    without a return. Tickers that aren't comparable get -inf."""
    has_a, has_b = ~np.isnan(a), ~np.isnan(b)
    # The correlation stays the same when each ticker's returns are shifted and scaled, and small
    # numbers around 0 keep the sums exact enough.
    a, b = (_scaled(x, has) for x, has in ((a, has_a), (b, has_b)))
    has_a, has_b = has_a.astype(float), has_b.astype(float)
    months = has_a @ has_b.T
    n = np.maximum(months, 1)
    sum_a, sum_b = a @ has_b.T, has_a @ b.T
    spread_a = (a * a) @ has_b.T - sum_a**2 / n
    spread_b = has_a @ (b * b).T - sum_b**2 / n
    together = a @ b.T - sum_a * sum_b / n
    varied = (spread_a > 1e-9 * n) & (spread_b > 1e-9 * n) & (months >= LEAST_MONTHS)
    with np.errstate(all="ignore"):
        found = together / np.sqrt(spread_a * spread_b)
    return months, np.where(varied, found, -np.inf)


def _scaled(returns: np.ndarray, has: np.ndarray) -> np.ndarray:
    n = np.maximum(has.sum(1, keepdims=True), 1)
    centered = np.where(has, returns - np.where(has, returns, 0).sum(1, keepdims=True) / n, 0)
    size = np.sqrt((centered**2).sum(1, keepdims=True) / n)
    return centered / np.where(size > 0, size, 1)


def closest_peers(returns: DataFrame) -> DataFrame:
    """Per ticker comparable with another one: peer, n_months (in common) and correlation.

    ``returns`` has distinct pairs of ticker and month (a whole number) with the return. Two tickers
    are comparable with LEAST_MONTHS common months over which neither's returns are all equal. Of
    equally close peers the lowest is taken.
    """
    first, last = returns.agg(F.min("month"), F.max("month")).first()
    series = save_step(returns.groupBy("ticker").agg(F.map_from_entries(F.collect_list(
        F.struct("month", "change"))).alias("changes")).where(F.size("changes") >= LEAST_MONTHS), "series")
    n_blocks = max(1, -(-series.count() // BLOCK_TICKERS))
    months = F.sequence(F.lit(first or 0), F.lit(last or 0))
    series = series.select("ticker", F.transform(months, lambda m: F.try_element_at("changes", m)).alias(
        "changes"), F.pmod(F.xxhash64("ticker"), F.lit(n_blocks)).alias("block"))
    # A block meets every block once: as the first of a pair with those from its own number on.
    other = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other")
    paired = series.select("*", other).select("ticker", "changes", "block", F.least(
        "block", "other").alias("a"), F.greatest("block", "other").alias("b"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ticker", ignore_index=True)
        values = np.array([np.array(c, float) for c in rows["changes"]]).reshape(len(rows), -1)
        left = np.flatnonzero(rows["block"] == rows["a"])
        right = np.flatnonzero(rows["block"] == rows["b"])
        months, found = _correlations(values[left], values[right])
        found[left[:, None] == right] = -np.inf
        names = rows["ticker"].to_numpy()
        best = []
        for mine, others, n, matrix in ((left, right, months, found), (right, left, months.T, found.T)):
            if matrix.size:
                at = matrix.argmax(1)
                every = np.arange(len(mine))
                best.append(pd.DataFrame({"ticker": names[mine], "peer": names[others[at]],
                                          "n_months": n[every, at].astype(np.int64),
                                          "correlation": matrix[every, at]}))
        result = pd.concat(best) if best else pd.DataFrame(
            columns=["ticker", "peer", "n_months", "correlation"])
        return result[result["correlation"] > -np.inf]

    schema = "ticker string, peer string, n_months long, correlation double"
    found = paired.groupBy("a", "b").applyInPandas(compare, schema)
    best = found.groupBy("ticker").agg(F.max("correlation").alias("correlation"))
    return found.join(best, ["ticker", "correlation"]).groupBy("ticker").agg(
        F.min(F.struct("peer", "n_months", "correlation")).alias("best")).select("ticker", "best.*")
