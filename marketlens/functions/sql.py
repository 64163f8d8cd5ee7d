"""SQL access: session functions and named tables for ``spark.sql``.

The trend label is registered as a SQL function whose body is a Spark SQL
expression, so calling it from SQL plans like any built-in: no Python worker is
involved.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TREND_LABEL_FUNCTION = "latest_trend_label"

# Arguments: years and unrounded changes, and optionally the number of entries per year,
# as parallel arrays in any order (read up to the shortest).  Without entry counts each
# element is one entry, so a year given twice has two.  Sorted newest first,
# the first position i whose next two years are i's year - 1 and - 2, with one
# entry in the middle year, gives the run; changes are truncated to whole
# percents.  The sorted history is bound to ``h`` by transforming a one-element
# array.
TREND_LABEL_BODY = """
CASE WHEN least(size(years), size(changes), if(entries IS NULL, size(years), size(entries))) < 3 THEN '{}' ELSE
coalesce(try_element_at(transform(
  array(sort_array(transform(
    sequence(0, least(size(years), size(changes), if(entries IS NULL, size(years), size(entries))) - 1),
    k -> named_struct('year', years[k], 'entries', coalesce(entries[k], 1), 'change', changes[k])),
    false)),
  h -> try_element_at(transform(
         filter(sequence(0, size(h) - 3),
                i -> h[i + 1].year = h[i].year - 1
                     AND h[i + 2].year = h[i].year - 2
                     AND h[i + 1].entries = 1),
         i -> concat('{',
                     h[i].year, ':', try_cast(h[i].change AS BIGINT), ',',
                     h[i + 1].year, ':', try_cast(h[i + 1].change AS BIGINT), ',',
                     h[i + 2].year, ':', try_cast(h[i + 2].change AS BIGINT), '}')),
       1)), 1), '{}')
END
"""


def register_trend_label(spark: SparkSession) -> str:
    """Register ``latest_trend_label(years, changes[, entries])`` for this session
    and return its name."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {TREND_LABEL_FUNCTION}("
        "years ARRAY<INT>, changes ARRAY<DOUBLE>, entries ARRAY<BIGINT> DEFAULT NULL) "
        f"RETURNS STRING RETURN ({TREND_LABEL_BODY})"
    )
    return TREND_LABEL_FUNCTION


def register_table(spark: SparkSession, name: str, path: str, source: str = "parquet",
                   **options: str) -> None:
    """Name existing files as an external table; dropping it keeps the files."""
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    spark.sql(f"DROP TABLE IF EXISTS {quoted}")
    spark.catalog.createTable(name, path=path, source=source, **options)
