"""Parsing of raw company files, one text line per row.

Layout: ``ticker,exchange,name,sector,industry`` after a header line.  A field may
be enclosed in double quotes, inside which commas are literal and ``\\"`` stands
for a quote.  Fields are cut with one regular expression per line
(``regexp_extract_all``), so parsing stays a JVM expression in the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.raw_prices import clean_line
from marketlens.sources.schemas import LISTING_COLUMNS

# One field per match: at the line start or after a comma, either a quoted field
# (quotes, then any characters other than an unescaped quote, then quotes) with
# optional surrounding spaces, or everything up to the next comma.  The possessive loop
# takes a field of any length without recursion.
FIELD_PATTERN = r'(?:^|,)(\s*"(?:[^"\\]|\\.)*+"\s*|[^,]*)'


def _field_value(t: Column) -> Column:
    """A trimmed raw field: quoted content is kept as written with its escaped
    quotes restored; an unquoted field is already free of surrounding spaces."""
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    inner = F.substring(t, F.lit(2), F.length(t) - 2)
    return F.when(quoted, F.replace(inner, F.lit('\\"'), F.lit('"'))).otherwise(t)


def parse_listing_lines(lines: DataFrame) -> DataFrame:
    """Company rows of the raw lines: source, line_no and the five fields.

    Blank lines, header lines (first field ``ticker`` in any case) and lines with
    an empty ticker are dropped; missing trailing fields are NULL; fields past the
    fifth are ignored; repeated lines are kept.  Each step is its own projection
    of plain expressions, so the parse runs in generated code.
    """
    n = len(LISTING_COLUMNS)
    keep = ["source", "line_no"]
    cleaned = lines.select(*keep, clean_line(F.col("line")).alias("_clean"))
    split = cleaned.select(
        *keep,
        F.col("_clean").rlike(r"^\s*$").alias("_blank"),
        F.regexp_extract_all("_clean", F.lit(FIELD_PATTERN), 1).alias("_parts"),
    )
    trimmed = split.select(
        *keep, "_blank",
        *[F.trim(F.get(F.col("_parts"), i)).alias(f"_r{i}") for i in range(n)],
    )
    # The first raw field alone decides header and empty-ticker lines (quoted or
    # not), so the filter refers to it once: Spark pushes the filter below these
    # projections by substituting their expressions.
    first = F.lower(F.col("_r0"))
    kept = trimmed.where(
        ~F.col("_blank") & ~first.isin("ticker", '"ticker"', "", '""')
    )
    return kept.select(
        *keep,
        *[_field_value(F.col(f"_r{i}")).alias(name)
          for i, name in enumerate(LISTING_COLUMNS)],
    )
