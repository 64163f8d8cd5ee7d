"""Validation of raw price files, one text line per row.

Layout: ``ticker,open,close,adj_close,low,high,volume,date``.  Each file starts
with a header, sometimes after a byte-order mark.  The parser is a chain of
built-in string expressions evaluated per line inside the scan's stage, so lines
are classified in one pass with no shuffle.

A line is *skipped* when blank or a header, *valid* when it has at least eight
fields, a non-empty ticker, a finite decimal close, an integral 64-bit volume and a
real ``yyyy-MM-dd`` date, and *rejected* otherwise with the first failed check as
its reason: short_line, bad_ticker, bad_close, bad_volume, bad_date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import trade_date

# A finite decimal number: 12, 12.50, .5, 1.2E3, with an optional sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integral volume: an optional minus sign and digits.
INTEGER_PATTERN = r"^-?[0-9]+$"

PRICE_FIELDS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date"]

REASONS = ["short_line", "bad_ticker", "bad_close", "bad_volume", "bad_date"]


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return.

    Prefix and suffix tests compare bytes, which is far cheaper per line than a
    regular-expression replace.
    """
    no_bom = F.when(line.startswith("\ufeff"), F.substring(line, F.lit(2), F.length(line))).otherwise(line)
    return F.when(
        no_bom.endswith("\r"), F.substring(no_bom, F.lit(1), F.length(no_bom) - 1)
    ).otherwise(no_bom)


def _unquote(t: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.when(quoted, F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t)


def parse_decimal(text: Column) -> Column:
    """A finite double from decimal text, else NULL.

    The cast is tried first and the format check runs only on text that cast,
    so junk is rejected by the cheap test; the check then refuses text the cast
    alone would accept but that is not a plain decimal number, such as
    ``Infinity``.
    """
    value = text.try_cast("double")
    ok = value.isNotNull() & (F.abs(value) < F.lit(float("inf"))) & text.rlike(DECIMAL_PATTERN)
    return F.when(ok, value)


def parse_integer(text: Column) -> Column:
    """A 64-bit integer from digit text, else NULL (also on overflow)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def classify_price_lines(lines: DataFrame) -> DataFrame:
    """Parse every raw line and label it.

    Columns: source, line_no, line, status (skipped, valid or rejected), reason
    (NULL unless rejected), then the eight typed price fields (NULL unless valid).

    The parse is a chain of projections, each materializing one step (cleaned
    line, split fields, trimmed fields, unquoted fields, typed values), so every
    intermediate is computed once per line and the chain runs in generated code
    inside the scan's stage.
    """
    n = len(PRICE_FIELDS)
    keep = ["source", "line_no", "line"]
    cleaned = lines.select(*keep, clean_line(F.col("line")).alias("_clean"))
    split = cleaned.select(
        *keep,
        F.col("_clean").rlike(r"^\s*$").alias("_blank"),
        F.split("_clean", ",", -1).alias("_parts"),
    )
    trimmed = split.select(
        *keep, "_blank", F.size("_parts").alias("_n"),
        *[F.trim(F.get(F.col("_parts"), i)).alias(f"_r{i}") for i in range(n)],
    )
    fields = trimmed.select(
        *keep, "_blank", "_n", *[_unquote(F.col(f"_r{i}")).alias(f"_t{i}") for i in range(n)],
    )
    t = [F.col(f"_t{i}") for i in range(n)]
    parsed = fields.select(
        *keep, "_blank", "_n",
        t[0].alias("_ticker"),
        parse_decimal(t[1]).alias("_open"),
        parse_decimal(t[2]).alias("_close"),
        parse_decimal(t[3]).alias("_adj_close"),
        parse_decimal(t[4]).alias("_low"),
        parse_decimal(t[5]).alias("_high"),
        parse_integer(t[6]).alias("_volume"),
        trade_date(t[7]).alias("_date"),
    )
    header = F.lower(F.col("_ticker")) == "ticker"
    reason = (
        F.when(F.col("_n") < 8, F.lit("short_line"))
        .when(F.col("_ticker") == "", F.lit("bad_ticker"))
        .when(F.col("_close").isNull(), F.lit("bad_close"))
        .when(F.col("_volume").isNull(), F.lit("bad_volume"))
        .when(F.col("_date").isNull(), F.lit("bad_date"))
    )
    labelled = parsed.select(
        "*",
        F.when(F.col("_blank") | header, F.lit("skipped")).otherwise(reason).alias("_check"),
    )
    status = (
        F.when(F.col("_check") == "skipped", F.lit("skipped"))
        .when(F.col("_check").isNull(), F.lit("valid"))
        .otherwise(F.lit("rejected"))
    )
    valid = F.col("_check").isNull()
    typed = [F.when(valid, F.col(f"_{name}")).alias(name) for name in PRICE_FIELDS]
    return labelled.select(
        *keep,
        status.alias("status"),
        F.when(F.col("_check") != "skipped", F.col("_check")).alias("reason"),
        *typed,
    )


def valid_price_rows(classified: DataFrame) -> DataFrame:
    """Typed price rows of the valid lines, keyed by source and line number.

    Apply it to a saved or persisted classification: on the lazy one, Spark
    pushes the status test below the parsing projections and inlines them.
    """
    return classified.where(F.col("status") == "valid").select(
        "source", "line_no", *PRICE_FIELDS
    )


def rejected_price_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines as stored, with the reason (on a saved or persisted
    classification, as for :func:`valid_price_rows`)."""
    return classified.where(F.col("status") == "rejected").select(
        "source", "line_no", "line", "reason"
    )


def validation_summary(classified: DataFrame) -> DataFrame:
    """Per source file: lines, skipped, valid and rejected counts."""
    def count_of(status: str) -> Column:
        return F.count(F.when(F.col("status") == status, F.lit(1)))

    return classified.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        count_of("skipped").alias("skipped"),
        count_of("valid").alias("valid"),
        count_of("rejected").alias("rejected"),
    )
