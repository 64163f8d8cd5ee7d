"""Streaming versions of the ingestion, statistics, ticker-year and sector jobs.

Sources are Spark's file stream source over a landing location: every Parquet
file that appears there is read once, in any order and batching.  Progress and
aggregation state live in a checkpoint folder under the shared output folder, so
a stopped job resumes from its last committed batch, losing and repeating no
input.

The aggregating jobs keep their per-ticker or per-ticker-year partial aggregates
in Spark's state store.  Late rows for an old year simply update that year's
state.  The state holds one row per ticker (or ticker-year), never the price
rows.  Result tables are published batch by batch: readers see the complete
table from before or after a batch, and a batch replayed after a failure
publishes the same rows again.  The ticker-year summary rewrites only the years
that a batch touches.

Settled days need every version of a day, however late its rows come, so no state could
ever expire.  Their versions are kept in a published table instead, by month, beside the
days chosen from them; a batch merges its rows into the months it touches.

Each run processes every file that landed since the last committed batch
(``availableNow``) and returns the maintained table; scheduling the job, for
example every few minutes, keeps the results current, and each run resumes from
the checkpoint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from marketlens.operators import summaries
from marketlens.operators.cleaning import drop_invalid_prices, usable_prices
from marketlens.plans.daily import choose_versions, count_versions, settle_days
from marketlens.plans.prices import STATISTICS_COLUMNS
from marketlens.plans.sectors import TREND_COLUMNS, trends_frame
from marketlens.sources import raw_prices, schemas
from marketlens.sources.published import PublishedTables
from marketlens.sources.sinks import output_path, save_step
from marketlens.sources.tables import load_listings

BATCH_COLUMN = "batch"

# Version of the folder layout under a job's location (progress, state and
# output).  A change of output layout or of the aggregation state takes a new
# version, so a checkpoint never resumes into output or state of another shape.
LAYOUT_VERSION = 3


def landing(data_dir: str, name: str) -> str:
    """Where files of table ``name`` land: the Parquet file of that name under
    ``data_dir``, or the folder of that name with any number of files.

    A stream's source is a folder or a pattern, never a file; this pattern fits the one name.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _location(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """A per-job, per-source folder under the output folder, so two sources never
    share progress or state."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return output_path(spark, "streams", f"{job}-v{LAYOUT_VERSION}-{tag}", *parts)


def _read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The job output at ``path``; an empty table of ``schema`` when no batch has
    written any yet (no input has landed)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def price_stream(spark: SparkSession, source: str) -> DataFrame:
    """Typed price rows as they land."""
    return spark.readStream.schema(schemas.PRICES).parquet(source)


def line_stream(spark: SparkSession, source: str) -> DataFrame:
    """Raw text lines (source, line_no, line) as they land."""
    return spark.readStream.schema(schemas.RAW_LINES).parquet(source)


def _run(stream: DataFrame, job: str, source: str, mode: str,
         batch_writer) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(batch_writer)
        .option("checkpointLocation", _location(stream.sparkSession, job, source,
                                                "checkpoint"))
        .queryName(f"{job}-{hashlib.sha1(source.encode()).hexdigest()[:8]}")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def price_ingest_stream(spark: SparkSession, data_dir: str,
                        source: str | None = None) -> DataFrame:
    """Validate and type raw price lines as they land.

    Each batch parses its lines once and writes them, partitioned by status, to
    one folder per batch (``batch=<id>``), which a replay of the batch
    overwrites: the ``valid`` partitions form the typed price table and the
    ``rejected`` ones the quarantine, with the reason.  Returns the typed price
    rows.
    """
    source = source or landing(data_dir, "quote_lines")
    checked_dir = _location(spark, "price_ingest_stream", source, "checked")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = raw_prices.classify_price_lines(batch)
        rejected = F.col("status") == "rejected"
        checked = classified.select(
            "source", "line_no", F.when(rejected, F.col("line")).alias("line"),
            "reason", *raw_prices.PRICE_FIELDS, "status",
        )
        checked.write.mode("overwrite").partitionBy("status").parquet(
            f"{checked_dir}/{BATCH_COLUMN}={batch_id}")

    _run(line_stream(spark, source), "price_ingest_stream", source, "append",
         write_batch)
    return _checked_lines(spark, checked_dir, "valid").select(
        "source", "line_no", *raw_prices.PRICE_FIELDS)


CHECKED_SCHEMA = StructType(
    schemas.RAW_LINES.fields
    + [StructField("reason", StringType())]
    + schemas.PRICES.fields
    + [StructField("status", StringType()), StructField(BATCH_COLUMN, IntegerType())]
)


def _checked_lines(spark: SparkSession, checked_dir: str, status: str) -> DataFrame:
    checked = _read_output(spark, checked_dir, CHECKED_SCHEMA)
    return checked.where(F.col("status") == status)


def ingested_quarantine(spark: SparkSession, data_dir: str,
                        source: str | None = None) -> DataFrame:
    """The rejected lines collected so far by :func:`price_ingest_stream`."""
    source = source or landing(data_dir, "quote_lines")
    checked_dir = _location(spark, "price_ingest_stream", source, "checked")
    return _checked_lines(spark, checked_dir, "rejected").select(
        "source", "line_no", "line", "reason")


def _published(spark: SparkSession, job: str, source: str) -> PublishedTables:
    return PublishedTables(spark, _location(spark, job, source, "published"))


def _maintained(job: str, source: str, aggregate: DataFrame,
                finish: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataFrame:
    """Run a complete-mode aggregation whose every batch output, passed through
    ``finish``, replaces the job's result table; return that table."""
    spark = aggregate.sparkSession
    tables = _published(spark, job, source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publication = tables.begin()
        publication.write("result", finish(batch))
        publication.publish(batch_id)

    _run(aggregate, job, source, "complete", write_batch)
    return tables.read("result", finish(spark.createDataFrame([], aggregate.schema)).schema)


def stock_statistics_stream(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Keep the per-ticker period statistics current as price rows land."""
    source = source or landing(data_dir, "quotes")
    stats = summaries.ticker_period_summary(usable_prices(price_stream(spark, source)))
    return _maintained("stock_statistics_stream", source, stats.select(*STATISTICS_COLUMNS))


def annual_summary_stream(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Maintain the ticker-year summary as price rows land; a batch rewrites the years that
    its rows belong to."""
    source = source or landing(data_dir, "quotes")
    summary = summaries.ticker_year_summary(usable_prices(price_stream(spark, source)))
    summary = summary.select(*summaries.ANNUAL_SUMMARY_COLUMNS)
    tables = _published(spark, "annual_summary_stream", source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = save_step(batch, "changed-ticker-years")
        years = [str(year) for year, in changed.select("year").distinct().collect()]
        kept = tables.read("summary", summary.schema, years).join(
            changed, ["ticker", "year"], "left_anti")
        publication = tables.begin()
        publication.write("summary", kept.unionByName(changed).withColumn(
            "part", F.col("year").cast("string")), "part")
        publication.publish(batch_id)

    _run(summary, "annual_summary_stream", source, "update", write_batch)
    return tables.read("summary", summary.schema)


def sector_trends_stream(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Keep the sector-year trends current as price rows land, with the company
    table read whole.

    The state holds the ticker-year aggregates; each batch joins their complete
    current values to the company table and averages per sector and year.
    """
    source = source or landing(data_dir, "quotes")
    listings = load_listings(spark, data_dir)
    summary = summaries.ticker_year_summary(usable_prices(price_stream(spark, source)))
    columns = ["ticker", "year", "annual_volume", "pct_change", "mean_close"]

    def finish(batch: DataFrame) -> DataFrame:
        return trends_frame(batch, listings).select(*TREND_COLUMNS)

    return _maintained("sector_trends_stream", source, summary.select(*columns), finish)


def one_price_per_day_stream(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Keep the settled prices, one row per ticker and day, current while re-sent and restated
    rows land.

    A day's winner may change when later copies outnumber it. Versions, days and the batch's
    number are published together, so a replayed batch isn't counted twice. The months that a
    batch touches are noted while its rows are saved, so no scan looks for them.
    """
    source = source or landing(data_dir, "quotes")
    prices = drop_invalid_prices(price_stream(spark, source))
    empty = spark.createDataFrame([], prices.schema)
    versions_schema, days_schema = count_versions(empty).schema, settle_days(empty).schema
    tables = _published(spark, "one_price_per_day_stream", source)
    month = F.date_format("date", "yyyy-MM")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.batch():
            return
        landed = Observation()
        new = save_step(batch.observe(landed, F.collect_set(month).alias("months")), "new-prices")
        known = tables.read("versions", versions_schema, landed.get["months"])
        publication = tables.begin()
        versions = publication.write("versions", count_versions(new, known).withColumn(
            "part", month), "part")
        publication.write("days", choose_versions(versions).withColumn("part", month), "part")
        publication.publish(batch_id)

    _run(prices, "one_price_per_day_stream", source, "append", write_batch)
    return tables.read("days", days_schema)
