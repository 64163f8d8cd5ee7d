"""Published tables: readers never see half of a change; parts that aren't written stay."""

from __future__ import annotations

import os
import uuid

import pyarrow.parquet as pq
import pytest

from marketlens.plans import ingest
from marketlens.sources.published import PublishedTables
from tests.compare import assert_same, duckdb_rows


@pytest.fixture
def tables(spark, scratch):
    return PublishedTables(spark, os.path.join(scratch, f"published-{uuid.uuid4().hex}"))


def _rows(tables: PublishedTables, name: str = "t") -> list[tuple]:
    return sorted(tuple(r) for r in tables.read(name, "id long").collect())


def test_nothing_shows_before_it_is_published(spark, tables):
    assert _rows(tables) == [] and tables.batch() == -1
    first = tables.begin()
    first.write("t", spark.range(3))
    first.write("u", spark.range(1))
    assert _rows(tables) == []
    first.publish(batch=4)
    assert _rows(tables) == [(0,), (1,), (2,)] and tables.batch() == 4

    reading = tables.read("t", "id long")
    second = tables.begin()
    second.write("t", spark.range(7, 9))
    # A change that was written only in part, as by a job that stopped, is never seen.
    assert _rows(tables) == [(0,), (1,), (2,)]
    second.publish()
    assert _rows(tables) == [(7,), (8,)] and _rows(tables, "u") == [(0,)]
    assert reading.count() == 3  # who has begun to read goes on with the old table


def test_only_written_parts_change(spark, tables):
    numbered = spark.range(6).selectExpr("id", "cast(id % 3 as string) AS part")
    first = tables.begin()
    first.write("t", numbered, "part")
    first.publish()
    second = tables.begin()
    second.write("t", spark.sql("SELECT 10L AS id, '1' AS part"), "part")
    second.write("empty", spark.range(0).selectExpr("id", "'x' AS part"), "part")
    second.publish()
    assert _rows(tables) == [(0,), (2,), (3,), (5,), (10,)]
    assert [r.id for r in tables.read("t", "id long", ["1"]).collect()] == [10]
    assert _rows(tables, "empty") == []


def test_written_parts_are_known_without_another_scan(spark, tables):
    change, group = tables.begin(), uuid.uuid4().hex
    numbered = spark.range(6).selectExpr("id", "cast(id % 3 as string) AS part")
    spark.sparkContext.setJobGroup(group, "writing parts")
    change.write("t", numbered, "part")
    spark.sparkContext.setJobGroup("", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) == 1
    change.publish()
    assert _rows(tables) == [(n,) for n in range(6)]


def test_a_second_writer_of_the_same_change_fails(spark, tables, monkeypatch):
    first, second = tables.begin(), tables.begin()
    first.write("t", spark.range(1))
    second.write("t", spark.range(2))
    before = tables._manifest()
    first.publish()
    monkeypatch.setattr(tables, "_manifest", lambda: before)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        second.publish()
    monkeypatch.undo()
    assert _rows(tables) == [(0,)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_files_load_in_any_order_and_only_once(spark, data_root, scale, tables):
    data_dir = os.path.join(data_root, scale)
    lines = spark.read.parquet(os.path.join(data_dir, "quote_lines.parquet"))
    sources = sorted(set(pq.read_table(os.path.join(data_dir, "quote_lines.parquet"),
                                       columns=["source"])["source"].to_pylist()))
    for some in (sources[1:], sources[:1], sources):
        result = ingest.update_price_table(lines.where(lines.source.isin(some)), tables)
    assert_same(result.collect(), duckdb_rows(data_dir, ingest.PRICE_TABLE_UPDATE_SQL))
    quarantine = tables.read("quarantine", "source string, line_no long, line string, reason string")
    assert_same(quarantine.collect(), duckdb_rows(data_dir, ingest.PRICE_QUARANTINE_SQL))
    assert tables.read("files", "source string").count() == len(sources)
