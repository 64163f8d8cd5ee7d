"""Sharding by fixed virtual slots.

Every record hashes to one of a few thousand slots, for good. A small versioned map
says which shard holds each slot; it is laid out by the bytes in the slots, so shards
come out nearly equal, and rebalancing edits the map instead of rehashing records: only
slots that must move do.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import RunFolder, corpus_table

N_SLOTS, N_SHARDS = 8192, 24
# Bytes that a record needs beside its text.
RECORD_OVERHEAD = 8


def slot_of(*keys: Column, n_slots: int = N_SLOTS) -> Column:
    """The virtual slot of a record; nulls hash like any value."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_slots)).cast("int")


def assign_slots(slot_bytes: list[int], n_shards: int,
                 current: list[int] | None = None, tolerance: float = 0.01) -> list[int]:
    """The shard of each slot, so that all shards hold nearly the same bytes.

    Without ``current``, slots go to the least filled shard, largest first. With it, slots
    stay where they are, but for those of removed shards and those that leave shards more
    than ``tolerance`` over the mean.
    """
    mean = sum(slot_bytes) / n_shards
    shards = [-1] * len(slot_bytes)
    filled = [0] * n_shards
    # Small slots stay first: then a few large ones move, not many small ones.
    for slot in sorted(range(len(slot_bytes)), key=slot_bytes.__getitem__) if current else ():
        shard = current[slot]
        if shard < n_shards and filled[shard] + slot_bytes[slot] <= mean * (1 + tolerance):
            shards[slot] = shard
            filled[shard] += slot_bytes[slot]
    free = [(size, shard) for shard, size in enumerate(filled)]
    heapq.heapify(free)
    for slot in sorted((s for s, shard in enumerate(shards) if shard < 0),
                       key=lambda s: (-slot_bytes[s], s)):
        size, shard = free[0]
        shards[slot] = shard
        heapq.heapreplace(free, (size + slot_bytes[slot], shard))
    return shards


def save_slot_map(spark: SparkSession, shards: list[int], path: str, version: int) -> DataFrame:
    """Store a version of the slot-to-shard map; earlier versions stay."""
    rows = [(slot, shard) for slot, shard in enumerate(shards)]
    spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.parquet(
        f"{path}/version={version}")
    return load_slot_map(spark, path, version)


def load_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """A stored version of the slot-to-shard map."""
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def place_records(records: DataFrame, size: str, order: list[str], slot_map: DataFrame,
                  slot_rows: DataFrame) -> DataFrame:
    """Give every record its shard and its place in the shard, counted from 0.

    ``slot_rows`` (virtual_slot, rows) says how many records each slot has. A shard's
    slots lie one after the other, so places need a sort within slots only, never of a
    whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = slot_map.join(slot_rows, "virtual_slot").withColumn(
        "slot_start", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("rows")
    within = Window.partitionBy("virtual_slot").orderBy(*order, size)
    return (records.withColumn("place_in_slot", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), "virtual_slot")  # one row per slot, N_SLOTS at most
            .withColumn("slot", F.col("slot_start") + F.col("place_in_slot"))
            .drop("slot_start", "place_in_slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay all documents out in N_SHARDS shards of nearly equal bytes.

    Per document: size (bytes of the text and RECORD_OVERHEAD), text_crc32, the shard and
    the place in it (slot). Copies of a text count as documents of their own.
    """
    folder = RunFolder(spark, "shards")
    text = F.coalesce(F.col("text"), F.lit(""))
    records = folder.save(corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("virtual_slot", slot_of(F.col("doc_id"), F.col("text_crc32"))), "records")
    per_slot = records.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    slot_bytes = [0] * N_SLOTS
    for row in per_slot.collect():  # N_SLOTS rows at most
        slot_bytes[row.virtual_slot] = row.bytes
    slot_map = save_slot_map(spark, assign_slots(slot_bytes, N_SHARDS),
                             f"{folder.path}/slot_map", version=1)
    placed = place_records(records, "size", ["doc_id", "text_crc32"], slot_map,
                           per_slot.drop("bytes"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
