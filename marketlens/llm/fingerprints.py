"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint has 64 bits; texts that share most of their three-word shingles differ in
few of them. Every distinct fingerprint gets a table of its Hamming distances to many reference
fingerprints. By the triangle inequality, two fingerprints that differ in MAX_DISTANCE bits have
no two distances to one reference further apart than that, so most pairs are discarded by the
largest difference of their tables. The bits of the others are compared.

A pivot table alone would have to compare everything with everything. Pairs are therefore made
within groups of fingerprints that agree in half of their bits: cut into BANDS bands, two
fingerprints within MAX_DISTANCE agree in three bands or more. In a group, all are compared with its
smallest fingerprint first, and only those that this leaves in different components with one
another. Groups that are still large are split by half of the remaining bits, in the same way, so
that what is compared stays bounded however many near copies there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.batches import map_batches
from marketlens.llm.components import connected_components
from marketlens.llm.storage import RunFolder, corpus_table

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 3
# Two fingerprints within MAX_DISTANCE agree in half of the bands.
BANDS = 2 * MAX_DISTANCE
# Groups of more fingerprints are split.
LARGE_GROUP = 256
# Texts are worked on in pieces of about this many bytes.
PIECE_BYTES = 1 << 20

_LOWER_CASE = bytes(range(256)).lower()
_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


# Sixteen references that lie 32 bits apart: bit j of reference i is the parity of i & j.
REFERENCES = [_signed(sum(((i & j).bit_count() & 1) << j for j in range(64))) for i in range(0, 64, 4)]


def _shingle_hashes(text: bytes) -> Iterator[list[int]]:
    """The hashes of all shingles of a text in lower case, piece by piece."""
    words, end, several = [], 0, False
    while end < len(text):
        begin, blank = end, _BLANK.search(text, end + PIECE_BYTES)
        end = blank.start() if blank else len(text)
        words += text[begin:end].split()
        shingles = zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False)
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles]
        if hashes:
            several = True
            yield hashes
        words = words[1 - SHINGLE_WORDS:]
    if words and not several:
        yield [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)]


def fingerprint(text: str | None) -> int:
    """The SimHash of a text as a signed 64-bit number, 0 if it has no words.

    Words are runs without blanks, A-Z read as a-z. A bit is 1 if it is set in more than half of
    the shingles' hashes; a text with fewer words than a shingle is one shingle.
    """
    ones, total = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes((text or "").encode("utf-8", "replace").translate(_LOWER_CASE)):
        bits = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(bits, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def document_fingerprints(documents: DataFrame, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """The id and fingerprint of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py()) for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([batch.column(doc_id), pa.array(prints, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return map_batches(documents.select(doc_id, text), sign, f"doc_id {kind}, fingerprint long")


def finer_masks(mask: int) -> list[int]:
    """``mask`` with half of the other bits added, in all ways that leave out half of the bands."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    bands = [sum(1 << bit for bit in free[i::BANDS]) for i in range(BANDS)]
    return sorted({mask | sum(kept) for kept in combinations(bands, BANDS - MAX_DISTANCE)})


def _grouped(members: DataFrame, masks: list[int]) -> DataFrame:
    """Members (mask, fingerprint) entered under every finer mask, with the bits it covers."""
    finer = [(_signed(m), [_signed(f) for f in finer_masks(m)]) for m in masks]
    finer = members.sparkSession.createDataFrame(finer, "mask long, finer array<long>")
    entries = members.join(F.broadcast(finer), "mask").select(
        F.explode("finer").alias("mask"), "fingerprint").withColumn(
        "bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
    # Several masks can have the same finer one.
    return entries.distinct() if len(masks) > 1 else entries


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _with_distances(members: DataFrame) -> DataFrame:
    """Members with the table of their distances to the references."""
    return members.withColumn("distances", F.array(*(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(r))).cast("byte") for r in REFERENCES)))


def _links_between(members: DataFrame) -> DataFrame:
    """Links between the members of a group that are in different components."""
    members = _with_distances(members)
    apart = F.array_max(F.zip_with("x.distances", "y.distances", lambda a, b: F.abs(a - b)))
    return members.alias("x").join(members.alias("y"), (
        F.col("x.mask") == F.col("y.mask")) & (F.col("x.bits") == F.col("y.bits"))
        & (F.col("x.component") < F.col("y.component")) & (apart <= MAX_DISTANCE)
        & (_distance("x.fingerprint", "y.fingerprint") <= MAX_DISTANCE)).select(
        F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))


def fingerprint_groups(fingerprints: DataFrame, folder: RunFolder) -> DataFrame:
    """The components of distinct fingerprints within MAX_DISTANCE: node and component, for all
    that have a link."""
    group, masks, links = ["mask", "bits"], [0], []
    members = fingerprints.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    level = 0
    while True:
        entries = _grouped(members, masks)
        several = entries.groupBy(*group).agg(F.min("fingerprint").alias("first"),
                                              F.count("*").alias("n")).where("n > 1")
        members = folder.save(entries.join(several, group), f"members-{level}")
        to_first = members.where(_distance("first", "fingerprint").between(1, MAX_DISTANCE))
        links.append(to_first.select(F.col("first").alias("a"), F.col("fingerprint").alias("b")))
        components = connected_components(reduce(DataFrame.union, links), folder, f"groups-{level}")
        links = [components.select(F.col("node").alias("a"), F.col("component").alias("b"))]

        members = members.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint",
                               "left").withColumn("component", F.coalesce("component", "fingerprint"))
        mixed = members.groupBy(*group).agg(F.min("component").alias("low"), F.max("component").alias(
            "high")).where("low <> high").select(*group)
        members = folder.save(members.join(mixed, group, "left_semi"), f"mixed-{level}")
        links.append(_links_between(members.where(F.col("n") <= LARGE_GROUP)))
        members = members.where(F.col("n") > LARGE_GROUP).select("mask", "fingerprint")
        if members.isEmpty():
            return connected_components(reduce(DataFrame.union, links), folder, "groups")
        masks = sorted({f for mask in masks for f in finer_masks(mask)})
        level += 1


def fingerprint_duplicates(documents: DataFrame, folder: RunFolder, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """Group documents that a chain of fingerprints within MAX_DISTANCE bits connects.

    Returns per document: doc_id, fingerprint (16 hex digits) and component_id, the group's
    smallest doc_id. Null and blank texts have fingerprint zero and are linked like any other. A
    document whose id is null belongs to its group, but never names it.
    """
    signed = folder.save(document_fingerprints(documents, doc_id, text), "fingerprints")
    owners = folder.save(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "owners")
    groups = fingerprint_groups(owners, folder)
    owners = owners.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    owners = owners.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = owners.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = folder.save(owners.join(smallest, "component").select("fingerprint", "component_id"), "named")
    return signed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and group of every document."""
    return fingerprint_duplicates(corpus_table(spark, data_dir, "documents"),
                                  RunFolder(spark, "fingerprints"))
