"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's signature has SYMBOLS MinHash symbols. Two documents whose sets are 0.75 alike
differ in a quarter of them on average and, but for one pair in 50,000, in MAX_DISTANCE at
most. The signature is cut into CHUNKS chunks: with so few differences, some chunk has one
at most (pigeonhole). Each chunk is therefore entered under one key per allowed error, the
chunk without the symbol in error, and no pair under the distance is missed.

Pairs are never listed within a group of many copies. Equal sets are one node. Under each
key, all nodes are compared with one of them first. Where that leaves several components,
shingles that no other node has are counted: the node with the fewest is closest to what the
others were copied from and is compared next, and nodes with many can't be similar to any.
What two nodes can have in common is then bounded by what each shares with that node and what
it has beside it. Nodes of different components that this bound leaves open are compared with
one another. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.batches import map_batches
from marketlens.llm.components import connected_components
from marketlens.llm.storage import RunFolder, corpus_table
from marketlens.llm.words import NOT_BLANK, find_words, mix, slices, text_buffers

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
SYMBOLS, CHUNKS = 64, 16
# Differing symbols up to which one of the chunks has one error at most.
MAX_DISTANCE = 2 * CHUNKS - 1
# Bits of each symbol that distances are counted on, one 64-bit number per bit.
PLANES = ("bits0", "bits1", "bits2", "bits3")

_SEEDS = np.random.default_rng(64).integers(1, 1 << 32, (2, SYMBOLS), dtype=np.uint32) | 1


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words than a
    shingle is one shingle, and a text without words has none."""
    words = find_words(*text_buffers(column), NOT_BLANK)
    hashes = words.hashes(True)
    begin, windows = words.windows(hashes, SHINGLE_WORDS)
    first = np.searchsorted(begin, words.first)
    sets = [np.unique(windows[a:b]) for a, b in zip(first, first[1:], strict=False)]
    for text in np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS)):
        a, b = words.first[text], words.first[text + 1]
        powers = np.arange(1, b - a + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        sets[text] = mix(np.sum(mix(hashes[a:b] + powers), keepdims=True) + np.uint64(b - a))
    return sets


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit id of each set, the same for equal sets."""
    return mix(np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets],
                        np.uint64)).view(np.int64)


def _symbols(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash symbols of sets that aren't empty, one row each."""
    values = np.concatenate(sets)
    low, high = values.astype(np.uint32), (values >> np.uint64(32)).astype(np.uint32)
    first = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(low * a + high * b, first)
                     for a, b in _SEEDS.T], 1).astype(np.uint64)


def _keys(symbols: np.ndarray) -> np.ndarray:
    """For each chunk and each of its symbols, a hash of the chunk's other symbols."""
    place = np.arange(1, SYMBOLS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = mix(symbols + place).reshape(len(symbols), CHUNKS, -1)
    others = mixed.sum(axis=2, keepdims=True, dtype=np.uint64) - mixed
    return mix(others.reshape(symbols.shape) + place)


def signatures(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per document its set's id and size, and the signature as bit planes and join keys."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                sets = shingle_sets(part.column(text))
                full = np.array([len(s) > 0 for s in sets])
                planes = np.zeros((len(sets), len(PLANES)), np.uint64)
                keys = np.zeros((0, SYMBOLS), np.uint64)
                if full.any():
                    symbols = _symbols([s for s in sets if len(s)])
                    keys = _keys(symbols)
                    places = np.arange(SYMBOLS, dtype=np.uint64)
                    for i in range(len(PLANES)):
                        bits = (symbols >> np.uint64(i)) & np.uint64(1)
                        planes[full, i] = (bits << places).sum(axis=1, dtype=np.uint64)
                ends = np.concatenate([[0], np.cumsum(full * SYMBOLS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(doc_id), pa.array(set_ids(sets)),
                     pa.array([len(s) for s in sets], pa.int64()),
                     *(pa.array(plane.view(np.int64)) for plane in planes.T.copy()),
                     pa.ListArray.from_arrays(ends, keys.ravel().view(np.int64))],
                    names=["doc_id", "set_id", "n_shingles", *PLANES, "keys"])

    kind = documents.schema[doc_id].dataType.simpleString()
    planes = ", ".join(f"{plane} long" for plane in PLANES)
    return map_batches(documents.select(doc_id, text), sign, f"doc_id {kind}, set_id long, "
                       f"n_shingles long, {planes}, keys array<long>")


def _may_be_similar(a: str, b: str) -> Column:
    """Whether sizes and signatures allow the similarity.

    Both sets are cut in two by a third set: ``n_inside`` shingles are in it, and ``n_beside``
    are not, but in some other set. Only shingles of the same part can be common to both.
    """
    differ = F.lit(0).cast("long")
    for plane in PLANES:
        differ = differ.bitwiseOR(F.col(f"{a}.{plane}").bitwiseXOR(F.col(f"{b}.{plane}")))
    shared = (F.least(f"{a}.n_inside", f"{b}.n_inside")
              + F.least(f"{a}.n_beside", f"{b}.n_beside"))
    union = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles") - shared
    return (F.bit_count(differ) <= MAX_DISTANCE) & (100 * shared >= SIMILAR_PERCENT * union)


def _own_shingles(texts: DataFrame) -> DataFrame:
    """Per set id, how many of its shingles no other of these sets has."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"))
                owners = np.repeat(part.column("set_id").to_numpy(), [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owners), pa.array(np.concatenate(sets).view(np.int64))],
                    names=["set_id", "shingle"])

    return (map_batches(texts, explode, "set_id long, shingle long").groupBy("shingle")
            .agg(F.min("set_id").alias("set_id"), F.count("*").alias("n")).where("n = 1")
            .groupBy("set_id").agg(F.count("*").alias("n_own")))


def _compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """For pairs (a, b) of set ids, how many shingles the full sets share (n_shared) and
    whether they are similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                left, right = (shingle_sets(part.column(c)) for c in ("text_a", "text_b"))
                both = np.array([len(np.intersect1d(x, y, assume_unique=True))
                                 for x, y in zip(left, right, strict=True)], np.int64)
                sizes = np.array([len(x) + len(y) for x, y in zip(left, right, strict=True)])
                similar = 100 * both >= SIMILAR_PERCENT * (sizes - both)
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("b"), pa.array(both), pa.array(similar)],
                    names=["a", "b", "n_shared", "similar"])

    side = lambda x: texts.select(F.col("set_id").alias(x), F.col("text").alias(f"text_{x}"))
    return map_batches(pairs.join(side("a"), "a").join(side("b"), "b"), compare,
                       "a long, b long, n_shared long, similar boolean")


def near_duplicate_groups(documents: DataFrame, folder: RunFolder, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Group documents that a chain of near-duplicate links connects.

    Words are runs without blanks, A-Z read as a-z; a document's set has its distinct
    SHINGLE_WORDS-word shingles. Returns per document: doc_id, n_shingles, component_id (the
    group's smallest doc_id) and kept (the document is that one). A null or empty text has
    no shingles and is a group of its own; so is a document whose id is null.
    """
    signed = folder.save(signatures(documents, doc_id, text), "signatures")
    ids = signed.select("doc_id", "set_id", "n_shingles")
    nodes = signed.where("n_shingles > 0 and doc_id is not null").drop("keys")
    # Equal sets have equal signatures, so any document stands for its set.
    owners = nodes.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    nodes = folder.save(signed.join(owners, ["set_id", "doc_id"], "left_semi")
                        .dropDuplicates(["set_id", "doc_id"]), "nodes")
    entries = nodes.select("set_id", F.explode("keys").alias("key"))
    plain = nodes.drop("keys", "doc_id")

    shared = folder.save(
        entries.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"),
                                   F.count("*").alias("n")).where("n > 1"), "shared")
    crowded = folder.save(entries.join(shared.where("n > 2").select("key", "a"), "key"), "crowded")

    # Only sets with a key in common are ever compared. Their texts are taken out of the documents
    # once, as that shuffles every text.
    met = shared.select(F.explode(F.array("a", "b")).alias("set_id")).union(crowded.select("set_id"))
    wanted = nodes.join(met.distinct(), "set_id", "left_semi").select("doc_id", "set_id")
    texts = folder.save(
        documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(
            wanted, "doc_id").select("set_id", "text"), "texts")

    def texts_of(set_ids: DataFrame) -> DataFrame:
        return texts.join(set_ids.distinct(), "set_id", "left_semi")

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        pairs = folder.save(pairs, f"{name}-pairs")
        compared_texts = texts_of(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")))
        return folder.save(_compare(pairs, compared_texts), f"{name}-compared")

    def similar(pairs: DataFrame) -> DataFrame:
        return pairs.where("similar").select("a", "b")

    def apart(members: DataFrame, groups: DataFrame) -> DataFrame:
        """The members of keys under which there are several components."""
        members = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        members = members.withColumn("component", F.coalesce("component", "set_id"))
        mixed = members.groupBy("key").agg(F.min("component").alias("low"),
                                           F.max("component").alias("high")).where("low <> high")
        return members.join(mixed.select("key"), "key", "left_semi")

    whole = plain.withColumn("n_inside", F.col("n_shingles")).withColumn(
        "n_beside", F.lit(0).cast("long"))
    first = shared.select("a", "b").union(crowded.select("a", F.col("set_id").alias("b")))
    links = similar(compared(
        first.where("a <> b").distinct()
        .join(whole.alias("x"), F.col("a") == F.col("x.set_id"))
        .join(whole.alias("y"), F.col("b") == F.col("y.set_id"))
        .where(_may_be_similar("x", "y")).select("a", "b"), "first"))
    groups = connected_components(links, folder, "first-groups")

    members = folder.save(apart(crowded.select("key", "set_id"), groups).drop("component"),
                          "members")
    own = folder.save(_own_shingles(texts_of(members.select("set_id"))), "own-shingles")
    members = members.join(own, "set_id", "left").fillna(0, ["n_own"])
    central = members.groupBy("key").agg(F.min(F.struct("n_own", "set_id")).alias("least"))
    members = folder.save(members.join(central, "key").select(
        "key", "set_id", "n_own", F.col("least.set_id").alias("center")), "centered")
    to_center = compared(members.where("center <> set_id").select(
        F.col("center").alias("a"), F.col("set_id").alias("b")).distinct(), "second")
    links = links.union(similar(to_center))
    groups = connected_components(links, folder, "second-groups")

    # The center is compared with all others already. A set with too many shingles of its own
    # has no links. A pair with several keys in common is made under the smallest of them only.
    members = folder.save(
        apart(members, groups)
        .join(to_center.select(F.col("a").alias("center"), F.col("b").alias("set_id"),
                               F.col("n_shared").alias("n_inside")), ["center", "set_id"])
        .join(plain, "set_id")
        .withColumn("n_beside", F.col("n_shingles") - F.col("n_inside") - F.col("n_own"))
        .where(100 * (F.col("n_inside") + F.col("n_beside"))
               >= SIMILAR_PERCENT * F.col("n_shingles")), "last-members")
    members = members.join(members.groupBy("set_id").agg(F.collect_set("key").alias("keys")),
                           "set_id")  # SYMBOLS keys at most
    in_common = F.array_intersect(F.col("x.keys"), F.col("y.keys"))
    across = members.alias("x").join(members.alias("y"), (
        F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component"))
        & _may_be_similar("x", "y") & (F.array_min(in_common) == F.col("x.key")))
    links = links.union(similar(compared(across.select(
        F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")), "last")))
    folder.drop("texts")
    groups = connected_components(links, folder, "groups")

    grouped = ids.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = grouped.where("n_shingles > 0").groupBy("component").agg(
        F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("smallest"))
        .otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents"),
                                 RunFolder(spark, "near-duplicates"))


def drop_near_duplicates(documents: DataFrame, folder: RunFolder, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Rows without an id stay. Rows that share an id are one document and stay or go together.
    """
    groups = near_duplicate_groups(documents, folder, doc_id, text)
    gone = folder.save(groups.where("not kept").select(F.col("doc_id").alias(doc_id)).distinct(),
                       "dropped")
    return documents.join(gone, doc_id, "left_anti").select(*documents.columns)
