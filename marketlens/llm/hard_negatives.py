"""Hard negatives for contrastive training, from blocks of vectors with zone maps.

An anchor's positives are the closest vectors of its label. Its hard negatives for a positive are
the closest vectors of other labels within a window below the positive's score: close enough to
teach something, but not so close that the label is doubtful. Scores are inner products of integer
vectors, so they are exact.

Candidates are stored in the order of their label and of a Hilbert curve through the dimensions
that vary most, cut into sections (files) and blocks (rows behind one another). A block's zone map
holds the least and greatest value of each dimension. By interval arithmetic it bounds the scores
that an anchor can have in the block, and thus tells which blocks the anchor's windows must read:
sections without such a block are not read, and blocks are compared with those anchors only that
need them.

Anchors pass in groups of bounded size, each of which goes once through the sections it needs.
Candidates are never shuffled after they are stored. Per task, only the best few rows of each
anchor leave.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.batches import map_batches
from marketlens.llm.hilbert import hilbert_positions
from marketlens.llm.storage import RunFolder
from marketlens.llm.vectors import integer_vector, is_finite_vector, stacked

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative's score in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
BLOCK_ROWS, SECTION_ROWS = 1024, 1 << 20
# Anchors that are sent to all tasks at once.
ANCHORS_AT_ONCE = 1 << 14
# The curve runs through so many dimensions, with so many bits each.
CURVE_DIMENSIONS, CURVE_BITS = 9, 7

_HIGHEST = 1 << 62
# Anchors that are compared with a block at a time.
_TILE = 256


@dataclass
class Anchors:
    """Anchors and, for each, windows of scores to search: slot by slot, the ``limit`` best
    candidates from ``low`` to ``high``, either of the anchor's label or of all others."""

    rows: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    limit: int

    def __post_init__(self):
        self.above = np.maximum(self.vectors, 0).astype(np.float64)
        self.below = np.minimum(self.vectors, 0).astype(np.float64)

    def needed(self, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The anchors with a window that the zone map of these rows doesn't rule out; ``low``
        may have risen above that of the windows."""
        floor, ceiling = vectors.min(0).astype(np.float64), vectors.max(0).astype(np.float64)
        most = self.above @ ceiling + self.below @ floor
        least = self.above @ floor + self.below @ ceiling
        # Sums of products are rounded beyond 53 bits.
        room = 1 + 1e-12 * np.maximum(np.abs(most), np.abs(least))
        may = ((low <= (most + room)[:, None]) & (self.high >= (least - room)[:, None])).any(1)
        if self.same_label:
            return np.flatnonzero(may & (self.labels >= labels.min()) & (self.labels <= labels.max()))
        return np.flatnonzero(may & ((self.labels != labels.min()) | (labels.min() != labels.max())))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _blocks(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The blocks of a batch: row numbers, ids, labels and vectors."""
    columns = [batch.column(c).to_numpy() for c in ("row", "id", "label")]
    vectors = stacked(batch.column("vector"), width)
    for begin in range(0, len(vectors), BLOCK_ROWS):
        part = slice(begin, begin + BLOCK_ROWS)
        yield *(c[part] for c in columns), vectors[part]


class _Best:
    """The best candidates so far in every window of every anchor."""

    def __init__(self, anchors: Anchors):
        self.anchors, self.slots = anchors, anchors.low.shape[1]
        self.low = anchors.low.copy()
        self.kept = np.zeros((4, 0), np.int64)  # window, score, id, row
        self.new: list[np.ndarray] = []
        self.waiting = 0

    def add(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray,
            vectors: np.ndarray) -> None:
        anchors = self.anchors
        needed = anchors.needed(labels, vectors, self.low)
        for begin in range(0, len(needed), _TILE):
            some = needed[begin:begin + _TILE]
            scores = _products(anchors.vectors[some], vectors)
            fits = (anchors.labels[some, None] == labels) == anchors.same_label
            fits &= anchors.rows[some, None] != rows
            for slot in range(self.slots):
                a, b = np.nonzero(fits & (scores >= self.low[some, slot, None])
                                  & (scores <= anchors.high[some, slot, None]))
                self.new.append(np.stack([some[a] * self.slots + slot, scores[a, b], ids[b], rows[b]]))
                self.waiting += len(a)
            if self.waiting > 1 << 18:
                self.shrink()

    def shrink(self) -> None:
        """Keep the best of each window; full windows rise to their last score."""
        found = np.concatenate([self.kept, *self.new], axis=1)
        self.new, self.waiting = [], 0
        found = found[:, np.lexsort((found[3], found[2], -found[1], found[0]))]
        first = np.searchsorted(found[0], found[0])
        place = np.arange(found.shape[1]) - first
        last = found[:, place == self.anchors.limit - 1]
        self.low.reshape(-1)[last[0]] = last[1]
        self.kept = found[:, place < self.anchors.limit]


@dataclass
class Candidates:
    """Stored candidates and the zone maps of their blocks."""

    vectors: DataFrame
    zones: DataFrame
    width: int

    def best(self, anchors: Anchors) -> DataFrame:
        """Per anchor (its place) and slot the best candidates, with their score and rank."""
        width = self.width

        def reading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ends = [stacked(batch.column(c), width) for c in ("low", "high")]
                labels = [batch.column(c).to_numpy() for c in ("first_label", "last_label")]
                need = [len(anchors.needed(of_block, zone, anchors.low)) > 0 for of_block, zone in
                        zip(np.stack(labels, 1), np.stack(ends, 1), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("section").filter(pa.array(need, pa.bool_()))], names=["section"])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = _Best(anchors)
            for batch in batches:
                for block in _blocks(batch, width):
                    best.add(*block)
            best.shrink()
            window, score, ids, rows = best.kept
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (window // best.slots, window % best.slots, score, ids, rows)],
                names=["anchor", "slot", "score", "id", "row"])

        sections = map_batches(self.zones, reading, "section int").distinct().collect()
        found = map_batches(self.vectors.where(F.col("section").isin([s for s, in sections])), search,
                            "anchor long, slot long, score long, id long, row long")
        best_first = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id", "row")
        return found.withColumn("rank", F.row_number().over(best_first)).where(
            F.col("rank") <= anchors.limit)


def _curve(points: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The dimensions that vary most, and the least and greatest value of each."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = stacked(batch.column("vector"), width).astype(np.float64)
            parts = np.stack([np.full(width, len(v)), v.sum(0), (v * v).sum(0), v.min(0), v.max(0)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), *map(pa.array, parts)],
                                             names=["dimension", "n", "sum", "squares", "low", "high"])

    measured = map_batches(points, measure, "dimension long, n double, sum double, squares double, "
                           "low double, high double").groupBy("dimension").agg(
        (F.sum("squares") / F.sum("n") - F.pow(F.sum("sum") / F.sum("n"), 2)).alias("variance"),
        F.min("low"), F.max("high")).orderBy(F.desc("variance"), "dimension")
    rows = np.array(measured.limit(CURVE_DIMENSIONS).collect(), np.float64).reshape(-1, 4)
    return rows[:, 0].astype(int), rows[:, 2], rows[:, 3]


def store_candidates(vectors: DataFrame, folder: RunFolder) -> Candidates:
    """Store vectors (id, label, vector, anchor) in the order of label and Hilbert curve."""
    points = folder.save(vectors.withColumn("row", F.monotonically_increasing_id()), "points")
    n_rows, width = points.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    # Shorter vectors end in zeros.
    missing = F.greatest(F.lit(width) - F.size("vector"), F.lit(0))
    points = points.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), missing)))
    dimensions, low, high = _curve(points, width)
    cells = (1 << CURVE_BITS) - 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = stacked(batch.column("vector"), width)[:, dimensions]
            inside = ((v - low) / np.maximum(high - low, 1) * cells).astype(np.int64)
            positions = hilbert_positions(inside, CURVE_BITS) if len(dimensions) else np.zeros(
                len(v), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(positions)],
                                             names=[*batch.schema.names, "position"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            zones = [(s, x.min(), x.max(), v.min(0), v.max(0)) for s, (_, _, x, v) in zip(
                batch.column("section").to_numpy()[::BLOCK_ROWS], _blocks(batch, width), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column) for column in zip(*zones, strict=True)], names=names)

    order = ["label", "position", "row"]
    sections = max(int(folder.spark.conf.get("spark.sql.shuffle.partitions")),
                   -(-n_rows // SECTION_ROWS))
    stored = folder.save(
        map_batches(points, place, "id long, label long, vector array<int>, anchor boolean, "
                    "row long, position long").repartitionByRange(sections, *order)
        .sortWithinPartitions(*order).withColumn("section", F.spark_partition_id()), "candidates")
    folder.drop("points")
    names = ["section", "first_label", "last_label", "low", "high"]
    zones = folder.save(map_batches(stored, summarise, "section int, first_label long, "
                                    "last_label long, low array<long>, high array<long>"), "zones")
    return Candidates(stored, zones, width)


def _anchor_groups(candidates: Candidates, folder: RunFolder) -> Iterator[pa.Table]:
    """The anchors in groups of about ANCHORS_AT_ONCE that lie close together."""
    anchors = candidates.vectors.where("anchor").select("row", "id", "label", "position", "vector")
    groups = -(-anchors.count() // ANCHORS_AT_ONCE)
    if groups:
        anchors = folder.save(anchors.repartitionByRange(groups, "label", "position", "row")
                              .withColumn("group", F.spark_partition_id()), "anchors")
    for group in range(groups):
        yield anchors.where(F.col("group") == group).toArrow()


def mine_hard_negatives(vectors: DataFrame, folder: RunFolder, anchor: Column,
                        vec_id: str = "vec_id", vector: str = "embedding",
                        label: str = "label") -> DataFrame:
    """Hard negatives of the vectors for which ``anchor`` holds, one row each.

    Components are taken as floor(SCALE * x). An anchor's positives are the POSITIVES other rows of
    its label with the highest scores. For each, the negatives are the NEGATIVES rows of other labels
    with the highest scores among those from LEAST_PERCENT to MOST_PERCENT of the positive's; ties go
    to the smaller id. Rows without an id or label, and vectors that are null or have null or
    non-finite components, take no part. Repeated rows count each time, also as each other's
    positives. Shorter vectors count as ending in zeros.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    taken = vectors.where(is_finite_vector(vector)).select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        integer_vector(vector, SCALE).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    candidates = store_candidates(taken.where("id is not null and label is not null"), folder)
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, " \
             "negative_score long"
    found = 0
    for group in _anchor_groups(candidates, folder):
        rows, ids, labels = (group[c].to_numpy() for c in ("row", "id", "label"))
        points = stacked(group["vector"].combine_chunks(), candidates.width)
        everything = np.full((len(rows), 1), _HIGHEST)
        anchors = Anchors(rows, labels, points, -everything, everything, True, POSITIVES)
        positives = candidates.best(anchors).select("anchor", "rank", "id", "score").toArrow()
        at, rank, positive, score = (c.to_numpy() for c in positives.columns)
        low, high = np.full((2, len(rows), POSITIVES), _HIGHEST)
        some = score >= 0  # a window below a negative score is empty
        low[at[some], rank[some] - 1] = -(-LEAST_PERCENT * score[some] // 100)
        high[at[some], rank[some] - 1] = MOST_PERCENT * score[some] // 100
        pairs = folder.spark.createDataFrame(pa.table(
            {"anchor": at, "slot": rank.astype(np.int64) - 1, "anchor_id": ids[at],
             "positive_id": positive, "positive_score": score}))
        anchors = Anchors(rows, labels, points, low, high, False, NEGATIVES)
        negatives = candidates.best(anchors).join(F.broadcast(pairs), ["anchor", "slot"])
        folder.save(negatives.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                     "positive_score", F.col("score").alias("negative_score")),
                    f"negatives/group={found}")
        found += 1
    if not found:
        return folder.spark.createDataFrame([], result)
    return folder.spark.read.schema(result).parquet(f"{folder.path}/negatives").drop("group")
