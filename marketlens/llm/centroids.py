"""Exact k-means on integer vectors by Shallot search.

Each vector remembers its nearest and second-nearest centroid, an upper bound on the distance
to the one and a lower bound on the distance to all others. Centroids move little from round to
round, and while the bounds stay apart the vector keeps its centroid without any distance being
computed. Otherwise the search starts at the closer of the two remembered centroids and goes
through that centroid's neighbours, nearest first. No centroid further from the start than the
vector's distance to the start plus that to the second-nearest found so far can matter, so the
ball that is searched shrinks with every closer centroid. What remains is compared by exact
integer distances.

The vectors stay on the executors. Per round, only the sums of each cluster reach Spark's driver:
``n_clusters`` rows of one vector's length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.batches import map_batches
from marketlens.llm.storage import RunFolder, corpus_table
from marketlens.llm.vectors import integer_vector, is_finite_vector, stacked

N_CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
# Vector components are floor(SCALE * x).
SCALE = 64
# Bounds are kept in floating point; they decide only if they differ by more than this share.
SLACK = 1e-9


@dataclass
class Centroids:
    """The centroids of a round and how they lie to one another."""

    vectors: np.ndarray
    moved: np.ndarray

    def __post_init__(self):
        count = len(self.vectors)
        apart = np.stack([_root(_squared(self.vectors, v[None])) for v in self.vectors])
        order = np.argsort(apart + np.where(np.eye(count), -1.0, 0.0), axis=1, kind="stable")
        # Row c: all centroids by their distance to c, c itself first.
        self.order, self.reach = order, np.take_along_axis(apart, order, 1)
        self.half_gap = self.reach[:, 1] / 2 if count > 1 else np.full(count, np.inf)
        others = np.where(np.eye(count, dtype=bool), 0.0, self.moved)
        self.others_moved = others.max(axis=1)

    def distance(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The squared distance of each vector to the centroid of the given number."""
        return _squared(vectors, self.vectors[numbers])


@dataclass
class Bounds:
    """What is known of each vector's nearest centroids."""

    nearest: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a - b
    return np.einsum("ij,ij->i", difference, difference)


def _root(squared: np.ndarray) -> np.ndarray:
    return np.sqrt(squared.astype(np.float64))


def first_bounds(n_vectors: int, n_centroids: int) -> Bounds:
    """Bounds that know nothing yet."""
    zeros = np.zeros(n_vectors, np.int32)
    return Bounds(zeros, zeros + min(1, n_centroids - 1), np.full(n_vectors, np.inf),
                  np.zeros(n_vectors))


def assign(vectors: np.ndarray, known: Bounds, centroids: Centroids) -> Bounds:
    """Find each vector's nearest centroid, of equally near ones that with the smallest number."""
    nearest, second = known.nearest.copy(), known.second.copy()
    upper = known.upper + centroids.moved[nearest]
    lower = known.lower - centroids.others_moved[nearest]

    def unsure(rows: np.ndarray) -> np.ndarray:
        safe = np.maximum(lower[rows], centroids.half_gap[nearest[rows]])
        return rows[upper[rows] * (1 + SLACK) >= safe * (1 - SLACK)]

    rows = unsure(np.arange(len(vectors)))
    upper[rows] = _root(centroids.distance(vectors[rows], nearest[rows]))
    rows = unsure(rows)
    if len(rows) and len(centroids.vectors) > 1:
        nearest[rows], second[rows], upper[rows], lower[rows] = _search(
            vectors[rows], nearest[rows], second[rows], centroids)
    return Bounds(nearest, second, upper, lower)


def _search(vectors: np.ndarray, nearest: np.ndarray, second: np.ndarray,
            centroids: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    near, far = centroids.distance(vectors, nearest), centroids.distance(vectors, second)

    def ordered(rows: np.ndarray) -> None:
        """Swap the two remembered centroids of rows where the second is the nearer one."""
        turn = rows[(far[rows] < near[rows])
                    | ((far[rows] == near[rows]) & (second[rows] < nearest[rows]))]
        near[turn], far[turn] = far[turn], near[turn]
        nearest[turn], second[turn] = second[turn], nearest[turn]

    rows = np.arange(len(vectors))
    ordered(rows)
    start, to_start = nearest.copy(), _root(near)
    for place in range(1, len(centroids.vectors)):
        ball = (to_start[rows] + _root(far[rows])) * (1 + SLACK)
        rows = rows[centroids.reach[start[rows], place] <= ball]
        if not len(rows):
            break
        found = centroids.order[start[rows], place].astype(np.int32)
        new = (found != nearest[rows]) & (found != second[rows])
        some, found = rows[new], found[new]
        squared = centroids.distance(vectors[some], found)
        closer = (squared < far[some]) | ((squared == far[some]) & (found < second[some]))
        some = some[closer]
        far[some], second[some] = squared[closer], found[closer]
        ordered(some)
    return nearest, second, _root(near), _root(far)


def _round(vectors: DataFrame, centroids: Centroids, last: bool) -> DataFrame:
    """Assign all vectors; behind those of each task come the sums of its clusters.

    Rows with ``n_members`` are such sums. One table holds both, so a round reads and writes the
    vectors once. ``distance`` is filled in the last round.
    """
    count, width = centroids.vectors.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, members = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        names, schema = None, None
        for batch in batches:
            names, schema = batch.schema.names, batch.schema
            points = stacked(batch.column("vector"), width)
            if "nearest" in names:
                known = Bounds(*(batch.column(c).to_numpy()
                                 for c in ("nearest", "second", "upper", "lower")))
            else:
                known = first_bounds(len(points), count)
            found = assign(points, known, centroids)
            np.add.at(sums, found.nearest, points)
            members += np.bincount(found.nearest, minlength=count)
            distance = centroids.distance(points, found.nearest) if last else None
            none = pa.nulls(len(points), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(found.nearest),
                 pa.array(found.second), pa.array(found.upper), pa.array(found.lower),
                 none if distance is None else pa.array(distance), none,
                 pa.nulls(len(points), pa.list_(pa.int64()))], names=columns)
        if names:
            full = np.flatnonzero(members)
            size, kinds = len(full), [schema.field(c).type for c in ("id", "vector")]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(size, kinds[0]), pa.nulls(size, kinds[1]),
                 pa.array(full.astype(np.int32)), pa.nulls(size, pa.int32()),
                 pa.nulls(size, pa.float64()), pa.nulls(size, pa.float64()),
                 pa.nulls(size, pa.int64()), pa.array(members[full]),
                 pa.array(list(sums[full]), pa.list_(pa.int64()))], names=columns)

    columns = ["id", "vector", "nearest", "second", "upper", "lower", "distance", "n_members",
               "sums"]
    kind = vectors.schema["id"].dataType.simpleString()
    return map_batches(vectors, run, f"id {kind}, vector array<int>, nearest int, second int, "
                       "upper double, lower double, distance long, n_members long, "
                       "sums array<long>")


def _moved(assigned: DataFrame, centroids: Centroids) -> Centroids:
    """The centroids at the floored means of their vectors; empty ones stay."""
    parts = assigned.where("n_members is not null")
    sizes = dict(parts.groupBy("nearest").agg(F.sum("n_members")).collect())
    totals = parts.select("nearest", F.posexplode("sums")).groupBy("nearest", "pos").agg(
        F.sum(F.col("col").cast("decimal(28,0)")))
    after = centroids.vectors.copy()
    for cluster, place, total in totals.collect():
        after[cluster, place] = int(total) // sizes[cluster]
    return Centroids(after, _root(_squared(after, centroids.vectors)))


def cluster_vectors(vectors: DataFrame, folder: RunFolder, vec_id: str = "vec_id",
                    vector: str = "embedding", n_clusters: int = N_CLUSTERS,
                    rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE,
                    seed: str = "1") -> DataFrame:
    """Cluster vectors around ``n_clusters`` centroids in ``rounds`` rounds.

    Components are taken as floor(scale * x), limited to 26 bits so that distances fit 64. The
    first centroids are the vectors whose ids have the smallest SHA-256 with ``seed``. Vectors of
    another length, and those with null or non-finite components, are left out. Repeated rows
    count each time; with fewer vectors than clusters, each is a centroid.

    Returns per vector: vec_id, cluster, distance (squared), cluster_inertia and inertia (the
    distances summed over its cluster and over all; NULL beyond 64 bits) and centroid_sha256 (of
    the centroid's components, joined by commas).
    """
    points = folder.save(
        vectors.where((F.size(vector) == dimensions) & is_finite_vector(vector))
        .select(F.col(vec_id).alias("id"), integer_vector(vector, scale).alias("vector")), "points")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "vector").limit(n_clusters).collect()
    start = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
    if not first:
        start = np.zeros((1, dimensions), np.int64)
    centroids = Centroids(start, np.zeros(len(start)))
    for turn in range(rounds):
        points = folder.save(_round(points, centroids, False), f"round-{turn}")
        centroids = _moved(points, centroids)
        folder.drop("points" if not turn else f"round-{turn - 1}")
        points = points.where("n_members is null")
    points = folder.save(_round(points, centroids, True), "assigned").where("n_members is null")

    exact = F.sum(F.col("distance").cast("decimal(19,0)"))
    inertia = points.groupBy("nearest").agg(exact.alias("inertia")).collect()
    total = sum(int(row["inertia"]) for row in inertia)
    long = lambda n: int(n) if n < 1 << 63 else None
    clusters = [(row["nearest"], long(row["inertia"]), long(total), hashlib.sha256(
        ",".join(map(str, centroids.vectors[row["nearest"]].tolist())).encode()).hexdigest())
        for row in inertia]
    clusters = vectors.sparkSession.createDataFrame(
        clusters, "nearest int, cluster_inertia long, inertia long, centroid_sha256 string")
    return points.join(F.broadcast(clusters), "nearest").select(
        F.col("id").alias(vec_id), F.col("nearest").alias("cluster"), "distance",
        "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster_vectors(corpus_table(spark, data_dir, "embeddings"),
                           RunFolder(spark, "centroids"))
