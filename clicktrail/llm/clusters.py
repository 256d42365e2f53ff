"""Exact k-means on integer vectors, with bounds that spare most distances.

Every vector remembers its nearest and second-nearest centroid and both distances, as
they were when it was last written. How far the centroids have moved since then
bounds both distances today; while the bounds are apart, the vector stays where it
is without a look at any centroid. Otherwise the closer one of the two remembered
centroids is the place to start from: the others are tried in the order of their
distance from it, and the search ends at the first that lies outside a ball which
shrinks with every closer centroid found. Distances that decide are compared as
integers, so results do not depend on rounding or on how rows are spread.

A round reads the stored vectors and returns sums per centroid. Vectors are written
again only when the centroids have moved so far that most bounds fail.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.common import discard, stored
from clicktrail.llm.vectors import integer_vectors, matrix

REMEMBERED = "vec_id bigint, vector binary, nearest int, second int, to_nearest bigint, to_second bigint"
#: Vectors are written with new bounds once more than this share of them has to search.
SEARCHED_SHARE = 0.5
#: Bounds are widened by this share, far more than the rounding of a square root.
SLACK = 1e-9


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two integer matrices."""
    apart = x - y
    return np.einsum("ij,ij->i", apart, apart)


def nearest_two(
    x: np.ndarray, centroids: np.ndarray, nearest: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each row of x its nearest and second-nearest centroid and the squared distances to them.

    The search starts from two guesses, which differ. Of centroids equally far away the
    smaller number comes first.
    """
    k = len(centroids)
    between = np.sqrt(((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2, dtype="f8"))
    order = np.argsort(between - 2 * np.eye(k), axis=1, kind="stable")  # each centroid comes first in its own list
    first, other = nearest.astype("i8"), second.astype("i8")
    d_first, d_other = squared(x, centroids[first]), squared(x, centroids[other])
    swap = (d_other < d_first) | ((d_other == d_first) & (other < first))
    first, other = np.where(swap, other, first), np.where(swap, first, other)
    d_first, d_other = np.where(swap, d_other, d_first), np.where(swap, d_first, d_other)
    start, from_start = first.copy(), np.sqrt(d_first)
    searching = np.arange(len(x))
    for rank in range(1, k):
        tried = order[start[searching], rank]
        ball = (from_start[searching] + np.sqrt(d_other[searching])) * (1 + SLACK)
        inside = between[start[searching], tried] <= ball
        searching, tried = searching[inside], tried[inside]
        if not len(searching):
            break
        new = (tried != first[searching]) & (tried != other[searching])
        rows, tried = searching[new], tried[new]
        d = squared(x[rows], centroids[tried])
        closest = (d < d_first[rows]) | ((d == d_first[rows]) & (tried < first[rows]))
        closer = ~closest & ((d < d_other[rows]) | ((d == d_other[rows]) & (tried < other[rows])))
        won = rows[closest]
        other[won], d_other[won] = first[won], d_first[won]
        first[won], d_first[won] = tried[closest], d[closest]
        other[rows[closer]], d_other[rows[closer]] = tried[closer], d[closer]
    return first, other, d_first, d_other


class Search:
    """Finds the nearest of `centroids`, given what vectors remember of where centroids `before` were."""

    def __init__(self, before: np.ndarray, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.moved = np.sqrt(((centroids - before) ** 2).sum(axis=1, dtype="f8"))
        k = len(centroids)
        others = np.where(np.eye(k, dtype=bool), -1.0, self.moved)
        self.others_moved = others.max(axis=1)
        between = np.sqrt(((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2, dtype="f8"))
        self.half_gap = np.where(np.eye(k, dtype=bool), np.inf, between).min(axis=1) / 2

    def numbers(self, batch: pa.RecordBatch, x: np.ndarray) -> tuple[np.ndarray, int]:
        """The nearest centroid of each vector of a batch, and how many vectors had to search."""
        nearest = batch["nearest"].to_numpy().astype("i8")
        if len(self.centroids) == 1:
            return nearest, 0
        at_most = np.sqrt(batch["to_nearest"].to_numpy()) + self.moved[nearest]
        at_least = np.sqrt(batch["to_second"].to_numpy()) - self.others_moved[nearest]
        unsure = np.flatnonzero(at_most * (1 + SLACK) >= np.maximum(at_least, self.half_gap[nearest]) * (1 - SLACK))
        second = batch["second"].to_numpy()[unsure]
        nearest[unsure] = nearest_two(x[unsure], self.centroids, nearest[unsure], second)[0]
        return nearest, len(unsure)


def remembered(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Vectors with their two nearest centroids; those remembered before, if any, are where the search starts."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vector"], "<i4").astype("i8")
            n = len(x)
            if len(centroids) == 1 or n == 0:
                far = squared(x, centroids[[0] * n]) if n else np.empty(0, "i8")
                found = [np.zeros(n, "i8"), np.zeros(n, "i8"), far, far]
            elif "nearest" in batch.schema.names:
                guesses = batch["nearest"].to_numpy(), batch["second"].to_numpy()
                found = nearest_two(x, centroids, *guesses)
            else:
                found = nearest_two(x, centroids, np.zeros(n, "i8"), np.ones(n, "i8"))
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            columns = [pa.array(f, kind) for f, kind in zip(found, kinds)]
            names = ["vec_id", "vector", "nearest", "second", "to_nearest", "to_second"]
            yield pa.record_batch([batch["vec_id"], batch["vector"], *columns], names)

    return vectors.mapInArrow(searched, REMEMBERED)


def moved_centroids(vectors: DataFrame, before: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, float]:
    """The floor of each centroid's mean over its vectors, and the share of vectors that had to search.

    Every task adds its vectors up; what reaches the driver is one sum per centroid and component.
    """
    k, d = centroids.shape

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(before, centroids)
        sums = np.zeros((k, d + 2), "i8")  # of the components, of rows, and of rows that had to search
        for batch in batches:
            x = matrix(batch["vector"], "<i4").astype("i8")
            if not len(x):
                continue
            numbers, searching = search.numbers(batch, x)
            order = np.argsort(numbers, kind="stable")
            present, starts = np.unique(numbers[order], return_index=True)
            sums[present, :d] += np.add.reduceat(x[order], starts, axis=0)
            sums[:, d] += np.bincount(numbers, minlength=k)
            sums[0, d + 1] += searching
        at, part = np.divmod(np.arange(sums.size), d + 2)
        columns = [pa.array(at, pa.int32()), pa.array(part, pa.int32()), pa.array(sums.ravel())]
        yield pa.record_batch(columns, ["number", "part", "total"])

    partial = vectors.mapInArrow(added, "number int, part int, total bigint")
    exact = partial.groupBy("number", "part").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"))
    total = {(row.number, row.part): int(row.total) for row in exact.collect()}
    new = centroids.copy()
    for number in range(k):
        if total[number, d]:
            new[number] = [total[number, part] // total[number, d] for part in range(d)]
    return new, total[0, d + 1] / max(1, sum(total[number, d] for number in range(k)))


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, components: int = 64, seed: int = 3
) -> DataFrame:
    """One row per usable vector: its centroid after `rounds` rounds, and how far away that is.

    Vectors (vec_id, embedding) take part if they have `components` components, none of
    them NULL, infinite or NaN, and none above 2**27 / scale, where distances would not
    fit 64 bits. Each component x counts as floor(scale * x). The first centroids are the
    vectors whose ids come first by a hash with the seed; with fewer vectors there are
    fewer centroids. Repeated rows count each. An empty table gives no rows. Other
    columns are ignored.

    Columns: vec_id, cluster, distance (squared), cluster_inertia, inertia (distances
    summed over the cluster and over all), centroid_sha256.
    """
    vectors = stored(integer_vectors(embeddings, scale, components), "integer-vectors")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(by_hash, "vector").limit(clusters).collect()
    if not first:
        first = [{"vector": bytes(4 * components)}]
    centroids = np.stack([np.frombuffer(row["vector"], "<i4") for row in first]).astype("i8")
    written, state = centroids, stored(remembered(vectors, centroids), "clustered-vectors")
    discard(vectors)
    for _ in range(rounds):
        centroids, searched = moved_centroids(state, written, centroids)
        if searched > SEARCHED_SHARE:
            old, state = state, stored(remembered(state, centroids), "clustered-vectors")
            discard(old)
            written = centroids
    last = stored(
        remembered(state, centroids).select("vec_id", F.col("nearest").alias("cluster"), F.col("to_nearest").alias("distance")),
        "vector-clusters",
    )
    discard(state)
    sums = {row.cluster: row.total for row in last.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = [(number, total, sum(sums.values()), digests[number]) for number, total in sums.items()]
    columns = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    return last.join(F.broadcast(last.sparkSession.createDataFrame(about, columns)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
