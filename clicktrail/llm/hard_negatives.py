"""Hard negatives for contrastive training, mined by a secondary sort.

For every anchor its most similar rows of the same label are positives, and rows of
other labels that are somewhat less similar than a positive are its hard negatives.

Anchors are dealt into blocks of bounded size, and each block is scored against all
rows where they lie. A task keeps only what can be among the first of some window,
so a handful of pairs per anchor and task is shuffled. Pairs are keyed by (anchor,
descending score, kind, id) and sorted on that key within their partition. One
iterator reads them in order: a positive opens its window of scores, every negative
goes to the windows that it falls into, and a window closes when it is full. The
iterator holds a few open windows, never an anchor's pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clicktrail.llm.common import stored
from clicktrail.llm.vectors import integer_vectors, matrix

#: Anchors scored in one pass over the rows, on average.
BLOCK_ANCHORS = 8_192
#: Scores computed at a time in one task.
SCORES_AT_ONCE = 2_000_000
#: Pairs a task holds before it drops those that cannot be among the first.
PAIRS_AT_ONCE = 1_000_000
LOWEST = -(1 << 62)

POSITIVE, NEGATIVE = 0, 1
PAIRS = "anchor_id bigint, descending bigint, kind int, other_id bigint"
MINED = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
)


def inner_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices, in the fastest type that holds them."""
    most = x.shape[1] * int(np.abs(x).max(initial=0)) * int(np.abs(y).max(initial=0))
    kind = "f4" if most < 1 << 24 else "f8" if most < 1 << 53 else "i8"
    return x.astype(kind) @ y.astype(kind).T


class Best:
    """The first `keep` pairs of each group by descending score, then id; equal pairs count once."""

    def __init__(self, groups: int, keep: int) -> None:
        self.keep = keep
        self.floor = np.full(groups, LOWEST)  # lower scores are not among the first of their group
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self.parts.append(np.stack([groups, -scores.astype("i8"), ids]))
        self.size += len(groups)
        if self.size > PAIRS_AT_ONCE or len(self.parts) == 1:
            self.trimmed()

    def trimmed(self) -> np.ndarray:
        """Columns of (group, descending score, id), in that order."""
        pairs = np.concatenate(self.parts or [np.empty((3, 0), "i8")], axis=1)
        pairs = pairs[:, np.lexsort(pairs[::-1])]
        if pairs.shape[1]:
            new = np.concatenate(([True], (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)))
            pairs = pairs[:, new]
            starts = np.flatnonzero(np.concatenate(([True], pairs[0, 1:] != pairs[0, :-1])))
            place = np.arange(pairs.shape[1]) - np.repeat(starts, np.diff([*starts, pairs.shape[1]]))
            last = pairs[:, place == self.keep - 1]
            self.floor[last[0]] = -last[1]
            pairs = pairs[:, place < self.keep]
        self.parts, self.size = [pairs], pairs.shape[1]
        return pairs


def chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ids, labels and vectors of so many rows at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            yield part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], "<i4")


def pair_batch(anchor_ids: np.ndarray, pairs: np.ndarray, kind: int) -> pa.RecordBatch:
    columns = [anchor_ids, pairs[1], np.full(pairs.shape[1], kind, "i4"), pairs[2]]
    return pa.record_batch([pa.array(c) for c in columns], ["anchor_id", "descending", "kind", "other_id"])


def nearest_positives(rows: DataFrame, anchors: dict[str, np.ndarray], positives: int) -> DataFrame:
    """The first rows of the same label for each anchor, among all rows: columns PAIRS."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = shared.value
        best = Best(len(a["id"]), positives)
        at_once = max(1, SCORES_AT_ONCE // len(a["id"]))
        of_label = {label: np.flatnonzero(a["label"] == label) for label in np.unique(a["label"]).tolist()}
        for ids, labels, vectors in chunks(batches, 10 * at_once):
            for label in np.unique(labels).tolist():
                mine, theirs = of_label.get(label, []), np.flatnonzero(labels == label)
                for at in range(0, len(theirs) if len(mine) else 0, at_once):
                    some = theirs[at : at + at_once]
                    scores = inner_products(a["vector"][mine], vectors[some])
                    i, j = np.nonzero(scores >= best.floor[mine][:, None])
                    other = a["id"][mine[i]] != ids[some[j]]
                    i, j = i[other], j[other]
                    best.add(mine[i], scores[i, j], ids[some[j]])
        found = best.trimmed()
        yield pair_batch(a["id"][found[0]], found, POSITIVE)

    order = Window.partitionBy("anchor_id").orderBy("descending", "other_id")
    local = rows.mapInArrow(scored, PAIRS).distinct()
    return local.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives).drop("place")


def window_candidates(
    rows: DataFrame, anchors: dict[str, np.ndarray], bounds: np.ndarray, negatives: int
) -> DataFrame:
    """Rows of other labels that can be among the first of some window: columns PAIRS.

    bounds[w, a] is the lowest and highest score in window w of anchor a.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, bounds))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, limits = shared.value
        best = [Best(len(a["id"]), negatives) for _ in limits]
        at_once = max(1, SCORES_AT_ONCE // len(a["id"]))
        for ids, labels, vectors in chunks(batches, at_once):
            scores = inner_products(a["vector"], vectors)
            other = a["label"][:, None] != labels[None, :]
            for window, (low, high) in zip(best, np.moveaxis(limits, 2, 1)):
                least = np.maximum(low, window.floor)
                i, j = np.nonzero((scores >= least[:, None]) & (scores <= high[:, None]) & other)
                window.add(i, scores[i, j], ids[j])
        found = np.concatenate([window.trimmed() for window in best], axis=1)
        found = np.unique(found, axis=1)  # windows overlap
        yield pair_batch(a["id"][found[0]], found, NEGATIVE)

    return rows.mapInArrow(scored, PAIRS)


def window_negatives(pairs: DataFrame, negatives: int, percent: tuple[int, int]) -> DataFrame:
    """The first negatives of every positive's window, read in one pass over sorted pairs."""
    low, high = percent

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, before = None, None
        windows: list[list[int]] = []  # positive, its score, negatives so far
        for batch in batches:
            rows = []
            for pair in zip(*[column.to_pylist() for column in batch.columns]):
                if pair == before:
                    continue
                before = pair
                if pair[0] != anchor:
                    anchor, windows = pair[0], []
                score = -pair[1]
                if pair[2] == POSITIVE:
                    windows.append([pair[3], score, 0])
                    continue
                for window in windows:
                    positive, top, count = window
                    if count < negatives and low * top <= 100 * score <= high * top:
                        window[2] = count + 1
                        rows.append((anchor, positive, count + 1, pair[3], top, score))
            columns = list(zip(*rows)) if rows else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = [column.split()[0] for column in MINED.split(", ")]
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    key = ["anchor_id", "descending", "kind", "other_id"]  # at equal scores positives come first
    return pairs.select(*key).repartition("anchor_id").sortWithinPartitions(*key).mapInArrow(mined, MINED)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    components: int = 64,
) -> DataFrame:
    """Up to `negatives` rows for each anchor and each of its positives, the most similar first.

    Rows (vec_id, label, embedding) take part if they have an id, a label and `components`
    finite components below 2**27 / scale. Each component x counts as floor(scale * x), and
    a pair's score is its inner product; equal scores are ordered by vec_id. An anchor's
    positives are its first rows of the same label; negatives have another label and
    between `percent` of the positive's score. An anchor without such rows gives none. Rows
    that repeat an id and score count once, and an anchor never pairs with its own id; if
    anchors share an id, the least by label and vector stands for it. An empty table gives
    no rows. Other columns are ignored.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark = embeddings.sparkSession
    known = embeddings.filter("vec_id IS NOT NULL AND label IS NOT NULL").withColumn("_anchor", is_anchor)
    keep = "vec_id bigint, label bigint, _anchor boolean"
    rows = stored(integer_vectors(known, scale, components, keep), "labelled-vectors")
    anchors = rows.filter("_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    found = [spark.createDataFrame([], MINED)]
    for block in range(blocks):
        chosen = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").collect()
        if not chosen:
            continue
        about = {
            "id": np.array([row.vec_id for row in chosen], "i8"),
            "label": np.array([row.row.label for row in chosen], "i8"),
            "vector": np.stack([np.frombuffer(row.row.vector, "<i4") for row in chosen]),
        }
        nearest = stored(nearest_positives(rows, about, positives), "positives")
        bounds = np.full((positives, len(chosen), 2), [1, 0], "i8")  # no score lies in an unused window
        place = dict.fromkeys(about["id"].tolist(), 0)
        at = {vec_id: i for i, vec_id in enumerate(place)}
        for row in nearest.collect():
            score = -row.descending
            bounds[place[row.anchor_id], at[row.anchor_id]] = -(-percent[0] * score // 100), percent[1] * score // 100
            place[row.anchor_id] += 1
        pairs = nearest.unionByName(window_candidates(rows, about, bounds, negatives))
        found.append(stored(window_negatives(pairs, negatives, percent), "hard-negatives"))
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result
