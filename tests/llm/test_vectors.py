"""Clustering, hard negatives and near copies of embeddings against brute force."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from clicktrail.llm import clusters, hard_negatives, vector_copies
from clicktrail.llm.clusters import cluster_vectors
from clicktrail.llm.hard_negatives import mine_hard_negatives
from clicktrail.llm.vector_copies import codes, passes_needed, unit

SCHEMA = "vec_id bigint, embedding array<float>, label int, cluster string"
ODD = [
    (9001, None, 1, "a"),
    (9002, [math.nan] + [0.1] * 7, 1, "a"),
    (9003, [math.inf] + [0.1] * 7, 1, "a"),
    (9004, [None] + [0.1] * 7, 1, "a"),
    (9005, [0.1] * 5, 1, "a"),
    (9006, [], 1, "a"),
    (9007, [0.0] * 8, 1, "a"),
]


def random_rows(n: int, seed: int = 1, labels: int = 3, size: int = 8) -> list[tuple]:
    draw = np.random.default_rng(seed)
    x = np.round(draw.normal(size=(n, size)), 2).astype("f4")
    return [(i, x[i].tolist(), int(draw.integers(labels)), "x") for i in range(n)]


def lloyd(rows: list[tuple], k: int, rounds: int, size: int = 8) -> dict[int, tuple]:
    usable = {i: v for i, v, _, _ in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    x = {i: [math.floor(1024 * float(np.float32(c))) for c in v] for i, v in usable.items()}
    centroids = [x[i] for i in sorted(x, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        own = {i: nearest(v)[1] for i, v in x.items()}
        for j in range(len(centroids)):
            members = [x[i] for i in x if own[i] == j]
            if members:
                centroids[j] = [sum(c) // len(members) for c in zip(*members)]
    return {i: nearest(v)[::-1] for i, v in x.items()}


@pytest.mark.parametrize("k, n", [(8, 400), (5, 3), (1, 20), (40, 300)])
def test_clusters_equal_plain_rounds(spark, monkeypatch, k, n):
    monkeypatch.setattr(clusters, "SEARCHED_SHARE", 0.3)
    rows = random_rows(n) + ODD
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=k, rounds=6, components=8).collect()
    expected = lloyd(rows, k, 6)
    assert {row.vec_id: (row.cluster, row.distance) for row in found} == expected
    assert {row.inertia for row in found} == {sum(d for _, d in expected.values())}
    for row in found:
        assert row.cluster_inertia == sum(d for c, d in expected.values() if c == row.cluster)


def test_clusters_of_equal_vectors_and_of_nothing(spark):
    same = spark.createDataFrame([(i, [0.5] * 8, 0, "x") for i in range(20)], SCHEMA)
    assert {(r.cluster, r.distance) for r in cluster_vectors(same, components=8).collect()} == {(0, 0)}
    assert cluster_vectors(same.limit(0), components=8).count() == 0


def negatives_by_force(rows: list[tuple], every: int) -> set[tuple]:
    usable = [(i, v, y) for i, v, y, _ in rows if y is not None and v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)]
    x = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v, _ in usable}
    found = set()
    for anchor, _, label in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x[anchor], x[i])), i, y) for i, _, y in usable if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(-n, i) for n, i, y in scored if y != label and 30 * -p <= 100 * -n <= 90 * -p]
            found |= {(anchor, positive, rank, i, -p, n) for rank, (n, i) in enumerate(inside[:10], 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 10)
    monkeypatch.setattr(hard_negatives, "SCORES_AT_ONCE", 500)
    monkeypatch.setattr(hard_negatives, "PAIRS_AT_ONCE", 300)
    rows = random_rows(600) + ODD + [(9010, [0.25] * 8, None, "x")] + [(9100 + i, [0.5] * 8, i % 2, "x") for i in range(30)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    is_anchor = table["vec_id"] % 20 == 0
    found = [tuple(row) for row in mine_hard_negatives(table, is_anchor, components=8).collect()]
    assert set(found) == negatives_by_force(rows, 20) and len(found) == len(set(found))
    twice = table.unionByName(table)
    again = mine_hard_negatives(twice, twice["vec_id"] % 20 == 0, components=8)
    assert sorted(map(tuple, again.collect())) == sorted(found)
    assert mine_hard_negatives(table.limit(0), is_anchor, components=8).count() == 0


def near_groups(seed: int = 5) -> list[tuple]:
    """Vectors with copies at many distances: pairs, a tight group of 90 and a loose one of 60."""
    draw = np.random.default_rng(seed)
    base = unit(draw.normal(size=(300, 24)))
    rows = [*base, *(base[:100] + 0.3 / math.sqrt(24) * draw.normal(size=(100, 24)))]
    rows += [base[200] + 0.1 / math.sqrt(24) * draw.normal(size=24) for _ in range(90)]
    rows += [base[201] + 0.25 / math.sqrt(24) * draw.normal(size=24) for _ in range(60)]
    order = draw.permutation(len(rows)).tolist()
    return [(i, np.float32(rows[at]).tolist(), at % 2 if at < 200 else 0, "x") for i, at in enumerate(order)]


def links_by_force(rows: list[tuple]) -> dict[int, set[int]]:
    x = {i: unit(np.float32([v]).astype("f8"))[0] for i, v, _, _ in rows}
    label = {i: y for i, _, y, _ in rows}
    return {i: {j for j in x if j != i and label[i] == label[j] and x[i] @ x[j] >= 0.93} for i in x}


@pytest.mark.parametrize("window, group_rows", [(1_000, 500), (20, 16)])
def test_near_copies_of_vectors(spark, monkeypatch, window, group_rows):
    monkeypatch.setattr(vector_copies, "WINDOW", window)
    rows = near_groups()
    links = links_by_force(rows)
    odd = [*ODD, (9008, [0.5] * 8, None, "x"), (9009, [0.5] * 8, None, "x"), (None, [0.5] * 8, 1, "x")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    found = {r.vec_id: r for r in vector_copies.vector_copies(table, group_rows=group_rows).collect()}
    assert len(found) == len(rows) + len(odd)
    for vec_id in [row[0] for row in odd]:
        assert (found[vec_id].n_links, found[vec_id].component_id, found[vec_id].kept) == (0, vec_id, True)
    total = sum(map(len, links.values()))
    assert all(found[i].n_links <= len(links[i]) for i in links)
    assert sum(found[i].n_links for i in links) >= 0.97 * total
    for i, linked in links.items():
        assert found[i].component_id <= i and found[i].kept == (found[i].component_id == i)
        if found[i].n_links == len(linked):
            assert all(found[j].component_id == found[i].component_id for j in linked)


def test_near_copies_of_repeated_rows_and_of_nothing(spark):
    rows = [(1, [0.5] * 8, 0, "x"), (1, [0.5] * 8, 0, "x"), (2, [1.0] * 8, 0, "x"), (3, [1.0] * 8, 1, "x"), (4, [1.0] * 5, 0, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted(tuple(r) for r in vector_copies.vector_copies(table).collect())
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    assert vector_copies.vector_copies(table.limit(0)).count() == 0


def test_more_rows_need_more_passes():
    needed = [passes_needed(rows, 0.93) for rows in (0, 10_000, 10_000_000, 1_000_000_000)]
    assert needed == sorted(needed) and needed[0] < needed[-1] < 60
    x = unit(np.random.default_rng(2).normal(size=(50, 64)))
    assert (codes(x, 1) == codes(3 * x, 1)).all() and (codes(x, 1) != codes(x, 2)).any()
