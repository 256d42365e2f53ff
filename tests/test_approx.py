"""Approximate aggregates and samples against exact answers computed by brute force."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import approx, sampling
from clicktrail.operators.clean import clean_events
from clicktrail.plans import reports
from clicktrail.sources.tables import click_events


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def cleaned(request, spark, data_root):
    return clean_events(click_events(spark, os.path.join(data_root, request.param))).cache()


def _within(estimate: float, exact: int) -> bool:
    if exact <= 10:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_distinct_users_region_hour(cleaned):
    exact = cleaned.groupBy("region", "event_date", "event_hour").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u"))
    est = approx.approx_distinct_users_region_hour(cleaned)
    rows = est.join(exact, ["region", "event_date", "event_hour"], "full").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r.total_events == r.n
        assert _within(r.approx_users, r.u), r


def test_daily_users(cleaned):
    exact = cleaned.groupBy("event_date").agg(F.count_distinct("user_id").alias("u"),
                                              F.count(F.lit(1)).alias("n"))
    rows = approx.approx_daily_users(cleaned).join(exact, "event_date", "full").collect()
    for r in rows:
        assert r.daily_events == r.n and abs(r.approx_users - r.u) <= 0.05 * r.u


def test_duration_quantiles_rank_error(cleaned):
    q = {r.device: r for r in approx.approx_duration_quantiles(cleaned).collect()}
    durations = {}
    for r in cleaned.select("device", "duration_sec").collect():
        durations.setdefault(r.device, []).append(r.duration_sec)
    assert set(q) == set(durations)
    for device, values in durations.items():
        values.sort()
        n = len(values)
        assert q[device].events == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = getattr(q[device], name)
            assert v in values
            # The value's rank range: rows below it up to rows at or below it.
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo <= p * n + 0.01 * n and hi >= p * n - 0.01 * n, (device, name, v)


def test_frequent_products(cleaned):
    named = cleaned.filter(F.col("product_id").isNotNull())
    n = named.count()
    exact = {r.product_id: r["count"] for r in named.groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_events for r in approx.frequent_products(cleaned).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n


def test_sample_by_region(cleaned):
    sample = sampling.sample_by_region(cleaned, 0.01, seed=7)
    per_region = {r.region: r["count"] for r in cleaned.groupBy("region").count().collect()}
    got = {r.region: r["count"] for r in sample.groupBy("region").count().collect()}
    for region, n in per_region.items():
        k = got.get(region, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1e-9, region
    assert sample.subtract(cleaned).count() == 0
    again = sampling.sample_by_region(cleaned.repartition(13), 0.01, seed=7)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, sample.collect()))
    other = sampling.sample_by_region(cleaned, 0.01, seed=8)
    assert sorted(map(repr, other.collect())) != sorted(map(repr, sample.collect()))


def test_sample_job_reads_whole_table(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    out = reports.sample_events_by_region(spark, base)
    assert len(out.columns) == 15 and out.count() > 0
