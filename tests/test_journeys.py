"""Journey reports against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import journeys, visits


@pytest.fixture(scope="module")
def events(spark):
    rows = [  # user, session, action, time, product; made up for the test
        ("u1", "s1", "view", "2026-10-01 23:50:00", "p1"),
        ("u1", "s1", "view", "2026-10-02 00:20:00", "p2"),  # exactly 30 minutes: the same visit
        ("u1", "s1", "purchase", "2026-10-02 00:50:01", "p1"),  # a second more: a new visit
        ("u2", "s2", "purchase", "2026-10-02 10:00:00", "p1"),  # bought before it was viewed
        ("u2", "s2", "view", "2026-10-02 10:00:05", "p1"),
        ("u2", "s2", "view", "2026-10-02 10:00:05", "p2"),
        ("u3", None, "view", "2026-10-09 10:00:00", "p1"),
    ]
    df = spark.createDataFrame(rows, "user_id string, session_id string, action string, t string, product_id string")
    time = F.col("t").cast("timestamp_ntz")
    return df.select("*", time.alias("event_timestamp"), F.to_date(time).alias("event_date")).cache()


def rows_of(df) -> set:
    return {tuple(str(v) if isinstance(v, dt.date) else v for v in r) for r in df.collect()}


def test_visits_start_after_more_than_half_an_hour(events):
    assert rows_of(visits.visits_per_day(events)) == {("2026-10-01", 1, 1, 2), ("2026-10-02", 2, 2, 4)}


def test_only_purchases_after_a_view_count(events):
    assert rows_of(journeys.product_view_to_purchase(events)) == {("p1", 2, 1, 0.5), ("p2", 2, 0, 0.0)}


def test_products_viewed_together(events):
    assert rows_of(journeys.also_viewed_products(events)) == {("p1", "p2", 1, 2, 1.0), ("p2", "p1", 1, 2, 1.0)}


def test_transitions_share_what_follows(events):
    assert rows_of(journeys.action_transitions(events)) == {
        ("view", "view", 2, 2 / 3), ("view", "purchase", 1, 1 / 3), ("purchase", "view", 1, 1.0)
    }


def test_rolling_users(events):
    assert rows_of(journeys.rolling_active_users(events)) == {
        ("2026-10-01", 1, 1, 1, 1.0), ("2026-10-02", 2, 2, 2, 1.0), ("2026-10-09", 1, 1, 3, 1 / 3)
    }


def test_rolling_users_by_plain_counts(spark):
    rnd = random.Random(3)
    first = dt.date(2026, 10, 1)
    active = {(f"u{rnd.randrange(12)}", first + dt.timedelta(rnd.choice([0, 1, 5, 6, 7, 8, 29, 30, 31, 60, 90, -400]))) for _ in range(70)}
    want = set()
    for day in {day for _, day in active}:
        daily, weekly, monthly = (len({u for u, d in active if 0 <= (day - d).days < span}) for span in (1, 7, 30))
        want.add((str(day), daily, weekly, monthly, daily / monthly))
    assert rows_of(journeys.rolling_active_users(spark.createDataFrame(list(active) * 2, "user_id string, event_date date"))) == want


def test_long_sessions_by_plain_counts(spark, monkeypatch):
    """One made-up session holds most events and products; its work is spread and the result the same."""
    monkeypatch.setattr(journeys, "PRODUCTS_AT_ONCE", 4)
    rnd = random.Random(5)
    start = dt.datetime(2026, 10, 1, 22)
    rows = [
        (
            rnd.choice(["big", "big", "big", "s1", "s2"]), rnd.choice(["view", "view", "click", "purchase", "Click"]),
            start + dt.timedelta(seconds=rnd.choice([0, 1, 3599, 3600, 7200, 90_000]) + rnd.randrange(3)), f"p{rnd.randrange(15)}",
        )
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "session_id string, action string, event_timestamp timestamp_ntz, product_id string")
    follows, viewed = Counter(), {}
    for session in {row[0] for row in rows}:
        actions = [row[1] for row in sorted((r for r in rows if r[0] == session), key=lambda r: (r[2], r[1]))]
        follows.update(zip(actions, actions[1:]))
        viewed[session] = {row[3] for row in rows if row[0] == session and row[1] == "view"}
    assert {tuple(r)[:3] for r in journeys.action_transitions(df).collect()} == {(*pair, n) for pair, n in follows.items()}
    want = set()
    for product in set().union(*viewed.values()):
        shared = Counter(other for products in viewed.values() if product in products for other in products - {product})
        best = sorted(shared.items(), key=lambda item: (-item[1], item[0]))[:10]
        want |= {(product, other, rank, n) for rank, (other, n) in enumerate(best, 1)}
    assert {tuple(r)[:4] for r in journeys.also_viewed_products(df).collect()} == want
