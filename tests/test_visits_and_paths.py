"""Visits, returns, price checks and action paths against SQL, brute force and cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random

import pytest
from clicktrail.operators import paths, returns, visits
from clicktrail.operators.clean import clean_events
from clicktrail.plans import journeys
from tests.compare import duck, rows_equal

EVENTS = "user_id string, session_id string, action string, event_timestamp timestamp_ntz, event_date date, product_id string, price double"


def events_of(spark, rows: list[tuple]):
    """Made-up events from (user, session, action, time, product, price)."""
    full = [(u, s, a, t, t.date(), p, price) for u, s, a, t, p, price in rows]
    return spark.createDataFrame(full, EVENTS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["peak_concurrent_visits", "purchase_price_check", "return_time_curve"])
def test_job_matches_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    ok, why = rows_equal(getattr(journeys, name)(spark, base), duck(base), getattr(journeys, f"{name.upper()}_SQL"))
    assert ok, why


def test_peak_counts_visits_past_midnight_on_both_days(spark):
    at = dt.datetime(2026, 10, 1, 23, 50)
    rows = [("u", s, "view", at + dt.timedelta(minutes=m), "p", 1.0) for s, ms in {"a": (0, 20), "b": (5,), "c": (12, 13), None: (12,)}.items() for m in ms]
    found = sorted(tuple(r) for r in visits.peak_concurrent_visits(events_of(spark, rows)).collect())
    day = dt.date(2026, 10, 1)
    assert found == [(day, 2, 2, dt.datetime(2026, 10, 1, 23, 55)), (day + dt.timedelta(1), 2, 2, dt.datetime(2026, 10, 2, 0, 2))]


def test_last_seen_price(spark):
    t = dt.datetime(2026, 10, 1)
    hour = dt.timedelta(hours=1)
    rows = [
        ("u", "s", "view", t, "p", 5.0), ("u", "s", "view", t + hour, "p", 7.0), ("u", None, "view", t + hour, "p", math.nan),
        ("u", "s", "purchase", t, "p", 6.0), ("u", None, "purchase", t + 3 * hour, "p", 6.0), ("u", "s", "purchase", t, "q", 1.0),
        ("v", "s", "purchase", t + hour, "p", 6.0), ("unknown_user", "s", "purchase", t, "p", 1.0), ("u", "s", "purchase", t, None, 1.0),
    ]
    found = {(r.user_id, r.product_id, r.purchased_at): (r.seen_at, str(r.seen_price), str(r.price_change)) for r in returns.purchase_price_check(events_of(spark, rows)).collect()}
    assert found == {
        ("u", "p", t): (t, "5.0", "1.0"), ("u", "p", t + 3 * hour): (t + hour, "nan", "nan"),
        ("u", "q", t): (None, "None", "None"), ("v", "p", t + hour): (None, "None", "None"),
    }


def test_users_still_away_count_as_waiting(spark):
    first = dt.datetime(2026, 10, 1)
    rows = [(u, "s", "view", first + dt.timedelta(days=d), "p", 1.0) for u, days in {"a": (0, 1, 3), "b": (2,), "c": (0, 0, 9)}.items() for d in days]
    found = sorted(tuple(r) for r in returns.return_time_curve(events_of(spark, rows), dt.date(2026, 10, 1), dt.date(2026, 10, 5)).collect())
    # Waits: a 1 and 2 days, then 1 without return; b 2 without; c 4 without.
    assert [r[:3] for r in found] == [(1, 5, 1), (2, 3, 1), (3, 1, 0), (4, 1, 0)]
    assert [round(r[3], 9) for r in found] == [0.8, round(0.8 * 2 / 3, 9), round(0.8 * 2 / 3, 9), round(0.8 * 2 / 3, 9)]


def test_frequent_paths_equal_brute_force(spark):
    rnd = random.Random(2)
    sessions = [[rnd.choice(["view", "view", "cart", "buy", " view"]) for _ in range(rnd.randrange(1, 7))] for _ in range(40)]
    counts: dict[tuple, int] = {}
    for actions in sessions:
        for path in {p for n in range(1, len(actions) + 1) for p in itertools.combinations(actions, n)}:
            counts[path] = counts.get(path, 0) + 1
    table = spark.createDataFrame([(str(i), s) for i, s in enumerate(sessions)], "session_id string, actions array<string>")
    for share in (0.1, 0.25):
        found = {tuple(r.path): (r.sessions, r.share) for r in paths.frequent_action_paths(table, share).collect()}
        assert found == {path: (n, n / 40) for path, n in counts.items() if n >= share * 40}
    assert paths.frequent_action_paths(table.limit(0)).count() == 0


def test_purchase_credit_by_hand(spark):
    t = dt.datetime(2026, 10, 1)
    stories = [("ad", "view", "purchase", "view"), ("view", "purchase"), ("ad",), ("view",)]
    rows = [("u", f"s{i}", a, t + dt.timedelta(minutes=m), "p", 1.0) for i, story in enumerate(stories) for m, a in enumerate(story)]
    found = {r.action: (r.removal_effect, r.credit) for r in paths.purchase_credit_by_action(events_of(spark, rows)).collect()}
    # From the start half go to each; ad leads to view half of the time; view to a purchase two times in three.
    # P = 1/2 * 2/3 + 1/2 * 1/2 * 2/3 = 1/2; without ad 1/3 are left, without view nothing.
    assert found["ad"] == pytest.approx((1 / 3, 0.5)) and found["view"] == pytest.approx((1.0, 1.5))
    nobody = paths.purchase_credit_by_action(events_of(spark, [r for r in rows if r[2] != "purchase"]))
    assert nobody.count() == 0
