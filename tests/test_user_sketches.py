"""Users of date ranges, from stored sketches, against exact counts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from clicktrail.operators.clean import clean_events
from clicktrail.plans import user_sketches
from clicktrail.sources.tables import click_events

FIRST, LAST = dt.date(2026, 10, 1), dt.date(2026, 10, 30)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_range_is_near_the_exact_count(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = clean_events(click_events(spark, base)).select("region", "event_date", "user_id").distinct().collect()
    users: dict[tuple, set[str]] = {}
    for region, day, user in rows:
        for key in ((region, day), (None, day)):
            users.setdefault(key, set()).add(user)
    days = [FIRST + dt.timedelta(n) for n in range(30)]
    exact = {}
    for region in {region for region, _ in users}:
        for i in range(30):
            seen: set[str] = set()
            for day in days[i:]:
                seen |= users.get((region, day), set())
                if seen:
                    exact[region, days[i], day] = len(seen)
    found = user_sketches.approx_users_date_range(spark, base).collect()
    assert len(found) == len(exact)
    for row in found:
        count = exact[row.region, row.first_date, row.last_date]
        assert abs(row.approx_users - count) <= 0.05 * count


def test_one_range_and_a_day_summarised_again(spark, tmp_path):
    path = str(tmp_path / "sketches")
    columns = "region string, event_date date, user_id string"
    day = [FIRST + dt.timedelta(n) for n in range(3)]
    rows = [("a", day[0], "u"), ("a", day[1], "u"), ("b", day[1], "u"), ("b", day[1], "v"), ("a", day[2], "w")]
    user_sketches.store_daily_sketches(spark.createDataFrame(rows, columns), path)

    def between(first: dt.date, last: dt.date) -> dict[str | None, int]:
        return {r.region: round(r.approx_users) for r in user_sketches.users_between(spark, path, first, last).collect()}

    assert between(day[0], day[1]) == {"a": 1, "b": 2, None: 2}
    user_sketches.store_daily_sketches(spark.createDataFrame([("a", day[1], "x")], columns), path)
    assert between(day[0], day[2]) == {"a": 3, None: 3}
    assert between(LAST, LAST) == {}
