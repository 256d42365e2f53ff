"""Recommendations find what users turn to; region names match in any spelling."""

from __future__ import annotations

import os

import pytest

from clicktrail.operators.clean import clean_events
from clicktrail.operators.recommend import recommend_products, user_products
from clicktrail.operators.spellings import region_spellings
from clicktrail.plans.journeys import product_recommendations
from clicktrail.sources.tables import click_journeys

PAIRS = "user_id string, product_id string"


def recommended(df) -> dict[str, list[str]]:
    rows = sorted(df.collect(), key=lambda r: (r.user_id, r.product_rank))
    found: dict[str, list[str]] = {}
    for row in rows:
        found.setdefault(row.user_id, []).append(row.product_id)
        assert row.product_rank == len(found[row.user_id])
    for first, second in zip(rows, rows[1:]):
        assert first.user_id != second.user_id or first.score >= second.score
    return found


def test_taste_first_then_popularity(spark):
    pairs = [(f"u{i}", p) for i in range(4) for p in ("a", "b", "c")] + [("new", "a"), ("odd", "z"), ("v1", "y"), ("v2", "y")]
    found = recommended(recommend_products(spark.createDataFrame(pairs, PAIRS), most=3))
    assert found["new"] == ["b", "c", "y"]
    assert found["odd"] == ["a", "b", "c"]
    assert found["u0"] == ["y", "z"]  # nothing else is new


def test_a_user_who_has_seen_nearly_everything(spark):
    pairs = [("crawler", f"p{i:03}") for i in range(700)] + [(f"u{i}", f"p{i + 690:03}") for i in range(15)]
    found = recommended(recommend_products(spark.createDataFrame(pairs, PAIRS)))
    assert found["crawler"] == [f"p{i}" for i in range(700, 705)]
    assert all(len(products) == 10 for user, products in found.items() if user != "crawler")
    assert recommend_products(spark.createDataFrame([], PAIRS)).count() == 0


def test_hits_at_least_twice_the_popular_products(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    events = clean_events(click_journeys(spark, base))
    past = {tuple(r) for r in user_products(events, before="2026-10-22").collect()}
    users = {user for user, _ in past}
    later: dict[str, set[str]] = {}
    for user, product in map(tuple, user_products(events.filter("event_date >= '2026-10-22'")).collect()):
        if user in users and (user, product) not in past:
            later.setdefault(user, set()).add(product)
    counts: dict[str, int] = {}
    for _, product in past:
        counts[product] = counts.get(product, 0) + 1
    popular = sorted(counts, key=lambda p: (-counts[p], p))
    plain = {u: [p for p in popular[:3_000] if (u, p) not in past][:10] for u in later}
    found = recommended(product_recommendations(spark, base))
    assert set(found) == users and all(len(products) == 10 for products in found.values())
    assert not any((user, p) in past for user, products in found.items() for p in products)

    def share(lists: dict[str, list[str]]) -> float:
        return sum(bool(later[user] & set(lists[user])) for user in later) / len(later)

    assert len(later) > 1_000 and share(found) > 2 * share(plain)


@pytest.mark.parametrize(
    "spellings, main",
    [
        ({"Ор\u0451л": 2, "ор\u0435\u0308л": 1, " ОР\u0401Л ": 3}, " ОР\u0401Л "),  # composed and decomposed
        ({"Орел": 1}, "Орел"),  # another letter
        ({"Straße": 1, "STRASSE": 1, "strasse": 1}, "STRASSE"),
        ({"New York": 1, "new york": 2}, "new york"),
        ({"New  York": 1}, "New  York"),
        ({"": 1, "  ": 2}, "  "),
        ({"\tx": 1}, "\tx"),
        ({"x": 1}, "x"),
    ],
)
def test_spellings_of_one_name(spark, spellings, main):
    others = {"Another": 5, "Орел": 1, "x ": 1} if main not in ("Орел", "x") else {"Another": 5, "Орёл": 9}
    rows = [(text,) for names in (spellings, others) for text, n in names.items() for _ in range(n)]
    found = {r.region: r for r in region_spellings(spark.createDataFrame(rows, "region string")).collect()}
    assert len(found) == len({**spellings, **others})
    for text, n in spellings.items():
        assert (found[text].events, found[text].main_region, found[text].name_events) == (n, main, sum(spellings.values()))
