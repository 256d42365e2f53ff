"""Reports on how users move through the shop, from cleaned events: `job(spark, base_dir)`."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import journeys, paths, returns, visits
from clicktrail.operators.clean import clean_events
from clicktrail.operators.recommend import recommend_products, user_products
from clicktrail.plans.reports import CLEAN_EVENTS_SQL
from clicktrail.session import fresh_path
from clicktrail.sources.tables import click_events, click_journeys


def session_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per day, sessions split at pauses of more than half an hour."""
    return visits.visits_per_day(clean_events(click_journeys(spark, base_dir)))


def product_view_to_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: sessions that viewed it and later bought it."""
    return journeys.product_view_to_purchase(clean_events(click_journeys(spark, base_dir)))


def also_viewed_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: the ten products most often viewed in the same sessions."""
    return journeys.also_viewed_products(clean_events(click_journeys(spark, base_dir)))


def action_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each action directly follows another within a session."""
    return journeys.action_transitions(clean_events(click_journeys(spark, base_dir)))


def rolling_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users."""
    return journeys.rolling_active_users(clean_events(click_events(spark, base_dir)))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten products new to each user, learned from what happened before 22 October."""
    path = fresh_path(spark, "user-products")
    user_products(clean_events(click_journeys(spark, base_dir)), before="2026-10-22").write.parquet(path)
    return recommend_products(spark.read.parquet(path))


_CLEAN_JOURNEYS = f"({CLEAN_EVENTS_SQL.replace('FROM click_events', 'FROM click_journeys')})"

# Every second in which a visit starts is compared with all visits of the day.
PEAK_CONCURRENT_VISITS_SQL = f"""
WITH e AS (SELECT session_id, event_timestamp AS t FROM ({CLEAN_EVENTS_SQL}) WHERE session_id IS NOT NULL),
g AS (SELECT session_id, t, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
      FROM e WINDOW w AS (PARTITION BY session_id ORDER BY t)),
n AS (SELECT session_id, t, sum(starts) OVER (PARTITION BY session_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM g),
v AS (SELECT min(t) AS a, max(t) AS b FROM n GROUP BY session_id, visit),
d AS (SELECT unnest(generate_series(date_trunc('day', a), date_trunc('day', b), INTERVAL 1 DAY)) AS day, a, b FROM v),
p AS (SELECT day, greatest(a, day) AS a, b FROM d),
o AS (SELECT s.day, s.a, count(*) AS visits FROM (SELECT DISTINCT day, a FROM p) s
      JOIN p ON p.day = s.day AND p.a <= s.a AND p.b >= s.a GROUP BY s.day, s.a)
SELECT CAST(day AS DATE) AS event_date, (SELECT count(*) FROM p WHERE p.day = o.day) AS visits,
       max(visits) AS peak_visits, arg_max(a, (visits, -epoch(a))) AS peak_at
FROM o GROUP BY day
"""


def peak_concurrent_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: the most visits open in the same second, and when that was."""
    return visits.peak_concurrent_visits(clean_events(click_events(spark, base_dir)))


PURCHASE_PRICE_CHECK_SQL = f"""
WITH c AS (SELECT * FROM {_CLEAN_JOURNEYS} WHERE user_id <> 'unknown_user' AND product_id IS NOT NULL),
v AS (SELECT user_id, product_id, event_timestamp AS seen_at, max(price) AS seen_price FROM c
      WHERE action = 'view' GROUP BY ALL)
SELECT p.user_id, p.session_id, p.event_timestamp AS purchased_at, p.product_id, p.price, v.seen_at, v.seen_price,
       p.price - v.seen_price AS price_change
FROM (SELECT * FROM c WHERE action = 'purchase') p
ASOF LEFT JOIN v ON p.user_id = v.user_id AND p.product_id = v.product_id AND p.event_timestamp >= v.seen_at
"""


def purchase_price_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per purchase: the price at which its user last saw the product."""
    return returns.purchase_price_check(clean_events(click_journeys(spark, base_dir)))


RETURN_TIME_CURVE_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, event_date FROM ({CLEAN_EVENTS_SQL})
           WHERE user_id <> 'unknown_user' AND event_date BETWEEN DATE '2026-10-01' AND DATE '2026-10-30'),
w AS (SELECT lead(event_date) OVER (PARTITION BY user_id ORDER BY event_date) AS next, event_date FROM a),
l AS (SELECT coalesce(next, DATE '2026-10-30') - event_date AS length, next IS NOT NULL AS ended FROM w),
d AS (SELECT CAST(days AS INTEGER) AS days, count(*) AS waiting, count(*) FILTER (WHERE ended AND length = days) AS returned
      FROM range(1, 30) r(days) JOIN l ON length >= days GROUP BY days)
SELECT *, product(1 - returned / waiting) OVER (ORDER BY days) AS still_away FROM d
"""


def return_time_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of users not yet back after so many days, for October."""
    events = clean_events(click_events(spark, base_dir))
    return returns.return_time_curve(events, dt.date(2026, 10, 1), dt.date(2026, 10, 30))


def frequent_action_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequences of actions that at least a tenth of all sessions follow."""
    path = fresh_path(spark, "action-sequences")
    paths.action_sequences(clean_events(click_journeys(spark, base_dir))).write.parquet(path)
    return paths.frequent_action_paths(spark.read.parquet(path))


def purchase_credit_by_action(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each action contributes to purchases, judged by what is lost without it."""
    return paths.purchase_credit_by_action(clean_events(click_journeys(spark, base_dir)))
