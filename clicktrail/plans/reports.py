"""Report jobs over the typed raw click table.

Each job takes (spark, base_dir), reads `click_events.parquet` under base_dir
and returns a lazy DataFrame. Next to each job sits the same question asked in
DuckDB SQL over a view named `click_events`; tests run both and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clicktrail.functions.bands import price_category, session_category
from clicktrail.functions.time import event_time_parts, parse_event_time
from clicktrail.operators import approx, behaviour, clean, forecast, graph, metrics, quality, sampling, spellings
from clicktrail.sources.tables import click_events


def _cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.clean_events(click_events(spark, base_dir))


# --- cleaning steps ---------------------------------------------------------

CLEAN_EVENTS_SQL = """
WITH dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, session_id, "timestamp"
      ORDER BY action ASC NULLS LAST, region ASC NULLS LAST, device ASC NULLS LAST,
               duration_sec ASC NULLS LAST, product_id ASC NULLS LAST, price ASC NULLS LAST) AS rn
    FROM click_events) WHERE rn = 1
), filled AS (
  SELECT coalesce(user_id, 'unknown_user') AS user_id, session_id, action, "timestamp",
         coalesce(region, 'Неизвестно') AS region, coalesce(device, 'unknown') AS device,
         duration_sec, product_id, price
  FROM dedup
), kept AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp",
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_timestamp
  FROM filled WHERE user_id <> '' AND duration_sec > 0 AND price >= 0
)
SELECT user_id, session_id, action, "timestamp", region, device, duration_sec, product_id, price,
       event_timestamp,
       CAST(event_timestamp AS DATE) AS event_date,
       CAST(hour(event_timestamp) AS INTEGER) AS event_hour,
       CAST(dayofweek(event_timestamp) + 1 AS INTEGER) AS event_dayofweek,
       CASE WHEN duration_sec < 60 THEN 'short' WHEN duration_sec <= 300 THEN 'medium'
            ELSE 'long' END AS session_category,
       CASE WHEN price < 100 THEN 'low' WHEN price <= 500 THEN 'medium'
            ELSE 'high' END AS price_category
FROM kept WHERE event_timestamp IS NOT NULL
"""

# Prefix that names the cleaned rows `c` for the report queries below.
_WITH_CLEAN = f"WITH c AS ({CLEAN_EVENTS_SQL})\n"

# DuckDB twin of parse_event_time: strict layout first, then a calendar check.
_PARSED_TS = """CASE WHEN regexp_full_match("timestamp",
    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END"""


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, enriched events: deduplicate, fill, filter, parse and band."""
    return _cleaned(spark, base_dir)


DEDUP_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, session_id, "timestamp"
    ORDER BY action ASC NULLS LAST, region ASC NULLS LAST, device ASC NULLS LAST,
             duration_sec ASC NULLS LAST, product_id ASC NULLS LAST, price ASC NULLS LAST) AS rn
  FROM click_events) WHERE rn = 1
"""


def dedup_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One raw row per event key with a fixed survivor."""
    return clean.dedup_events(click_events(spark, base_dir))


FILL_DEFAULTS_SQL = """
SELECT coalesce(user_id, 'unknown_user') AS user_id, session_id, action, "timestamp",
       coalesce(region, 'Неизвестно') AS region, coalesce(device, 'unknown') AS device,
       duration_sec, product_id, price
FROM click_events
"""


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with NULL region, device and user replaced by the default words."""
    return clean.fill_defaults(click_events(spark, base_dir))


FILTER_USER_SQL = f"SELECT * FROM ({FILL_DEFAULTS_SQL}) WHERE user_id <> ''"


def filter_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled raw rows without the empty-string user."""
    return clean.filter_user(clean.fill_defaults(click_events(spark, base_dir)))


FILTER_DURATION_SQL = "SELECT * FROM click_events WHERE duration_sec > 0"


def filter_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with a positive duration."""
    return clean.filter_duration(click_events(spark, base_dir))


FILTER_PRICE_SQL = "SELECT * FROM click_events WHERE price >= 0"


def filter_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with a non-negative (or NaN) price."""
    return clean.filter_price(click_events(spark, base_dir))


FILTER_TIMESTAMP_SQL = f"""
SELECT * FROM (SELECT *, {_PARSED_TS} AS event_timestamp FROM click_events)
WHERE event_timestamp IS NOT NULL
"""


def filter_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose timestamp parses, with the parsed time added."""
    return clean.filter_timestamp(click_events(spark, base_dir))


PARSE_TIMESTAMP_SQL = f'SELECT "timestamp", {_PARSED_TS} AS event_timestamp FROM click_events'


def parse_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw timestamp text with its parsed time, NULL when invalid."""
    return click_events(spark, base_dir).select(
        "timestamp", parse_event_time("timestamp").alias("event_timestamp")
    )


TIME_PARTS_SQL = f"""
SELECT event_timestamp, CAST(event_timestamp AS DATE) AS event_date,
       CAST(hour(event_timestamp) AS INTEGER) AS event_hour,
       CAST(dayofweek(event_timestamp) + 1 AS INTEGER) AS event_dayofweek
FROM ({FILTER_TIMESTAMP_SQL})
"""


def time_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date, hour and day of week of every parsable raw timestamp."""
    parsed = clean.filter_timestamp(click_events(spark, base_dir))
    return parsed.select("event_timestamp", *[v.alias(k) for k, v in event_time_parts("event_timestamp").items()])


SESSION_CATEGORY_SQL = """
SELECT duration_sec, CASE WHEN duration_sec < 60 THEN 'short' WHEN duration_sec <= 300
       THEN 'medium' ELSE 'long' END AS session_category FROM click_events
"""


def session_category_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw duration with its band."""
    return click_events(spark, base_dir).select(
        "duration_sec", session_category("duration_sec").alias("session_category")
    )


PRICE_CATEGORY_SQL = """
SELECT price, CASE WHEN price < 100 THEN 'low' WHEN price <= 500
       THEN 'medium' ELSE 'high' END AS price_category FROM click_events
"""


def price_category_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw price with its band."""
    return click_events(spark, base_dir).select(
        "price", price_category("price").alias("price_category")
    )


def preview_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five cleaned events in the six preview columns."""
    return quality.preview_events(_cleaned(spark, base_dir))


# --- the four result tables and their roll-ups ------------------------------

ACTIVITY_BY_REGION_HOUR_SQL = _WITH_CLEAN + """
SELECT region, event_date, event_hour, count(*) AS total_events,
       count(DISTINCT user_id) AS unique_users, avg(duration_sec) AS avg_duration,
       sum(price) AS total_revenue, avg(price) AS avg_price
FROM c GROUP BY region, event_date, event_hour ORDER BY region, event_date, event_hour
"""


def activity_by_region_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, users, mean duration and price totals per region, date and hour."""
    return metrics.activity_by_region_hour(_cleaned(spark, base_dir))


DEVICE_STATISTICS_SQL = _WITH_CLEAN + """
SELECT device, session_category, count(*) AS session_count, avg(duration_sec) AS avg_duration,
       count(DISTINCT user_id) AS unique_users
FROM c GROUP BY device, session_category
ORDER BY device, session_count DESC, session_category
"""


def device_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, mean duration and users per device and duration band."""
    return metrics.device_statistics(_cleaned(spark, base_dir))


USER_TOTALS_SQL = _WITH_CLEAN + """
SELECT user_id, region, count(*) AS total_sessions, CAST(sum(duration_sec) AS BIGINT) AS total_time,
       sum(price) AS total_spent
FROM c GROUP BY user_id, region
"""


def user_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, time and spend per user and region."""
    return metrics.user_totals(_cleaned(spark, base_dir))


TOP_USERS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_sessions DESC, user_id, region) AS rank
FROM ({USER_TOTALS_SQL}) ORDER BY total_sessions DESC, user_id, region LIMIT 100
"""


def top_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most active (user, region) pairs, ranked."""
    return metrics.top_users(_cleaned(spark, base_dir))


DAILY_ACTIVITY_SQL = _WITH_CLEAN + """
SELECT event_date, count(*) AS daily_events, count(DISTINCT user_id) AS daily_users,
       sum(price) AS daily_revenue
FROM c GROUP BY event_date ORDER BY event_date
"""


def daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, users and price total per day."""
    return metrics.daily_activity(_cleaned(spark, base_dir))


REGION_TOTALS_SQL = _WITH_CLEAN + "SELECT region, count(*) AS total_events FROM c GROUP BY region"


def region_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned events per region, rolled up from the region-hour table."""
    return metrics.region_totals(metrics.activity_by_region_hour(_cleaned(spark, base_dir), sort=False))


TOP_REGIONS_SQL = f"SELECT * FROM ({REGION_TOTALS_SQL}) ORDER BY total_events DESC, region LIMIT 5"


def top_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five regions with the most cleaned events."""
    hours = metrics.activity_by_region_hour(_cleaned(spark, base_dir), sort=False)
    return metrics.top_regions(metrics.region_totals(hours))


LATEST_DAYS_SQL = f"SELECT * FROM ({DAILY_ACTIVITY_SQL}) ORDER BY event_date DESC LIMIT 5"


def latest_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five latest days with cleaned events."""
    return metrics.latest_days(metrics.daily_activity(_cleaned(spark, base_dir), sort=False))


# --- profiles and data quality ---------------------------------------------

RAW_PROFILE_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT region) AS distinct_regions, min("timestamp") AS min_timestamp,
       max("timestamp") AS max_timestamp,
       count(*) FILTER (WHERE user_id IS NULL OR user_id = '') AS blank_users,
       count(*) FILTER (WHERE duration_sec < 0) AS negative_durations
FROM click_events
"""


def raw_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row profile of the raw rows."""
    return quality.raw_profile(click_events(spark, base_dir))


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS ordinal, '{name}' AS column_name, '{kind}' AS data_type, "
    f"count({name}) AS non_null, count(*) AS total_rows FROM click_events"
    for i, (name, kind) in enumerate(
        [
            ("user_id", "string"), ("session_id", "string"), ("action", "string"),
            ('"timestamp"', "string"), ("region", "string"), ("device", "string"),
            ("duration_sec", "int"), ("product_id", "string"), ("price", "double"),
        ]
    )
).replace("'\"timestamp\"'", "'timestamp'")


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and non-NULL count of each raw column."""
    return quality.column_profile(click_events(spark, base_dir))


STAGE_COUNTS_SQL = f"""
SELECT 'raw' AS stage, count(*) AS row_count FROM click_events
UNION ALL SELECT 'deduplicated', count(*) FROM ({DEDUP_EVENTS_SQL})
UNION ALL SELECT 'cleaned', count(*) FROM ({CLEAN_EVENTS_SQL})
"""


def stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts at ingest, after deduplication and after cleaning."""
    return quality.stage_counts(click_events(spark, base_dir))


RUN_SUMMARY_SQL = _WITH_CLEAN + """
SELECT count(*) AS cleaned_rows, 15 AS column_count, min(event_date) AS min_event_date,
       max(event_date) AS max_event_date, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT region) AS distinct_regions
FROM c
"""


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row statistics of the cleaned table."""
    return quality.run_summary(_cleaned(spark, base_dir))


DIRTY_VALUE_CENSUS_SQL = f"""
SELECT rule, rows, total_rows FROM (
  SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE user_id IS NULL) AS user_null,
    count(*) FILTER (WHERE user_id = '') AS user_empty,
    count(*) FILTER (WHERE session_id IS NULL) AS session_null,
    count(*) FILTER (WHERE action IS NULL OR action NOT IN
      ('view', 'click', 'search', 'add_to_cart', 'purchase', 'login', 'logout')) AS action_unexpected,
    count(*) FILTER (WHERE ({_PARSED_TS}) IS NULL) AS timestamp_invalid,
    count(*) FILTER (WHERE region IS NULL OR region = '') AS region_missing,
    count(*) FILTER (WHERE device IS NULL OR device NOT IN ('mobile', 'desktop', 'tablet'))
      AS device_unexpected,
    count(*) FILTER (WHERE duration_sec IS NULL OR duration_sec <= 0) AS duration_not_positive,
    count(*) FILTER (WHERE price IS NULL OR price < 0) AS price_invalid
  FROM click_events
) UNPIVOT (rows FOR rule IN (user_null, user_empty, session_null, action_unexpected,
  timestamp_invalid, region_missing, device_unexpected, duration_not_positive, price_invalid))
"""


def dirty_value_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows breaking each data rule."""
    return quality.dirty_value_census(click_events(spark, base_dir))


DUPLICATE_CENSUS_SQL = """
WITH k AS (SELECT user_id, session_id, "timestamp", sum(n) AS copies, count(*) AS variants
      FROM (SELECT *, count(*) AS n FROM click_events GROUP BY ALL)
      GROUP BY user_id, session_id, "timestamp")
SELECT CAST(sum(copies) AS BIGINT) AS total_rows, CAST(sum(variants) AS BIGINT) AS distinct_rows,
       count(*) AS distinct_keys, CAST(sum(copies) - sum(variants) AS BIGINT) AS exact_copies,
       count(*) FILTER (WHERE variants > 1) AS conflicting_keys,
       CAST(sum(copies) - count(*) AS BIGINT) AS removed_by_dedup
FROM k
"""


def duplicate_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies and key collisions in the raw rows."""
    return quality.duplicate_census(click_events(spark, base_dir))


CONFLICTING_DUPLICATES_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM click_events GROUP BY ALL)
SELECT user_id, session_id, "timestamp", CAST(sum(n) AS BIGINT) AS copies, count(*) AS variants,
  list_sort(list_filter([
    CASE WHEN count(DISTINCT action) + max(CASE WHEN action IS NULL THEN 1 ELSE 0 END) > 1
         THEN 'action' END,
    CASE WHEN count(DISTINCT region) + max(CASE WHEN region IS NULL THEN 1 ELSE 0 END) > 1
         THEN 'region' END,
    CASE WHEN count(DISTINCT device) + max(CASE WHEN device IS NULL THEN 1 ELSE 0 END) > 1
         THEN 'device' END,
    CASE WHEN count(DISTINCT duration_sec) + max(CASE WHEN duration_sec IS NULL THEN 1 ELSE 0 END) > 1
         THEN 'duration_sec' END,
    CASE WHEN count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) > 1
         THEN 'product_id' END,
    CASE WHEN count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) > 1
         THEN 'price' END], lambda x: x IS NOT NULL)) AS differing
FROM v GROUP BY user_id, session_id, "timestamp" HAVING count(*) > 1
"""


def conflicting_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event keys whose raw rows disagree, with the differing columns."""
    return quality.conflicting_duplicates(click_events(spark, base_dir))


HEAVY_USERS_SQL = _WITH_CLEAN + """
SELECT user_id, count(*) AS events, count(*) / (SELECT count(*) FROM c) AS share,
       count(DISTINCT session_id) AS sessions,
       CASE WHEN count(DISTINCT session_id) > 0
            THEN count(*) / count(DISTINCT session_id) END AS events_per_session
FROM c GROUP BY user_id
HAVING count(*) / (SELECT count(*) FROM c) >= 0.01
ORDER BY events DESC, user_id
"""


def heavy_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users producing at least one percent of cleaned events."""
    return quality.heavy_users(_cleaned(spark, base_dir))


SESSION_USER_BACKFILL_SQL = _WITH_CLEAN + """
SELECT session_id, min(user_id) FILTER (WHERE user_id NOT IN ('unknown_user', '')) AS user_id,
       count(*) FILTER (WHERE user_id = 'unknown_user') AS filled_rows
FROM c WHERE session_id IS NOT NULL GROUP BY session_id
HAVING count(DISTINCT user_id) FILTER (WHERE user_id NOT IN ('unknown_user', '')) = 1
   AND count(*) FILTER (WHERE user_id = 'unknown_user') > 0
"""


def session_user_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anonymous events of sessions that belong to exactly one known user."""
    return quality.session_user_backfill(_cleaned(spark, base_dir))


# --- behaviour ---------------------------------------------------------------

PURCHASE_REVENUE_DAILY_SQL = _WITH_CLEAN + """
SELECT event_date, count(*) AS events, count(*) FILTER (WHERE action = 'purchase') AS purchases,
       count(DISTINCT user_id) FILTER (WHERE action = 'purchase') AS buyers,
       coalesce(sum(price) FILTER (WHERE action = 'purchase'), 0.0) AS purchase_revenue
FROM c GROUP BY event_date
"""


def purchase_revenue_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue from purchase events only, per day."""
    return behaviour.purchase_revenue_daily(_cleaned(spark, base_dir))


SESSION_SUMMARY_SQL = _WITH_CLEAN + """
SELECT session_id, count(DISTINCT user_id) AS users, count(*) AS events,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       date_diff('second', min(event_timestamp), max(event_timestamp)) AS span_sec,
       CAST(sum(duration_sec) AS BIGINT) AS total_duration,
       count(*) FILTER (WHERE action = 'purchase') AS purchases
FROM c WHERE session_id IS NOT NULL GROUP BY session_id
"""


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per real session."""
    return behaviour.session_summary(_cleaned(spark, base_dir))


USER_SESSION_COUNTS_SQL = _WITH_CLEAN + """
SELECT user_id, count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(DISTINCT event_date) AS active_days, count(DISTINCT region) AS regions
FROM c GROUP BY user_id
"""


def user_session_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, sessions, active days and regions per user."""
    return behaviour.user_session_counts(_cleaned(spark, base_dir))


ACTION_MIX_DAILY_SQL = _WITH_CLEAN + """
SELECT event_date, action, count(*) AS events, count(DISTINCT user_id) AS users
FROM c GROUP BY event_date, action
"""


def action_mix_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and users per day and action."""
    return behaviour.action_mix_daily(_cleaned(spark, base_dir))


TOP_PRODUCTS_SQL = _WITH_CLEAN + """
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank FROM (
  SELECT product_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
         sum(price) AS revenue
  FROM c WHERE action = 'purchase' AND product_id IS NOT NULL GROUP BY product_id)
ORDER BY revenue DESC, product_id LIMIT 20
"""


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 products with the highest purchase revenue."""
    return behaviour.top_products(_cleaned(spark, base_dir))


FUNNEL_DAILY_SQL = _WITH_CLEAN + """
, s AS (
  SELECT session_id, CAST(min(event_timestamp) AS DATE) AS session_date,
         min(event_timestamp) FILTER (WHERE action = 'view') AS first_view
  FROM c WHERE session_id IS NOT NULL GROUP BY session_id
), t AS (
  SELECT s.session_id,
         min(c.event_timestamp) FILTER (WHERE c.action = 'add_to_cart'
                                          AND c.event_timestamp >= s.first_view) AS first_cart,
         max(c.event_timestamp) FILTER (WHERE c.action = 'purchase') AS last_purchase
  FROM s JOIN c ON c.session_id = s.session_id GROUP BY s.session_id
)
SELECT session_date, count(*) AS sessions,
       count(*) FILTER (WHERE first_view IS NOT NULL) AS viewed,
       count(*) FILTER (WHERE first_cart IS NOT NULL) AS carted,
       count(*) FILTER (WHERE first_cart IS NOT NULL AND last_purchase >= first_cart) AS purchased
FROM s LEFT JOIN t USING (session_id) GROUP BY session_date
"""


def funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per day that viewed, then carted, then purchased."""
    return behaviour.funnel_daily(_cleaned(spark, base_dir))


RETENTION_COHORTS_SQL = _WITH_CLEAN + """
, a AS (SELECT DISTINCT user_id, event_date FROM c WHERE user_id <> 'unknown_user'),
  k AS (SELECT user_id, min(event_date) AS cohort_date FROM a GROUP BY user_id),
  z AS (SELECT cohort_date, count(*) AS cohort_size FROM k GROUP BY cohort_date)
SELECT k.cohort_date, CAST(a.event_date - k.cohort_date AS INTEGER) AS day_offset,
       z.cohort_size, count(*) AS active_users
FROM a JOIN k USING (user_id) JOIN z ON z.cohort_date = k.cohort_date
GROUP BY k.cohort_date, day_offset, z.cohort_size
"""


def retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohorts by first active day and their activity on later days."""
    return behaviour.retention_cohorts(_cleaned(spark, base_dir))


USER_FIRST_LAST_SEEN_SQL = _WITH_CLEAN + """
SELECT user_id, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       count(*) AS events, count(DISTINCT region) AS regions
FROM c GROUP BY user_id
"""


def user_first_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last time each user was seen."""
    return behaviour.user_first_last_seen(_cleaned(spark, base_dir))


REGION_DAY_ROLLUP_SQL = _WITH_CLEAN + """
SELECT CASE grouping(region, event_date) WHEN 0 THEN 'region_day' WHEN 1 THEN 'region'
            ELSE 'all' END AS level,
       region, event_date, count(*) AS events, count(DISTINCT user_id) AS users,
       sum(price) AS revenue
FROM c GROUP BY ROLLUP (region, event_date)
"""


def region_day_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, users and revenue per region and day with subtotals."""
    return behaviour.region_day_rollup(_cleaned(spark, base_dir))


DEVICE_REGION_PIVOT_SQL = _WITH_CLEAN + """
SELECT region, count(*) FILTER (WHERE device = 'mobile') AS mobile,
       count(*) FILTER (WHERE device = 'desktop') AS desktop,
       count(*) FILTER (WHERE device = 'tablet') AS tablet,
       count(*) FILTER (WHERE device NOT IN ('mobile', 'desktop', 'tablet')) AS other,
       count(*) AS total
FROM c GROUP BY region
"""


def device_region_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per region with one column per device kind."""
    return behaviour.device_region_pivot(_cleaned(spark, base_dir))


REGION_SPELLINGS_SQL = _WITH_CLEAN + """
, r AS (SELECT region, count(*) AS events, lower(nfc_normalize(trim(region, ' '))) AS name FROM c GROUP BY region)
SELECT region, events,
       first_value(region) OVER (PARTITION BY name ORDER BY events DESC, region) AS main_region,
       CAST(sum(events) OVER (PARTITION BY name) AS BIGINT) AS name_events
FROM r
"""


def region_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every region text with the spelling to merge it under."""
    return spellings.region_spellings(_cleaned(spark, base_dir))


HOUR_OF_WEEK_PROFILE_SQL = _WITH_CLEAN + """
SELECT event_dayofweek, event_hour, count(*) AS events, count(DISTINCT event_date) AS days,
       count(*) / count(DISTINCT event_date) AS events_per_day
FROM c GROUP BY event_dayofweek, event_hour
"""


def hour_of_week_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per weekday and hour, per calendar day seen."""
    return behaviour.hour_of_week_profile(_cleaned(spark, base_dir))


REGION_HOUR_ANOMALIES_SQL = _WITH_CLEAN + """
, h AS (SELECT region, event_date, event_hour, count(*) AS total_events FROM c
        GROUP BY region, event_date, event_hour),
  s AS (SELECT region, avg(total_events) AS region_mean, stddev_pop(total_events) AS region_stddev
        FROM h GROUP BY region)
SELECT h.region, event_date, event_hour, total_events, region_mean, region_stddev,
       (total_events - region_mean) / region_stddev AS z
FROM h JOIN s USING (region)
WHERE region_stddev > 0 AND abs((total_events - region_mean) / region_stddev) > 3
"""


def region_hour_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region-hours far from their region's usual hourly count."""
    hours = metrics.activity_by_region_hour(_cleaned(spark, base_dir), sort=False)
    return behaviour.region_hour_anomalies(hours)



def hourly_traffic_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected events per region and hour of the week from 24 October, from the hours before it."""
    hours = metrics.activity_by_region_hour(_cleaned(spark, base_dir), sort=False)
    return forecast.hourly_traffic_forecast(hours, dt.date(2026, 10, 24))


# --- approximate aggregates, samples and graphs -----------------------------


def approx_distinct_users_region_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact events and sketched distinct users per region, date and hour."""
    return approx.approx_distinct_users_region_hour(_cleaned(spark, base_dir))


def approx_daily_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact events and sketched distinct users per day."""
    return approx.approx_daily_users(_cleaned(spark, base_dir))


def approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of duration per device."""
    return approx.approx_duration_quantiles(_cleaned(spark, base_dir))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products above one percent of the events that name a product."""
    return approx.frequent_products(_cleaned(spark, base_dir))


def sample_events_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reproducible one-percent sample of cleaned events in every region."""
    return sampling.sample_by_region(_cleaned(spark, base_dir), fraction=0.01, seed=42)


USER_SESSION_COMPONENTS_SQL = _WITH_CLEAN + """
, e AS (SELECT DISTINCT user_id, session_id FROM c
        WHERE session_id IS NOT NULL AND user_id NOT IN ('unknown_user', '')),
  n AS (SELECT DISTINCT user_id FROM c WHERE user_id NOT IN ('unknown_user', '')),
  l AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM e a JOIN e b USING (session_id)
        WHERE a.user_id <> b.user_id),
  r AS (SELECT * FROM (WITH RECURSIVE reach(u, v) AS (
          SELECT user_id, user_id FROM n
          UNION SELECT reach.u, l.v FROM reach JOIN l ON reach.v = l.u)
        SELECT * FROM reach)),
  k AS (SELECT u AS user_id, min(v) AS component_id FROM r GROUP BY u)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM k
"""


def user_session_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identity clusters: users linked through shared sessions, transitively."""
    return graph.user_session_components(_cleaned(spark, base_dir))


# --- models -----------------------------------------------------------------


def session_conversion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every session scored by a purchase model trained on the other sessions' events."""
    from clicktrail.operators import models

    _model, scored = models.train_conversion_model(_cleaned(spark, base_dir))
    return scored


def user_behaviour_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users clustered into behaviour segments."""
    from clicktrail.operators import models

    _model, segments = models.behaviour_segments(_cleaned(spark, base_dir))
    return segments


CONVERSION_BY_DEVICE_DAILY_SQL = _WITH_CLEAN + """
, s AS (
  SELECT session_id, first(device ORDER BY event_timestamp, device) AS device,
         CAST(min(event_timestamp) AS DATE) AS session_date,
         max(CASE WHEN action = 'purchase' THEN 1 ELSE 0 END) AS bought
  FROM c WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT session_date, device, count(*) AS sessions, CAST(sum(bought) AS BIGINT) AS converted,
       sum(bought) / count(*) AS conversion_rate
FROM s GROUP BY session_date, device
"""


def conversion_by_device_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions, purchasing sessions and conversion rate per day and device."""
    return behaviour.conversion_by_device_daily(_cleaned(spark, base_dir))
