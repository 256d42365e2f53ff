"""Each report job against its DuckDB twin, on the small tables and the odd ones."""

from __future__ import annotations

import os

import pytest

from clicktrail.operators import quality
from clicktrail.plans import reports
from tests.compare import duck, rows_equal

# (job, SQL twin) pairs.
PAIRS = {
    "clean_events": (reports.clean_events, reports.CLEAN_EVENTS_SQL),
    "dedup_events": (reports.dedup_events, reports.DEDUP_EVENTS_SQL),
    "fill_defaults": (reports.fill_defaults, reports.FILL_DEFAULTS_SQL),
    "filter_user": (reports.filter_user, reports.FILTER_USER_SQL),
    "filter_duration": (reports.filter_duration, reports.FILTER_DURATION_SQL),
    "filter_price": (reports.filter_price, reports.FILTER_PRICE_SQL),
    "filter_timestamp": (reports.filter_timestamp, reports.FILTER_TIMESTAMP_SQL),
    "parse_timestamp": (reports.parse_timestamp, reports.PARSE_TIMESTAMP_SQL),
    "time_parts": (reports.time_parts, reports.TIME_PARTS_SQL),
    "session_category": (reports.session_category_report, reports.SESSION_CATEGORY_SQL),
    "price_category": (reports.price_category_report, reports.PRICE_CATEGORY_SQL),
    "activity_by_region_hour": (reports.activity_by_region_hour, reports.ACTIVITY_BY_REGION_HOUR_SQL),
    "device_statistics": (reports.device_statistics, reports.DEVICE_STATISTICS_SQL),
    "user_totals": (reports.user_totals, reports.USER_TOTALS_SQL),
    "top_users": (reports.top_users, reports.TOP_USERS_SQL),
    "daily_activity": (reports.daily_activity, reports.DAILY_ACTIVITY_SQL),
    "region_totals": (reports.region_totals, reports.REGION_TOTALS_SQL),
    "top_regions": (reports.top_regions, reports.TOP_REGIONS_SQL),
    "latest_days": (reports.latest_days, reports.LATEST_DAYS_SQL),
    "raw_profile": (reports.raw_profile, reports.RAW_PROFILE_SQL),
    "column_profile": (reports.column_profile, reports.COLUMN_PROFILE_SQL),
    "stage_counts": (reports.stage_counts, reports.STAGE_COUNTS_SQL),
    "run_summary": (reports.run_summary, reports.RUN_SUMMARY_SQL),
    "dirty_value_census": (reports.dirty_value_census, reports.DIRTY_VALUE_CENSUS_SQL),
    "duplicate_census": (reports.duplicate_census, reports.DUPLICATE_CENSUS_SQL),
    "conflicting_duplicates": (reports.conflicting_duplicates, reports.CONFLICTING_DUPLICATES_SQL),
    "heavy_users": (reports.heavy_users, reports.HEAVY_USERS_SQL),
    "session_user_backfill": (reports.session_user_backfill, reports.SESSION_USER_BACKFILL_SQL),
    "purchase_revenue_daily": (reports.purchase_revenue_daily, reports.PURCHASE_REVENUE_DAILY_SQL),
    "session_summary": (reports.session_summary, reports.SESSION_SUMMARY_SQL),
    "user_session_counts": (reports.user_session_counts, reports.USER_SESSION_COUNTS_SQL),
    "action_mix_daily": (reports.action_mix_daily, reports.ACTION_MIX_DAILY_SQL),
    "top_products": (reports.top_products, reports.TOP_PRODUCTS_SQL),
    "funnel_daily": (reports.funnel_daily, reports.FUNNEL_DAILY_SQL),
    "retention_cohorts": (reports.retention_cohorts, reports.RETENTION_COHORTS_SQL),
    "user_first_last_seen": (reports.user_first_last_seen, reports.USER_FIRST_LAST_SEEN_SQL),
    "region_day_rollup": (reports.region_day_rollup, reports.REGION_DAY_ROLLUP_SQL),
    "device_region_pivot": (reports.device_region_pivot, reports.DEVICE_REGION_PIVOT_SQL),
    "hour_of_week_profile": (reports.hour_of_week_profile, reports.HOUR_OF_WEEK_PROFILE_SQL),
    "region_hour_anomalies": (reports.region_hour_anomalies, reports.REGION_HOUR_ANOMALIES_SQL),
    "user_session_components": (reports.user_session_components, reports.USER_SESSION_COMPONENTS_SQL),
    "conversion_by_device_daily": (
        reports.conversion_by_device_daily, reports.CONVERSION_BY_DEVICE_DAILY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    job, sql = PAIRS[name]
    ok, why = rows_equal(job(spark, base), duck(base), sql)
    assert ok, f"{name} on {folder}: {why}"


def test_raw_profile_reads_no_row_twice(spark):
    """NULL is no value and '' is one; rows are not multiplied to count several columns."""
    rows = [("a", "r", "2", 1), ("a", "", "10", -1), (None, None, None, None), ("", "r", "x", 5)]
    raw = spark.createDataFrame(rows, "user_id string, region string, timestamp string, duration_sec int")
    profile = quality.raw_profile(raw)
    assert tuple(profile.first()) == (4, 2, 2, "10", "x", 2, 1)
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
