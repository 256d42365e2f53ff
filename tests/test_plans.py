"""Plan shapes and invariants: JVM-only plans, top-k, pruning, and stable results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import clean, metrics
from clicktrail.plans import reports
from clicktrail.sources import files
from clicktrail.sources.tables import click_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_no_python_in_report_plans(spark, base):
    for job in (reports.clean_events, reports.activity_by_region_hour, reports.top_users,
                reports.funnel_daily, reports.retention_cohorts, reports.heavy_users):
        plan = _plan(job(spark, base))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_top_users_plans_as_top_k(spark, base):
    df = metrics.top_users(clean.clean_events(click_events(spark, base)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "TakeOrderedAndProject" in _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scan_reads_only_needed_columns(spark, base):
    df = metrics.daily_activity(clean.clean_events(click_events(spark, base)), sort=False)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "product_id" in plan  # survivor choice needs every column
    raw = click_events(spark, base).groupBy("region").count()
    scan = _plan(raw)
    assert "ReadSchema: struct<region:string>" in scan


def test_date_range_read_prunes_partitions(spark, base, scratch):
    files.write_partitioned_events(clean.clean_events(click_events(spark, base)), scratch)
    df = files.read_events_between(spark, scratch, "2026-10-10", "2026-10-16")
    assert "PartitionFilters: [isnotnull(event_date" in _plan(df)
    dates = {r.event_date.isoformat() for r in df.select("event_date").distinct().collect()}
    assert dates and all("2026-10-10" <= d <= "2026-10-16" for d in dates)


def test_results_do_not_depend_on_partitioning(spark, base):
    raw = click_events(spark, base)
    a = clean.clean_events(raw)
    b = clean.clean_events(raw.repartition(17, "region"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_result_tables_sum_to_cleaned_rows(spark, base):
    cleaned = clean.clean_events(click_events(spark, base)).cache()
    n = cleaned.count()
    assert metrics.activity_by_region_hour(cleaned).agg(F.sum("total_events")).first()[0] == n
    assert metrics.device_statistics(cleaned).agg(F.sum("session_count")).first()[0] == n
    assert metrics.user_totals(cleaned).agg(F.sum("total_sessions")).first()[0] == n
    assert metrics.daily_activity(cleaned).agg(F.sum("daily_events")).first()[0] == n
    ranks = [r["rank"] for r in metrics.top_users(cleaned).collect()]
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 100


def test_stage_counts_never_rise(spark, base):
    rows = {r.stage: r.row_count for r in reports.stage_counts(spark, base).collect()}
    assert rows["raw"] >= rows["deduplicated"] >= rows["cleaned"] > 0


def test_cleaning_ignores_the_session_time_zone(spark, base):
    utc = clean.clean_events(click_events(spark, base)).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = clean.clean_events(click_events(spark, base)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(repr, utc)) == sorted(map(repr, local))
