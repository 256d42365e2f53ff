"""The published result tables and the roll-ups and top-k reports built on them.

Every table is a grouped aggregate over cleaned events, so each runs as a
partial aggregate before one shuffle on its grouping keys. Counts of distinct
users are exact. The hot keys of this data ('unknown_user', a crawler) are
absorbed by the map-side partial aggregation; no operator here partitions by
user alone with a window.

Metric names keep their historical meanings: `total_revenue`, `total_spent`
and `daily_revenue` sum the price of every event, not only purchases, and
`session_count` / `total_sessions` count events, not sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def activity_by_region_hour(cleaned: DataFrame, sort: bool = True) -> DataFrame:
    """Per region, date and hour: events, distinct users, mean duration, price sum and mean.

    With `sort`, rows come in key order, as published; roll-ups pass False to
    skip the global sort.
    """
    out = (
        cleaned.groupBy("region", "event_date", "event_hour")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("user_id").alias("unique_users"),
            F.avg("duration_sec").alias("avg_duration"),
            F.sum("price").alias("total_revenue"),
            F.avg("price").alias("avg_price"),
        )
    )
    return out.orderBy("region", "event_date", "event_hour") if sort else out


def device_statistics(cleaned: DataFrame) -> DataFrame:
    """Per device and duration band: events, mean duration, distinct users."""
    return (
        cleaned.groupBy("device", "session_category")
        .agg(
            F.count(F.lit(1)).alias("session_count"),
            F.avg("duration_sec").alias("avg_duration"),
            F.count_distinct("user_id").alias("unique_users"),
        )
        .orderBy("device", F.desc("session_count"), "session_category")
    )


def user_totals(cleaned: DataFrame) -> DataFrame:
    """Per user and region: events, summed duration and summed price."""
    return cleaned.groupBy("user_id", "region").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("duration_sec").cast("long").alias("total_time"),
        F.sum("price").alias("total_spent"),
    )


def top_users(cleaned: DataFrame, k: int = 100) -> DataFrame:
    """The k most active (user, region) pairs, ranked 1..k without ties.

    Order: total_sessions descending, then user_id and region ascending. The
    limit plans as a top-k (`TakeOrderedAndProject`): each task keeps only its
    own k best rows, so the ranking window afterwards sees k rows.
    """
    order = [F.desc("total_sessions"), F.asc("user_id"), F.asc("region")]
    best = user_totals(cleaned).orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.orderBy("rank")


def daily_activity(cleaned: DataFrame, sort: bool = True) -> DataFrame:
    """Per calendar day: events, distinct users and price sum."""
    out = (
        cleaned.groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("daily_events"),
            F.count_distinct("user_id").alias("daily_users"),
            F.sum("price").alias("daily_revenue"),
        )
    )
    return out.orderBy("event_date") if sort else out


def result_tables(cleaned: DataFrame, top_k: int = 100) -> dict[str, DataFrame]:
    """The four published result tables, keyed by name, from one cleaned table."""
    return {
        "activity_by_region_hour": activity_by_region_hour(cleaned),
        "device_statistics": device_statistics(cleaned),
        "top_users": top_users(cleaned, top_k),
        "daily_activity": daily_activity(cleaned),
    }


def region_totals(region_hours: DataFrame) -> DataFrame:
    """Roll the region-hour table up to total events per region."""
    return region_hours.groupBy("region").agg(
        F.sum("total_events").cast("long").alias("total_events")
    )


def top_regions(totals: DataFrame, k: int = 5) -> DataFrame:
    """The k regions with the most events; ties go to the smaller region name."""
    return totals.orderBy(F.desc("total_events"), F.asc("region")).limit(k)


def latest_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k latest days that have events, newest first."""
    return daily.orderBy(F.desc("event_date")).limit(k)
