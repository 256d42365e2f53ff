"""Sessions, purchases, funnels, cohorts and other behaviour reports on cleaned events.

All are grouped aggregates, joined at most with other aggregates. Nothing is
partitioned by one user or one session with a window, because a single user
(a crawler, or the 'unknown_user' bucket) can hold a large share of all rows;
grouped aggregates merge such keys map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.schema import DEFAULT_USER, KNOWN_DEVICES

PURCHASE = "purchase"
VIEW = "view"
ADD_TO_CART = "add_to_cart"


def _is(action: str) -> F.Column:
    # Exact text: case and spaces make other actions.
    return F.coalesce(F.col("action") == action, F.lit(False))


def purchase_revenue_daily(cleaned: DataFrame) -> DataFrame:
    """Per day: all events, purchases, buyers and revenue of purchases only."""
    bought = _is(PURCHASE)
    return cleaned.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(bought).alias("purchases"),
        F.count_distinct(F.when(bought, F.col("user_id"))).alias("buyers"),
        F.coalesce(F.sum(F.when(bought, F.col("price"))), F.lit(0.0)).alias("purchase_revenue"),
    )


def session_summary(cleaned: DataFrame) -> DataFrame:
    """One row per non-NULL session: users, events, span, time spent and purchases."""
    per = (
        cleaned.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count(F.lit(1)).alias("events"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
            F.sum("duration_sec").cast("long").alias("total_duration"),
            F.count_if(_is(PURCHASE)).alias("purchases"),
        )
    )
    return per.select(
        "session_id",
        "users",
        "events",
        "first_event",
        "last_event",
        F.timestamp_diff("SECOND", "first_event", "last_event").cast("long").alias("span_sec"),
        "total_duration",
        "purchases",
    )


def user_session_counts(cleaned: DataFrame) -> DataFrame:
    """Per user: events, distinct sessions, active days and regions."""
    return cleaned.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_distinct("region").alias("regions"),
    )


def action_mix_daily(cleaned: DataFrame) -> DataFrame:
    """Per day and action as stored (NULL, case and unknown words included)."""
    return cleaned.groupBy("event_date", "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
    )


def top_products(cleaned: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the highest purchase revenue, ranked 1..k."""
    order = [F.desc("revenue"), F.asc("product_id")]
    per = (
        cleaned.filter(_is(PURCHASE) & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum("price").alias("revenue"),
        )
    )
    best = per.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order))).orderBy("rank")


def funnel_daily(cleaned: DataFrame) -> DataFrame:
    """Per session day: sessions that viewed, then carted, then purchased, in order.

    A session is carted if it has an add_to_cart at or after its earliest
    view, and purchased if it has a purchase at or after the earliest such
    cart event. Two grouped passes and a join on session_id: the first finds
    each session's day and earliest view, the second (over cart and purchase
    rows only) the earliest cart after it and the latest purchase.
    """
    rows = cleaned.filter(F.col("session_id").isNotNull()).select(
        "session_id", "action", "event_timestamp"
    )
    firsts = rows.groupBy("session_id").agg(
        F.to_date(F.min("event_timestamp")).alias("session_date"),
        F.min(F.when(_is(VIEW), F.col("event_timestamp"))).alias("first_view"),
    )
    steps = (
        rows.filter(_is(ADD_TO_CART) | _is(PURCHASE))
        .join(firsts.filter(F.col("first_view").isNotNull()).select("session_id", "first_view"), "session_id")
        .groupBy("session_id")
        .agg(
            F.min(
                F.when(
                    _is(ADD_TO_CART) & (F.col("event_timestamp") >= F.col("first_view")),
                    F.col("event_timestamp"),
                )
            ).alias("first_cart"),
            F.max(F.when(_is(PURCHASE), F.col("event_timestamp"))).alias("last_purchase"),
        )
    )
    flags = firsts.join(steps, "session_id", "left").select(
        "session_date",
        F.col("first_view").isNotNull().alias("viewed"),
        F.col("first_cart").isNotNull().alias("carted"),
        F.coalesce(F.col("last_purchase") >= F.col("first_cart"), F.lit(False)).alias("purchased"),
    )
    return flags.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("viewed").alias("viewed"),
        F.count_if("carted").alias("carted"),
        F.count_if("purchased").alias("purchased"),
    )


def retention_cohorts(cleaned: DataFrame) -> DataFrame:
    """Users by first active day, and how many are active again each later day.

    'unknown_user' is not a person and is left out.
    """
    active = (
        cleaned.filter(F.col("user_id") != DEFAULT_USER)
        .select("user_id", "event_date")
        .distinct()
    )
    cohorts = active.groupBy("user_id").agg(F.min("event_date").alias("cohort_date"))
    sizes = cohorts.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "user_id")
        .groupBy("cohort_date", F.date_diff("event_date", "cohort_date").cast("int").alias("day_offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
        .join(sizes, "cohort_date")
        .select("cohort_date", "day_offset", "cohort_size", "active_users")
    )


def user_first_last_seen(cleaned: DataFrame) -> DataFrame:
    """Per user: first and last event time, events and distinct regions."""
    return cleaned.groupBy("user_id").agg(
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("region").alias("regions"),
    )


def region_day_rollup(cleaned: DataFrame) -> DataFrame:
    """Events, users and revenue per (region, day), per region and overall.

    One ROLLUP: distinct users are counted within each row's own scope, so
    subtotals are not sums of the rows below them.
    """
    out = cleaned.rollup("region", "event_date").agg(
        F.grouping_id().alias("_level"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.sum("price").alias("revenue"),
    )
    level = (
        F.when(F.col("_level") == 0, "region_day")
        .when(F.col("_level") == 1, "region")
        .otherwise("all")
    )
    return out.select(level.alias("level"), "region", "event_date", "events", "users", "revenue")


def device_region_pivot(cleaned: DataFrame, devices: tuple[str, ...] = KNOWN_DEVICES) -> DataFrame:
    """Events per region with one column per known device and one for all others.

    Conditional counts in one aggregate: the device columns are fixed, so no
    pivot pass is needed to discover them.
    """
    counts = [F.count_if(F.col("device") == d).alias(d) for d in devices]
    out = cleaned.groupBy("region").agg(*counts, F.count(F.lit(1)).alias("total"))
    other = F.col("total")
    for d in devices:
        other = other - F.col(d)
    return out.select("region", *devices, other.alias("other"), "total")


def hour_of_week_profile(cleaned: DataFrame) -> DataFrame:
    """Events per (day of week, hour), the calendar days seen in each, and their ratio."""
    out = cleaned.groupBy("event_dayofweek", "event_hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_date").alias("days"),
    )
    return out.withColumn("events_per_day", F.col("events") / F.col("days"))


def region_hour_anomalies(region_hours: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Region-hours whose event count lies more than `threshold` deviations from the region mean.

    Mean and population deviation come from a grouped aggregate per region,
    joined back; regions with zero deviation flag nothing.
    """
    stats = region_hours.groupBy("region").agg(
        F.avg("total_events").alias("region_mean"),
        F.stddev_pop("total_events").alias("region_stddev"),
    )
    z = (F.col("total_events") - F.col("region_mean")) / F.col("region_stddev")
    return (
        region_hours.select("region", "event_date", "event_hour", "total_events")
        .join(stats.filter(F.col("region_stddev") > 0), "region")
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) > threshold)
        .select("region", "event_date", "event_hour", "total_events", "region_mean", "region_stddev", "z")
    )


def conversion_by_device_daily(cleaned: DataFrame) -> DataFrame:
    """Per session day and device: real sessions, those with a purchase, and their ratio.

    A session's day and device are those of its earliest event (ties go to
    the smaller device text). Counting sessions rather than events compares
    devices by how often a visit ends in a purchase.
    """
    per_session = (
        cleaned.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min(F.struct("event_timestamp", "device")).alias("first"),
            F.max(_is(PURCHASE).cast("int")).alias("bought"),
        )
    )
    out = per_session.groupBy(
        F.to_date("first.event_timestamp").alias("session_date"), F.col("first.device").alias("device")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("bought").cast("long").alias("converted"),
    )
    return out.withColumn("conversion_rate", F.col("converted") / F.col("sessions"))
