"""Periods that users spend in one region.

A user's events are put in order within each hour first, and an hour's runs of one
region are then joined with their neighbours. So no task sorts all events of a user
who has a large share of them, such as a crawler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.schema import DEFAULT_REGION, DEFAULT_USER


def joined_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Rows (keys, region, first, events) joined into one where neighbours share the region.

    They are ordered by time, then by region, which also orders runs that start together.
    """
    in_order = Window.partitionBy(*keys).orderBy("first", "region")
    starts = F.coalesce(F.col("region") != F.lag("region").over(in_order), F.lit(True))
    return (
        runs.withColumn("starts", starts.cast("int"))
        .withColumn("run", F.sum("starts").over(in_order))
        .groupBy(*keys, "run")
        .agg(F.min("region").alias("region"), F.min("first").alias("first"), F.sum("events").alias("events"))
        .drop("run")
    )


def region_runs(events: DataFrame) -> DataFrame:
    """Runs of one region within each user's hour: user_id, event_date, hour, region, first, events.

    Anonymous events and those without a region are left out.
    """
    known = (F.col("user_id") != DEFAULT_USER) & ~F.col("region").isin(DEFAULT_REGION, "")
    seen = events.filter(known).groupBy(
        "user_id", "event_date", F.col("event_hour").alias("hour"), "region", F.col("event_timestamp").alias("first")
    )
    return joined_runs(seen.agg(F.count(F.lit(1)).alias("events")), "user_id", "event_date", "hour")


def region_periods(runs: DataFrame) -> DataFrame:
    """One row per period of a user in a region; the last one is open, its valid_to NULL."""
    following = F.lead("first").over(Window.partitionBy("user_id").orderBy("first", "region"))
    return joined_runs(runs.select("user_id", "region", "first", "events"), "user_id").select(
        "user_id", "region", F.col("first").alias("valid_from"), following.alias("valid_to"), "events"
    )
