"""Distinct users of any date range, answered from small stored summaries.

One sketch per day and region holds that day's users in at most a few kilobytes. Sketches
can be merged, so the users of a range come from its days' sketches alone; events are
read once, when their day is summarised. A day is summarised again by replacing its
partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators.clean import clean_events
from clicktrail.session import fresh_path
from clicktrail.sources.tables import click_events

#: Sketch size: 2**14 registers, an error of about 0.8% (standard), and exact for a few hundred users.
LG_REGISTERS = 14
SKETCH_SCHEMA = "region string, users binary, event_date date"
#: Stands for all regions together while ranges are put together; no region has this name.
ALL_REGIONS = "\0all"


def store_daily_sketches(events: DataFrame, path: str) -> None:
    """Write one sketch of users per day and region; the days in `events` replace those stored."""
    daily = events.groupBy("region", "event_date").agg(F.hll_sketch_agg("user_id", LG_REGISTERS).alias("users"))
    (
        daily.repartition("event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(path)
    )


def users_between(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated users per region, and of all regions (region NULL), from `first` to `last`."""
    days = spark.read.schema(SKETCH_SCHEMA).parquet(path).filter(F.col("event_date").between(F.lit(first), F.lit(last)))
    merged = days.groupBy("region").agg(F.hll_union_agg("users").alias("users"))
    everyone = merged.agg(F.hll_union_agg("users").alias("users"), F.count(F.lit(1)).alias("regions")).filter("regions > 0")
    everyone = everyone.drop("regions")
    both = merged.unionByName(everyone.withColumn("region", F.lit(None).cast("string")))
    return both.select("region", F.hll_sketch_estimate("users").cast("double").alias("approx_users"))


def users_of_all_ranges(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """The same for every range within a period, one row per region and range with an event.

    Ranges grow by a day at a time: each step merges one more day's sketches into those of
    the ranges that end the day before, so no range is put together from all its days.
    """
    period = (last - first).days + 1
    stored = spark.read.schema(SKETCH_SCHEMA).parquet(path).filter(F.col("event_date").between(F.lit(first), F.lit(last)))
    named = stored.select("region", "event_date", "users")
    total = named.groupBy("event_date").agg(F.hll_union_agg("users").alias("users"))
    daily = named.unionByName(total.select(F.lit(ALL_REGIONS).alias("region"), "event_date", "users"))
    offset = F.date_diff("event_date", F.lit(first))
    calendar = daily.groupBy("region").agg(F.map_from_entries(F.collect_list(F.struct(offset, "users"))).alias("days"))
    starts = calendar.select("region", "days", F.explode(F.sequence(F.lit(0), F.lit(period - 1))).alias("start"))
    # A region has one row per start here, with at most a sketch per day of the period.
    empty = F.array().cast("array<struct<day: int, users: binary>>")

    def grown(ranges, day):
        before, today = F.element_at(ranges, -1)["users"], F.col("days")[day]
        users = F.when(today.isNull(), before).when(before.isNull(), today).otherwise(F.hll_union(before, today))
        return F.concat(ranges, F.array(F.struct(day.alias("day"), users.alias("users"))))

    seed = F.array(F.struct(F.lit(-1).alias("day"), F.lit(None).cast("binary").alias("users")))
    ranges = F.aggregate(F.sequence("start", F.lit(period - 1)), F.concat(empty, seed), grown)
    return starts.select("region", "start", F.inline(ranges)).filter("day >= 0 AND users IS NOT NULL").select(
        F.when(F.col("region") != ALL_REGIONS, F.col("region")).alias("region"),
        F.date_add(F.lit(first), F.col("start")).alias("first_date"),
        F.date_add(F.lit(first), F.col("day")).alias("last_date"),
        F.hll_sketch_estimate("users").cast("double").alias("approx_users"),
    )


def approx_users_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarise the cleaned events by day and region, then answer every range within October."""
    path = fresh_path(spark, "user-sketches")
    store_daily_sketches(clean_events(click_events(spark, base_dir)), path)
    return users_of_all_ranges(spark, path, dt.date(2026, 10, 1), dt.date(2026, 10, 30))
