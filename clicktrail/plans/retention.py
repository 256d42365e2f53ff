"""Erasing inactive users from a stored event table.

The table lies in one folder per day. Only days that hold rows of inactive users are
rewritten, and the job may stop anywhere without losing a row:

1. the rows that stay of those days are written aside in full;
2. the list of those days, with what is removed from each, is written: from here on
   the erasure is under way;
3. each day's folder is replaced from the rows set aside;
4. the list and the rows set aside are replaced by empty tables.

A job that finds a list from an earlier run finishes that erasure first. Everything is
removed by Spark's own overwriting, so no file with erased rows is left behind.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators.clean import clean_events
from clicktrail.plans.etl import has_data, path_exists
from clicktrail.plans.reports import CLEAN_EVENTS_SQL
from clicktrail.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, DEFAULT_USER
from clicktrail.session import fresh_path
from clicktrail.sources.files import read_partitioned_events, write_partitioned_events
from clicktrail.sources.tables import click_events

REMOVED_SCHEMA = "event_date date, removed_events bigint"
REPORT_COLUMNS = ["event_date", "removed_events", "kept_events", "kept_users", "kept_revenue"]


@dataclass(frozen=True)
class EventStore:
    """An event table and, beside it, what an erasure under way has set aside."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def staying(self) -> str:
        return f"{self.root}/erasure/staying"

    @property
    def removed(self) -> str:
        return f"{self.root}/erasure/removed"


def inactive_users(events: DataFrame, since: dt.date) -> DataFrame:
    """Users whose last event lies before a date; anonymous events belong to nobody and stay."""
    last = events.filter(F.col("user_id") != DEFAULT_USER).groupBy("user_id").agg(F.max("event_date").alias("last_day"))
    return last.filter(F.col("last_day") < F.lit(since)).select("user_id")


def pending(spark: SparkSession, store: EventStore) -> DataFrame:
    """The days of an erasure under way, with the events removed from each."""
    if not path_exists(spark, f"{store.removed}/_SUCCESS"):
        return spark.createDataFrame([], REMOVED_SCHEMA)
    return spark.read.schema(REMOVED_SCHEMA).parquet(store.removed)


def set_aside(spark: SparkSession, store: EventStore, since: dt.date) -> None:
    """Write the rows that stay of the days with inactive users, and then the list of those days."""
    events = read_partitioned_events(spark, store.events)
    inactive = inactive_users(events, since)
    before = events.filter(F.col("event_date") < F.lit(since))  # no inactive user has later events
    leaving = before.join(inactive, "user_id", "left_semi").groupBy("event_date")
    removed = leaving.agg(F.count(F.lit(1)).alias("removed_events")).collect()  # a row per day
    if not removed:
        return
    days = [F.lit(row.event_date) for row in removed]
    staying = before.filter(F.col("event_date").isin(days)).join(inactive, "user_id", "left_anti")
    write_partitioned_events(staying.select(*CLEAN_COLUMNS), store.staying)
    spark.createDataFrame(removed, REMOVED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(store.removed)


def replace_days(spark: SparkSession, store: EventStore, on_step: Callable[[str], None]) -> dict[dt.date, int]:
    """Finish the erasure under way, if any; return the events removed per day."""
    removed = {row.event_date: row.removed_events for row in pending(spark, store).collect()}
    if not removed:
        return {}
    staying = read_partitioned_events(spark, store.staying) if has_data(spark, store.staying) else None
    for day in sorted(removed):
        rows = staying.filter(F.col("event_date") == F.lit(day)) if staying is not None else spark.createDataFrame([], CLEAN_SCHEMA)
        folder = f"{store.events}/event_date={day.isoformat()}"
        # Set aside in files of a good size already.
        rows.drop("event_date").write.mode("overwrite").parquet(folder)
        on_step(f"day {day}")
    spark.createDataFrame([], REMOVED_SCHEMA).write.mode("overwrite").parquet(store.removed)
    on_step("replaced")
    spark.createDataFrame([], CLEAN_SCHEMA).write.mode("overwrite").parquet(store.staying)
    return removed


def erase_inactive_users(
    spark: SparkSession, root: str, since: dt.date, on_step: Callable[[str], None] | None = None
) -> DataFrame:
    """Delete all events of users without an event since a date from the table under `root`.

    Returns one row per day that the table held: the events removed and kept, and the
    users and revenue that are left. Events that an interrupted run had still to remove
    count as removed by the run that finishes it. Other days' files stay as they are.
    `on_step` is called after each step.
    """
    store, step = EventStore(root.rstrip("/")), on_step or (lambda _name: None)
    removed = replace_days(spark, store, step)
    set_aside(spark, store, since)
    step("set aside")
    for day, events in replace_days(spark, store, step).items():
        removed[day] = removed.get(day, 0) + events
    kept = read_partitioned_events(spark, store.events).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("kept_events"),
        F.count_distinct("user_id").alias("kept_users"),
        F.sum("price").alias("kept_revenue"),
    )
    gone = spark.createDataFrame(list(removed.items()), REMOVED_SCHEMA)
    return kept.join(gone, "event_date", "full").fillna(0).select(*REPORT_COLUMNS)


def inactive_user_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the cleaned events by day, erase users inactive since 24 October, and report what is left."""
    root = fresh_path(spark, "retention")
    write_partitioned_events(clean_events(click_events(spark, base_dir)), EventStore(root).events)
    return erase_inactive_users(spark, root, dt.date(2026, 10, 24))


INACTIVE_USER_ERASURE_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL}),
u AS (SELECT user_id, user_id <> 'unknown_user' AND max(event_date) < DATE '2026-10-24' AS inactive
      FROM c GROUP BY user_id)
SELECT event_date, count(*) FILTER (WHERE inactive) AS removed_events,
       count(*) FILTER (WHERE NOT inactive) AS kept_events,
       count(DISTINCT user_id) FILTER (WHERE NOT inactive) AS kept_users,
       coalesce(sum(price) FILTER (WHERE NOT inactive), 0.0) AS kept_revenue
FROM c JOIN u USING (user_id) GROUP BY event_date
"""
