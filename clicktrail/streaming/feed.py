"""The streaming feed job: clean messages continuously and keep the reports current.

One Structured Streaming query reads the feed (a folder of Parquet files here, a
message bus in production). Of all messages that share an event key (user_id,
session_id, timestamp as stored) the one that arrived first survives, in whatever
order and however far apart they are delivered. The keys seen so far, with the
arrival of their survivor, are a table partitioned by day, since a key's timestamp
fixes its day. No streaming state grows with the feed.

The `foreachBatch` sink

1. finds the batch's messages that came before all others of their key, seen now or
   earlier, and sets them aside with the rows that they add to each table: cleaned
   events, late events and daily user totals;
2. moves these rows into the tables as further files of their days. Only a day on
   which a message replaces a stored one, because it arrived earlier but is delivered
   later, is written anew;
3. writes the daily and hourly rows whose closing time the arrivals have passed;
4. records how far the arrivals are and which days are still open, last.

So a batch writes what it brings, however much is stored. A batch replayed after a
failure goes on with the rows set aside, and once it is finished all its keys are
known, so it has no further effect.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail.functions.time import parse_event_time
from clicktrail.operators.clean import clean_rows
from clicktrail.plans.compaction import finish_stopped_merge
from clicktrail.plans.etl import move_day_files, path_exists, remove_own_output
from clicktrail.plans.feed import FEED_CLEAN_SCHEMA, FEED_COLUMNS
from clicktrail.schema import EVENT_KEY
from clicktrail.sources.tables import FEED_SCHEMA

# A day closes this long after its midnight (UTC); an event hour this long after its start.
DAY_CLOSES_AFTER = dt.timedelta(days=2)
HOUR_CLOSES_AFTER = dt.timedelta(hours=3)

MESSAGE_COLUMNS = FEED_SCHEMA.fieldNames()
FIRSTS_SCHEMA = (
    ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FEED_SCHEMA) + ", event_date date, replaces bigint"
)
KEY_SCHEMA = (
    "user_id string, session_id string, `timestamp` string, arrived_at timestamp, feed_offset bigint, event_date date"
)
DAILY_SCHEMA = "event_date date, daily_events bigint, daily_users bigint, daily_revenue double"
REGION_HOUR_SCHEMA = (
    "region string, event_date date, event_hour int, total_events bigint, unique_users bigint, total_revenue double"
)
USER_TOTAL_SCHEMA = (
    "user_id string, region string, total_sessions bigint, total_time bigint, total_spent double,"
    " last_event timestamp_ntz"
)
USER_DAY_SCHEMA = f"{USER_TOTAL_SCHEMA}, event_date date"
PROGRESS_SCHEMA = "batch_id bigint, arrived timestamp, open_days array<string>, slot bigint"


@dataclass(frozen=True)
class FeedOutputs:
    """Folders of the job's tables and progress under one root."""

    root: str

    @property
    def keys(self) -> str:
        return f"{self.root}/event_keys"

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def late(self) -> str:
        return f"{self.root}/late_events"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily_activity"

    @property
    def region_hours(self) -> str:
        return f"{self.root}/region_hour_counts"

    @property
    def user_days(self) -> str:
        return f"{self.root}/user_totals_by_day"

    @property
    def progress(self) -> str:
        return f"{self.root}/_progress"

    @property
    def batches(self) -> str:
        return f"{self.root}/_batches"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _day_start(date_col: Column) -> Column:
    return F.unix_date(date_col).cast("long") * 86400


def day_closes_at(date_col: Column) -> Column:
    """UTC instant at which a day's on-time window ends: 00:00 two days later."""
    return F.timestamp_seconds(_day_start(date_col) + int(DAY_CLOSES_AFTER.total_seconds()))


def hour_closes_at(date_col: Column, hour_col: Column) -> Column:
    """UTC instant at which an event hour's window ends: two hours after the hour ends."""
    return F.timestamp_seconds(
        _day_start(date_col) + hour_col.cast("long") * 3600 + int(HOUR_CLOSES_AFTER.total_seconds())
    )


def event_day() -> Column:
    """The day that a message's timestamp names, NULL if it names none."""
    return F.to_date(parse_event_time("timestamp"))


def first_deliveries(messages: DataFrame, known: DataFrame) -> DataFrame:
    """Per event key the message that arrived first, unless a known one did.

    `known` holds the survivors so far by key, arrival and offset. `replaces` is the offset of the
    known survivor that a message comes before. Messages without a valid time make no event.
    """
    payload = [c for c in MESSAGE_COLUMNS if c not in EVENT_KEY and c not in ("arrived_at", "feed_offset")]
    arrival = F.struct("arrived_at", "feed_offset")
    new = messages.filter(event_day().isNotNull()).withColumn("known", F.lit(False))
    either = new.unionByName(known.drop("event_date").withColumn("known", F.lit(True)), allowMissingColumns=True)
    firsts = either.groupBy(*EVENT_KEY).agg(
        F.min(F.struct("arrived_at", "feed_offset", *payload)).alias("first"),
        F.min(F.when(F.col("known"), arrival)).alias("before"),
    )
    return firsts.filter(
        F.col("before").isNull() | (F.struct("first.arrived_at", "first.feed_offset") < F.col("before"))
    ).select(
        *[F.col(c) if c in EVENT_KEY else F.col(f"first.{c}").alias(c) for c in MESSAGE_COLUMNS],
        event_day().alias("event_date"),
        F.col("before.feed_offset").alias("replaces"),
    )


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table with its columns in the order of the schema, partition columns included; empty if not yet written."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return empty
    return spark.read.schema(schema).parquet(path).select(*empty.columns)


def _of_days(df: DataFrame, days: list[str]) -> DataFrame:
    """Rows of some days, read from their partitions alone. Days are ISO text: any year from 0000 to 9999."""
    return df.filter(F.col("event_date").isin([F.lit(day).cast("date") for day in days]) if days else F.lit(False))


def _replace_days(df: DataFrame, path: str, days: list[str], filled: list[str]) -> None:
    """Make `df` the table's content for `days`, of which only those in `filled` have rows."""
    if not days:
        return
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)
    for day in set(days) - set(filled):
        remove_own_output(df.sparkSession, f"{path}/event_date={day}")


def _by_day(df: DataFrame) -> DataFrame:
    """The rows of a day in a file or a few, not in one from every task."""
    return df.hint("rebalance", "event_date")


def _progress(spark: SparkSession, out: FeedOutputs) -> tuple[int | None, dt.datetime | None, list[str]]:
    """The last finished batch, and the latest arrival seen (UTC) and the days still open after it."""
    row = _read(spark, out.progress, PROGRESS_SCHEMA).withColumn("arrived", F.unix_micros("arrived")).orderBy(
        F.desc("batch_id")
    ).first()
    if row is None:
        return None, None, []
    return row.batch_id, _instant(row.arrived), list(row.open_days)


def _instant(micros: int | None) -> dt.datetime | None:
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return None if micros is None else epoch + dt.timedelta(microseconds=micros)


def read_events(spark: SparkSession, out: FeedOutputs) -> DataFrame:
    """The cleaned event table: 15 clean columns plus the surviving message's offset and arrival."""
    return _read(spark, out.events, FEED_CLEAN_SCHEMA).select(*FEED_COLUMNS)


def write_closed(spark: SparkSession, out: FeedOutputs, days: list[str], upto: dt.datetime | None) -> list[str]:
    """Write daily and hourly rows of `days` that closed by `upto` (None: all); return the days still open.

    Only events that arrived before the day or hour closed are counted.
    """
    last_closed = "9999-12-31" if upto is None else (upto - DAY_CLOSES_AFTER).date().isoformat()
    closed = [day for day in days if day <= last_closed]
    events = _of_days(read_events(spark, out), days)
    counts = [F.count(F.lit(1)), F.count_distinct("user_id"), F.sum("price")]
    on_time = _of_days(events, closed).filter(F.col("arrived_at") < day_closes_at(F.col("event_date")))
    names = ("daily_events", "daily_users", "daily_revenue")
    # A row per day, and one per region and hour: kept, as their days are asked for first.
    daily = on_time.groupBy("event_date").agg(*map(Column.alias, counts, names)).persist()
    _replace_days(_by_day(daily), out.daily, closed, _days(daily))
    daily.unpersist()
    close = hour_closes_at(F.col("event_date"), F.col("event_hour"))
    counted = events.filter((F.col("arrived_at") < close) & (F.lit(True) if upto is None else close <= F.lit(upto)))
    names = ("total_events", "unique_users", "total_revenue")
    hours = counted.groupBy("region", "event_date", "event_hour").agg(*map(Column.alias, counts, names)).persist()
    _replace_days(_by_day(hours), out.region_hours, days, _days(hours))
    hours.unpersist()
    return [day for day in days if day > last_closed]


def _totals() -> list[Column]:
    """Totals of a user in a region, from single events or from the totals of days."""
    sums = [F.sum(name).alias(name) for name in ("total_sessions", "total_time", "total_spent")]
    return [*sums, F.max("last_event").alias("last_event")]


def _set_aside(rows: DataFrame, path: str) -> None:
    """Write rows in folders per event_date, unless an earlier try has done so in full."""
    if not path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        rows.write.mode("overwrite").partitionBy("event_date").parquet(path)


def _set_rows_aside(spark: SparkSession, out: FeedOutputs, firsts: DataFrame, anew: list[str], staged: str) -> None:
    """Set aside what a batch's first deliveries add to each table, and all rows of the days to write anew."""
    added = clean_rows(firsts.select(*MESSAGE_COLUMNS)).select(*FEED_COLUMNS)
    if anew:
        replaced = firsts.filter("replaces IS NOT NULL").select(F.col("replaces").alias("feed_offset"))
        stored = _of_days(read_events(spark, out), anew)
        added = _by_day(added.unionByName(stored.join(replaced, "feed_offset", "left_anti")))
    _set_aside(added, f"{staged}/events")
    events = _read(spark, f"{staged}/events", FEED_CLEAN_SCHEMA)
    _set_aside(events.filter(F.col("arrived_at") >= day_closes_at(F.col("event_date"))), f"{staged}/late")
    single = events.select(
        "user_id", "region", "event_date", F.lit(1).alias("total_sessions"),
        F.col("duration_sec").alias("total_time"), F.col("price").alias("total_spent"),
        F.col("event_timestamp").alias("last_event"),
    )
    _set_aside(_by_day(single.groupBy("user_id", "region", "event_date").agg(*_totals())), f"{staged}/user_days")


def apply_batch(
    spark: SparkSession,
    out: FeedOutputs,
    messages: DataFrame,
    batch_id: int,
    on_step: Callable[[int, str], None] | None = None,
) -> None:
    """The sink of one micro-batch: see the module description for the steps."""
    step = on_step or (lambda _b, _s: None)
    finished, arrived_before, open_days = _progress(spark, out)
    staged = f"{out.batches}/batch_id={batch_id}"
    if finished == batch_id:
        remove_own_output(spark, staged)  # in case the job stopped while doing so
    finish_stopped_merge(spark, out.events)
    arrivals = messages.groupBy(event_day().cast("string").alias("day")).agg(
        F.unix_micros(F.max("arrived_at")).alias("latest")
    ).collect()  # a row per day
    known = _of_days(_read(spark, out.keys, KEY_SCHEMA), sorted(row.day for row in arrivals if row.day is not None))
    _set_aside(_by_day(first_deliveries(messages, known)), f"{staged}/firsts")
    firsts = _read(spark, f"{staged}/firsts", FIRSTS_SCHEMA)
    touched = firsts.groupBy(F.col("event_date").cast("string").alias("day")).agg(
        F.bool_or(F.col("replaces").isNotNull()).alias("replaced"),
        F.bool_or(F.col("arrived_at") < day_closes_at(F.col("event_date"))).alias("on_time"),
    ).collect()  # a row per day
    anew = sorted(row.day for row in touched if row.replaced)
    _set_rows_aside(spark, out, firsts, anew, staged)
    for name, schema, table in (
        ("events", FEED_CLEAN_SCHEMA, out.events),
        ("late", FEED_CLEAN_SCHEMA, out.late),
        ("user_days", USER_DAY_SCHEMA, out.user_days),
    ):
        if anew:
            rows = _of_days(_read(spark, f"{staged}/{name}", schema), anew)
            _replace_days(rows, table, anew, _days(rows))
        move_day_files(spark, f"{staged}/{name}", table, keep=anew)
    # Keys written twice by a replay do no harm.
    firsts.select(*_read(spark, out.keys, KEY_SCHEMA).columns).write.mode("append").partitionBy("event_date").parquet(
        out.keys
    )
    step(batch_id, "events")
    latest = _instant(max((row.latest for row in arrivals if row.latest is not None), default=None))
    arrived = max([t for t in (arrived_before, latest) if t is not None], default=None)
    still_open = sorted({*open_days, *(row.day for row in touched if row.on_time)})
    if arrived is not None:
        still_open = write_closed(spark, out, still_open, arrived)
    # Two records take turns, so one is whole whenever the job stops.
    progress = spark.createDataFrame([(batch_id, arrived, still_open, batch_id % 2)], PROGRESS_SCHEMA)
    progress.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(
        out.progress
    )
    remove_own_output(spark, staged)  # a replay from here on stages the batch again
    step(batch_id, "done")


def _days(rows: DataFrame) -> list[str]:
    """The days that rows fall on, as ISO text."""
    days = rows.select(F.col("event_date").cast("string")).distinct().collect()
    return sorted(row[0] for row in days if row[0] is not None)


def start_feed_job(
    spark: SparkSession,
    source_dir: str,
    root: str,
    files_per_batch: int = 1,
    on_step: Callable[[int, str], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming feed job over a folder of feed files; returns the running query."""
    out = FeedOutputs(root.rstrip("/"))
    messages = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    writer = (
        messages.writeStream
        .option("checkpointLocation", out.checkpoint)
        .foreachBatch(lambda df, batch_id: apply_batch(spark, out, df, batch_id, on_step))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_feed_job(spark: SparkSession, source_dir: str, root: str, **kwargs) -> FeedOutputs:
    """Process everything in the feed folder, then stop; failures raise."""
    query = start_feed_job(spark, source_dir, root, **kwargs)
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure
    return FeedOutputs(root.rstrip("/"))


def close_remaining(spark: SparkSession, out: FeedOutputs) -> None:
    """At the end of a finite feed, close every day and hour that is still open."""
    _, _, open_days = _progress(spark, out)
    write_closed(spark, out, open_days, None)


def read_daily(spark: SparkSession, out: FeedOutputs) -> DataFrame:
    return _read(spark, out.daily, DAILY_SCHEMA).orderBy("event_date")


def read_region_hours(spark: SparkSession, out: FeedOutputs) -> DataFrame:
    return _read(spark, out.region_hours, REGION_HOUR_SCHEMA)


def read_late_counts(spark: SparkSession, out: FeedOutputs) -> DataFrame:
    """Per event date: surviving events that counted and those that came too late."""
    totals = read_events(spark, out).groupBy("event_date").agg(F.count(F.lit(1)).alias("events"))
    late = _read(spark, out.late, FEED_CLEAN_SCHEMA).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("late_events")
    )
    joined = totals.join(late, "event_date", "left").fillna(0, ["late_events"])
    return joined.select(
        "event_date",
        (F.col("events") - F.col("late_events")).alias("on_time_events"),
        F.col("late_events").cast("long"),
    )


def read_user_totals(spark: SparkSession, out: FeedOutputs) -> DataFrame:
    """Current totals, one row per (user, region), added up from those of the days.

    A batch so has to write the totals of its own days only, however long the feed runs.
    """
    by_day = _read(spark, out.user_days, USER_DAY_SCHEMA)
    return by_day.groupBy("user_id", "region").agg(*_totals())
