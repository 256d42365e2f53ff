"""Incremental batch loading of landed files.

Both jobs keep a raw store of scanned rows, one folder per load, each row with
the date its timestamp names. An event key includes its timestamp text, so all
copies of an event fall on one day: deduplicating and cleaning the days that a
load touches gives exactly the rows a full rebuild would, and every other day
stays as it is. Rows whose timestamp does not parse can never survive cleaning
(nor can their copies, which share that text), so they are not stored. Writes
use dynamic partition overwrite: a retried step replaces the partitions it
wrote instead of adding to them.

Late rows make each landing date touch most days before it. So that a row is not
deduplicated again with every later landing date, a backfill of many dates finds
once from which landing date until which each row is the survivor of its key. The
table after any of them is then a plain filter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions.time import parse_event_time
from clicktrail.operators import clean, metrics
from clicktrail.plans.etl import has_data, path_exists, remove_own_output
from clicktrail.plans.landing import CSV_SCAN_SQL
from clicktrail.plans.reports import DAILY_ACTIVITY_SQL
from clicktrail.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, EVENT_KEY, RAW_COLUMNS, RAW_SCHEMA, SURVIVOR_ORDER
from clicktrail.session import fresh_path
from clicktrail.sources import landed
from clicktrail.sources.tables import click_lines

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType(), True),
        T.StructField("daily_events", T.LongType(), True),
        T.StructField("daily_users", T.LongType(), True),
        T.StructField("daily_revenue", T.DoubleType(), True),
    ]
)


# Landing date given to files whose path names none.
UNDATED = "1970-01-01"


def overwrite_partitions(df: DataFrame, path: str, by: str) -> None:
    """Replace the folders of the values of `by` that `df` holds; the others stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def _raw_store_schema(partition: T.StructField) -> T.StructType:
    """Raw rows, the day their timestamp names, and the load they came with."""
    return T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("raw_date", T.DateType()), partition])


DAILY_RAW_SCHEMA = _raw_store_schema(T.StructField("landing_date", T.DateType()))
# Cleaned events with the numbers of the landing dates that brought and replaced them.
CHANGES_SCHEMA = T.StructType(
    [*CLEAN_SCHEMA.fields, T.StructField("since", T.IntegerType()), T.StructField("until", T.IntegerType())]
)
INGEST_RAW_SCHEMA = _raw_store_schema(T.StructField("load", T.IntegerType()))


def _dates(df: DataFrame, col: str) -> list[dt.date]:
    """Distinct values of a date column (a calendar's worth at most)."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def store_raw_rows(spark: SparkSession, raw: DataFrame, path: str, load: str) -> None:
    """Add scanned rows to a raw store, in a folder for each value of the column `load`.

    A load stored before is replaced. Of rows that a load repeats only the survivor is kept.
    """
    dated = raw.select(*RAW_COLUMNS, F.to_date(parse_event_time("timestamp")).alias("raw_date"), load)
    rows = clean.first_per_key(
        dated.filter("raw_date IS NOT NULL"), [load, "raw_date", *EVENT_KEY], SURVIVOR_ORDER
    )
    overwrite_partitions(rows.hint("rebalance", load).sortWithinPartitions(load, "raw_date"), path, load)


def read_raw_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a raw store; none if nothing was stored yet."""
    if not has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def replace_days(spark: SparkSession, rows: DataFrame, days: list, target: str) -> None:
    """Make `rows` the content of the `event_date` partitions of `target` for `days`, which may leave some empty."""
    if not days:
        return
    seen = Observation("written_days")
    out = rows.observe(seen, F.collect_set("event_date").alias("days"))
    overwrite_partitions(out, target, "event_date")
    written = set((seen.get or {}).get("days") or [])
    # A day whose events all became invalid has no rows left to overwrite it with.
    for day in days:
        if day not in written:
            remove_own_output(spark, f"{target}/event_date={day.isoformat()}")


@dataclass(frozen=True)
class DailyStore:
    root: str

    @property
    def daily(self) -> str:
        return f"{self.root}/daily_activity"


def with_landing_date(lines: DataFrame) -> DataFrame:
    """Lines or files with the date they landed on."""
    return lines.withColumn("landing_date", F.coalesce(landed.landing_date("file_name"), F.lit(UNDATED).cast("date")))


@dataclass(frozen=True)
class Landing:
    """A landing date, the days on which it changes the cleaned events, and these events after it."""

    day: dt.date
    changed: list[dt.date]
    losing: list[dt.date]  # those of them on which it takes events away
    events: DataFrame
    added: DataFrame  # the events that it brings
    taken: DataFrame  # the events that it takes away


def landings(spark: SparkSession, lines: DataFrame, root: str, of: str = "raw_date") -> list[Landing]:
    """Take landed lines into the raw store below `root`; return their landing dates in order.

    After a landing date the events are `clean_events` over its rows, those of the dates before
    it and those of earlier calls. They are given for the days that this call touches, or for
    the users if `of` is user_id.
    """
    raw = f"{root}/raw"
    lines = with_landing_date(lines)
    order = _dates(lines, "landing_date")
    store_raw_rows(spark, landed.parse_lines(lines, "landing_date"), raw, "landing_date")
    stored = read_raw_rows(spark, raw, DAILY_RAW_SCHEMA)
    touched = stored.filter(F.col("landing_date").isin(order)).select(of).distinct()
    # Numbered from 1; rows of earlier calls have number 0.
    number = F.array_position(F.array(*[F.lit(day) for day in order]), F.col("landing_date")).cast("int")
    rows = stored.join(touched, of, "left_semi").select(*RAW_COLUMNS, number.alias("since"))
    events = clean.clean_rows(clean.survivors_over_time(rows, "since", "until"))
    events.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(f"{root}/changes")
    events = spark.read.schema(CHANGES_SCHEMA).parquet(f"{root}/changes")
    since, until = F.col("since"), F.col("until")
    changed, losing = {}, {}
    # A row per landing date and day.
    for number, day, loses in (
        events.select(F.posexplode(F.array("since", "until")).alias("loses", "number"), "event_date")
        .groupBy("number", "event_date").agg(F.max("loses")).collect()
    ):
        changed.setdefault(number, []).append(day)
        if loses:
            losing.setdefault(number, []).append(day)
    return [
        Landing(
            day, changed.get(i, []), losing.get(i, []),
            events.filter((since <= i) & (until.isNull() | (until > i))).select(*CLEAN_COLUMNS),
            events.filter(since == i).select(*CLEAN_COLUMNS),
            events.filter(until == i).select(*CLEAN_COLUMNS),
        )
        for i, day in enumerate(order, 1)
    ]


def backfill_daily_by_landing_date(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load landed files one landing date at a time, in date order; return the daily table.

    Files whose path names no date are loaded first, together. Each landing date replaces the
    daily rows of the dates it changes. After each step the daily table holds, for every date
    touched so far, the daily activity of all lines landed so far.
    """
    store = DailyStore(root.rstrip("/"))
    for landing in landings(spark, lines, store.root):
        events = landing.events.filter(F.col("event_date").isin(landing.changed))
        # A row per day, each in a folder of its own: several tasks write them.
        daily = metrics.daily_activity(events, sort=False).repartition(16, "event_date")
        replace_days(spark, daily, landing.changed, store.daily)
    return read_daily(spark, store.daily)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], DAILY_SCHEMA)
    return (
        spark.read.schema(DAILY_SCHEMA)
        .parquet(path)
        .select(*DAILY_SCHEMA.fieldNames())
        .orderBy("event_date")
    )


def daily_partition_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily activity built landing date by landing date from the landed lines."""
    return backfill_daily_by_landing_date(spark, click_lines(spark, base_dir), fresh_path(spark, "daily"))


# --- file-by-file ingestion with a ledger -----------------------------------


@dataclass(frozen=True)
class IngestStore:
    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def cleaned(self) -> str:
        return f"{self.root}/cleaned"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"


LEDGER_SCHEMA = "file_name string, load int, loaded_at timestamp"


def ingest_new_files(
    spark: SparkSession,
    landed_lines: DataFrame,
    root: str,
    on_step: Callable[[str], None] | None = None,
) -> int:
    """Load every landed file that no earlier run finished; return how many were loaded.

    The ledger of finished files is appended last, so a run that stops midway
    leaves its files unrecorded and the next run loads them again under the same
    load number, replacing the raw rows they wrote.
    A run with no new files writes nothing. File names stay in tables.
    """
    store = IngestStore(root.rstrip("/"))
    step = on_step or (lambda _name: None)
    fresh, load = landed_lines, 0
    if path_exists(spark, store.ledger):
        done = spark.read.schema(LEDGER_SCHEMA).parquet(store.ledger)
        load = 1 + done.agg(F.max("load")).first()[0]
        fresh = landed_lines.join(done.select("file_name"), "file_name", "left_anti")
    new_files = fresh.select("file_name").distinct()
    loaded = new_files.count()
    if not loaded:
        return 0
    store_raw_rows(spark, landed.parse_lines(fresh).withColumn("load", F.lit(load)), store.raw, "load")
    step("raw")
    stored = read_raw_rows(spark, store.raw, INGEST_RAW_SCHEMA)
    touched = _dates(stored.filter(F.col("load") == load), "raw_date")
    events = clean.clean_events(stored.filter(F.col("raw_date").isin(touched)).select(*RAW_COLUMNS))
    replace_days(spark, events.hint("rebalance", "event_date"), touched, store.cleaned)
    step("cleaned")
    ledger = new_files.select("file_name", F.lit(load).alias("load"), F.current_timestamp().alias("loaded_at"))
    ledger.write.mode("append").parquet(store.ledger)
    step("ledger")
    return loaded


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


# Daily activity over every scanned line, repeats across files removed.
DAILY_PARTITION_OVERWRITE_SQL = DAILY_ACTIVITY_SQL.replace(
    "FROM click_events", f"FROM ({CSV_SCAN_SQL})"
)
