"""Batch jobs over the message feed: arrival-lag monitoring and a keyed upsert.

Next to each job sits the same question in DuckDB SQL over a view named
`click_feed`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.operators import clean
from clicktrail.operators.feed import feed_lag_by_partition as lag_report
from clicktrail.operators.feed import latest_per_key
from clicktrail.plans.etl import path_exists
from clicktrail.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from clicktrail.session import fresh_path
from clicktrail.sources.tables import FEED_SCHEMA, click_feed

FEED_LAG_BY_PARTITION_SQL = """
WITH m AS (
  SELECT feed_partition, arrived_at,
    CASE WHEN regexp_full_match("timestamp",
      '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
  FROM click_feed
)
SELECT feed_partition,
       to_timestamp(floor(epoch_us(arrived_at) / 3600000000) * 3600) AS arrival_hour,
       count(*) AS messages, count(ts) AS timed,
       max(CAST(floor((epoch_us(arrived_at) - epoch_us(ts)) / 1000000) AS BIGINT)) AS max_lag_sec,
       count(*) FILTER (WHERE floor((epoch_us(arrived_at) - epoch_us(ts)) / 1000000) > 3600)
         AS late_messages
FROM m GROUP BY ALL
"""


def feed_lag_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and arrival lag per feed partition and arrival hour."""
    return lag_report(click_feed(spark, base_dir))


FEED_COLUMNS = CLEAN_COLUMNS + ("feed_offset", "arrived_at")
FEED_CLEAN_SCHEMA = T.StructType(
    list(CLEAN_SCHEMA.fields)
    + [
        T.StructField("feed_offset", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)
EVENT_KEY_FILLED = ("user_id", "session_id", "timestamp")


def clean_messages(messages: DataFrame) -> DataFrame:
    """Fill, filter and enrich each message on its own (no deduplication)."""
    return clean.clean_rows(messages.select(*FEED_SCHEMA.fieldNames())).select(*FEED_COLUMNS)


def merge_feed_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Merge one batch of messages into the keyed cleaned table.

    Per key (user after filling, session, timestamp text) the stored row is
    that of the latest passing message by (arrived_at, feed_offset). A key's
    timestamp fixes its event_date, so only the day partitions the batch
    touches are read and rewritten; their dates, a few per batch, prune the scan. Dynamic partition overwrite replaces those partitions
    only when the job commits, after every read has finished, so the table
    can be its own input.
    """
    key, by = EVENT_KEY_FILLED, ("arrived_at", "feed_offset")
    incoming = latest_per_key(clean_messages(batch), key, by)
    merged = incoming
    if path_exists(spark, table):
        dates = clean_messages(batch).select(F.col("event_date").cast("string")).distinct().collect()
        touched = [F.lit(row[0]).cast("date") for row in dates]
        stored = (
            spark.read.schema(FEED_CLEAN_SCHEMA)
            .parquet(table)
            .filter(F.col("event_date").isin(touched) if touched else F.lit(False))
            .select(*FEED_COLUMNS)
        )
        merged = latest_per_key(stored.unionByName(incoming), key, by)
    (
        merged.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(table)
    )


@dataclass(frozen=True)
class UpsertStore:
    root: str

    @property
    def staged(self) -> str:
        return f"{self.root}/arrivals"

    @property
    def table(self) -> str:
        return f"{self.root}/events"


def upsert_feed(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    on_batch: Callable[[object], None] | None = None,
) -> DataFrame:
    """Merge the feed into the keyed cleaned table one arrival day at a time.

    Messages are staged partitioned by UTC arrival day, then merged in
    arrival order, so the stored row of a key is always the latest version
    seen so far. Returns the final table.
    """
    store = UpsertStore(root.rstrip("/"))
    day = F.to_date(F.timestamp_seconds(F.floor(F.unix_seconds("arrived_at") / 86400) * 86400))
    feed.withColumn("arrival_day", F.date_format(day, "yyyy-MM-dd")).write.mode("overwrite").partitionBy(
        "arrival_day"
    ).parquet(store.staged)
    staged_schema = T.StructType(list(FEED_SCHEMA.fields) + [T.StructField("arrival_day", T.StringType())])
    staged = spark.read.schema(staged_schema).parquet(store.staged)
    days = sorted(r[0] for r in staged.select("arrival_day").distinct().collect() if r[0] is not None)
    for d in days:
        merge_feed_batch(spark, staged.filter(F.col("arrival_day") == F.lit(d)).drop("arrival_day"), store.table)
        if on_batch:
            on_batch(d)
    return read_feed_table(spark, store.table)


def read_feed_table(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], FEED_CLEAN_SCHEMA)
    return spark.read.schema(FEED_CLEAN_SCHEMA).parquet(table).select(*FEED_COLUMNS)


def feed_upsert_cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed cleaned table after merging the whole feed batch by batch."""
    return upsert_feed(spark, click_feed(spark, base_dir), fresh_path(spark, "upsert"))


def cleaned_messages_sql(source: str) -> str:
    """DuckDB SQL: fill, filter and enrich every message of `source`, keeping its feed columns."""
    return f"""
WITH m AS (
  SELECT feed_offset, arrived_at, coalesce(user_id, 'unknown_user') AS user_id, session_id,
         action, "timestamp", coalesce(region, 'Неизвестно') AS region,
         coalesce(device, 'unknown') AS device, duration_sec, product_id, price,
         CASE WHEN regexp_full_match("timestamp",
           '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
           THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_timestamp
  FROM {source}
)
SELECT user_id, session_id, action, "timestamp", region, device, duration_sec, product_id, price,
       event_timestamp, CAST(event_timestamp AS DATE) AS event_date,
       CAST(hour(event_timestamp) AS INTEGER) AS event_hour,
       CAST(dayofweek(event_timestamp) + 1 AS INTEGER) AS event_dayofweek,
       CASE WHEN duration_sec < 60 THEN 'short' WHEN duration_sec <= 300 THEN 'medium'
            ELSE 'long' END AS session_category,
       CASE WHEN price < 100 THEN 'low' WHEN price <= 500 THEN 'medium'
            ELSE 'high' END AS price_category,
       feed_offset, arrived_at
FROM m
WHERE user_id <> '' AND duration_sec > 0 AND price >= 0 AND event_timestamp IS NOT NULL
"""


FEED_UPSERT_CLEANED_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, session_id, "timestamp"
                               ORDER BY arrived_at DESC, feed_offset DESC) AS rn
  FROM ({cleaned_messages_sql("click_feed")}))
WHERE rn = 1
"""
