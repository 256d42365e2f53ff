"""Operators over feed messages: arrival lag, and picking one message per event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import parse_event_time


def event_epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock time read as UTC.

    Built from the calendar parts, so the session time zone plays no part.
    """
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def utc_instant(ts: Column) -> Column:
    """The instant at which a wall-clock time occurs in UTC, as a TIMESTAMP."""
    return F.timestamp_seconds(event_epoch_seconds(ts))


def latest_per_key(df: DataFrame, key: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Keep one whole row per key: the greatest by the non-NULL columns `by`.

    A grouped `max` over a struct led by `by`; partial aggregation folds a hot
    key map-side, so no key is gathered whole into one task.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key and c not in by]
    ranked = list(by) + rest
    best = F.max(F.struct(*[F.col(c).alias(f"v{i}") for i, c in enumerate(ranked)])).alias("best")
    picked = {c: F.col(f"best.v{i}").alias(c) for i, c in enumerate(ranked)}
    return df.groupBy(*key).agg(best).select(*[F.col(c) if c in key else picked[c] for c in df.columns])


def feed_lag_by_partition(feed: DataFrame, late_after_sec: int = 3600) -> DataFrame:
    """Messages and arrival lag per feed partition and UTC arrival hour.

    Lag is arrival minus the event's written time read as UTC, in whole
    seconds rounded down; messages whose time does not parse count only in
    `messages`.
    """
    ts = parse_event_time("timestamp")
    arrived_us = F.unix_micros("arrived_at")
    lag = F.floor((arrived_us - event_epoch_seconds(ts) * 1_000_000) / 1_000_000).cast("long")
    hour = F.timestamp_seconds(F.floor(arrived_us / 3_600_000_000).cast("long") * 3600)
    return (
        feed.select("feed_partition", hour.alias("arrival_hour"), lag.alias("lag"))
        .groupBy("feed_partition", "arrival_hour")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("lag").alias("timed"),
            F.max("lag").alias("max_lag_sec"),
            F.count_if(F.col("lag") > late_after_sec).alias("late_messages"),
        )
    )
