"""Cleaning and enrichment of raw click rows.

The order is part of the meaning: deduplicate first, then fill defaults, then
filter, then parse the time and add bands. A survivor that a later rule drops
is not replaced by one of its twins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.bands import price_category, session_category
from clicktrail.functions.time import event_time_parts, parse_event_time
from clicktrail.schema import CLEAN_COLUMNS, EVENT_KEY, FILL_DEFAULTS, RAW_COLUMNS, SURVIVOR_ORDER


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep one whole row per key: the first by `order`, ascending, NULLs last.

    Rows are grouped exactly as stored (NULL equals NULL). The survivor is
    found with one grouped `min` over a struct that puts each ordering value
    behind its NULL flag; columns not named in `order` follow as final
    tie-breaks, so the choice is fully deterministic and exact copies collapse.
    Because `min` merges partially before the shuffle, a key holding a large
    share of all rows is reduced map-side and never lands whole in one task.
    With `count_as`, each survivor also carries the number of rows it stands for.
    """
    key = list(key)
    ranked = list(order) + [c for c in df.columns if c not in key and c not in order]
    parts: list[Column] = []
    for i, name in enumerate(ranked):
        parts += [F.col(name).isNull().alias(f"n{i}"), F.col(name).alias(f"v{i}")]
    aggs = [F.min(F.struct(*parts)).alias("best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = {name: F.col(f"best.v{i}").alias(name) for i, name in enumerate(ranked)}
    return df.groupBy(*key).agg(*aggs).select(
        *[F.col(c) if c in key else picked[c] for c in df.columns],
        *([count_as] if count_as else []),
    )


def dedup_events(df: DataFrame) -> DataFrame:
    """One raw row per (user_id, session_id, timestamp), before any cleaning.

    Keys compare exactly as stored: NULL equals NULL, and case, spaces and
    invalid timestamp text all count. The survivor is the first row by action,
    region, device, duration_sec, product_id, price (NULLs last, strings by
    code point).
    """
    return first_per_key(df, EVENT_KEY, SURVIVOR_ORDER)


def survivors_over_time(rows: DataFrame, since: str, until: str) -> DataFrame:
    """The rows that `dedup_events` keeps at some time while loads arrive.

    `since` numbers the load that brought a row. `until` becomes the number of the load that
    replaces it by a row that comes first, NULL if none does: after load n the survivors are
    the rows with since <= n < until. A load should hold each key once.
    """
    rank = F.struct(*[part for name in SURVIVOR_ORDER for part in (F.col(name).isNull(), F.col(name))])
    in_order = Window.partitionBy(*EVENT_KEY).orderBy(since)
    first_before = F.min("_rank").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    ranked = rows.withColumn("_rank", rank).withColumn("_before", first_before)
    kept = ranked.filter(F.col("_before").isNull() | (F.col("_rank") < F.col("_before"))).drop("_rank", "_before")
    timed = kept.withColumn(until, F.lead(since).over(in_order))
    return timed.filter(F.col(until).isNull() | (F.col(until) > F.col(since)))


def fill_defaults(df: DataFrame) -> DataFrame:
    """NULL region -> 'Неизвестно', device -> 'unknown', user_id -> 'unknown_user'.

    Empty strings and every other value stay as stored.
    """
    return df.fillna(FILL_DEFAULTS)


def filter_user(df: DataFrame) -> DataFrame:
    """Drop rows whose user_id is exactly ''. Meant to follow `fill_defaults`."""
    return df.filter(F.col("user_id") != "")


def filter_duration(df: DataFrame) -> DataFrame:
    """Keep rows with duration_sec > 0; NULL, zero and negative values go."""
    return df.filter(F.col("duration_sec") > 0)


def filter_price(df: DataFrame) -> DataFrame:
    """Keep rows with price >= 0: zeros pass, NULL and negatives go, NaN passes."""
    return df.filter(F.col("price") >= 0)


def with_event_time(df: DataFrame) -> DataFrame:
    """Add event_timestamp, the parsed wall-clock time (NULL when invalid)."""
    return df.withColumn("event_timestamp", parse_event_time("timestamp"))


def filter_timestamp(df: DataFrame) -> DataFrame:
    """Keep rows whose timestamp text parses, adding event_timestamp."""
    return with_event_time(df).filter(F.col("event_timestamp").isNotNull())


def enrich(df: DataFrame) -> DataFrame:
    """Add date, hour, day of week and both bands to rows with event_timestamp."""
    cols = event_time_parts("event_timestamp")
    cols["session_category"] = session_category("duration_sec")
    cols["price_category"] = price_category("price")
    return df.withColumns(cols)


def clean_rows(df: DataFrame) -> DataFrame:
    """Steps after deduplication: fill, filter, parse and enrich, per row.

    Needs no shuffle, so it also serves streams and merges whose rows were
    deduplicated by other means. Built as one projection and one filter, so
    the plan stays flat however many rules there are.
    """
    extra = [c for c in df.columns if c not in CLEAN_COLUMNS]
    filled = [
        F.coalesce(F.col(c), F.lit(FILL_DEFAULTS[c])).alias(c) if c in FILL_DEFAULTS else F.col(c)
        for c in RAW_COLUMNS
    ]
    parsed = df.select(*filled, parse_event_time("timestamp").alias("event_timestamp"), *extra)
    kept = parsed.filter(
        (F.col("user_id") != "")
        & (F.col("duration_sec") > 0)
        & (F.col("price") >= 0)
        & F.col("event_timestamp").isNotNull()
    )
    parts = event_time_parts("event_timestamp")
    return kept.select(
        *RAW_COLUMNS,
        "event_timestamp",
        *[parts[c].alias(c) for c in ("event_date", "event_hour", "event_dayofweek")],
        session_category("duration_sec").alias("session_category"),
        price_category("price").alias("price_category"),
        *extra,
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """The whole clean-and-enrich chain: nine raw columns in, fifteen out.

    1. one row per event key (`dedup_events`); 2. fill defaults; 3. drop user
    ''; 4. keep duration > 0; 5. keep price >= 0; 6. keep parsable timestamps;
    then add event_timestamp, event_date, event_hour, event_dayofweek,
    session_category and price_category.
    """
    return clean_rows(dedup_events(raw))
