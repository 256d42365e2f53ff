"""Data-quality profiles of raw rows and statistics of cleaned ones.

Each profile is one pass: a single aggregate with one expression per measure,
unpivoted afterwards when the report wants one row per measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import parse_event_time
from clicktrail.operators.clean import first_per_key
from clicktrail.schema import (
    DEFAULT_USER,
    EVENT_KEY,
    KNOWN_ACTIONS,
    KNOWN_DEVICES,
    RAW_COLUMNS,
    SURVIVOR_ORDER,
)


def raw_profile(raw: DataFrame) -> DataFrame:
    """One-row profile of raw rows, text as stored, before any parsing.

    Distinct counts ignore NULL but count ''. Timestamp bounds are the least
    and greatest text by code point, valid or not.
    """
    totals = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count_if(F.col("user_id").isNull() | (F.col("user_id") == "")).alias("blank_users"),
        F.count_if(F.col("duration_sec") < 0).alias("negative_durations"),
    )
    # Each column's values on their own: counted in one go, every row would be sorted once per column.
    users = raw.select("user_id").distinct().agg(F.count("user_id").alias("distinct_users"))
    regions = raw.select("region").distinct().agg(F.count("region").alias("distinct_regions"))
    return totals.crossJoin(users).crossJoin(regions).select(
        "total_rows", "distinct_users", "distinct_regions", "min_timestamp", "max_timestamp",
        "blank_users", "negative_durations",
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Type and non-NULL count of each column, one row per column in table order."""
    fields = raw.schema.fields
    counts = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)],
    )
    meta = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(meta), "total_rows").select(
        F.col("ordinal").cast("int"), "column_name", "data_type",
        F.col("non_null").cast("long"), "total_rows",
    )


def passes_cleaning(df: DataFrame) -> F.Column:
    """Whether a deduplicated raw row survives the cleaning filters (steps 2-6)."""
    user = F.coalesce(F.col("user_id"), F.lit(DEFAULT_USER))
    return (
        (user != "")
        & (F.col("duration_sec") > 0)
        & (F.col("price") >= 0)
        & parse_event_time("timestamp").isNotNull()
    )


def stage_counts(raw: DataFrame) -> DataFrame:
    """Row counts at ingest, after deduplication and after cleaning.

    One scan and one shuffle: the grouped survivor step also counts the rows
    it folds, and the cleaning filters are evaluated on the survivors.
    """
    survivors = first_per_key(raw, EVENT_KEY, SURVIVOR_ORDER, count_as="_rows")
    totals = survivors.agg(
        F.sum("_rows").cast("long").alias("raw"),
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(passes_cleaning(survivors)).alias("cleaned"),
    )
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("long").alias("row_count"))
                    for s in ("raw", "deduplicated", "cleaned")
                ]
            )
        )
    )


def run_summary(cleaned: DataFrame) -> DataFrame:
    """One-row statistics of the cleaned table, as a run summary reports them."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("cleaned_rows"),
        F.lit(len(cleaned.columns)).cast("int").alias("column_count"),
        F.min("event_date").alias("min_event_date"),
        F.max("event_date").alias("max_event_date"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("region").alias("distinct_regions"),
    )


# Data rules of the raw feed, each as a predicate that flags a breaking row.
def _rules() -> dict[str, F.Column]:
    u, d, p = F.col("user_id"), F.col("duration_sec"), F.col("price")
    region = F.col("region")
    return {
        "user_null": u.isNull(),
        "user_empty": u == "",
        "session_null": F.col("session_id").isNull(),
        "action_unexpected": ~F.coalesce(F.col("action").isin(*KNOWN_ACTIONS), F.lit(False)),
        "timestamp_invalid": parse_event_time("timestamp").isNull(),
        "region_missing": region.isNull() | (region == ""),
        "device_unexpected": ~F.coalesce(F.col("device").isin(*KNOWN_DEVICES), F.lit(False)),
        "duration_not_positive": d.isNull() | (d <= 0),
        "price_invalid": p.isNull() | (p < 0),
    }


def dirty_value_census(raw: DataFrame) -> DataFrame:
    """Rows breaking each data rule (a row may break several), one row per rule."""
    rules = _rules()
    counts = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()],
    )
    return counts.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(n).alias("rule"), F.col(n).alias("rows")) for n in rules]
            )
        ),
        "total_rows",
    )


def _variants(raw: DataFrame) -> DataFrame:
    """Distinct whole rows with their multiplicity (`_copies`)."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_census(raw: DataFrame) -> DataFrame:
    """How much repetition the raw rows hold: exact copies and conflicting keys."""
    per_key = _variants(raw).groupBy(*EVENT_KEY).agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    totals = per_key.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("variants"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("variants") > 1).alias("conflicting_keys"),
    )
    return totals.select(
        "total_rows",
        "distinct_rows",
        "distinct_keys",
        (F.col("total_rows") - F.col("distinct_rows")).alias("exact_copies"),
        "conflicting_keys",
        (F.col("total_rows") - F.col("distinct_keys")).alias("removed_by_dedup"),
    )


def conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Event keys whose raw rows disagree, with the columns that differ.

    A column differs when its values over the key's rows are not all the same,
    NULLs equal: either the least and greatest non-NULL values differ or NULL
    and non-NULL values are mixed.
    """
    compared = list(SURVIVOR_ORDER)
    aggs = [F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("variants")]
    for c in compared:
        aggs += [
            F.min(c).alias(f"lo_{c}"),
            F.max(c).alias(f"hi_{c}"),
            F.count(c).alias(f"nn_{c}"),
        ]
    per_key = _variants(raw).groupBy(*EVENT_KEY).agg(*aggs).filter(F.col("variants") > 1)
    flags = [
        F.when(
            (F.col(f"lo_{c}") != F.col(f"hi_{c}"))
            | ((F.col(f"nn_{c}") > 0) & (F.col(f"nn_{c}") < F.col("variants"))),
            F.lit(c),
        )
        for c in compared
    ]
    return per_key.select(
        *EVENT_KEY,
        F.col("copies").cast("long"),
        "variants",
        F.array_sort(F.array_compact(F.array(*flags))).alias("differing"),
    )


def heavy_users(cleaned: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users holding at least `min_share` of cleaned events, busiest first.

    The total comes from a scalar subquery, so no window spans the whole table.
    """
    total = cleaned.agg(F.count(F.lit(1))).scalar()
    per_user = cleaned.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
    )
    return (
        per_user.withColumn("share", F.col("events") / total)
        .filter(F.col("share") >= min_share)
        .select(
            "user_id",
            "events",
            "share",
            "sessions",
            F.when(F.col("sessions") > 0, F.col("events") / F.col("sessions")).alias(
                "events_per_session"
            ),
        )
        .orderBy(F.desc("events"), "user_id")
    )


def session_user_backfill(cleaned: DataFrame) -> DataFrame:
    """Sessions whose anonymous events can be attributed to their only known user."""
    known = ~F.col("user_id").isin(DEFAULT_USER, "")
    per_session = (
        cleaned.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count_distinct(F.when(known, F.col("user_id"))).alias("_known"),
            F.min(F.when(known, F.col("user_id"))).alias("user_id"),
            F.count_if(F.col("user_id") == DEFAULT_USER).alias("filled_rows"),
        )
    )
    return per_session.filter((F.col("_known") == 1) & (F.col("filled_rows") > 0)).select(
        "session_id", "user_id", "filled_rows"
    )


def preview_events(cleaned: DataFrame, n: int = 5) -> DataFrame:
    """Up to n cleaned events projected to the six preview columns."""
    return cleaned.select(
        "user_id", "action", "region", "device", "duration_sec", "event_date"
    ).limit(n)

