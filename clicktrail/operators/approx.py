"""Approximate aggregates for very large inputs.

Distinct counts use the Apache DataSketches HLL sketch (`hll_sketch_agg`):
one aggregate with a bounded sketch per group, merged map-side, instead of
the exact plan's extra shuffle of every (group, user) pair. While a group has
few distinct values the sketch keeps their hash coupons as a list, so small
groups are counted exactly; large ones switch to HLL registers. Quantiles use
the Greenwald-Khanna summary behind `percentile_approx`, also merged map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's register count: 2^14 registers, about 0.8% relative error.
DEFAULT_LG_K = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
DEFAULT_ACCURACY = 10_000


def distinct_estimate(col: str, lg_k: int = DEFAULT_LG_K) -> F.Column:
    """Estimated distinct count of a column within each group, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_users_region_hour(cleaned: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Exact events and estimated distinct users per region, date and hour."""
    return cleaned.groupBy("region", "event_date", "event_hour").agg(
        F.count(F.lit(1)).alias("total_events"),
        distinct_estimate("user_id", lg_k).alias("approx_users"),
    )


def approx_daily_users(cleaned: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Exact events and estimated distinct users per day."""
    return cleaned.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("daily_events"),
        distinct_estimate("user_id", lg_k).alias("approx_users"),
    )


def approx_duration_quantiles(
    cleaned: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per device: events and approximate duration quantiles (values present in the data)."""
    q = F.percentile_approx("duration_sec", list(quantiles), accuracy)
    out = cleaned.groupBy("device").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    names = [f"p{round(x * 100)}" for x in quantiles]
    return out.select(
        "device", "events", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)]
    )


def frequent_products(cleaned: DataFrame, support: float = 0.01) -> DataFrame:
    """Products holding at least `support` of the events that name a product.

    The catalogue is bounded, so a grouped count, merged map-side into at most
    one row per product and task, costs no more than a frequency sketch and
    gives exact counts; the threshold comes from a scalar subquery.
    """
    named = cleaned.filter(F.col("product_id").isNotNull())
    total = named.agg(F.count(F.lit(1))).scalar()
    counts = named.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_events"))
    return counts.filter(F.col("approx_events") >= F.lit(support) * total)
