"""How users come back: the price they saw before they bought, and how long they stay away."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.schema import DEFAULT_USER


def purchase_price_check(events: DataFrame) -> DataFrame:
    """Each purchase with the time and price at which its user last saw the product, at or before it.

    Views and purchases of a user and product are put in order of time, and every purchase
    takes the last view so far. Views of one second count once, with their highest price,
    and so do not pile up. A user with very many events has them spread over the products.
    """
    known = events.filter((F.col("user_id") != DEFAULT_USER) & F.col("product_id").isNotNull())
    key = ["user_id", "product_id"]
    seen = (
        known.filter("action = 'view'")
        .groupBy(*key, "event_timestamp")
        .agg(F.max("price").alias("seen_price"))
        .select(*key, "event_timestamp", F.struct(F.col("event_timestamp").alias("at"), F.col("seen_price").alias("price")).alias("seen"))
    )
    bought = known.filter("action = 'purchase'").select(*key, "event_timestamp", "session_id", "price", F.lit(True).alias("bought"))
    both = seen.unionByName(bought, allowMissingColumns=True)
    so_far = Window.partitionBy(*key).orderBy("event_timestamp")  # equal times included
    last = both.withColumn("last", F.last("seen", ignorenulls=True).over(so_far)).filter("bought")
    return last.select(
        "user_id", "session_id", F.col("event_timestamp").alias("purchased_at"), "product_id", "price",
        F.col("last.at").alias("seen_at"), F.col("last.price").alias("seen_price"),
        (F.col("price") - F.col("last.price")).alias("price_change"),
    )


def return_time_curve(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The share of users still away after so many days, by the product-limit estimate.

    Every active day of a user within the period starts a wait for the next one. A user's
    last wait is cut off by the end of the period: it counts among those waiting up to
    there, and never as a return.
    """
    active = (
        events.filter((F.col("user_id") != DEFAULT_USER) & F.col("event_date").between(F.lit(first), F.lit(last)))
        .select("user_id", "event_date")
        .distinct()
    )
    following = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    waits = active.select("event_date", following.alias("next")).select(
        F.date_diff(F.coalesce("next", F.lit(last)), "event_date").alias("length"), F.col("next").isNotNull().alias("ended")
    )
    ended = waits.groupBy("length").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("returned"))
    # From here on there is a row per day of the period at most.
    days = ended.select(F.explode(F.sequence(F.lit(1), F.lit((last - first).days))).alias("days")).distinct() if last > first else (
        ended.select(F.lit(1).alias("days")).limit(0)
    )
    counted = days.join(ended, F.col("length") >= F.col("days")).groupBy("days").agg(
        F.sum("waits").alias("waiting"), F.sum(F.when(F.col("length") == F.col("days"), F.col("returned")).otherwise(0)).alias("returned")
    )
    up_to = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    stayed = 1 - F.col("returned") / F.col("waiting")
    away = F.aggregate(F.collect_list(stayed).over(up_to), F.lit(1.0), lambda product, share: product * share)
    return counted.select("days", "waiting", "returned", away.alias("still_away"))
