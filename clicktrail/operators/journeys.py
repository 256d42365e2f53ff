"""How users move through the shop: transitions, and products seen together.

All take cleaned events. A session is everything under one session_id, however long
it pauses; events without one are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.schema import DEFAULT_USER

#: Products of a session that one task pairs with the others.
PRODUCTS_AT_ONCE = 1000


def product_view_to_purchase(events: DataFrame) -> DataFrame:
    """Per product: sessions that viewed it, and those that bought it at or after their first view."""

    def time_of(action: str):
        return F.when(F.col("action") == action, F.col("event_timestamp"))

    seen = (
        events.filter("session_id IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("product_id", "session_id")
        .agg(F.min(time_of("view")).alias("viewed"), F.max(time_of("purchase")).alias("bought"))
        .filter("viewed IS NOT NULL")
    )
    return seen.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("viewing_sessions"),
        F.count_if(F.col("bought") >= F.col("viewed")).alias("purchasing_sessions"),
        F.avg(F.when(F.col("bought") >= F.col("viewed"), 1.0).otherwise(0.0)).alias("conversion"),
    )


def also_viewed_products(events: DataFrame, most: int = 10) -> DataFrame:
    """Per product: the products most often viewed in the same sessions, best first."""
    views = (
        events.filter("action = 'view' AND session_id IS NOT NULL AND product_id IS NOT NULL")
        .select("session_id", "product_id")
        .distinct()
    )
    # A session with many products is cut into parts, each paired with all of it in a task of its own.
    parts = F.ceil(F.count(F.lit(1)) / PRODUCTS_AT_ONCE).cast("int")
    sized = views.join(views.groupBy("session_id").agg(parts.alias("parts")), "session_id")
    own = sized.select("session_id", "product_id", F.pmod(F.hash("product_id"), "parts").alias("part"))
    others = sized.select(
        "session_id", F.col("product_id").alias("other_product_id"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
    )
    pairs = (
        own.join(others, ["session_id", "part"])
        .filter("product_id <> other_product_id")
        .groupBy("product_id", "other_product_id")
        .agg(F.count(F.lit(1)).alias("shared_sessions"))
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_sessions"), "other_product_id")
    ranked = pairs.withColumn("product_rank", F.row_number().over(best)).filter(F.col("product_rank") <= most)
    sessions = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("sessions"))
    return ranked.join(sessions, "product_id").select(
        "product_id", "other_product_id", "product_rank", "shared_sessions",
        (F.col("shared_sessions") / F.col("sessions")).alias("share"),
    )


def action_transitions(events: DataFrame) -> DataFrame:
    """How often each action directly follows another within a session, and its share of what follows.

    Events are put in order within each hour of a session, and an hour's last action is then
    followed by the first of the session's next hour. So no task sorts all events of a session
    that holds a large share of them. Equal actions of one second are counted before.
    """
    steps = (
        events.filter("session_id IS NOT NULL AND action IS NOT NULL")
        .groupBy("session_id", F.date_trunc("hour", "event_timestamp").alias("hour"), "event_timestamp", "action")
        .agg(F.count(F.lit(1)).alias("repeats"))
        .repartition("session_id", "hour")
    )
    in_hour = Window.partitionBy("session_id", "hour").orderBy("event_timestamp", "action")
    place = F.struct("event_timestamp", "action")
    hours = steps.groupBy("session_id", "hour").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    next_hour = F.lead("first.action").over(Window.partitionBy("session_id").orderBy("hour"))
    one = F.lit(1).cast("long").alias("times")
    found = (
        steps.select("action", F.lead("action").over(in_hour).alias("next_action"), one)
        .unionByName(hours.select(F.col("last.action").alias("action"), next_hour.alias("next_action"), one))
        .unionByName(steps.select("action", F.col("action").alias("next_action"), (F.col("repeats") - 1).alias("times")))
    )
    pairs = (
        found.filter("next_action IS NOT NULL AND times > 0")
        .groupBy("action", "next_action")
        .agg(F.sum("times").alias("transitions"))
    )
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("action"))
    return pairs.withColumn("share", share)


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Per day with events: users active on it, in the 7 and in the 30 days that end with it.

    An active day makes its user count until the span runs out or the next active day
    takes over. So each one adds a user on its own day and takes one off later, and the
    users of a day are the running total of these changes.
    """
    active = events.filter(F.col("user_id") != DEFAULT_USER).select("event_date", "user_id").distinct()
    following = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))

    def leaves(span: int):
        return F.least(F.date_add("event_date", span), F.col("next"))  # without a next day, the span alone counts

    spans = {"daily": 1, "weekly": 7, "monthly": 30}
    joined = F.struct(F.col("event_date").alias("day"), *[F.lit(1).alias(name) for name in spans])
    left = [
        F.struct(leaves(span).alias("day"), *[F.lit(-1 if name == other else 0).alias(other) for other in spans])
        for name, span in spans.items()
    ]
    changes = (
        active.withColumn("next", following)
        .select(F.explode(F.array(joined, *left)).alias("change"))
        .groupBy("change.day")
        .agg(*[F.sum(f"change.{name}").alias(name) for name in spans], F.max("change.daily").alias("is_active"))
    )
    # A row or two per day from here on.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    users = changes.select("day", "is_active", *[F.sum(name).over(so_far).alias(f"{name}_users") for name in spans])
    return users.filter("is_active = 1").select(
        F.col("day").alias("event_date"), *[f"{name}_users" for name in spans],
        (F.col("daily_users") / F.col("monthly_users")).alias("stickiness"),
    )
