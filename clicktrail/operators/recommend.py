"""Products that users are likely to turn to next, learned from what other users looked at together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.schema import DEFAULT_USER

#: Users with more products than this, such as crawlers, show no taste that others could share.
MOST_TAUGHT = 500
#: Products most often met together with a product that speak for it.
NEIGHBOURS = 50


def product_neighbours(history: DataFrame, sizes: DataFrame) -> DataFrame:
    """For each product those that most users had together with it: product_id, other_product_id, together."""
    teachers = sizes.filter(F.col("products").between(2, MOST_TAUGHT)).select("user_id")
    taught = history.join(teachers, "user_id")
    others = taught.withColumnRenamed("product_id", "other_product_id")
    pairs = (
        taught.join(others, "user_id")
        .filter("product_id <> other_product_id")
        .groupBy("product_id", "other_product_id")
        .agg(F.count(F.lit(1)).alias("together"))
    )
    nearest = Window.partitionBy("product_id").orderBy(F.desc("together"), "other_product_id")
    return pairs.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= NEIGHBOURS).drop("place")


def recommend_products(history: DataFrame, most: int = 10) -> DataFrame:
    """The `most` likeliest products new to each user, best first.

    `history` holds distinct (user_id, product_id) pairs and is read several times. A
    product's score is how often users had it together with the user's own products, plus
    its share of all users, which alone decides where nothing is known about a user's
    taste. Products of the user's own history are left out. Every user gets as many rows
    as there are products to choose from, up to `most`.
    """
    sizes = history.groupBy("user_id").agg(F.count(F.lit(1)).alias("products"))
    users, largest = sizes.agg(F.count(F.lit(1)), F.max("products")).first()
    popular = history.groupBy("product_id").agg((F.count(F.lit(1)) / (users + 1)).alias("popularity"))
    by_taste = (
        history.join(product_neighbours(history, sizes), "product_id")
        .groupBy("user_id", F.col("other_product_id").alias("product_id"))
        .agg(F.sum("together").alias("taste"))
    )
    # A user's first unseen products by popularity are among so many more than the user has seen.
    first = popular.orderBy(F.desc("popularity"), "product_id").limit(most + (largest or 0))
    listed = first.withColumn("place", F.row_number().over(Window.orderBy(F.desc("popularity"), "product_id")))
    places = sizes.select("user_id", F.explode(F.sequence(F.lit(1), (F.col("products") + most).cast("int"))).alias("place"))
    by_popularity = places.join(listed, "place").select("user_id", "product_id", F.lit(0).cast("bigint").alias("taste"))
    candidates = (
        by_taste.unionByName(by_popularity)
        .groupBy("user_id", "product_id")
        .agg(F.max("taste").alias("taste"))
        .join(history, ["user_id", "product_id"], "left_anti")
        .join(popular, "product_id")
        .select("user_id", "product_id", (F.col("taste") + F.col("popularity")).alias("score"))
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    ranked = candidates.withColumn("product_rank", F.row_number().over(best)).filter(F.col("product_rank") <= most)
    return ranked.select("user_id", "product_id", "product_rank", "score")


def user_products(events: DataFrame, before: str | None = None) -> DataFrame:
    """The distinct products of each known user, from events dated before a day."""
    known = events.filter((F.col("user_id") != DEFAULT_USER) & F.col("product_id").isNotNull())
    if before is not None:
        known = known.filter(F.col("event_date") < F.lit(before).cast("date"))
    return known.select("user_id", "product_id").distinct()
