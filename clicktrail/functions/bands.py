"""Duration and price bands.

Both middle bands include both edges, so half-open bucketing (Bucketizer,
width_bucket) does not fit; a chain of CASE branches does. A NULL (or NaN
price) falls through to the last band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.schema import (
    LOW_PRICE_BELOW,
    MEDIUM_PRICE_UPTO,
    MEDIUM_SESSION_UPTO,
    SHORT_SESSION_BELOW,
)


def session_category(duration: Column | str = "duration_sec") -> Column:
    """'short' below 60 s, 'medium' from 60 to 300 s inclusive, otherwise 'long'."""
    c = F.col(duration) if isinstance(duration, str) else duration
    return (
        F.when(c < SHORT_SESSION_BELOW, "short")
        .when(c <= MEDIUM_SESSION_UPTO, "medium")
        .otherwise("long")
    )


def price_category(price: Column | str = "price") -> Column:
    """'low' below 100, 'medium' from 100 to 500 inclusive, otherwise 'high'."""
    c = F.col(price) if isinstance(price, str) else price
    return (
        F.when(c < LOW_PRICE_BELOW, "low")
        .when(c <= MEDIUM_PRICE_UPTO, "medium")
        .otherwise("high")
    )
