"""Expected traffic per region and hour of the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole weeks of past traffic that a forecast rests on.
WEEKS = 3
#: A pattern seen in this many events counts as much as the pattern it refines.
PRIOR_EVENTS = 100.0


def hourly_traffic_forecast(region_hours: DataFrame, start: dt.date, days: int = 7) -> DataFrame:
    """Expected events per region and hour for `days` days from `start`, from the hours before it.

    `region_hours` has region, event_date, event_hour and total_events. A region's events a
    day are spread over its own hours of the day, and these are raised or lowered by what is
    usual at that hour of that weekday in all regions. Where few events speak for a pattern,
    the more general one weighs more: all regions' hours for a small region's, an ordinary
    day for a weekday. A region without events in the last three weeks is expected to have none.
    """
    history = region_hours.filter(F.col("event_date") < F.lit(start))
    recent = history.filter(F.col("event_date") >= F.lit(start - dt.timedelta(weeks=WEEKS)))
    events = F.sum("total_events")
    by_weekday = recent.groupBy(F.weekday("event_date").alias("weekday"), "event_hour").agg(events.alias("seen"))
    hours = recent.groupBy("event_hour").agg(events.alias("hour_events"))
    total = recent.agg(events.alias("all_events"))
    own_hours = recent.groupBy("region", "event_hour").agg(events.alias("own_events"))
    regions = history.groupBy("region").agg(
        F.coalesce(
            F.sum(F.when(F.col("event_date") >= F.lit(start - dt.timedelta(weeks=WEEKS)), F.col("total_events"))), F.lit(0)
        ).alias("region_events")
    )
    ahead = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))).alias("event_date")
    slots = regions.select("region", "region_events", ahead).select(
        "*", F.weekday("event_date").alias("weekday"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("event_hour")
    )
    known = (
        slots.join(own_hours.withColumnRenamed("region", "own_region").withColumnRenamed("event_hour", "own_hour"),
                   F.col("region").eqNullSafe(F.col("own_region")) & (F.col("event_hour") == F.col("own_hour")), "left")
        .join(by_weekday, ["weekday", "event_hour"], "left")
        .join(hours, "event_hour", "left")
        .join(F.broadcast(total))  # a single row
        .fillna(0, ["own_events", "seen", "hour_events", "all_events"])
    )
    usual_share = F.coalesce(F.try_divide("hour_events", "all_events"), F.lit(0.0))
    own_share = (F.col("own_events") + PRIOR_EVENTS * usual_share) / (F.col("region_events") + PRIOR_EVENTS)
    weekday_factor = (F.col("seen") + PRIOR_EVENTS) / (F.col("hour_events") / 7 + PRIOR_EVENTS)
    return known.select(
        "region", "event_date", "event_hour",
        (F.col("region_events") / (7 * WEEKS) * own_share * weekday_factor).alias("expected_events"),
    )
