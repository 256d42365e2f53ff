"""Visits: runs of a session's events without a long pause, and how many are open at once.

A session may hold a large share of all events, so it is never sorted in one task.
Events are cut into pieces by session and hour, each piece is split at its own pauses,
and only a piece's first and last runs are then joined with their neighbours: a session
has one row per hour there, however many events it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A longer pause than this many seconds starts a new visit.
VISIT_GAP = 1800
#: Seconds of a session that one task sorts at a time.
PIECE = 3600
DAY = 86_400


def seconds(time: Column | str) -> Column:
    """A wall-clock time as seconds since 1970, to the microsecond, whatever the session's time zone."""
    column = F.col(time) if isinstance(time, str) else time
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), column)
    return micros / F.lit(1_000_000)


def runs_between_pauses(df: DataFrame, keys: list[str], gap: int = VISIT_GAP) -> DataFrame:
    """Rows (keys, first, last, events) joined into one where no more than `gap` seconds lie between them."""
    in_order = Window.partitionBy(*keys).orderBy("first", "last")
    starts = F.col("first") - F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) > gap
    numbered = df.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int"))
    return (
        numbered.withColumn("run", F.sum("starts").over(in_order))
        .groupBy(*keys, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"))
        .drop("run")
    )


def visits(events: DataFrame) -> DataFrame:
    """One row per visit: session_id, first and last (seconds since 1970), events.

    A visit's events lie at most half an hour apart. Events without a session are left out.
    """
    # Events of one second count once before they are sorted, so a piece has 3,600 rows at most.
    seen = (
        events.filter("session_id IS NOT NULL")
        .select("session_id", seconds("event_timestamp").alias("first"))
        .groupBy("session_id", "first")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("session_id", F.floor(F.col("first") / PIECE).alias("piece"), "first", F.col("first").alias("last"), "events")
    )
    pieces = runs_between_pauses(seen, ["session_id", "piece"])
    return runs_between_pauses(pieces.drop("piece"), ["session_id"])


def visits_per_day(events: DataFrame) -> DataFrame:
    """Visits, their sessions and their events by the day on which a visit starts."""
    return (
        visits(events)
        .groupBy(F.date_from_unix_date(F.floor(F.col("first") / DAY).cast("int")).alias("visit_date"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("session_id").alias("sessions"),
            F.sum("events").alias("events"),
        )
    )


def peak_concurrent_visits(events: DataFrame) -> DataFrame:
    """Per day the most visits open in the same second, and the first such second.

    A visit is open from the second of its first event to that of its last, both included.
    Starts and ends are added up per second first. The running total over a day then needs
    two short steps, whatever the number of visits: totals per hour are summed over the
    day, and seconds over their hour. A visit is cut at midnight, so days stand alone.
    """
    spans = visits(events).select(F.floor("first").alias("first"), F.floor("last").alias("last"))
    days = F.explode(F.sequence(F.floor(F.col("first") / DAY), F.floor(F.col("last") / DAY))).alias("day")
    daily = spans.select("first", "last", days).select(
        "day",
        F.greatest("first", F.col("day") * DAY).alias("first"),
        (F.least("last", F.col("day") * DAY + DAY - 1) + 1).alias("after"),
    )
    changes = (
        daily.select("day", F.explode(F.array(
            F.struct(F.col("first").alias("second"), F.lit(1).alias("change")),
            F.struct(F.col("after").alias("second"), F.lit(-1).alias("change")),
        )).alias("edge"))
        .groupBy("day", F.col("edge.second").alias("second"))
        .agg(F.sum("edge.change").alias("change"), F.count_if(F.col("edge.change") > 0).alias("opened"))
        .withColumn("hour", F.floor(F.col("second") / 3600))
    )
    by_hour = changes.groupBy("day", "hour").agg(F.sum("change").alias("total"))
    earlier = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = by_hour.select("day", "hour", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("day", "hour").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    open_now = changes.withColumn("running", F.sum("change").over(within)).join(before, ["day", "hour"])
    most = F.max(F.struct((F.col("running") + F.col("before")).alias("open"), (-F.col("second")).alias("earliest")))
    return open_now.groupBy("day").agg(F.sum("opened").alias("visits"), most.alias("most")).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("event_date"),
        "visits",
        F.col("most.open").alias("peak_visits"),
        F.timestamp_add("SECOND", -F.col("most.earliest"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("peak_at"),
    )
