"""Ways through the shop: frequent sequences of actions, and what each action does for purchases."""

from __future__ import annotations

import numpy as np
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CREDIT_SCHEMA = "action string, removal_effect double, credit double"
#: Smaller effects are rounding, not effects.
NO_EFFECT = 1e-12


def action_sequences(events: DataFrame) -> DataFrame:
    """session_id and actions (in order of time, then of the action) of every session."""
    step = F.struct("event_timestamp", "action")
    return (
        events.filter("session_id IS NOT NULL AND action IS NOT NULL")
        .groupBy("session_id")
        .agg(F.array_sort(F.collect_list(step)).alias("steps"))
        .select("session_id", F.col("steps.action").alias("actions"))
    )


def frequent_action_paths(sequences: DataFrame, least_share: float = 0.1) -> DataFrame:
    """Every path that at least `least_share` of all sessions follow, others' steps in between.

    Equal sequences are mined as one. `sequences` is read several times.
    """
    sessions = sequences.count()
    schema = "path array<string>, sessions bigint, share double"
    if not sessions:
        return sequences.sparkSession.createDataFrame([], schema)
    items = sequences.select(F.transform("actions", lambda action: F.array(action)).alias("sequence"))
    # The miner asks for at least ceil(share * sessions); a little less keeps rounding from raising that.
    miner = PrefixSpan(minSupport=least_share * (1 - 1e-12), maxPatternLength=1 << 20)
    found = miner.findFrequentSequentialPatterns(items)
    return found.select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("sessions"), (F.col("freq") / sessions).alias("share")
    )


def purchase_credit_by_action(events: DataFrame) -> DataFrame:
    """How many purchases would be lost without each action, by removal from a Markov chain.

    A session is a path from its start through its actions to its first purchase, or to
    its end. Steps are counted by Spark; the chain that is solved afterwards has a state
    per distinct action. An action's removal effect is the share of purchases lost if
    every step to it led to the end instead, and credit shares the purchases out by effect.
    """
    bought = F.array_position("actions", F.lit("purchase")).cast("int")
    until = F.when(bought > 0, F.slice("actions", F.lit(1), bought)).otherwise(F.concat("actions", F.array(F.lit(None).cast("string"))))
    moves = F.arrays_zip(
        F.concat(F.array(F.lit(None).cast("string")), until).alias("before"), until.alias("after")
    )
    steps = (
        action_sequences(events).select(F.explode(F.slice(moves, F.lit(1), F.size(until))).alias("step"))
        .groupBy(F.col("step.before").alias("before"), F.col("step.after").alias("after"))
        .count()
        .collect()  # a row per pair of actions
    )
    spark = events.sparkSession
    actions = sorted({s.before for s in steps if s.before is not None} | {s.after for s in steps if s.after is not None} - {"purchase"})
    place = {action: i + 1 for i, action in enumerate(actions)}  # 0 is the start
    moving, buying = np.zeros((len(actions) + 1, len(actions) + 1)), np.zeros(len(actions) + 1)
    leaving, purchases = np.zeros(len(actions) + 1), 0
    for step in steps:
        row = place.get(step.before, 0)
        leaving[row] += step["count"]
        if step.after == "purchase":
            buying[row] += step["count"]
            purchases += step["count"]
        elif step.after is not None:
            moving[row, place[step.after]] += step["count"]
    if not purchases:
        return spark.createDataFrame([], CREDIT_SCHEMA)
    moving, buying = moving / leaving[:, None], buying / leaving

    def reached(without: int | None) -> float:
        """The probability of a purchase, with every step to one action leading to the end."""
        kept = moving.copy()
        if without is not None:
            kept[:, without] = 0
        return float(np.linalg.solve(np.eye(len(kept)) - kept, buying)[0])

    whole = reached(None)
    effects = [1 - reached(place[action]) / whole for action in actions]
    effects = [effect if effect >= NO_EFFECT else 0.0 for effect in effects]
    total = sum(effects)
    rows = [(a, e, purchases * e / total if total else 0.0) for a, e in zip(actions, effects)]
    return spark.createDataFrame(rows, CREDIT_SCHEMA)
