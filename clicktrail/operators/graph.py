"""Connected components of users linked through shared sessions.

Min-label propagation over the user-session bipartite graph: every user
starts with its own id as label; each round a session takes the least label of
its users and each user the least label of its sessions, then each user also
takes the label of its label (pointer jumping), which halves long chains
every round. Labels are always user ids of the same component and only fall,
so the loop ends when a round changes nothing. Each round is grouped
aggregates and joins on the edge list; the labels are checkpointed to the
shared checkpoint folder so the lineage stays one round long and a lost
executor recomputes one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.schema import DEFAULT_USER
from clicktrail.session import shared_dir


def user_session_components(
    cleaned: DataFrame,
    exclude: Sequence[str] = (DEFAULT_USER, ""),
    max_rounds: int = 1000,
) -> DataFrame:
    """One row per user: the least user id of its component and the component size."""
    shared_dir(cleaned.sparkSession)
    users = cleaned.filter(~F.col("user_id").isin(*exclude))
    nodes = users.select("user_id").distinct()
    edges = (
        users.filter(F.col("session_id").isNotNull())
        .select("user_id", "session_id")
        .distinct()
        .checkpoint()
    )
    labels = nodes.select("user_id", F.col("user_id").alias("label")).checkpoint()
    for _ in range(max_rounds):
        session_label = (
            edges.join(labels, "user_id")
            .groupBy("session_id")
            .agg(F.min("label").alias("slabel"))
        )
        offered = (
            edges.join(session_label, "session_id")
            .groupBy("user_id")
            .agg(F.min("slabel").alias("offer"))
        )
        proposed = labels.join(offered, "user_id", "left").select(
            "user_id", F.least("label", F.coalesce("offer", "label")).alias("label"), "offer",
            F.col("label").alias("_old"),
        )
        jumps = proposed.select(F.col("user_id").alias("label"), F.col("label").alias("_jump"))
        step = proposed.join(jumps, "label", "left").select(
            "user_id",
            F.least("label", F.coalesce("_jump", "label")).alias("label"),
            (F.least("label", F.coalesce("_jump", "label")) < F.col("_old")).alias("_changed"),
        ).checkpoint()
        labels = step.select("user_id", "label")
        if not step.filter("_changed").take(1):
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "user_id", F.col("label").alias("component_id"), "component_size"
    )
