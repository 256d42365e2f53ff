"""The history of each user's region, kept current as files land.

Each landing date works out the periods of the users whose events it changes and writes them
as a new version of these users' history; nothing is written for the others. A user's history
is their latest version. A load that stops midway can be run again: its versions replace those
it wrote before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import regions
from clicktrail.plans import incremental
from clicktrail.plans.etl import has_data
from clicktrail.plans.landing import CLEAN_SCANNED_SQL
from clicktrail.session import fresh_path
from clicktrail.sources.tables import click_lines

PERIOD_COLUMNS = ("user_id", "region", "valid_from", "valid_to", "events")
VERSIONS_SCHEMA = (
    "user_id string, region string, valid_from timestamp_ntz, valid_to timestamp_ntz, events bigint, version int"
)


@dataclass(frozen=True)
class HistoryStore:
    root: str

    @property
    def versions(self) -> str:
        """Periods, one folder per load; a row without a region for a user left without periods."""
        return f"{self.root}/history"


def read_versions(spark: SparkSession, store: HistoryStore) -> DataFrame:
    if not has_data(spark, store.versions):
        return spark.createDataFrame([], VERSIONS_SCHEMA)
    return spark.read.schema(VERSIONS_SCHEMA).parquet(store.versions)


def update_region_history(store: HistoryStore, landing: incremental.Landing, version: int) -> None:
    """Write the periods of the users whose events a landing date changes.

    Late events take their place by their own time.
    """
    users = landing.added.unionByName(landing.taken).select("user_id").distinct()
    periods = regions.region_periods(regions.region_runs(landing.events.join(users, "user_id", "left_semi")))
    changed = users.join(periods, "user_id", "left").select(*PERIOD_COLUMNS)
    changed.write.mode("overwrite").parquet(f"{store.versions}/version={version}")


def read_region_history(spark: SparkSession, store: HistoryStore) -> DataFrame:
    """The current periods of all users."""
    versions = read_versions(spark, store)
    latest = versions.groupBy("user_id").agg(F.max("version").alias("version"))
    return versions.join(latest, ["user_id", "version"]).filter("valid_from IS NOT NULL").select(*PERIOD_COLUMNS)


def region_history(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Take landed lines into the history, one landing date at a time, in date order; return it."""
    store = HistoryStore(root.rstrip("/"))
    last = read_versions(spark, store).agg(F.max("version")).first()[0] or 0
    for version, landing in enumerate(incremental.landings(spark, lines, store.root, of="user_id"), last + 1):
        update_region_history(store, landing, version)
    return read_region_history(spark, store)


def user_region_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of each user in a region, updated landing date by landing date."""
    return region_history(spark, click_lines(spark, base_dir), fresh_path(spark, "region-history"))


USER_REGION_HISTORY_SQL = f"""
WITH c AS (SELECT user_id, region, event_timestamp AS t FROM ({CLEAN_SCANNED_SQL})
           WHERE user_id <> 'unknown_user' AND region NOT IN ('Неизвестно', '')),
s AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t, region)
             - row_number() OVER (PARTITION BY user_id, region ORDER BY t) AS run FROM c),
p AS (SELECT user_id, region, min(t) AS valid_from, count(*) AS events FROM s GROUP BY user_id, region, run)
SELECT user_id, region, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, region) AS valid_to, events
FROM p
"""
