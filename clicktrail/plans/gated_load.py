"""Loading landed files behind a quality check.

Each file is judged before any of its rows reach the table. A file without the right
header, or with too many malformed lines, is held back whole: its lines are kept
unchanged apart from the table, for repair and a later load.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.plans import incremental
from clicktrail.plans.etl import remove_own_output
from clicktrail.plans.landing import CLEAN_SCANNED_SQL, LANDED_FILE_VALIDATION_SQL
from clicktrail.session import fresh_path
from clicktrail.sources import landed
from clicktrail.sources.tables import click_lines

#: The largest share of malformed data lines with which a file passes.
MOST_MALFORMED = Decimal("0.03")
CHECKS_SCHEMA = "file_name string, data_lines bigint, held boolean, landing_date date"
REPORT_SCHEMA = "landing_date date, files bigint, held_files bigint, held_lines bigint, table_events bigint"


@dataclass(frozen=True)
class GatedStore:
    root: str

    @property
    def events(self) -> str:
        """Cleaned events of all accepted files, one folder per day."""
        return f"{self.root}/events"

    @property
    def checks(self) -> str:
        """The verdict on each file, one folder per landing date."""
        return f"{self.root}/checks"

    @property
    def all_held(self) -> str:
        return f"{self.root}/held"

    def held(self, day: dt.date) -> str:
        """The lines of a landing date's files held back, as they landed."""
        return f"{self.all_held}/landing_date={day.isoformat()}"


def check_files(lines: DataFrame, most_malformed: Decimal = MOST_MALFORMED) -> DataFrame:
    """Per file its data lines and whether it is held back; the exact share still passes."""
    data_lines = F.col("malformed_lines") + F.col("good_lines")
    too_many = F.col("malformed_lines") > F.lit(most_malformed) * data_lines
    return landed.landed_file_validation(lines).select(
        "file_name", data_lines.alias("data_lines"), (~F.col("header_ok") | too_many).alias("held")
    )


def hold_back(spark: SparkSession, store: GatedStore, lines: DataFrame, most_malformed: Decimal) -> tuple[DataFrame, list]:
    """Check landed files and set the lines of those that fail aside.

    Returns the lines of the others, and per landing date its files, held files and held lines.
    Checking a landing date again replaces what it wrote before.
    """
    checked = incremental.with_landing_date(check_files(lines, most_malformed))
    incremental.overwrite_partitions(checked.coalesce(1), store.checks, "landing_date")
    verdicts = spark.read.schema(CHECKS_SCHEMA).parquet(store.checks)
    report = verdicts.join(incremental.with_landing_date(lines).select("landing_date").distinct(), "landing_date", "left_semi")
    counts = report.groupBy("landing_date").agg(
        F.count(F.lit(1)), F.count_if("held"), F.coalesce(F.sum(F.when(F.col("held"), F.col("data_lines"))), F.lit(0))
    ).collect()
    held = verdicts.filter("held").select("file_name")
    aside = incremental.with_landing_date(lines.join(held, "file_name", "left_semi"))
    incremental.overwrite_partitions(aside.hint("rebalance", "landing_date"), store.all_held, "landing_date")
    for day, _, held_files, _ in counts:
        if not held_files:
            remove_own_output(spark, store.held(day))
    return lines.join(held, "file_name", "left_anti"), sorted(map(tuple, counts))


def load_by_landing_date(
    spark: SparkSession, lines: DataFrame, root: str, most_malformed: Decimal = MOST_MALFORMED
) -> DataFrame:
    """Load landed files one landing date at a time, in date order; return a row for each date.

    A day is written whole when the call first changes it, so a load can be run again, and when
    it loses events. Otherwise the new events are added to its folder: a few late rows do not
    rewrite a day.
    """
    store = GatedStore(root.rstrip("/"))
    accepted, counts = hold_back(spark, store, lines, most_malformed)
    loads = {landing.day: landing for landing in incremental.landings(spark, accepted, store.root)}
    report, written = [], set()
    for day, *files in counts:
        if day in loads:
            landing = loads[day]
            whole = sorted({*landing.changed} - written | {*landing.losing})
            incremental.replace_days(spark, landing.events.filter(F.col("event_date").isin(whole)), whole, store.events)
            if more := sorted({*landing.changed} - {*whole}):
                added = landing.added.filter(F.col("event_date").isin(more))
                added.write.mode("append").partitionBy("event_date").parquet(store.events)
            written.update(landing.changed)
        report.append((day, *files, incremental.read_cleaned(spark, store.events).count()))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def gated_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing date: files that landed, those held back, and the events in the table after it."""
    return load_by_landing_date(spark, click_lines(spark, base_dir), fresh_path(spark, "gated-load"))


# Per landed file: when it landed, its data lines, and whether it is held back.
CHECKED_FILES_SQL = f"""
SELECT file_name, CAST(regexp_extract(file_name, '(?:^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS landing_date,
       malformed_lines + good_lines AS data_lines,
       NOT header_ok OR 100 * malformed_lines > 3 * (malformed_lines + good_lines) AS held
FROM ({LANDED_FILE_VALIDATION_SQL})
"""

# The table after the load of the landing date $until.
ACCEPTED_EVENTS_SQL = CLEAN_SCANNED_SQL.replace(
    "FROM parsed",
    f"FROM parsed WHERE file_name IN (SELECT file_name FROM ({CHECKED_FILES_SQL}) WHERE NOT held AND landing_date <= $until)",
)
