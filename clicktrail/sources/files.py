"""Parquet and CSV sinks and the readers that bring their contents back.

Writers replace earlier content of their target (overwrite mode), which is how
a rerun of a job leaves exactly one copy of each output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_SCHEMA

# CSV dialect of the landed click files: comma, double-quote quoting with the
# quote doubled inside a quoted value, UTF-8, header line, text kept verbatim.
CLICK_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# CSV dialect of the published reports: ';' separated, one header line.
REPORT_CSV_OPTIONS = {"header": "true", "sep": ";", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_partitioned_events(cleaned: DataFrame, path: str) -> None:
    """Write cleaned events as Parquet, one folder per event_date, replacing the target.

    The rebalance hint lets adaptive execution size the write tasks by data
    volume: a busy day is split over several files instead of one task, and
    small days are combined, without a full repartition by date.
    """
    (
        cleaned.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("event_date")
        .parquet(path)
    )


def read_partitioned_events(spark: SparkSession, path: str) -> DataFrame:
    """Read day-partitioned cleaned events with the original column order and types.

    The explicit schema keeps event_date a DATE, keeps the schema when the
    table is empty, and avoids inferring it from file footers.
    """
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def read_events_between(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """Cleaned events of a date range, both ends inclusive; only those day folders are read."""
    events = read_partitioned_events(spark, path)
    return events.filter(
        (F.col("event_date") >= F.lit(first).cast("date"))
        & (F.col("event_date") <= F.lit(last).cast("date"))
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a result table as Parquet, replacing the target."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_csv_report(
    df: DataFrame,
    path: str,
    order: Sequence[str | Column],
    observation: Observation | None = None,
) -> None:
    """Write one ';'-separated CSV file with a header, rows in `order`, replacing the target.

    Reports are aggregated tables and one file means one writer task, so the
    rows are gathered into a single partition and sorted there: a range
    shuffle over many tasks would only be funnelled into that writer again.
    An `observation` receives the written row count as `rows`.
    """
    ordered = df.repartition(1).sortWithinPartitions(*order)
    if observation is not None:
        ordered = ordered.observe(observation, F.count(F.lit(1)).alias("rows"))
    ordered.write.mode("overwrite").options(**REPORT_CSV_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV report back without a schema: every column as text."""
    return spark.read.options(**REPORT_CSV_OPTIONS).csv(path)


def write_raw_csv(raw: DataFrame, path: str) -> None:
    """Write raw click rows in the landed-file format: comma CSV, header, UTF-8.

    NULL becomes an empty field. Leading and trailing spaces are kept, and
    values with commas or quotes are quoted with inner quotes doubled.
    """
    raw.write.mode("overwrite").options(**CLICK_CSV_OPTIONS).csv(path)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read click CSV files with the fixed nine-column schema, permissively.

    Fields bind by position; a field that does not fit its type becomes NULL
    and the rest of the row is kept.
    """
    return (
        spark.read.schema(RAW_SCHEMA)
        .options(**CLICK_CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_quarantine(bad_lines: DataFrame, path: str) -> None:
    """Write malformed lines (file_name, line) unchanged as comma CSV with a header."""
    bad_lines.write.mode("overwrite").options(**CLICK_CSV_OPTIONS).csv(path)


QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), True), T.StructField("line", T.StringType(), True)]
)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read quarantined lines back with their exact text."""
    return spark.read.schema(QUARANTINE_SCHEMA).options(**CLICK_CSV_OPTIONS).csv(path)
