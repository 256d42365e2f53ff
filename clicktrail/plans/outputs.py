"""Round trips through the job's sinks: what is written is what comes back.

Each job writes under a fresh folder in the shared checkpoint location and
returns the rows read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import clean, metrics
from clicktrail.plans.reports import ACTIVITY_BY_REGION_HOUR_SQL, CLEAN_EVENTS_SQL
from clicktrail.session import fresh_path
from clicktrail.sources import files
from clicktrail.sources.tables import click_events


def _cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.clean_events(click_events(spark, base_dir))


def partitioned_parquet_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned events written as day-partitioned Parquet and read back."""
    path = fresh_path(spark, "cleaned")
    files.write_partitioned_events(_cleaned(spark, base_dir), path)
    return files.read_partitioned_events(spark, path)


def parquet_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four result tables written as Parquet; the region-hour table read back."""
    root = fresh_path(spark, "aggregated")
    for name, table in metrics.result_tables(_cleaned(spark, base_dir)).items():
        files.write_parquet(table, f"{root}/{name}")
    return files.read_parquet(spark, f"{root}/activity_by_region_hour")


def csv_report_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top-users table written as one ';' CSV report and read back as text."""
    path = fresh_path(spark, "reports")
    files.write_csv_report(metrics.top_users(_cleaned(spark, base_dir)), path, ["rank"])
    return files.read_csv_report(spark, path)


def raw_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw click rows exported as comma CSV files and read back with the fixed schema."""
    path = fresh_path(spark, "raw_csv")
    files.write_raw_csv(click_events(spark, base_dir), path)
    return files.read_raw_csv(spark, path)


def cleaned_date_range_read(
    spark: SparkSession,
    base_dir: str,
    first: str = "2026-10-10",
    last: str = "2026-10-16",
) -> DataFrame:
    """Cleaned events of a date range, read from the day-partitioned table."""
    path = fresh_path(spark, "cleaned")
    files.write_partitioned_events(_cleaned(spark, base_dir), path)
    return files.read_events_between(spark, path, first, last)


PARTITIONED_PARQUET_ROUNDTRIP_SQL = CLEAN_EVENTS_SQL
PARQUET_ROUNDTRIP_SQL = ACTIVITY_BY_REGION_HOUR_SQL

# CSV turns '' into an empty field, which reads back as NULL.
RAW_CSV_EXPORT_SQL = """
SELECT nullif(user_id, '') AS user_id, nullif(session_id, '') AS session_id,
       nullif(action, '') AS action, nullif("timestamp", '') AS "timestamp",
       nullif(region, '') AS region, nullif(device, '') AS device, duration_sec,
       nullif(product_id, '') AS product_id, price
FROM click_events
"""

CLEANED_DATE_RANGE_READ_SQL = f"""
SELECT * FROM ({CLEAN_EVENTS_SQL})
WHERE event_date BETWEEN DATE '2026-10-10' AND DATE '2026-10-16'
"""
