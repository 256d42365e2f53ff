"""Readers for the source tables, one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clicktrail.schema import RAW_SCHEMA

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType(), True),
        T.StructField("feed_partition", T.IntegerType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        *RAW_SCHEMA.fields,
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def click_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed raw click rows: the nine columns a fixed-schema CSV reader yields."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(base_dir, "click_events"))


def click_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed raw click rows of sessions that last for days, with the columns of click_events."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(base_dir, "click_journeys"))


def click_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed CSV files as (file_name, line_no, line) records."""
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(base_dir, "click_lines"))


def click_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event messages as delivered: feed offset, partition, arrival time and the nine columns."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(base_dir, "click_feed"))
