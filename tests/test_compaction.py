"""Merging small files: same rows, fewer files, and safe to stop anywhere."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from clicktrail.plans.compaction import compact_table


@pytest.fixture()
def table(spark, tmp_path) -> str:
    """Three days in eight files each and one day in a single file."""
    path = str(tmp_path / "events")
    rows = spark.range(4000).select(
        F.md5(F.col("id").cast("string")).alias("user_id"),
        F.when(F.col("id") % 3 == 0, F.lit(float("nan"))).otherwise(F.col("id") / 7).alias("price"),
        F.timestamp_seconds("id").cast("timestamp_ntz").alias("event_timestamp"),
        F.date_add(F.lit("2026-10-01").cast("date"), (F.col("id") % 3).cast("int")).alias("event_date"),
    )
    rows.repartition(8).write.partitionBy("event_date").parquet(path)
    rows.limit(5).withColumn("event_date", F.lit("2026-10-09").cast("date")).coalesce(1).write.mode("append").partitionBy(
        "event_date"
    ).parquet(path)
    return path


def files(table: str) -> dict[str, int]:
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{table}/event_date=*/*.parquet")}


def content(spark, table: str) -> list[str]:
    return sorted(str(row) for row in spark.read.parquet(table).collect())


def test_merges_crowded_days_only(spark, table):
    before, schema, single = content(spark, table), spark.read.parquet(table).schema, glob.glob(f"{table}/event_date=2026-10-09/*.parquet")
    report = {str(r.event_date): tuple(r)[1:] for r in compact_table(spark, table).collect()}
    assert report == {
        "2026-10-01": (1334, 8, 1), "2026-10-02": (1333, 8, 1), "2026-10-03": (1333, 8, 1), "2026-10-09": (5, 1, 1)
    }
    assert content(spark, table) == before and spark.read.parquet(table).schema == schema
    assert glob.glob(f"{table}/event_date=2026-10-09/*.parquet") == single
    merged = files(table)
    assert {(r.files_before, r.files_after) for r in compact_table(spark, table).collect()} == {(1, 1)}
    assert files(table) == merged


def test_large_days_keep_several_files(spark, table):
    before = content(spark, table)
    report = compact_table(spark, table, file_size=25_000).collect()
    assert all(1 < r.files_after < 8 for r in report if r.row_count > 5)
    assert content(spark, table) == before
    merged = files(table)
    compact_table(spark, table, file_size=25_000)
    assert files(table) == merged


@pytest.mark.parametrize("stop", ["files", "set aside", "replaced"])
@pytest.mark.parametrize("written_since", [False, True])
def test_stopped_midway_and_run_again(spark, table, stop, written_since):
    def stopping(step: str) -> None:
        if step == stop:
            raise InterruptedError(step)

    with pytest.raises(InterruptedError):
        compact_table(spark, table, on_step=stopping)
    if written_since:  # a stream went on and replaced a day
        day = spark.createDataFrame([("new", 1.0)], "user_id string, price double").selectExpr(
            "user_id", "price", "TIMESTAMP_NTZ'2026-10-02 01:00:00' AS event_timestamp", "DATE'2026-10-02' AS event_date"
        )
        day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(table)
    before = content(spark, table)
    assert {r.files_after for r in compact_table(spark, table).collect()} == {1}
    assert content(spark, table) == before
