"""Merging the small files of a table that lies in one folder per event_date.

A table that is written in many small steps ends up in many small files. The job merges
the files of each day that has more than its size asks for, and leaves other days alone.
It may stop anywhere without losing or repeating a row:

1. the names of the files to merge are written down;
2. their rows are set aside in full, below a folder that readers of the table skip;
3. each day's folder is replaced from the rows set aside, as a whole;
4. the rows set aside are replaced by an empty table.

A job that finds rows set aside by an earlier run finishes that run first. It replaces
only days that still hold the files written down, or none: a day that was replaced, or
that has been written since, stays as it is. Only one job may write to the table at a time,
so run this between two batches of a stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.plans.etl import path_exists

FILE_SIZE = 128 * 1024 * 1024
FILE_SCHEMA = "event_date date, file_path string, file_size bigint, row_count bigint"


def table_files(spark: SparkSession, table: str) -> DataFrame:
    """The table's data files: event_date, path, size and rows. Only file footers are read."""
    rows = spark.read.parquet(table)
    return rows.groupBy("event_date", "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("row_count"))


def _by_day(files: DataFrame, file_size: int) -> DataFrame:
    wanted = F.greatest(F.lit(1), F.ceil(F.sum("file_size") / file_size))
    return files.groupBy("event_date").agg(
        F.sum("row_count").alias("row_count"), F.count(F.lit(1)).alias("files"), wanted.alias("wanted")
    )


def _set_aside(spark: SparkSession, table: str, crowded: list, on_step: Callable[[str], None]) -> None:
    """Copy the rows of crowded days, each with the number of the file it goes to."""
    days = [F.lit(day.event_date) for day in crowded]
    table_files(spark, table).filter(F.col("event_date").isin(days)).write.mode("overwrite").parquet(f"{table}/_compaction/files")
    on_step("files")
    first, layout = 0, []
    for day in crowded:
        layout.append((day.event_date, first, day.wanted))
        first += day.wanted
    # A row per day.
    targets = F.broadcast(spark.createDataFrame(layout, "event_date date, first_file int, file_count int"))
    rows = spark.read.parquet(table).filter(F.col("event_date").isin(days))
    spread = F.pmod(F.xxhash64(*rows.columns), F.col("file_count")).cast("int")
    numbered = rows.join(targets, "event_date").select(*rows.columns, (F.col("first_file") + spread).alias("_file"))
    numbered.write.mode("overwrite").parquet(f"{table}/_compaction/rows")
    on_step("set aside")


def _replace_days(spark: SparkSession, table: str, on_step: Callable[[str], None]) -> None:
    """Replace the days whose rows are set aside, unless that is done or they were written since."""
    aside = f"{table}/_compaction/rows"
    if not path_exists(spark, f"{aside}/_SUCCESS"):
        return
    rows = spark.read.parquet(aside)
    if rows.isEmpty():
        return
    listed = spark.read.schema(FILE_SCHEMA).parquet(f"{table}/_compaction/files")
    newer = table_files(spark, table).join(listed, "file_path", "left_anti").select("event_date").distinct()
    days = rows.select("event_date").distinct().join(newer, "event_date", "left_anti").collect()
    if days:
        waiting = rows.filter(F.col("event_date").isin([F.lit(day.event_date) for day in days]))
        files = 1 + waiting.agg(F.max("_file")).first()[0]
        (
            waiting.repartitionById(files, F.col("_file"))
            .drop("_file")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date")
            .parquet(table)
        )
        on_step("replaced")
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(aside)


def finish_stopped_merge(spark: SparkSession, table: str) -> None:
    """Finish a merge that stopped midway. A job that adds files to a table's days does this first."""
    _replace_days(spark, table.rstrip("/"), lambda _name: None)


def compact_table(
    spark: SparkSession, table: str, file_size: int = FILE_SIZE, on_step: Callable[[str], None] | None = None
) -> DataFrame:
    """Merge the files of each day into as few as `file_size` bytes a file allow.

    Returns per event_date its rows and its files before and after. Days with a single
    file, or with no more than needed, keep their files, so a second run changes nothing.
    `on_step` is called after each step.
    """
    table, step = table.rstrip("/"), on_step or (lambda _name: None)
    _replace_days(spark, table, step)
    days = _by_day(table_files(spark, table), file_size).collect()  # a row per day
    before = {day.event_date: day.files for day in days}
    # Merged files can be smaller than the sum of their parts, and then fit into fewer still.
    while crowded := [day for day in days if day.files > day.wanted]:
        _set_aside(spark, table, crowded, step)
        _replace_days(spark, table, step)
        days = _by_day(table_files(spark, table), file_size).collect()
    report = [(day.event_date, day.row_count, before[day.event_date], day.files) for day in days]
    return spark.createDataFrame(report, "event_date date, row_count bigint, files_before bigint, files_after bigint")
