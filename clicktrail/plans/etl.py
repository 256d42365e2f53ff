"""The end-to-end batch job: landed CSV lines in, a published run folder out.

Layout under `<output_base>/run_<run_id>/`:

    cleaned_data/clickstream_cleaned/event_date=*/   cleaned events, Parquet
    aggregated/<table>/                              each result table, Parquet
    reports/<table>_report/                          each result table, one ';' CSV file
    quarantine/                                      malformed lines (quarantine on, any found)
    summary/                                         run summary, JSON; written last

The CSV lines are parsed and deduplicated once; the cleaned table is written
once and every result table is computed from that Parquet copy, and every CSV
report from its table's Parquet copy, so the two copies always agree. Row
counts are collected with `observe` while the data is written, so publishing
takes no extra counting passes. The summary is the completion marker: it is
removed first when a run id is reused and written only after everything else.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.operators import clean, metrics, quality
from clicktrail.plans.landing import (
    CLEAN_SCANNED_SQL,
    CLEAN_WELL_FORMED_SQL,
    QUARANTINE_MALFORMED_SQL,
)
from clicktrail.schema import CLEAN_COLUMNS, RESULT_TABLES
from clicktrail.session import fresh_path
from clicktrail.sources import files, landed
from clicktrail.sources.tables import click_lines

def report_order(table: str) -> list[Column]:
    """Row order of each published CSV report."""
    return {
        "activity_by_region_hour": [F.asc("region"), F.asc("event_date"), F.asc("event_hour")],
        "device_statistics": [F.asc("device"), F.desc("session_count"), F.asc("session_category")],
        "top_users": [F.asc("rank")],
        "daily_activity": [F.asc("event_date")],
    }[table]

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType(), False),
        T.StructField("format", T.StringType(), False),
        T.StructField("row_count", T.LongType(), True),
    ]
)


@dataclass(frozen=True)
class RunLayout:
    """Paths of one run's outputs."""

    root: str

    @property
    def cleaned(self) -> str:
        return f"{self.root}/cleaned_data/clickstream_cleaned"

    def aggregated(self, table: str) -> str:
        return f"{self.root}/aggregated/{table}"

    def report(self, table: str) -> str:
        return f"{self.root}/reports/{table}_report"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def summary(self) -> str:
        return f"{self.root}/summary"

    def relative(self, dataset: str, fmt: str) -> str:
        """Where the run folder holds an output."""
        own = {"cleaned_events": self.cleaned, "quarantine": self.quarantine}
        path = own.get(dataset) or (self.aggregated(dataset) if fmt == "parquet" else self.report(dataset))
        return path.removeprefix(f"{self.root}/")


def run_folder(output_base: str, run_id: str) -> RunLayout:
    return RunLayout(f"{output_base.rstrip('/')}/run_{run_id}")


def new_run_id() -> str:
    """A run id that sorts by start time and never repeats."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S_") + uuid.uuid4().hex[:8]


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists and holds any data file, markers aside."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return False
    found = fs.listFiles(p, True)
    while found.hasNext():
        if not found.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete an output this job writes under its own run folder (never a caller's path)."""
    fs, p = _hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def move_day_files(spark: SparkSession, source: str, target: str, keep: Collection[str] = ()) -> None:
    """Move the data files of one table in folders per event_date into another, except those of the days in `keep`.

    Each file moves as a whole and under a name of its own, so a stopped move can simply be run again.
    """
    fs, root = _hadoop_fs(spark, source)
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    kept = {f"event_date={day}" for day in keep}
    for folder in fs.listStatus(root):
        day = folder.getPath().getName()
        if not day.startswith("event_date=") or day in kept:
            continue
        fs.mkdirs(path_of(f"{target}/{day}"))
        for file in fs.listStatus(folder.getPath()):
            name = file.getPath().getName()
            if not fs.rename(file.getPath(), path_of(f"{target}/{day}/{name}")):
                raise OSError(f"{file.getPath()} could not be moved to {target}/{day}")


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def run_clickstream_etl(
    spark: SparkSession,
    lines: DataFrame,
    output_base: str,
    run_id: str | None = None,
    quarantine: bool = False,
    top_k: int = 100,
    on_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run the batch job over landed CSV lines; return one row per published output.

    Without quarantine every data line is scanned, malformed ones included (as
    NULLs that cleaning drops or keeps). With quarantine, malformed lines are
    written unchanged to the quarantine folder (only if there are any) and only
    well-formed rows go on. `on_step` is called with each output's name once it
    is written. Any failure raises; the summary then does not exist.
    """
    started = time.monotonic()
    layout = run_folder(output_base, run_id or new_run_id())
    step = on_step or (lambda _name: None)
    manifest: list[tuple[str, str, int | None]] = []

    # A reused run id starts by withdrawing its completion marker.
    remove_own_output(spark, layout.summary)

    if quarantine:
        raw, bad = landed.split_malformed(lines)
        bad, bad_obs = _counted(bad, "quarantine")
        files.write_quarantine(bad, layout.quarantine)
        bad_rows = int(bad_obs.get["rows"])
        if bad_rows == 0:
            # Nothing was malformed: a quarantine exists only when it holds lines.
            remove_own_output(spark, layout.quarantine)
        step("quarantine")
    else:
        raw = landed.csv_scan(lines)
        remove_own_output(spark, layout.quarantine)

    raw, raw_obs = _counted(raw, "ingested")
    deduped, dedup_obs = _counted(clean.dedup_events(raw), "deduplicated")
    cleaned, clean_obs = _counted(clean.clean_rows(deduped).select(*CLEAN_COLUMNS), "cleaned")
    files.write_partitioned_events(cleaned, layout.cleaned)
    manifest.append(("cleaned_events", "parquet", int(clean_obs.get["rows"])))
    step("cleaned_events")

    events = files.read_partitioned_events(spark, layout.cleaned)
    tables = {
        "activity_by_region_hour": metrics.activity_by_region_hour(events, sort=False),
        "device_statistics": metrics.device_statistics(events),
        "top_users": metrics.top_users(events, top_k),
        "daily_activity": metrics.daily_activity(events, sort=False),
    }
    for name in RESULT_TABLES:
        table, obs = _counted(tables[name], name)
        files.write_parquet(table, layout.aggregated(name))
        manifest.append((name, "parquet", int(obs.get["rows"])))
        step(f"aggregated/{name}")
    for name in RESULT_TABLES:
        obs = Observation(f"{name}_csv")
        stored = files.read_parquet(spark, layout.aggregated(name))
        files.write_csv_report(stored, layout.report(name), report_order(name), obs)
        manifest.append((name, "csv", int(obs.get["rows"])))
        step(f"reports/{name}")
    if quarantine:
        manifest.append(("quarantine", "csv", bad_rows))

    summary = quality.run_summary(events).select(
        F.lit(layout.root.rsplit("/run_", 1)[-1]).alias("run_id"),
        F.lit(spark.conf.get("spark.app.name", "")).alias("app_name"),
        F.lit(spark.version).alias("spark_version"),
        F.current_timestamp().alias("finished_at"),
        F.lit(int(raw_obs.get["rows"])).alias("ingested_rows"),
        F.lit(int(dedup_obs.get["rows"])).alias("deduplicated_rows"),
        F.lit(time.monotonic() - started).alias("elapsed_sec"),
        F.array(*[
            F.struct(
                F.lit(dataset).alias("dataset"), F.lit(fmt).alias("format"),
                F.lit(layout.relative(dataset, fmt)).alias("path"), F.lit(rows).cast("bigint").alias("row_count"),
            )
            for dataset, fmt, rows in manifest
        ]).alias("outputs"),
        "*",
    )
    summary.coalesce(1).write.mode("overwrite").json(layout.summary)
    step("summary")
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType(), False),
        T.StructField("format", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("column_count", T.IntegerType(), True),
    ]
)


def audit_run(spark: SparkSession, run_root: str) -> DataFrame:
    """Which outputs of a run folder exist, with their row and column counts.

    Ten rows, one per expected output; a missing output is reported as absent,
    never raised. Counts come from Parquet footers and single-file reports.
    """
    layout = RunLayout(run_root.rstrip("/"))
    rows: list[tuple[str, str, bool, int | None, int | None]] = []

    def probe(dataset: str, fmt: str, path: str, read: Callable[[], DataFrame], columns: bool = True):
        if not has_data(spark, path):
            rows.append((dataset, fmt, False, None, None))
            return
        df = read()
        rows.append((dataset, fmt, True, df.count(), len(df.columns) if columns else None))

    probe("cleaned_events", "parquet", layout.cleaned,
          lambda: files.read_partitioned_events(spark, layout.cleaned))
    for name in RESULT_TABLES:
        path = layout.aggregated(name)
        probe(name, "parquet", path, lambda p=path: spark.read.parquet(p))
    for name in RESULT_TABLES:
        path = layout.report(name)
        probe(name, "csv", path, lambda p=path: files.read_csv_report(spark, p))
    probe("summary", "summary", layout.summary, lambda: spark.read.json(layout.summary), columns=False)
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def clickstream_etl_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish a run over the landed lines under base_dir; list its outputs."""
    return run_clickstream_etl(spark, click_lines(spark, base_dir), fresh_path(spark, "runs"))


def clickstream_etl_run_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same run with malformed lines set aside in a quarantine first."""
    return run_clickstream_etl(
        spark, click_lines(spark, base_dir), fresh_path(spark, "runs"), quarantine=True
    )


SAVED_OUTPUTS = (
    "elapsed_sec double, outputs array<struct<dataset: string, format: string, path: string, row_count: bigint>>"
)


def saved_outputs(spark: SparkSession, run_root: str) -> DataFrame:
    """The outputs that a finished run's summary lists, with the run's duration."""
    summary = spark.read.schema(SAVED_OUTPUTS).json(RunLayout(run_root.rstrip("/")).summary)
    return summary.select("elapsed_sec", F.inline("outputs")).select(
        "dataset", "format", "path", "row_count", "elapsed_sec"
    )


def run_over_folder(spark: SparkSession, folder: str, output_base: str) -> DataFrame:
    """Run the batch job on a folder of CSV files, without and with the quarantine; list what the summaries say."""
    results = []
    for quarantine in (False, True):
        run_id = new_run_id()
        lines = landed.read_landed_files(spark, folder)
        run_clickstream_etl(spark, lines, output_base, run_id=run_id, quarantine=quarantine)
        saved = saved_outputs(spark, run_folder(output_base, run_id).root)
        results.append(saved.select(F.lit(quarantine).alias("quarantine"), "*"))
    return results[0].unionByName(results[1])


def output_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish a run over the landed lines, then audit its run folder."""
    base = fresh_path(spark, "runs")
    run_id = new_run_id()
    run_clickstream_etl(spark, click_lines(spark, base_dir), base, run_id=run_id)
    return audit_run(spark, run_folder(base, run_id).root)


def _manifest_sql(cleaned_sql: str) -> str:
    sizes = {
        "activity_by_region_hour": "SELECT count(*) FROM (SELECT DISTINCT region, event_date, event_hour FROM c)",
        "device_statistics": "SELECT count(*) FROM (SELECT DISTINCT device, session_category FROM c)",
        "top_users": "SELECT least(100, count(*)) FROM (SELECT DISTINCT user_id, region FROM c)",
        "daily_activity": "SELECT count(*) FROM (SELECT DISTINCT event_date FROM c)",
    }
    parts = ["SELECT 'cleaned_events' AS dataset, 'parquet' AS format, count(*) AS row_count FROM c"]
    for fmt in ("parquet", "csv"):
        parts += [f"SELECT '{name}', '{fmt}', ({q})" for name, q in sizes.items()]
    return f"WITH c AS ({cleaned_sql})\n" + "\nUNION ALL ".join(parts)


# Outputs of a run over every scanned line, and of a run with the quarantine on.
CLICKSTREAM_ETL_RUN_SQL = _manifest_sql(CLEAN_SCANNED_SQL)
CLICKSTREAM_ETL_RUN_QUARANTINE_SQL = (
    _manifest_sql(CLEAN_WELL_FORMED_SQL)
    + f"\nUNION ALL SELECT 'quarantine', 'csv', (SELECT count(*) FROM ({QUARANTINE_MALFORMED_SQL}))"
)

# Audit of a complete run folder: every output present, with its counts.
OUTPUT_AUDIT_SQL = f"""
SELECT dataset, format, true AS present, row_count,
       CAST(CASE dataset WHEN 'cleaned_events' THEN 15 WHEN 'activity_by_region_hour' THEN 8
            WHEN 'device_statistics' THEN 5 WHEN 'top_users' THEN 6 WHEN 'daily_activity' THEN 4
            END AS INTEGER) AS column_count
FROM ({CLICKSTREAM_ETL_RUN_SQL})
UNION ALL SELECT 'summary', 'summary', true, 1, CAST(NULL AS INTEGER)
"""
