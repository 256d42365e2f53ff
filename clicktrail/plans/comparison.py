"""Comparing the cleaned events of two runs of the batch job.

Before a changed rule goes live, the job runs once with it and once without. Rows of
both runs are matched as a whole, each with at most one row of the other run, and what
finds no match is saved for a closer look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.plans.etl import RunLayout, new_run_id, run_clickstream_etl, run_folder
from clicktrail.plans.landing import CLEAN_SCANNED_SQL, CLEAN_WELL_FORMED_SQL
from clicktrail.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from clicktrail.session import fresh_path
from clicktrail.sources.files import read_partitioned_events
from clicktrail.sources.tables import click_lines

FIRST, SECOND = "first", "second"


def unmatched_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of either table without a match in the other, with `run` saying whose they are.

    All columns count: NULL equals NULL and NaN equals NaN. Three copies against one
    leave two rows over. Copies are counted before the shuffle, so many of them do no harm.
    """
    either = first.withColumn("balance", F.lit(1)).unionByName(second.withColumn("balance", F.lit(-1)))
    left = either.groupBy(*first.columns).agg(F.sum("balance").alias("balance")).filter("balance <> 0")
    return left.select(
        F.when(F.col("balance") > 0, FIRST).otherwise(SECOND).alias("run"),
        *first.columns,
        F.explode(F.sequence(F.lit(1), F.abs("balance"))).alias("copy"),
    ).drop("copy")


def compare_runs(spark: SparkSession, first_root: str, second_root: str, differences: str) -> DataFrame:
    """Per day: rows that both runs hold, and rows that only one of them does.

    The runs are read from their run folders. Rows without a match are written to the folder
    `differences`, one folder per run; the report then needs only these and the rows' days.
    """
    runs = {
        name: read_partitioned_events(spark, RunLayout(root.rstrip("/")).cleaned)
        for name, root in ((FIRST, first_root), (SECOND, second_root))
    }
    unmatched_rows(runs[FIRST], runs[SECOND]).write.partitionBy("run").parquet(differences)
    saved = read_differences(spark, differences)
    counts = [
        df.select("event_date", *[F.lit(int(name == own)).alias(name) for name in (FIRST, SECOND, "only_first", "only_second")])
        for own, df in (*runs.items(), *((f"only_{run}", saved.filter(F.col("run") == run)) for run in runs))
    ]
    rows = counts[0].unionByName(counts[1]).unionByName(counts[2]).unionByName(counts[3])
    return rows.groupBy("event_date").agg(
        (F.sum(FIRST) - F.sum("only_first")).alias("same_events"),
        F.sum("only_first").alias("only_first"),
        F.sum("only_second").alias("only_second"),
    )


def read_differences(spark: SparkSession, path: str) -> DataFrame:
    """The saved rows without a match: `run` and the columns of cleaned events."""
    schema = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("run", T.StringType())])
    return spark.read.schema(schema).parquet(path).select("run", *CLEAN_COLUMNS)


def run_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the batch job without and with the quarantine, and compare the cleaned events."""
    base, roots = fresh_path(spark, "runs"), []
    for quarantine in (False, True):
        run_id = new_run_id()
        run_clickstream_etl(spark, click_lines(spark, base_dir), base, run_id=run_id, quarantine=quarantine)
        roots.append(run_folder(base, run_id).root)
    return compare_runs(spark, *roots, fresh_path(spark, "run-differences"))


RUN_COMPARISON_SQL = f"""
WITH a AS ({CLEAN_SCANNED_SQL}), b AS ({CLEAN_WELL_FORMED_SQL}),
x AS (SELECT event_date, count(*) AS n FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b) GROUP BY event_date),
y AS (SELECT event_date, count(*) AS n FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a) GROUP BY event_date),
d AS (SELECT event_date, sum(n) AS n FROM (
        SELECT event_date, count(*) AS n FROM a GROUP BY event_date UNION ALL SELECT event_date, 0 FROM b) GROUP BY event_date)
SELECT event_date, CAST(d.n - coalesce(x.n, 0) AS BIGINT) AS same_events, coalesce(x.n, 0) AS only_first,
       coalesce(y.n, 0) AS only_second
FROM d LEFT JOIN x USING (event_date) LEFT JOIN y USING (event_date)
"""
