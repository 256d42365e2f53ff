"""Incremental loads and the feed merge: equal to a full rebuild, whatever the steps."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.plans import feed, incremental
from clicktrail.sources.tables import LINES_SCHEMA, click_lines
from tests.compare import duck, rows_equal


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_partition_overwrite_matches_full_rebuild(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = incremental.daily_partition_overwrite(spark, base)
    ok, why = rows_equal(got, duck(base), incremental.DAILY_PARTITION_OVERWRITE_SQL)
    assert ok, why


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_jobs_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    con = duck(base)
    ok, why = rows_equal(feed.feed_lag_by_partition(spark, base), con, feed.FEED_LAG_BY_PARTITION_SQL)
    assert ok, why
    ok, why = rows_equal(feed.feed_upsert_cleaned(spark, base), con, feed.FEED_UPSERT_CLEANED_SQL)
    assert ok, why


HEADER = "user_id,session_id,action,timestamp,region,device,duration_sec,product_id,price"


def test_daily_rows_of_untouched_dates_stay(spark, scratch):
    # Made-up files: a later landing repeats a key with a row that sorts first
    # and is invalid, so its date loses that event; another date is untouched.
    first = [
        ("inbox/2024-01-09/a.csv", 1, HEADER),
        ("inbox/2024-01-09/a.csv", 2, "u1,s1,view,2024-01-08 10:00:00,r,mobile,5,p,1.5"),
        ("inbox/2024-01-09/a.csv", 3, "u2,s2,view,2024-01-07 10:00:00,r,mobile,5,p,2.5"),
    ]
    second = [
        ("inbox/2024-01-10/b.csv", 1, HEADER),
        ("inbox/2024-01-10/b.csv", 2, "u1,s1,click,2024-01-08 10:00:00,r,mobile,0,p,1.5"),
    ]
    lines = spark.createDataFrame(first + second, LINES_SCHEMA)
    daily = {r.event_date.isoformat(): r for r in
             incremental.backfill_daily_by_landing_date(spark, lines, scratch).collect()}
    assert set(daily) == {"2024-01-07"}
    assert daily["2024-01-07"].daily_events == 1


def test_ingest_runs_load_each_file_once(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    everything = click_lines(spark, base)
    names = sorted(r.file_name for r in everything.select("file_name").distinct().collect())
    assert len(names) >= 2
    early = everything.filter(F.col("file_name") < names[len(names) // 2])

    class Stop(Exception):
        pass

    def crash(step):
        if step == "cleaned":
            raise Stop

    assert incremental.ingest_new_files(spark, early, scratch) > 0
    with pytest.raises(Stop):
        incremental.ingest_new_files(spark, everything, scratch, on_step=crash)
    assert incremental.ingest_new_files(spark, everything, scratch) > 0
    assert incremental.ingest_new_files(spark, everything, scratch) == 0
    got = incremental.read_cleaned(spark, incremental.IngestStore(scratch).cleaned)
    from clicktrail.plans.landing import CLEAN_SCANNED_SQL

    ok, why = rows_equal(got, duck(base), CLEAN_SCANNED_SQL)
    assert ok, why


def test_empty_inputs_change_nothing(spark, scratch):
    # Made-up landing: a header-only file, so no data line at all.
    lines = spark.createDataFrame([("inbox/2024-01-09/a.csv", 1, HEADER)], LINES_SCHEMA)
    assert incremental.backfill_daily_by_landing_date(spark, lines, scratch + "/d").count() == 0
    assert incremental.ingest_new_files(spark, lines, scratch + "/i") == 1
    assert incremental.read_cleaned(spark, incremental.IngestStore(scratch + "/i").cleaned).count() == 0
    assert incremental.ingest_new_files(spark, lines, scratch + "/i") == 0
    from clicktrail.sources.tables import FEED_SCHEMA

    empty_feed = spark.createDataFrame([], FEED_SCHEMA)
    assert feed.upsert_feed(spark, empty_feed, scratch + "/u").count() == 0


def test_survivors_over_time_are_those_of_each_load(spark):
    # Made-up rows: the same key in several loads, with equal, smaller and larger rows and NULLs.
    from clicktrail.operators import clean
    from clicktrail.schema import RAW_COLUMNS, RAW_SCHEMA

    loads = [[("view", 5), (None, 1)], [("view", 5)], [("click", None)], [("view", 1)], [("click", 7)], [("buy", 2)]]
    rows = [(None if i % 2 else "u", "s", action, "2026-10-01 10:00:00", "r", "m", seconds, "p", 1.0, n)
            for n, load in enumerate(loads) for i, (action, seconds) in enumerate(load)]
    landed = spark.createDataFrame(rows, T.StructType([*RAW_SCHEMA.fields, T.StructField("since", T.IntegerType())]))
    timed = clean.survivors_over_time(landed, "since", "until").collect()
    for n in range(len(loads)):
        then = {tuple(r)[:9] for r in timed if r.since <= n and (r.until is None or n < r.until)}
        expected = clean.dedup_events(landed.filter(F.col("since") <= n).select(*RAW_COLUMNS)).collect()
        assert then == set(map(tuple, expected))
