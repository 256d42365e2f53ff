"""Input at the edge of what the formats allow."""

from __future__ import annotations

import os

import pytest

from clicktrail.functions.time import parse_event_time
from clicktrail.plans import etl, incremental
from clicktrail.sources import landed
from clicktrail.sources.tables import LINES_SCHEMA

HEADER = "user_id,session_id,action,timestamp,region,device,duration_sec,product_id,price"
ROW = "u1,s1,view,2026-10-08 10:00:00,r,mobile,5,p,1.5"


def test_fields_of_any_length(spark):
    long = "x" * 1_000_000
    quotes = '"' + '""' * 20_000 + '"'
    lines = [("f.csv", 1, HEADER), ("f.csv", 2, ROW.replace("view", long)), ("f.csv", 3, ROW.replace("view", quotes))]
    rows = landed.csv_scan(spark.createDataFrame(lines, LINES_SCHEMA)).collect()
    assert sorted(len(r.action) for r in rows) == [20_000, 1_000_000]
    assert all(r.price == 1.5 for r in rows)


def test_a_line_break_after_the_time_is_not_the_layout(spark):
    df = spark.createDataFrame([("2026-10-08 10:00:00",), ("2026-10-08 10:00:00\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_event_time("t")).collect()] == [False, True]


def test_files_without_data_lines_are_reported(spark):
    lines = spark.createDataFrame([("inbox/2026-10-09/a.csv", 1, HEADER)], LINES_SCHEMA)
    assert tuple(landed.malformed_split(lines).first()) == ("inbox/2026-10-09/a.csv", 0, 0, 0)
    assert tuple(landed.late_rows_by_file(lines).first())[2:] == (0, 0, 0, None)


def test_files_without_a_landing_date_are_loaded(spark, scratch):
    lines = spark.createDataFrame([("loose.csv", 1, HEADER), ("loose.csv", 2, ROW)], LINES_SCHEMA)
    daily = incremental.backfill_daily_by_landing_date(spark, lines, scratch).collect()
    assert [(str(r.event_date), r.daily_events) for r in daily] == [("2026-10-08", 1)]


def test_batch_run_over_real_files(spark, tmp_path):
    for day, rows in (("2026-10-09", [ROW, "", "u2,s2,view"]), ("2026-10-10", [ROW.replace("u1", "ж")])):
        os.makedirs(tmp_path / "in" / day)
        (tmp_path / "in" / day / "a.csv").write_text("\n".join([HEADER, *rows]) + "\n", encoding="utf-8")
    got = etl.run_over_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    counts = {(r.quarantine, r.dataset, r.format): r.row_count for r in got}
    assert len(counts) == 19
    assert counts[False, "cleaned_events", "parquet"] == 2
    assert counts[True, "quarantine", "csv"] == 1
    assert all(r.elapsed_sec > 0 for r in got)
    assert {r.path for r in got if r.dataset == "daily_activity"} == {
        "aggregated/daily_activity", "reports/daily_activity_report"
    }
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        etl.run_over_folder(spark, str(tmp_path / "missing"), str(tmp_path / "out"))


def test_an_emptied_output_folder_is_absent(spark, tmp_path):
    os.makedirs(tmp_path / "run_x" / "aggregated" / "daily_activity")
    (tmp_path / "run_x" / "aggregated" / "daily_activity" / "_SUCCESS").touch()
    assert not any(r.present for r in etl.audit_run(spark, str(tmp_path / "run_x")).collect())


def test_conditions_on_fields_do_not_split_the_line_again(spark):
    rows = landed.csv_scan(spark.createDataFrame([("a.csv", 2, ROW)], LINES_SCHEMA))
    late = rows.filter((parse_event_time("timestamp") > "2026-10-08") & (rows.price > 1) & (rows.duration_sec > 1))
    assert late._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    assert late.count() == 1
