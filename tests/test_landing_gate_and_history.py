"""Loads behind a quality check, the history of regions, run comparison and the traffic forecast."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clicktrail.plans import comparison, gated_load, region_history, reports
from clicktrail.operators.clean import clean_events
from clicktrail.operators.metrics import activity_by_region_hour
from clicktrail.operators.forecast import hourly_traffic_forecast
from clicktrail.schema import CLEAN_COLUMNS, CSV_HEADER, RAW_SCHEMA
from clicktrail.sources.files import write_partitioned_events
from clicktrail.sources.tables import LINES_SCHEMA, click_events, click_lines
from clicktrail.plans.etl import RunLayout
from clicktrail.plans.incremental import read_cleaned
from tests.compare import duck, rows_equal


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def click(user: str, time: str, region: str = "r", seconds: str = "5") -> str:
    """A made-up click as a CSV line."""
    return f"{user},s,view,2026-10-{time}:00,{region},mobile,{seconds},p,1.5"


def file_lines(name: str, *lines: str, header: str = CSV_HEADER) -> list[tuple]:
    return [(name, i + 1, line) for i, line in enumerate([header, *lines])]


def test_held_files_leave_no_trace(spark, tmp_path):
    good = [click(f"u{i}", f"01 10:{i:02}") for i in range(32)]
    broken = click("u99", "01 11:00", seconds="soon")
    lines = [
        *file_lines("in/2026-10-01/wrong_header.csv", click("u0", "01 10:00", "a"), header="user"),
        *file_lines("in/2026-10-02/three_percent.csv", *[click(f"v{i}", f"0{1 + i % 2} 10:00") for i in range(97)], *["x"] * 3),
        *file_lines("in/2026-10-02/more.csv", *good, broken),
        *file_lines("in/2026-10-03/header_only.csv"),
        *file_lines("in/2026-10-04/repeats.csv", click("v0", "01 10:00"), click("u0", "01 10:00", "b")),
    ]
    root = str(tmp_path / "gated")
    report = gated_load.load_by_landing_date(spark, spark.createDataFrame(lines, LINES_SCHEMA), root)
    assert [(r.landing_date.day, *tuple(r)[1:]) for r in report.collect()] == [
        (1, 1, 1, 1, 0), (2, 2, 1, 33, 97), (3, 1, 0, 0, 97), (4, 1, 0, 0, 98)
    ]
    store = gated_load.GatedStore(root)
    assert {r.region for r in read_cleaned(spark, store.events).filter("user_id = 'u0'").collect()} == {"b"}
    held = spark.read.parquet(store.held(dt.date(2026, 10, 2))).collect()
    assert sorted(map(tuple, held)) == sorted(line for line in lines if line[0].endswith("more.csv"))


def test_gated_load_of_landed_files(spark, base):
    con, before = duck(base), 0
    report = gated_load.gated_file_load(spark, base).collect()
    checked = con.sql(f"""SELECT landing_date, count(*), count(*) FILTER (WHERE held),
        coalesce(sum(data_lines) FILTER (WHERE held), 0) FROM ({gated_load.CHECKED_FILES_SQL}) GROUP BY 1 ORDER BY 1""")
    assert [tuple(r)[:4] for r in report] == checked.fetchall()
    for row in report:
        count = con.execute(f"SELECT count(*) FROM ({gated_load.ACCEPTED_EVENTS_SQL})", {"until": row.landing_date})
        assert row.table_events == count.fetchone()[0]


def test_late_events_split_and_join_periods(spark, tmp_path):
    lines = [
        *file_lines("in/2026-10-03/a.csv", click("u", "01 10:00", "a"), click("u", "03 10:00", "a"), click("w", "01 10:00", "z")),
        *file_lines("in/2026-10-04/b.csv", click("u", "02 10:00", "b"), click("u", "03 10:01", "c"), click("u", "03 10:01", "a")),
        *file_lines("in/2026-10-05/c.csv", click("u", "02 09:00", ""), click("", "02 10:00", "b")),
    ]
    history = region_history.region_history(spark, spark.createDataFrame(lines, LINES_SCHEMA), str(tmp_path / "history"))
    periods = sorted(
        (r.user_id, r.valid_from.strftime("%d %H:%M"), r.region, r.valid_to and r.valid_to.strftime("%d %H:%M"), r.events)
        for r in history.collect()
    )
    # Of the two rows at 10:01 only the first by region is kept.
    assert periods == [
        ("u", "01 10:00", "a", "02 10:00", 1), ("u", "02 10:00", "b", "03 10:00", 1), ("u", "03 10:00", "a", None, 2),
        ("w", "01 10:00", "z", None, 1),
    ]


def test_region_history_of_landed_files(spark, base):
    ok, why = rows_equal(region_history.user_region_history(spark, base), duck(base), region_history.USER_REGION_HISTORY_SQL)
    assert ok, why


def test_rows_match_one_to_one(spark, tmp_path):
    row = ("u", "s", "view", "2026-10-01 10:00:00", None, "mobile", 5, "p", float("nan"))
    cleaned = clean_events(spark.createDataFrame([row], RAW_SCHEMA))
    other = clean_events(spark.createDataFrame([(*row[:3], "2026-10-02 10:00:00", *row[4:])], RAW_SCHEMA))
    first, second = str(tmp_path / "run_1"), str(tmp_path / "run_2")
    write_partitioned_events(cleaned.unionByName(cleaned).unionByName(cleaned), RunLayout(first).cleaned)
    write_partitioned_events(cleaned.unionByName(other), RunLayout(second).cleaned)

    def compared(a: str, b: str, name: str) -> set:
        return {(r.event_date.day, *tuple(r)[1:]) for r in comparison.compare_runs(spark, a, b, str(tmp_path / name)).collect()}

    assert compared(first, second, "forth") == {(1, 1, 2, 0), (2, 0, 0, 1)}
    assert compared(second, first, "back") == {(1, 1, 0, 2), (2, 0, 1, 0)}
    assert compared(first, first, "itself") == {(1, 3, 0, 0)}
    saved = comparison.read_differences(spark, str(tmp_path / "forth"))
    assert saved.columns == ["run", *CLEAN_COLUMNS]
    assert sorted((r.run, r.event_date.day) for r in saved.collect()) == [("first", 1), ("first", 1), ("second", 2)]


def test_comparison_of_runs_over_landed_files(spark, base):
    ok, why = rows_equal(comparison.run_comparison(spark, base), duck(base), comparison.RUN_COMPARISON_SQL)
    assert ok, why


def test_forecast_beats_last_week(spark, data_root):
    start = dt.date(2026, 10, 24)
    hours = activity_by_region_hour(clean_events(click_events(spark, os.path.join(data_root, "sf0.1")))).cache()
    seen = {(r.region, r.event_date, r.event_hour): r.total_events for r in hours.collect()}
    rows = hourly_traffic_forecast(hours, start).collect()
    regions = {region for region, day, _ in seen if day < start}
    assert len(rows) == 168 * len(regions) == len({tuple(r)[:3] for r in rows})
    assert all(r.expected_events >= 0 for r in rows)
    week = dt.timedelta(days=7)
    error = sum(abs(r.expected_events - seen.get(tuple(r)[:3], 0)) for r in rows)
    naive = sum(
        abs(seen.get((r.region, r.event_date - week, r.event_hour), 0) - seen.get(tuple(r)[:3], 0)) for r in rows
    )
    print(error / naive)
    assert error <= 0.8 * naive
    without = hourly_traffic_forecast(hours.filter(hours.event_date < start), start)
    assert sorted(map(tuple, without.collect())) == sorted(map(tuple, rows))


def test_forecast_without_history(spark):
    empty = activity_by_region_hour(clean_events(spark.createDataFrame([], RAW_SCHEMA)))
    assert hourly_traffic_forecast(empty, dt.date(2026, 10, 24)).count() == 0


def test_late_events_do_not_rewrite_a_stored_day(spark, tmp_path):
    first = file_lines("in/2026-10-01/a.csv", *[click(f"u{i}", "01 10:00", "b") for i in range(3)])
    second = file_lines("in/2026-10-02/b.csv", click("u0", "02 10:00"), click("u1", "02 10:00"))
    # Of the late rows one is new to its day, and one takes the place of a stored event.
    third = file_lines("in/2026-10-03/c.csv", click("late", "01 10:00"), click("u0", "02 10:00", "a"))
    store = gated_load.GatedStore(str(tmp_path / "gated"))
    for _ in range(2):  # loaded again, the same files leave the same table
        report = gated_load.load_by_landing_date(spark, spark.createDataFrame(first + second + third, LINES_SCHEMA), store.root)
        assert [r.table_events for r in report.collect()][-1] == 6
        events = read_cleaned(spark, store.events)
        assert {r.region for r in events.filter("user_id = 'u0' AND event_date = '2026-10-02'").collect()} == {"a"}
        files = events.filter("event_date = '2026-10-01'").select("user_id", F.input_file_name().alias("file")).collect()
    assert not {r.file for r in files if r.user_id == "late"} & {r.file for r in files if r.user_id != "late"}


def test_users_without_new_events_are_not_written(spark, tmp_path):
    lines = [
        *file_lines("in/2026-10-01/a.csv", click("u", "01 10:00", "a"), click("w", "01 10:00", "z")),
        *file_lines("in/2026-10-02/b.csv", click("u", "01 09:00", "b")),
    ]
    root = str(tmp_path / "history")
    for day in (1, 2):
        landed_then = [line for line in lines if f"-0{day}/" in line[0]]
        history = region_history.region_history(spark, spark.createDataFrame(landed_then, LINES_SCHEMA), root)
    assert sorted((r.user_id, r.region, r.valid_to is None) for r in history.collect()) == [
        ("u", "a", True), ("u", "b", False), ("w", "z", True)
    ]
    versions = region_history.read_versions(spark, region_history.HistoryStore(root))
    assert {r.user_id for r in versions.filter("version = 2").collect()} == {"u"}
