"""Erasure of inactive users: complete, exact, and safe to stop anywhere."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clicktrail.operators.clean import clean_events
from clicktrail.plans.retention import EventStore, erase_inactive_users
from clicktrail.schema import CLEAN_COLUMNS, RAW_SCHEMA
from clicktrail.sources.files import read_partitioned_events, write_partitioned_events

SINCE = dt.date(2026, 10, 24)


def event(user: str | None, day: str, n: int = 0) -> tuple:
    """A made-up click."""
    return (user, f"s_{user}", "view", f"2026-{day} 10:00:0{n}", "r", "mobile", 5, "prod_1000", 1.5)


EVENTS = [
    event("gone", "10-01"), event("gone", "10-02"),
    event("back", "10-02"), event("back", "10-24"),
    event("late", "10-03"), event("late", "12-31"),  # a stray future date counts as activity
    event(None, "10-02"), event(None, "10-04"),
    event("Gone", "10-04"), event("Gone", "10-04", 1),
]
LEFT = {("back", "10-02"), ("back", "10-24"), ("late", "10-03"), ("late", "12-31"), ("unknown_user", "10-02"), ("unknown_user", "10-04")}
REPORT = {"10-01": (1, 0, 0, 0.0), "10-02": (1, 2, 2, 3.0), "10-03": (0, 1, 1, 1.5), "10-04": (2, 1, 1, 1.5), "10-24": (0, 1, 1, 1.5), "12-31": (0, 1, 1, 1.5)}


def reported(report) -> dict[str, tuple]:
    return {f"{r.event_date:%m-%d}": tuple(r)[1:] for r in report.collect()}


def users_in_files(root: str) -> set[str]:
    """Every user in any file below a folder, whether or not a table lists the file."""
    found = set()
    for path in glob.glob(f"{root}/**/*.parquet", recursive=True):
        file = pq.ParquetFile(path)
        if "user_id" in file.schema_arrow.names:
            found |= set(file.read(["user_id"])["user_id"].to_pylist())
    return found


@pytest.fixture()
def store(spark, tmp_path) -> EventStore:
    store = EventStore(str(tmp_path / "store"))
    write_partitioned_events(clean_events(spark.createDataFrame(EVENTS, RAW_SCHEMA)), store.events)
    return store


def left(spark, store: EventStore) -> set[tuple[str, str]]:
    rows = read_partitioned_events(spark, store.events).collect()
    assert len(rows) == len(LEFT)
    return {(r.user_id, f"{r.event_date:%m-%d}") for r in rows}


def test_erases_inactive_users_only(spark, store):
    untouched = {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{store.events}/event_date=2026-10-03/*.parquet")}
    before = read_partitioned_events(spark, store.events).filter("user_id IN ('back', 'late', 'unknown_user')").collect()
    assert reported(erase_inactive_users(spark, store.root, SINCE)) == REPORT
    assert left(spark, store) == LEFT
    assert sorted(before) == sorted(read_partitioned_events(spark, store.events).collect())
    assert users_in_files(store.root) == {"back", "late", "unknown_user"}
    assert {path: os.stat(path).st_mtime_ns for path in untouched} == untouched
    again = reported(erase_inactive_users(spark, store.root, SINCE))
    assert again == {day: (0, *rest) for day, (_, *rest) in REPORT.items() if rest[0]}


@pytest.mark.parametrize("stop", ["set aside", "day 2026-10-01", "day 2026-10-02", "day 2026-10-04", "replaced"])
def test_stopped_midway_and_run_again(spark, store, stop):
    def stopping(step: str) -> None:
        if step == stop:
            raise InterruptedError(step)

    with pytest.raises(InterruptedError):
        erase_inactive_users(spark, store.root, SINCE, stopping)
    report = reported(erase_inactive_users(spark, store.root, SINCE))
    assert left(spark, store) == LEFT and users_in_files(store.root) == {"back", "late", "unknown_user"}
    if stop != "replaced":
        assert report == REPORT


def test_day_lost_between_removal_and_replacement_comes_back(spark, store):
    def stopping(step: str) -> None:
        if step == "set aside":
            raise InterruptedError(step)

    with pytest.raises(InterruptedError):
        erase_inactive_users(spark, store.root, SINCE, stopping)
    # As if the writer had stopped after emptying the day's folder.
    empty = read_partitioned_events(spark, store.events).limit(0).drop("event_date")
    empty.write.mode("overwrite").parquet(f"{store.events}/event_date=2026-10-02")
    erase_inactive_users(spark, store.root, SINCE)
    assert left(spark, store) == LEFT


def test_columns_and_an_empty_table(spark, tmp_path):
    store = EventStore(str(tmp_path / "empty"))
    write_partitioned_events(clean_events(spark.createDataFrame([], RAW_SCHEMA)), store.events)
    assert erase_inactive_users(spark, store.root, SINCE).count() == 0
    assert read_partitioned_events(spark, store.events).select(F.count("*")).first()[0] == 0
    assert read_partitioned_events(spark, store.events).columns == list(CLEAN_COLUMNS)
