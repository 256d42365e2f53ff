"""The streaming feed job: every message counts once, in whatever order it is delivered."""

from __future__ import annotations

import datetime as dt

import pytest

from clicktrail.sources.tables import FEED_SCHEMA
from clicktrail.streaming import feed as stream

UTC = dt.timezone.utc


def message(offset: int, partition: int, minute: int, user: str, time: str, duration: int = 5, price: float = 1.0):
    """A made-up feed message that arrives `minute` minutes into 10 October."""
    arrived = dt.datetime(2026, 10, 10, tzinfo=UTC) + dt.timedelta(minutes=minute)
    return (offset, partition, arrived, user, f"s_{user}", "view", time, "r", "mobile", duration, "prod_1000", price)


def feed_of(spark, folder: str, *files: list) -> str:
    for rows in files:
        named = [dict(zip(("feed_offset", "feed_partition", "arrived_at", "user_id", "session_id", "action",
                           "timestamp", "region", "device", "duration_sec", "product_id", "price"), r)) for r in rows]
        spark.createDataFrame(
            [tuple(r[c] for c in FEED_SCHEMA.fieldNames()) for r in named], FEED_SCHEMA
        ).coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture()
def files():
    day = "2026-10-10 00:00:0"
    return [
        [message(1, 0, 1, "a", day + "1"), message(3, 0, 3, "b", day + "1"), message(7, 0, 9, "d", day + "1")],
        [message(2, 1, 2, "c", day + "1", price=2.5), message(4, 1, 0, "b", day + "1", price=9.0),
         message(5, 1, 5, "far", "9999-12-31 23:59:59")],
        # The same event again, delivered last though it arrived first, and unfit: its key has no row.
        [message(6, 2, 8, "d", day + "1", duration=0)],
    ]


def test_interleaved_offsets_and_restart(spark, files, tmp_path):
    source = feed_of(spark, str(tmp_path / "in"), *files)
    stops = [(0, "events"), (1, "done")]

    def stop(batch_id: int, step: str) -> None:
        if stops and stops[0] == (batch_id, step):
            stops.pop(0)
            raise RuntimeError("stopped for the test")

    root = str(tmp_path / "out")
    for _ in range(2):
        with pytest.raises(Exception, match="stopped for the test"):
            stream.run_feed_job(spark, source, root, on_step=stop)
    out = stream.run_feed_job(spark, source, root, on_step=stop)
    stream.close_remaining(spark, out)
    events = {r.user_id: r for r in stream.read_events(spark, out).collect()}
    assert {user: r.feed_offset for user, r in events.items()} == {"a": 1, "b": 4, "c": 2, "far": 5}
    totals = {r.user_id: (r.total_sessions, r.total_spent) for r in stream.read_user_totals(spark, out).collect()}
    assert totals == {"a": (1, 1.0), "b": (1, 9.0), "c": (1, 2.5), "far": (1, 1.0)}
    daily = {str(r.event_date): r.daily_events for r in stream.read_daily(spark, out).collect()}
    assert daily == {"2026-10-10": 3, "9999-12-31": 1}


def test_a_batch_adds_to_stored_days(spark, tmp_path):
    """Later batches leave a day's files alone, unless a message comes before one that is stored."""
    first = [message(1, 0, 1, "a", "2026-10-10 00:00:01"), message(2, 0, 2, "b", "2026-10-10 00:00:01")]
    source, root = feed_of(spark, str(tmp_path / "in"), first), str(tmp_path / "out")

    def day_files() -> set[str]:
        return {str(f) for f in (tmp_path / "out" / "events" / "event_date=2026-10-10").glob("*.parquet")}

    stream.run_feed_job(spark, source, root)
    stored = day_files()
    feed_of(spark, source, [message(3, 0, 3, "c", "2026-10-10 00:00:01"), message(4, 0, 4, "a", "2026-10-10 00:00:01")])
    stream.run_feed_job(spark, source, root)
    assert stored and stored < day_files()
    feed_of(spark, source, [message(5, 1, 0, "a", "2026-10-10 00:00:01", price=7.0)])
    out = stream.run_feed_job(spark, source, root)
    assert not stored & day_files()
    assert {(r.user_id, r.feed_offset) for r in stream.read_events(spark, out).collect()} == {("a", 5), ("b", 2), ("c", 3)}
    totals = {r.user_id: r.total_spent for r in stream.read_user_totals(spark, out).collect()}
    assert totals == {"a": 7.0, "b": 1.0, "c": 1.0}
