"""Connected components on hand-built graphs with a known answer."""

from __future__ import annotations

import datetime as dt

from clicktrail.operators import graph
from clicktrail.schema import CLEAN_SCHEMA


def _row(user, session):
    # A made-up cleaned event; only the user and session matter here.
    return (user, session, "view", "2026-10-01 00:00:00", "r", "mobile", 5, "p", 1.0,
            dt.datetime(2026, 10, 1), dt.date(2026, 10, 1), 0, 5, "short", "low")


def test_long_chain_is_one_component(spark):
    rows = [_row(f"u{i + d:03d}", f"s{i}") for i in range(64) for d in (0, 1)]
    out = graph.user_session_components(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()
    assert len(out) == 65
    assert {r.component_id for r in out} == {"u000"} and {r.component_size for r in out} == {65}


def test_isolated_anonymous_and_null_sessions(spark):
    rows = [
        _row("b", "s1"), _row("a", "s1"),            # a-b linked
        _row("c", "s2"),                              # alone in its session
        _row("d", None),                              # no session at all
        _row("unknown_user", "s1"), _row("", "s2"),   # never nodes
        _row("E", "s3"), _row("e", "s3"),             # case makes two users
    ]
    out = {r.user_id: (r.component_id, r.component_size)
           for r in graph.user_session_components(spark.createDataFrame(rows, CLEAN_SCHEMA)).collect()}
    assert out == {"a": ("a", 2), "b": ("a", 2), "c": ("c", 1), "d": ("d", 1),
                   "E": ("E", 2), "e": ("E", 2)}
