"""Versioned tables: compared with runs of equal rows, found by hand over made-up snapshots."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lakemarts.operators import versions

SCHEMA = "id long, name string, units int"
DAYS = [dt.date(2024, 3, d) for d in (1, 2, 3, 5, 8)]


def _expected(snapshots):
    found = set()
    for key in {k for s in snapshots for k in s}:
        start = None
        for i, day in enumerate(DAYS[: len(snapshots)]):
            row = snapshots[i].get(key)
            if i and row != snapshots[i - 1].get(key):
                if start is not None:
                    found.add((key, *snapshots[i - 1][key], start, day))
                start = None
            if row is not None and start is None:
                start = day
        if start is not None:
            found.add((key, *snapshots[len(snapshots) - 1][key], start, None))
    return found


def _take(spark, snapshot, day, table):
    rows = [(k, *v) for k, v in snapshot.items()]
    versions.take_snapshot(spark.createDataFrame(rows + rows[:3], SCHEMA), day, table, "id")


def _read(spark, table):
    rows = versions.read_versions(spark, table, spark.createDataFrame([], SCHEMA).schema).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_versions_of_random_snapshots(spark, scratch):
    draw = random.Random(5)
    snapshots = [
        {k: (draw.choice(["a", None]), draw.choice([1, 2, None])) for k in range(60) if draw.random() < 0.8}
        for _ in DAYS
    ]
    snapshots[3] = {}  # a day without any rows ends every version
    for i, day in enumerate(DAYS):
        _take(spark, snapshots[i], day, scratch)
        assert _read(spark, scratch) == _expected(snapshots[: i + 1])
    before = _read(spark, scratch)
    _take(spark, snapshots[4], DAYS[4], scratch)
    _take(spark, snapshots[1], DAYS[1], scratch)
    assert _read(spark, scratch) == before
    with pytest.raises(ValueError):
        _take(spark, snapshots[0], dt.date(2024, 3, 4), scratch)


def test_a_snapshot_that_stopped_half_way_does_not_count(spark, scratch, monkeypatch):
    first, second = {1: ("a", 1), 2: ("b", 2)}, {1: ("a", 5)}
    _take(spark, first, DAYS[0], scratch)
    with monkeypatch.context() as patched:
        # The rows get written, the note that they are complete doesn't.
        patched.setattr(versions, "TAKEN", "no schema")
        patched.setattr(versions, "snapshots_taken", lambda *_: [DAYS[0]])
        with pytest.raises(Exception):
            _take(spark, second, DAYS[1], scratch)
    assert _read(spark, scratch) == _expected([first])
    _take(spark, second, DAYS[1], scratch)
    assert _read(spark, scratch) == _expected([first, second])
