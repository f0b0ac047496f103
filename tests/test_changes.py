"""Changed records and reconciled tables against plain comparisons of made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lakemarts.operators import changes

SCHEMA = "id long, name string, amount double, note string"


def made_up_table(seed, rows=400):
    draw = random.Random(seed)
    some = lambda *values: draw.choice([None, *values])
    return [(draw.randrange(rows), some("a", "A", "", " a"), some(0.0, 1.5, -0.0), some("x", "y")) for _ in range(rows)]


def edited(rows, seed):
    """Drops, repeats, swaps and changes some rows, all near each other."""
    draw = random.Random(seed)
    out = []
    for row in rows:
        turn = draw.random() if 100 <= row[0] < 250 else 1
        if turn > 0.05:
            out.append((row[0], row[3], row[2], row[1]) if turn < 0.2 else (*row[:2], 7.0, row[3]) if turn < 0.3 else row)
        if turn < 0.1:
            out.append(row)
    return out + [(1000, None, None, None), (None, "no id", None, None)]


def plain_changes(before, after, columns):
    def records(rows):
        out = {}
        for row in rows:
            out.setdefault(row[0], set()).add(row)
        return out

    before, after = records(before), records(after)
    found = {}
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        if old is None or new is None:
            found[key] = ("INSERTED" if old is None else "DELETED", None)
        elif old != new:
            names = [c for i, c in enumerate(columns) if {r[i] for r in old} != {r[i] for r in new}]
            found[key] = ("CHANGED", names)
    return found


@pytest.mark.parametrize("parts", [4096, 7])
def test_changes_match_a_plain_comparison(spark, monkeypatch, parts):
    monkeypatch.setattr(changes, "PARTS", parts)
    before = made_up_table(parts)
    after = edited(before, 2)
    frames = [spark.createDataFrame(rows, SCHEMA).repartition(3) for rows in (before, after)]
    for old, new, left, right in ((before, after, *frames), (after, before, *frames[::-1])):
        rows = changes.changed_records(left, right, "id").collect()
        assert {r.record_id: (r.change, r.changed_columns) for r in rows} == plain_changes(old, new, left.columns)
        assert len(rows) == len({r.record_id for r in rows})


def test_no_changes_and_empty_tables(spark):
    rows = spark.createDataFrame(made_up_table(1), SCHEMA)
    empty = rows.limit(0)
    assert changes.changed_records(rows, rows.union(rows.limit(50)), "id").collect() == []
    assert changes.changed_records(empty, empty, "id").collect() == []
    assert {r.change for r in changes.changed_records(empty, rows, "id").collect()} == {"INSERTED"}


def test_reconciliation_counts_every_repeat(spark):
    expected = made_up_table(5)
    expected += expected[:30]
    for found in (expected[::-1], edited(expected, 6), expected[:-1], expected + expected[:1], []):
        want, have = Counter(expected), Counter(found)
        missing, surplus = sum((want - have).values()), sum((have - want).values())
        row = changes.reconcile(spark.createDataFrame(expected, SCHEMA), spark.createDataFrame(found, SCHEMA)).first()
        assert tuple(row) == (len(expected), len(found), missing, surplus, not missing and not surplus)


def test_a_value_moved_to_the_next_column_is_noticed(spark):
    one, other = (spark.createDataFrame([(1, *pair)], "id long, a string, b string") for pair in (("v", None), (None, "v")))
    assert changes.reconcile(one, other).first().missing_rows == 1
    assert changes.changed_records(one, other, "id").first().changed_columns == ["a", "b"]


def test_reconciliation_refuses_other_columns(spark):
    with pytest.raises(ValueError):
        changes.reconcile(spark.range(1), spark.range(1).withColumnRenamed("id", "other"))
