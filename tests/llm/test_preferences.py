"""Preference formatting against a plain version, on conversations made up for the test."""

from __future__ import annotations

import random

from lakemarts.llm import preferences

SCHEMA = "pair_id long, turn long, role string, text string, part string"


def written(turns):
    return "".join(f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n" for _, role, text in turns)


def plain(chosen, rejected):
    """Prompt, completions and the trained texts of two lists of (turn, role, text)."""
    common = 0
    while common < min(len(chosen), len(rejected)) and chosen[common] == rejected[common]:
        common += 1
    trained = [[f"{t or ''}<|im_end|>" for _, r, t in side[common:] if r == "assistant"] for side in (chosen, rejected)]
    return written(chosen[:common]), written(chosen[common:]), written(rejected[common:]), *trained


def formatted(spark, pairs):
    """Format pairs and put the parts of each together again."""
    sides = [
        spark.createDataFrame([(i, *turn, "x") for i, pair in pairs.items() for turn in pair[side]], SCHEMA) for side in (0, 1)
    ]
    found = {i: ["", "", "", [], []] for i in pairs}
    for r in sorted(preferences.format_preferences(*sides).collect(), key=lambda r: r.part):
        row = found[r.pair_id]
        for at, text in enumerate([r.prompt, r.chosen, r.rejected]):
            row[at] += text
        row[3] += [r.chosen[m.start : m.end] for m in r.chosen_mask]
        row[4] += [r.rejected[m.start : m.end] for m in r.rejected_mask]
    return {i: tuple(row) for i, row in found.items()}


def test_pairs_match_a_plain_version(spark):
    draw = random.Random(9)

    def talk(first, n):
        return [(t, "user" if t % 2 == 0 else "assistant", draw.choice(["é", "\U0001f600 yes", None, "", "no"])) for t in range(first, n)]

    pairs = {}
    for i in range(60):
        start = talk(0, draw.randint(0, 4))
        pairs[i] = (start + talk(len(start), len(start) + draw.randint(0, 4)), start + talk(len(start), len(start) + draw.randint(0, 4)))
    pairs[100] = (talk(0, 5), [])
    pairs[101] = (talk(0, 1500), talk(0, 3))
    same = talk(0, 700)
    pairs[102] = (same, same)
    pairs[103] = (same, [*same[:600], (600, "user", "other"), *same[601:]])
    expected = {i: plain(*pair) for i, pair in pairs.items()}
    assert formatted(spark, pairs) == expected


def test_odd_rows(spark):
    turns = [(None, None, "first"), (0, "user", "ask"), (0, "user", "ask"), (1, "assistant", "b"), (1, "assistant", "a")]
    other = [(None, None, "first"), (0, "user", "ask"), (1, "assistant", "c")]
    found = formatted(spark, {None: (turns, other)})[None]
    assert found[0] == written([(0, None, "first"), (0, "user", "ask")])
    assert found[1] == written([(1, "assistant", "a"), (1, "assistant", "b")])
    assert found[3:] == (["a<|im_end|>", "b<|im_end|>"], ["c<|im_end|>"])
    empty = spark.createDataFrame([], SCHEMA)
    assert preferences.format_preferences(empty, empty).collect() == []


def test_many_turns_with_few_numbers_come_in_parts(spark):
    """Turns of made-up conversations that share a pair and turn numbers 0 to 9, as unnamed ones do."""
    turns = sorted((t, "assistant", f"{t} {i:03}") for t in range(10) for i in range(200))
    other = [*turns[:1000], *[(t, role, text + " no") for t, role, text in turns[1000:]]]
    sides = [spark.createDataFrame([(None, *turn, "x") for turn in side], SCHEMA) for side in (turns, other)]
    rows = sorted(preferences.format_preferences(*sides).collect(), key=lambda r: r.part)
    assert [r.part for r in rows] == [0, 1, 2, 3]
    for name, expected in [("prompt", turns[:1000]), ("chosen", turns[1000:]), ("rejected", other[1000:])]:
        assert [r[name].count("<|im_start|>") for r in rows] == [256, 256, 256, 232]
        assert "".join(r[name] for r in rows) == written(expected)


def test_no_python_in_the_plan(spark):
    empty = spark.createDataFrame([], SCHEMA)
    plan = preferences.format_preferences(empty, empty)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
