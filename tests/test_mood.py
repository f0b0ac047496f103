"""Turns in brand sentiment: planted ones are found with their day, and steady series give none."""

from __future__ import annotations

import datetime
import random

from lakemarts.operators import mood

START = datetime.date(2024, 1, 1)


def day(i):
    return START + datetime.timedelta(days=i)


def test_planted_turns_and_steady_brands(spark):
    draw = random.Random(3)
    rows, post = [], 0
    shares = {"steady": lambda d: 0.2, " Worse ": lambda d: 0.2 if d < 100 else 0.7, "better": lambda d: 0.5 if d < 120 else 0.05}
    for brand, share in shares.items():
        for d in range(170):
            for n in range(30):
                post += 1
                label = "NEGATIVE" if n < 30 * share(d) else draw.choice(["POSITIVE", "NEUTRAL"])
                when = datetime.datetime.combine(day(d), datetime.time(12))
                rows.append((post, brand.upper() if n % 2 else brand, when, when, label))
                if n == 0:  # a later delivery, which doesn't count
                    rows.append((post, brand, when, when + datetime.timedelta(days=1), "NEUTRAL"))
    rows.append((None, None, None, None, None))
    posts = spark.createDataFrame(rows, "post_id long, brand string, posted_at timestamp, ingested_at timestamp, sentiment string")
    found = {r.brand: r for r in mood.brand_sentiment_shifts(posts).collect()}
    assert set(found) == {"worse", "better"}
    assert (found["worse"].direction, found["worse"].began_on) == ("RISE", day(100)) and found["worse"].detected_on <= day(102)
    assert (found["better"].direction, found["better"].began_on) == ("FALL", day(120)) and found["better"].detected_on <= day(124)
    assert abs(found["worse"].base_share - 0.2) < 0.01
    assert mood.brand_sentiment_shifts(posts.limit(0)).collect() == []


def test_a_new_base_after_each_turn():
    days = list(range(300))
    negatives = [1] * 100 + [8] * 100 + [1] * 100
    found = list(mood.turns(days, [10] * 300, negatives))
    assert [(f[0], f[1]) for f in found] == [("RISE", 100), ("FALL", 200)]
    assert found[1][3] > 0.7
    assert list(mood.turns(days[:60], [10] * 60, [5] * 60)) == []
