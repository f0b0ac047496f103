"""Streaming jobs: first deliveries, restarts without loss or repeats, late posts, upserts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from lakemarts.schemas import HOSPITAL_BILLS, INSURANCE_CLAIMS, SENTIMENT_LEXICON, SOCIAL_POSTS
from lakemarts.streaming import claims as claim_streams
from lakemarts.streaming import posts as post_streams
from lakemarts.streaming.common import STATE_PARTITIONS

T0 = dt.datetime(2024, 5, 1, 10, 0, 0)


def _lexicon(spark):
    # A small word list made up for the test.
    rows = [("great", "polar", 0.8), ("good", "polar", 0.6), ("terrible", "polar", -1.0),
            ("very", "intensifier", 1.5), ("not", "negator", -0.5)]
    return spark.createDataFrame(rows, SENTIMENT_LEXICON)


def _post(pid, text, posted_h, ingested_h, brand="Brand_A"):
    # Invented post deliveries for the test.
    return (pid, brand, "web", "Town", f"user_{pid % 3}", text,
            T0 + dt.timedelta(hours=posted_h), T0 + dt.timedelta(hours=ingested_h), None)


def _deliver(spark, folder, index, rows, schema=SOCIAL_POSTS):
    path = os.path.join(folder, f"delivery-{index:04d}")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    time.sleep(0.05)


BATCH_1 = [_post(1, "A great buy", 0, 1), _post(2, "not good", 0, 2), _post(1, "A great buy", 0, 3)]
BATCH_2 = [_post(3, "very great", 1, 5), _post(2, "not good", 0, 6), _post(4, "terrible", 2, 7, brand=None)]
BATCH_3 = [_post(5, "good", -200, 9), _post(6, None, 3, 9)]


def test_post_sentiment_stream_keeps_first_delivery_across_restart(spark, scratch):
    src, sink, ckpt = (os.path.join(scratch, x) for x in ("src", "sink", "ckpt"))
    lex = _lexicon(spark)
    _deliver(spark, src, 0, BATCH_1)
    post_streams.post_sentiment_stream(spark, os.path.join(src, "*"), lex, sink, ckpt)
    first = spark.read.parquet(sink).collect()
    assert sorted(r.post_id for r in first) == [1, 2]
    _deliver(spark, src, 1, BATCH_2)
    _deliver(spark, src, 2, BATCH_3)
    post_streams.post_sentiment_stream(spark, os.path.join(src, "*"), lex, sink, ckpt)
    out = {r.post_id: r for r in post_streams.read_labelled(spark, sink).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6]
    assert out[1].ingested_at == T0 + dt.timedelta(hours=1)
    assert out[2].ingested_at == T0 + dt.timedelta(hours=2)
    assert {k: v.sentiment for k, v in out.items()} == {
        1: "POSITIVE", 2: "NEGATIVE", 3: "POSITIVE", 4: "NEGATIVE", 5: "POSITIVE", 6: "NEUTRAL"
    }


def test_brand_sentiment_stream_counts_and_late_side_output(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    lex = _lexicon(spark)
    _deliver(spark, src, 0, BATCH_1)
    post_streams.brand_sentiment_stream(spark, os.path.join(src, "*"), lex, out, ckpt)
    _deliver(spark, src, 1, BATCH_2)
    _deliver(spark, src, 2, BATCH_3)
    post_streams.brand_sentiment_stream(spark, os.path.join(src, "*"), lex, out, ckpt)
    counts = {(r.brand, str(r.day), r.sentiment): r.posts for r in post_streams.latest_counts(spark, out).collect()}
    # post 5 was written 200 hours before its delivery: more than three days late
    assert counts == {("Brand_A", "2024-05-01", "POSITIVE"): 2, ("Brand_A", "2024-05-01", "NEGATIVE"): 1,
                      ("Brand_A", "2024-05-01", "NEUTRAL"): 1}
    late = spark.read.parquet(os.path.join(out, "late")).collect()
    assert [r.post_id for r in late] == [5]


def test_remembered_posts_are_dealt_among_many_tasks(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    _deliver(spark, src, 0, BATCH_1)
    post_streams.brand_sentiment_stream(spark, os.path.join(src, "*"), _lexicon(spark), out, ckpt)
    partitions = [name for name in os.listdir(os.path.join(ckpt, "state", "0")) if name.isdigit()]
    assert int(before) < STATE_PARTITIONS == len(partitions)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_incremental_ingest_resumes_without_loss_or_repeats(spark, scratch):
    src, raw, ckpt = (os.path.join(scratch, x) for x in ("src", "raw", "ckpt"))
    _deliver(spark, src, 0, BATCH_1)
    post_streams.incremental_ingest(spark, os.path.join(src, "*"), raw, ckpt)
    post_streams.incremental_ingest(spark, os.path.join(src, "*"), raw, ckpt)
    _deliver(spark, src, 1, BATCH_2)
    post_streams.incremental_ingest(spark, os.path.join(src, "*"), raw, ckpt)
    got = sorted(tuple(r) for r in spark.read.schema(SOCIAL_POSTS).parquet(raw).collect())
    assert got == sorted(BATCH_1 + BATCH_2)


def test_post_upsert_latest_wins_and_rerun_changes_nothing(spark, scratch):
    table = os.path.join(scratch, "current")
    b1 = spark.createDataFrame(BATCH_1 + [_post(7, "first", 0, 1)], SOCIAL_POSTS)
    b2 = spark.createDataFrame(BATCH_2 + [_post(7, "edited", 0, 8)], SOCIAL_POSTS)
    post_streams.merge_posts(spark, b2, table)
    post_streams.merge_posts(spark, b1, table)
    post_streams.merge_posts(spark, b1, table)
    cur = {r.post_id: r for r in post_streams.read_current_posts(spark, table).collect()}
    assert sorted(cur) == [1, 2, 3, 4, 7]
    assert cur[7].post_text == "edited" and cur[1].ingested_at == T0 + dt.timedelta(hours=3)
    assert cur[2].ingested_at == T0 + dt.timedelta(hours=6)


def test_claim_anomaly_stream_tiers_and_quarantines(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    bills = spark.createDataFrame(
        [(1, "p", "t", "d", "h", None, 100.0, dt.date(2024, 1, 1)), (1, "p", "t", "d", "h", None, 100.0, dt.date(2024, 1, 1)),
         (2, "q", "t", "d", "h", None, 0.0, dt.date(2024, 1, 1))],
        HOSPITAL_BILLS,
    )

    def claim(cid, bid, amount, h):
        return (cid, bid, "ins", amount, "SUBMITTED", T0, T0 + dt.timedelta(hours=h))

    _deliver(spark, src, 0, [claim(10, 1, 79.99, 1), claim(11, 9, 5.0, 1), claim(10, 1, 79.99, 1)], INSURANCE_CLAIMS)
    claim_streams.claim_anomaly_stream(spark, os.path.join(src, "*"), bills, out, ckpt)
    _deliver(spark, src, 1, [claim(12, 2, 10.0, 2), claim(13, None, 1.0, 2), claim(10, 1, 79.99, 1)], INSURANCE_CLAIMS)
    claim_streams.claim_anomaly_stream(spark, os.path.join(src, "*"), bills, out, ckpt)
    tiered = {r.claim_id: (r.difference, r.anomaly_flag) for r in claim_streams.read_tiered(spark, out).collect()}
    assert tiered == {10: (20.01, "HIGH ANOMALY"), 12: (-10.0, "NORMAL")}
    q = {r.claim_id: r.reason for r in claim_streams.read_quarantine(spark, out).collect()}
    assert q == {11: "UNKNOWN_BILL", 13: "NULL_BILL_ID"}


def test_an_old_file_that_arrives_late_is_read(spark, scratch):
    src, raw, ckpt = (os.path.join(scratch, x) for x in ("src", "raw", "ckpt"))
    _deliver(spark, src, 0, BATCH_1)
    post_streams.incremental_ingest(spark, os.path.join(src, "*"), raw, ckpt)
    _deliver(spark, src, 1, BATCH_2)
    month_ago = time.time() - 30 * 86_400
    for name in os.listdir(os.path.join(src, "delivery-0001")):
        os.utime(os.path.join(src, "delivery-0001", name), (month_ago, month_ago))
    post_streams.incremental_ingest(spark, os.path.join(src, "*"), raw, ckpt)
    assert spark.read.schema(SOCIAL_POSTS).parquet(raw).count() == len(BATCH_1 + BATCH_2)


def test_a_read_error_stops_the_job_and_keeps_the_counts(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    _deliver(spark, src, 0, BATCH_1)
    post_streams.brand_sentiment_stream(spark, os.path.join(src, "*"), _lexicon(spark), out, ckpt)
    counts = os.path.join(post_streams.counts_path(out), "batch=0")
    stored = next(n for n in os.listdir(counts) if n.endswith(".parquet"))
    whole = open(os.path.join(counts, stored), "rb").read()
    for name in (stored, f".{stored}.crc"):  # damaged on purpose
        with open(os.path.join(counts, name), "wb") as file:
            file.write(b"damaged for the test")
    _deliver(spark, src, 1, BATCH_2)
    with pytest.raises(Exception):
        post_streams.brand_sentiment_stream(spark, os.path.join(src, "*"), _lexicon(spark), out, ckpt)
    os.remove(os.path.join(counts, f".{stored}.crc"))
    with open(os.path.join(counts, stored), "wb") as file:
        file.write(whole)
    post_streams.brand_sentiment_stream(spark, os.path.join(src, "*"), _lexicon(spark), out, ckpt)
    assert sum(r.posts for r in post_streams.latest_counts(spark, out).collect()) == 3


def test_compacted_posts_are_the_same(spark, scratch):
    table, new = os.path.join(scratch, "current"), os.path.join(scratch, "new")
    for rows in (BATCH_1, BATCH_2, BATCH_1):
        post_streams.merge_posts(spark, spark.createDataFrame(rows, SOCIAL_POSTS), table)
    post_streams.compact_posts(spark, table, new)
    before, after = (sorted(post_streams.read_current_posts(spark, d).collect()) for d in (table, new))
    assert before == after
    assert spark.read.parquet(new).count() == 4
