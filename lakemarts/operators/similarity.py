"""Near-duplicate posts by word-set Jaccard similarity, found exactly.

Posts are reduced to the set of their a-z words (lower-cased); only sets of at least
``min_words`` words take part. Two posts are near duplicates when
``|A & B| / |A | B| >= threshold``.

1. Posts with identical word sets form a *class*; every pair inside a class has
   similarity 1. Classes are found with a hash aggregation, never by comparing posts.
2. Candidate class pairs agree in part of their words (after Arasu et al., VLDB 2006). Two sets
   with similarity t differ in at most ``(|A| + |B|) (1 - t) / (1 + t)`` words. A hash deals all
   words into groups, so few that in one of them at most k words differ, and each group into
   parts, of which all but k are then equal. So each set has one signature per group and choice
   of k parts left out, and similar sets share at least one: no pair is missed. Groups are large
   enough for a signature to keep about six words, so that unrelated sets seldom share one.
   Every candidate is then verified with exact integer arithmetic.
3. Variants of one promotion form *crowds*: many sets with the same signature. Their pairs grow with
   the square of a crowd and would each be found many times, so they are not looked up one by one.
   The sets of a crowd are compared in blocks, by matrix products that count their common words, and
   each pair is returned by the first crowd that has both.
4. Other post pairs expand class pairs; groups are connected components of
   the class graph, computed by iterative minimum-label propagation with checkpoints, so
   the group query never materialises post pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from lakemarts.functions import text
from lakemarts.session import materialize

# Posts of a class, or sets of a crowd, that are paired at once with as many others.
SLICE_POSTS = 2_000
# More sets than these with the same signature are a crowd.
CROWD_SETS = 64
# Values looked for in the rows of a block at once, and pairs returned at once.
BLOCK_VALUES = 1_024
BATCH_PAIRS = 500_000
# Parts of a group by the number of them that may differ; more parts make signatures rarer and more numerous.
PARTS = [1, 5, 6, 6, 7, 7]
# Sets that differ in more words than PARTS allows are dealt into groups in which at most so many differ.
GROUP_DIFFERING = 3


def _frac(threshold) -> Fraction:
    return Fraction(str(threshold)).limit_denominator(10_000)


def distinct_post_words(posts: DataFrame, min_words: int = 5) -> DataFrame:
    """``(post_id, words)`` for each distinct post with at least ``min_words`` distinct words.

    Repeated deliveries collapse to one row per ``post_id`` (the earliest delivery with text).
    """
    first = posts.groupBy("post_id").agg(
        F.min_by("post_text", F.struct(F.col("post_text").isNull(), F.col("ingested_at"))).alias("post_text")
    )
    # Stored before the filter, which would otherwise split every text a second time.
    sets = materialize(first.select("post_id", text.distinct_words("post_text").alias("words")))
    return sets.where(F.size("words") >= min_words)


def word_set_classes(post_words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group posts by identical word set.

    Returns ``(classes, members)``: ``classes`` has ``class_id`` (smallest post_id of the
    set), ``words``, ``n_words`` and ``posts`` (member count); ``members`` maps each
    ``post_id`` to its ``class_id``.
    """
    keyed = post_words.withColumn("_h", F.xxhash64("words"))
    classes = keyed.groupBy("_h", "words").agg(
        F.min("post_id").alias("class_id"), F.count(F.lit(1)).alias("posts")
    )
    members = keyed.join(classes.select("_h", "words", "class_id"), ["_h", "words"]).select("post_id", "class_id")
    return classes.select("class_id", "words", F.size("words").alias("n_words"), "posts"), members


@lru_cache(maxsize=256)
def _dealing(differing: int) -> tuple[int, int, np.ndarray]:
    """Number of groups, parts of each, and a row for each choice of parts that a signature keeps."""
    groups = 1 if differing < len(PARTS) else differing // (GROUP_DIFFERING + 1) + 1
    left_out = differing // groups
    parts = PARTS[left_out]
    kept = [[part not in gone for part in range(parts)] for gone in itertools.combinations(range(parts), left_out)]
    return groups, parts, np.array(kept, dtype=np.uint64)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Numbers that look random, different for different ones (the last step of MurmurHash3)."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        numbers = (numbers ^ (numbers >> np.uint64(33))) * np.uint64(factor)
    return numbers ^ (numbers >> np.uint64(33))


def _level_signatures(hashes: np.ndarray, sizes: np.ndarray, level: int, differing: int) -> np.ndarray:
    """A row of signatures for each set; ``hashes`` has the words of one set after the other."""
    groups, parts, kept = _dealing(differing)
    starts = np.cumsum(sizes) - sizes
    place = hashes % np.uint64(groups) * np.uint64(parts) + (hashes >> np.uint64(20)) % np.uint64(parts)
    sums = np.stack(
        [np.add.reduceat(np.where(place == np.uint64(p), hashes, np.uint64(0)), starts) for p in range(groups * parts)], axis=1
    ).reshape(len(sizes), groups, parts)
    found = (sums @ kept.T).reshape(len(sizes), -1)
    return _mixed(found + _mixed(np.arange(1, found.shape[1] + 1, dtype=np.uint64) + np.uint64(level << 32)))


def _signatures(classes: DataFrame, t: Fraction) -> DataFrame:
    """``(class_id, n_words, sketch, smaller, signature)``: equal for similar sets at least once.

    Sets are compared on levels of size, each 1/t times the one below, so similar sets are on
    the same level or on neighbouring ones. A set has signatures for its own level, on which it
    can be the smaller of a pair, and for the one below. ``sketch`` flips one of 64 bits per word.
    """
    width = math.log(1 / t * 1.001)  # a little more than 1/t, so that rounding can't part a pair
    share = float((1 + 1 / t) * (1 - t) / (1 + t))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("hashes")
            hashes = words.flatten().to_numpy().view(np.uint64)
            sizes = words.value_lengths().to_numpy()
            ids = batch.column("class_id").to_numpy()
            bits = np.uint64(1) << (hashes >> np.uint64(40)) % np.uint64(64)
            sketches = np.bitwise_xor.reduceat(bits, np.cumsum(sizes) - sizes).view(np.int64) if len(sizes) else ids
            own = np.floor(np.log(sizes) / width).astype(int)
            for size_level, down in itertools.product(np.unique(own).tolist(), (0, 1)):
                rows = own == size_level
                level = size_level - down
                differing = math.floor(math.floor(math.exp((level + 1) * width)) * share + 1e-6)
                found = _level_signatures(hashes[np.repeat(rows, sizes)], sizes[rows], level + 1, differing)
                each = found.shape[1]
                columns = [np.repeat(c[rows], each) for c in (ids, sizes.astype(np.int32), sketches)]
                smaller = np.full(found.size, not down)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (*columns, smaller, found.reshape(-1).view(np.int64))],
                    ["class_id", "n_words", "sketch", "smaller", "signature"],
                )

    hashed = classes.where(F.col("n_words") > 0).select("class_id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    return hashed.mapInArrow(sign, "class_id long, n_words int, sketch long, smaller boolean, signature long")


def _shared_signatures(classes: DataFrame, t: Fraction) -> tuple[DataFrame, DataFrame]:
    """Signatures that several sets share, and ``(class_id, crowds)`` with the signatures of each set's crowds."""
    everyone = Window.partitionBy("signature")
    counted = _signatures(classes, t).select(
        "*", F.count(F.lit(1)).over(everyone).alias("sets"), F.max("smaller").over(everyone).alias("_compared")
    )
    shared = materialize(counted.where((F.col("sets") > 1) & F.col("_compared")).drop("_compared"))
    crowds = shared.where(F.col("sets") > CROWD_SETS).groupBy("class_id").agg(F.collect_list("signature").alias("crowds"))
    return shared.where(F.col("sets") <= CROWD_SETS), materialize(crowds)


def _scattered_pairs(classes: DataFrame, signed: DataFrame, crowds: DataFrame, t: Fraction) -> DataFrame:
    """``(class_a, class_b, inter, union)`` for similar classes ``a < b`` that have no crowd in common."""
    num, den = t.numerator, t.denominator
    a, b = (signed.select("signature", *[F.col(c).alias(f"{c}_{x}") for c in signed.columns if c != "signature"]) for x in "ab")
    # Each word in which two sets differ flips one bit, so sketches are no further apart than sets.
    apart = F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("sketch_b")))
    candidates = (
        a.join(b, "signature")
        .where(
            (F.col("class_id_a") < F.col("class_id_b"))
            & (F.col("smaller_a") | F.col("smaller_b"))
            & (F.col("n_words_b") * den >= F.col("n_words_a") * num)
            & (F.col("n_words_a") * den >= F.col("n_words_b") * num)
            & (apart * (den + num) <= (F.col("n_words_a") + F.col("n_words_b")) * (den - num))
        )
        .select(F.col("class_id_a").alias("class_a"), F.col("class_id_b").alias("class_b"))
        .distinct()
    )
    known = classes.select("class_id", "words").join(crowds, "class_id", "left")
    for side in "ab":
        candidates = candidates.join(known.toDF(f"class_{side}", f"words_{side}", f"crowds_{side}"), f"class_{side}")
    inter = F.size(F.array_intersect("words_a", "words_b"))
    verified = candidates.where(~F.coalesce(F.arrays_overlap("crowds_a", "crowds_b"), F.lit(False))).select(
        "class_a", "class_b", inter.alias("inter"), (F.size("words_a") + F.size("words_b") - inter).alias("union")
    )
    return verified.where(F.col("inter") * den >= F.col("union") * num)


def _in_common(rows: np.ndarray, values: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each row of ``left`` shares with each of ``right``; ``rows`` tells whose each value is."""
    codes = values.dictionary_encode().indices.to_numpy()
    often = np.bincount(codes) > 1 if len(codes) else np.zeros(0, bool)
    rows, codes = rows[often[codes]], (np.cumsum(often) - 1)[codes[often[codes]]]
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(often.sum()), BLOCK_VALUES):
        now = (codes >= start) & (codes < start + BLOCK_VALUES)
        has = np.zeros((max(left[-1], right[-1]) + 1, min(BLOCK_VALUES, int(often.sum()) - start)), np.float32)
        has[rows[now], codes[now] - start] = 1
        shared += has[left] @ has[right].T
    return shared


def _compared(table: pa.Table, t: Fraction) -> tuple[np.ndarray, ...]:
    """Rows of one slice and of the other, how many words each two have in common, and whether they are similar."""
    num, den = t.numerator, t.denominator
    slices, words = table["slice"].to_numpy(), table["words"].combine_chunks()
    left, right = (np.flatnonzero(slices == table[side][0].as_py()) for side in ("low", "high"))
    if not len(left) or not len(right):
        return left, right, *np.zeros((2, len(left), len(right)), bool)
    sizes = words.value_lengths().to_numpy()
    inter = _in_common(np.repeat(np.arange(len(sizes)), sizes), words.flatten(), left, right)
    least = -(-np.arange(2 * sizes.max() + 1) * num // (den + num))  # common words needed by the sum of sizes
    return left, right, inter, inter >= least.astype(np.float32)[sizes[left][:, None] + sizes[right]]


def _crowd_blocks(classes: DataFrame, crowds: DataFrame) -> GroupedData:
    """Classes of each crowd, a group for each two slices of it.

    Slices have about :data:`SLICE_POSTS` classes, so that large crowds spread over many tasks.
    """
    known = crowds.join(classes.select("class_id", "words"), "class_id")
    placed = known.select("*", F.explode("crowds").alias("signature"))
    slices = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("signature")) / SLICE_POSTS)
    sliced = placed.withColumn("slices", slices).withColumn("slice", F.pmod(F.xxhash64("class_id"), F.col("slices")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("other")
    ends = F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high")
    return sliced.select("*", other).select(*placed.columns, "slice", *ends).groupBy("signature", "low", "high")


def _crowd_pairs(classes: DataFrame, crowds: DataFrame, t: Fraction) -> DataFrame:
    """``(class_a, class_b, inter, union)`` for similar classes ``a < b`` that have a crowd in common."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        left, right, inter, alike = _compared(table, t)
        ids = table["class_id"].to_numpy()
        if table["low"][0] == table["high"][0]:
            alike = np.triu(alike, 1)
        if not alike.any():
            return
        # The first of the crowds that both are in returns a pair.
        others = table["crowds"].combine_chunks()
        earlier = others.flatten().to_numpy() < table["signature"][0].as_py()
        owners = np.repeat(np.arange(len(ids)), others.value_lengths().to_numpy())
        alike &= _in_common(owners[earlier], others.flatten().filter(pa.array(earlier)), left, right) == 0
        x, y = np.nonzero(alike)
        sizes = table["words"].combine_chunks().value_lengths().to_numpy()
        for start in range(0, len(x), BATCH_PAIRS):
            i, j = x[start : start + BATCH_PAIRS], y[start : start + BATCH_PAIRS]
            common = inter[i, j].astype(np.int32)
            i, j = left[i], right[j]
            found = np.minimum(ids[i], ids[j]), np.maximum(ids[i], ids[j]), common, sizes[i] + sizes[j] - common
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["class_a", "class_b", "inter", "union"])

    return _crowd_blocks(classes, crowds).applyInArrow(pairs, "class_a long, class_b long, inter int, union int")


def _crowd_links(classes: DataFrame, crowds: DataFrame, t: Fraction) -> DataFrame:
    """``(src, dst)`` that connect the same classes as the pairs of :func:`_crowd_pairs`, one per class and block."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        left, right, _, alike = _compared(table, t)
        ids, none = table["class_id"].to_numpy(), len(left)
        first, changed = np.arange(none), bool(alike.any())
        while changed:  # each row takes the smallest label of the rows it is similar to
            reached = np.where(alike, first[:, None], none).min(axis=0)
            nearer = np.minimum(first, np.where(alike, reached, none).min(axis=1))
            changed, first = bool((nearer < first).any()), nearer
            if not changed:
                found = reached < none
                src = np.concatenate([ids[left], ids[right][found]])
                dst = ids[left][np.concatenate([first, reached[found]])]
                yield pa.RecordBatch.from_arrays([pa.array(c[src != dst]) for c in (src, dst)], ["src", "dst"])

    return _crowd_blocks(classes, crowds).applyInArrow(links, "src long, dst long").distinct()


def similar_classes(classes: DataFrame, threshold=0.8) -> DataFrame:
    """``(class_a, class_b, inter, union)`` for class pairs ``a < b`` with Jaccard >= threshold."""
    t = _frac(threshold)
    signed, crowds = _shared_signatures(classes, t)
    return _scattered_pairs(classes, signed, crowds, t).unionByName(_crowd_pairs(classes, crowds, t))


def near_duplicate_pairs(posts: DataFrame, threshold=0.8, min_words: int = 5) -> DataFrame:
    """``(post_id_a, post_id_b, similarity)`` for every near-duplicate pair, ``a < b``.

    Classes are cut into slices of about :data:`SLICE_POSTS` posts, and slices are paired, so
    the pairs of classes that hold a large share of all posts spread over many tasks.
    """
    classes, members = word_set_classes(distinct_post_words(posts, min_words))
    classes = materialize(classes)
    slices = classes.select("class_id", F.ceil(F.col("posts") / SLICE_POSTS).alias("slices"))
    sliced = members.join(slices, "class_id").select(
        "class_id", F.pmod(F.xxhash64("post_id"), F.col("slices")).alias("slice"), "post_id"
    )
    alike = classes.where(F.col("posts") > 1).select(
        F.col("class_id").alias("class_a"), F.col("class_id").alias("class_b"), F.lit(1.0).alias("similarity")
    )
    pairs = alike.unionByName(
        similar_classes(classes, threshold).select("class_a", "class_b", (F.col("inter") / F.col("union")).alias("similarity"))
    )
    for side in "ab":
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias(f"slice_{side}")
        pairs = pairs.join(slices.withColumnRenamed("class_id", f"class_{side}"), f"class_{side}").select(*pairs.columns, each)
    # Posts stay together in lists until both are there, so that only pairs of classes are shuffled.
    lists = sliced.groupBy("class_id", "slice").agg(F.collect_list("post_id").alias("posts"))
    for side in "ab":
        pairs = pairs.join(lists.toDF(f"class_{side}", f"slice_{side}", f"posts_{side}"), [f"class_{side}", f"slice_{side}"])
    same = (F.col("class_a") == F.col("class_b")).alias("same")
    pairs = pairs.select("similarity", same, "posts_b", F.explode("posts_a").alias("post_a"))
    pairs = pairs.select("similarity", "same", "post_a", F.explode("posts_b").alias("post_b"))
    return pairs.where(~F.col("same") | (F.col("post_a") < F.col("post_b"))).select(
        F.least("post_a", "post_b").alias("post_id_a"), F.greatest("post_a", "post_b").alias("post_id_b"), "similarity"
    )


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, checkpoint_every: int = 2) -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst``. Each round a node takes the
    smallest label among its neighbours and then the label of its label (pointer jumping),
    so long chains collapse in about log(diameter) rounds. Labels are always ids of the
    same component, and the loop stops when no label changes. Lineage is cut with a
    reliable ``checkpoint()`` every few rounds, so a lost executor only recomputes recent
    rounds.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.distinct())
    labels = nodes.select("id", F.col("id").alias("label"))
    held = None
    round_ = 0
    while True:
        round_ += 1
        proposed = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), F.col("label").alias("candidate")
        )
        best = proposed.groupBy("id").agg(F.min("candidate").alias("candidate"))
        stepped = labels.join(best, "id", "left").select(
            "id", F.least("label", F.coalesce("candidate", "label")).alias("label"), F.col("label").alias("_old")
        )
        parents = stepped.select(F.col("id").alias("_pid"), F.col("label").alias("_plabel"))
        updated = stepped.join(parents, stepped["label"] == parents["_pid"], "left").select(
            "id", F.least("label", F.coalesce("_plabel", "label")).alias("label"), "_old"
        )
        if round_ % checkpoint_every == 0:
            updated = materialize(updated)
        else:
            updated = updated.persist()
        changed = updated.where(F.col("label") != F.col("_old")).limit(1).count()
        if held is not None:
            held.unpersist()
        held = updated
        labels = updated.select("id", "label")
        if changed == 0:
            if round_ % checkpoint_every != 0:
                labels = materialize(labels)
                held.unpersist()
            return labels


def near_duplicate_groups(spark: SparkSession, posts: DataFrame, threshold=0.8, min_words: int = 5) -> DataFrame:
    """``(post_id, group_id, group_size)`` for posts in a near-duplicate group of two or more.

    ``group_id`` is the smallest post_id of the group. Labels are propagated only among
    classes that have a similar class; every other class is a group on its own.
    """
    post_words = distinct_post_words(posts, min_words)
    classes, members = word_set_classes(post_words)
    classes = materialize(classes)
    t = _frac(threshold)
    signed, crowds = _shared_signatures(classes, t)
    scattered = _scattered_pairs(classes, signed, crowds, t).select(F.col("class_a").alias("src"), F.col("class_b").alias("dst"))
    edges = materialize(scattered.unionByName(_crowd_links(classes, crowds, t)))
    linked = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    labels = connected_components(spark, linked, edges)
    all_labels = classes.select(F.col("class_id").alias("id"), "posts").join(labels, "id", "left").select(
        "id", "posts", F.coalesce("label", "id").alias("label")
    )
    group_sizes = all_labels.groupBy("label").agg(F.sum("posts").cast("long").alias("group_size"))
    return (
        members.join(all_labels.select(F.col("id").alias("class_id"), "label"), "class_id")
        .join(group_sizes.where(F.col("group_size") >= 2), "label")
        .select("post_id", F.col("label").alias("group_id"), "group_size")
    )
