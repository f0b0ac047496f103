"""Near-duplicate documents by the word shingles they share.

Two documents are linked if their sets of shingles overlap by a given share, and a group holds
everything that links reach. Links are found in three steps.

* A signature: the shingles' hashes are dealt into bins by their first bits, and each bin keeps
  its smallest hash. An empty bin copies from another one, tried in an order of its own.
* Stars: bands of bins name buckets, and documents with equal bands meet in one. The first
  document of a bucket is compared with each other one, on their full sets of shingles. So a
  bucket gives no more comparisons than it has documents.
* What stars can't see: two documents may be linked with each other but not with the first one.
  Where a bucket still holds documents of different groups, their signatures are compared. Those
  that may be linked form families, and the texts of a family are compared in full, in blocks.

Documents with equal sets are one from the start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm.hot_keys import join_counted
from lakemarts.session import join_path, materialize

SHINGLE_WORDS = 2
PERCENT = 80
BIN_BITS = 8
BINS = 1 << BIN_BITS
BAND_BINS = 6
BANDS = BINS // BAND_BINS
# Comparisons of one document in a task; the rest of its comparisons go to other tasks.
STAR_ROWS = 1_000
# Documents whose signatures a task compares at once with four times as many.
BLOCK_ROWS = 1_024
# Shingles in the texts that a task compares in full with as many others.
BLOCK_SHINGLES = 250_000
# Links or labels in a partition while groups are followed.
ROWS_PER_TASK = 200_000
# Sets that overlap less than this by their signatures aren't linked: the estimate's standard
# deviation is about 0.05.
PLAUSIBLE = 0.6


def words_of(data: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text between ASCII white space, with A-Z lower-cased."""
    return (data or b"").lower().split()


def shingles_of(words: list[bytes], width: int) -> set:
    """The distinct runs of ``width`` words; a shorter text is one run, one without words has none."""
    if not words:
        return set()
    width = min(width, len(words))
    return set(zip(*(words[i:] for i in range(width))))


def _tries() -> np.ndarray:
    """For each bin, all bins in the order in which it looks for one to copy."""
    return np.argsort(np.random.Generator(np.random.PCG64(80)).random((BINS, BINS)), axis=1)


TRIES = _tries()
MARKS = np.arange(1, BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def _hashes(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    total = len(words) - width + 1
    mixed = np.full(total, width, dtype=np.uint64)
    for shift in range(width):
        mixed = (mixed ^ codes[shift : shift + total]) * MIX
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def signature_of(hashes: np.ndarray) -> bytes:
    """One byte per bin."""
    bins, first = np.unique(hashes >> np.uint64(64 - BIN_BITS), return_index=True)
    smallest = np.zeros(BINS, dtype=np.uint64)
    smallest[bins] = hashes[first]
    filled = np.zeros(BINS, dtype=bool)
    filled[bins] = True
    empty = np.flatnonzero(~filled)
    tries = TRIES[empty]
    smallest[empty] = smallest[tries[np.arange(len(empty)), filled[tries].argmax(axis=1)]]
    # The bin's number is mixed in, so that copies of one hash differ from bin to bin.
    mixed = (smallest ^ MARKS) * MIX
    return ((mixed ^ mixed >> np.uint64(29)) * MIX >> np.uint64(56)).astype(np.uint8).tobytes()


def _signed(text: Column, width: int) -> Column:
    """``n_shingles``, ``same`` (equal for equal sets) and ``signature``; the last two are null without words."""

    @F.arrow_udf("n_shingles long, same binary, signature binary")
    def sign(texts: pa.Array) -> pa.Array:
        sizes, same, signatures = [], [], []
        for text in texts:
            words = words_of(text.as_py())
            hashes = _hashes(words, width) if words else np.zeros(0, np.uint64)
            sizes.append(len(hashes))
            same.append(xxhash.xxh3_128_digest(hashes.tobytes()) if words else None)
            signatures.append(signature_of(hashes) if words else None)
        columns = [pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(signatures, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "same", "signature"])

    return sign(text)


def _buckets(sets: DataFrame) -> DataFrame:
    """``sets`` with one row for each band of the signature."""
    bands = [F.xxhash64(F.lit(i), F.substring("signature", i * BAND_BINS + 1, BAND_BINS)) for i in range(BANDS)]
    return sets.withColumn("bucket", F.explode(F.array(*bands)))


def _stars(batches):
    """``(bucket, a, b)`` for each row of a bucket after the first one, and the first rows of the
    task's first and last bucket without ``b``, since these buckets may go on in other tasks."""
    bucket = hub = None
    opening = True
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets, ids = (batch[c].to_numpy() for c in ("bucket", "id"))
        new = np.ones(len(ids), bool)
        new[1:] = buckets[1:] != buckets[:-1]
        new[0] = buckets[0] != bucket
        hubs = np.where(new, ids, hub if hub is not None else 0)
        at = np.maximum.accumulate(np.where(new, np.arange(len(ids)), -1))
        hubs = np.where(at >= 0, ids[np.maximum(at, 0)], hubs)
        far = hubs != ids
        yield pa.RecordBatch.from_arrays([pa.array(x[far]) for x in (buckets, hubs, ids)], ["bucket", "a", "b"])
        if opening:
            yield _end(buckets[0], ids[0])
            opening = False
        bucket, hub = buckets[-1], hubs[-1]
    if bucket is not None:
        yield _end(bucket, hub)


def _end(bucket, hub) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([hub]), pa.array([None], pa.int64())], ["bucket", "a", "b"])


def star_edges(buckets: DataFrame) -> DataFrame:
    """``(a, b)`` from the first document of each bucket to its others, without repeats.

    Rows are dealt by bucket and id, so that a very large bucket spreads over many tasks. Each
    task makes a star of its share, and the few centres of a bucket are joined by another one.
    """
    order = ["bucket", "id"]
    rows = buckets.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    found = materialize(rows.mapInArrow(_stars, "bucket long, a long, b long"))
    ends = found.where("b is null").select("bucket", "a").distinct()
    centres = ends.groupBy("bucket").agg(F.min("a").alias("centre"))
    between = ends.join(centres, "bucket").where(F.col("a") != F.col("centre")).select(F.col("centre").alias("a"), F.col("a").alias("b"))
    return found.where("b is not null").select("a", "b").union(between).distinct()


def _confirmed(width: int, percent: int):
    """Compare the sets of the rows that follow a row without ``b`` with that one's set.

    Linked documents are joined to the first linked one, which is joined to ``a``, so that no
    document gets more links than a task has rows."""

    def run(batches):
        centre, lead = set(), None
        for batch in batches:
            left, right = [], []
            for a, b, text in zip(*(batch[c].to_pylist() for c in ("a", "b", "text"))):
                shingles = shingles_of(words_of(text), width)
                if b is None:
                    centre, lead = shingles, a
                    first = True
                    continue
                common = len(centre & shingles)
                if common and 100 * common >= percent * (len(centre) + len(shingles) - common):
                    left.append(lead)
                    right.append(b)
                    if first:
                        lead, first = b, False
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["src", "dst"])

    return run


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of some documents. Their number grows with the table, so their ids aren't broadcast."""
    return texts.join(ids.hint("merge"), "id", "left_semi")


def confirmed_links(edges: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``(src, dst)`` links that join the same documents as the true ones of the stored ``edges``.

    ``texts`` has one ``text``, in UTF-8, per ``id``. Each text is moved once per edge that ends in it, and
    once for every STAR_ROWS edges that start in it.
    """
    degrees = materialize(edges.groupBy("a").agg(F.count(F.lit(1)).alias("n")))
    shares = F.ceil(F.col("n") / STAR_ROWS).cast("int").alias("shares")
    dealt = join_counted(edges, degrees.select("a", "n", shares), ["a"], edges.count())
    dealt = dealt.select("a", F.pmod(F.xxhash64("b"), "shares").cast("int").alias("share"), "b")
    others = dealt.join(texts.withColumnRenamed("id", "b"), "b").select("a", "share", "b", "text")
    share = F.explode(F.sequence(F.lit(0), shares - 1)).alias("share")
    centres = degrees.select("a", share).join(texts.withColumnRenamed("id", "a"), "a")
    rows = others.unionByName(centres.select("a", "share", F.lit(None).cast("long").alias("b"), "text"))
    order = ["a", "share"]
    rows = rows.repartition(*order).sortWithinPartitions(*order, F.col("b").asc_nulls_first())
    return materialize(rows.select("a", "b", "text").mapInArrow(_confirmed(width, percent), "src long, dst long"))


def spanning_links(near: np.ndarray, ids: np.ndarray, others: np.ndarray) -> tuple[list, list]:
    """Links that connect the same documents as all those marked in ``near`` (ids by others).

    Each document is linked with the smallest id it is connected with. So there are no more links
    than documents, and buckets that hold the same documents give the same links.
    """
    root = np.arange(len(others))
    lead: dict[int, int] = {}

    def first(one: int) -> int:
        while lead.setdefault(one, one) != one:
            lead[one] = one = lead[lead[one]]
        return one

    for one, row in zip(ids.tolist(), near):
        # One of each group of the others that earlier rows have connected.
        touched = np.unique(root[row])
        if len(touched):
            root[np.isin(root, touched)] = touched[0]
            for other in others[touched].tolist():
                low, high = sorted((first(one), first(other)))
                lead[high] = low
    linked = [x for x in lead if first(x) != x]
    return [first(x) for x in linked], linked


def alike_by_signature(home: list[bytes], others: list[bytes]) -> np.ndarray:
    """Which signatures agree so far that their sets may be linked."""
    one, other = (
        np.packbits(np.frombuffer(b"".join(x), np.uint8).reshape(-1, BINS) & 1, axis=1).view(np.uint64) for x in (home, others)
    )
    apart = np.zeros((len(one), len(other)), np.uint16)
    for left, right in zip(one.T, other.T):
        apart += np.bitwise_count(left[:, None] ^ right[None])
    # Bits of different hashes agree half of the time.
    return apart <= BINS * (1 - PLAUSIBLE) / 2


def alike_in_full(width: int, percent: int):
    """Which texts have sets of shingles that overlap by ``percent`` or more."""

    def alike(home: list[bytes], others: list[bytes]) -> np.ndarray:
        sets = [shingles_of(words_of(text), width) for text in others]
        sizes = np.array([len(s) for s in sets])
        held_by: dict = {}
        for number, shingles in enumerate(sets):
            for shingle in shingles:
                held_by.setdefault(shingle, []).append(number)
        near = np.zeros((len(home), len(others)), bool)
        for row, text in zip(near, home):
            shingles = shingles_of(words_of(text), width)
            common = np.zeros(len(others), np.int64)
            for shingle in shingles:
                common[held_by.get(shingle, [])] += 1
            row[:] = 100 * common >= percent * (len(shingles) + sizes - common)
        return near

    return alike


def _runs(batches, keys: list[str]):
    """The rows of each value of ``keys``, which arrive one after the other."""
    held, value = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([batch[k].to_numpy() for k in keys], axis=1)
        starts = [0, *(np.flatnonzero((columns[1:] != columns[:-1]).any(axis=1)) + 1), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            if held and value != tuple(columns[start]):
                yield pa.Table.from_batches(held)
                held = []
            value = tuple(columns[start])
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _links_of_tasks(alike):
    def run(batches):
        for rows in _runs(batches, ["group", "block_a", "block_b"]):
            home = rows["at_home"].to_numpy(zero_copy_only=False)
            ids, labels, data = rows["id"].to_numpy(), rows["label"].to_numpy(), rows["data"].to_pylist()
            there = np.flatnonzero(~home)
            home = np.flatnonzero(home)
            if len(home) and len(there):
                near = alike([data[i] for i in home], [data[i] for i in there])
                near &= labels[home, None] != labels[None, there]
                src, dst = spanning_links(near, ids[home], ids[there])
                yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    return run


def links_across(rows: DataFrame, data: DataFrame, alike, home_block: int, block: int) -> DataFrame:
    """``(src, dst)`` links between documents of one ``group`` that have different ``label``.

    ``rows`` (group, id, label, size) is stored; ``data`` has what ``alike`` compares, per ``id``.
    The documents of each group's first label needn't be compared with each other, so only the
    others are at home: each of their blocks is compared with each block of the group. Blocks are
    bounded by the sum of ``size``.
    """
    per_group = rows.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"), F.max("label").alias("high"), F.sum("size").alias("size"))
    mixed = materialize(per_group.where((F.col("n") > 2) & (F.col("low") < F.col("high"))))
    rows = materialize(join_counted(rows, mixed.select("group", "n", "low"), ["group"], rows.count()).drop("n"))
    homes = rows.where("label != low").groupBy("group").agg(F.count(F.lit(1)).alias("away"), F.sum("size").alias("away_size"))
    cut = mixed.join(homes, "group").select(
        "group",
        "n",
        F.ceil(F.col("away_size") / home_block).cast("int").alias("blocks_a"),
        F.ceil(F.col("size") / block).cast("int").alias("blocks_b"),
    )
    rows = join_counted(rows, materialize(cut), ["group"], rows.count())
    own = lambda blocks: F.pmod(F.xxhash64("id"), blocks).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    home = rows.where("label != low").select("group", own("blocks_a").alias("block_a"), each("blocks_b").alias("block_b"), "id", "label", F.lit(True).alias("at_home"))
    there = rows.select("group", each("blocks_a").alias("block_a"), own("blocks_b").alias("block_b"), "id", "label", F.lit(False).alias("at_home"))
    order = ["group", "block_a", "block_b"]
    tasks = home.unionByName(there).join(data, "id").repartition(*order).sortWithinPartitions(*order)
    return materialize(tasks.mapInArrow(_links_of_tasks(alike), "src long, dst long").distinct())


def components(links: DataFrame) -> DataFrame:
    """``(id, label)``: for each document with a link the smallest id that links lead to.

    In each round a document takes the smallest label among its neighbours' and its label's own,
    until the sum of all labels stays the same. Links are few beside the documents, so they are
    kept in few partitions, and each round writes few files.
    """
    both = links.union(links.select("dst", "src")).toDF("src", "dst").distinct()
    both = materialize(both)
    tasks = both.count() // ROWS_PER_TASK + 1
    both = both.coalesce(tasks)
    labels = both.groupBy(F.col("src").alias("id")).agg(F.least(F.first("src"), F.min("dst")).alias("label"))
    total = None
    while True:
        labels = materialize(labels.coalesce(tasks))
        before, total = total, labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        near = both.join(labels, F.col("src") == F.col("id")).select(F.col("dst").alias("id"), "label")
        up = labels.toDF("own", "id").join(labels, "id").select(F.col("own").alias("id"), "label")
        labels = near.union(up).groupBy("id").agg(F.min("label").alias("label"))


def _labelled(sets: DataFrame, labels: DataFrame) -> DataFrame:
    return sets.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))


def unseen_links(sets: DataFrame, labels: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame | None:
    """Links that no star has compared, between documents without a common label; None if there can't be any.

    Signatures tell which documents of a bucket may be linked at all. These form families, and
    the texts of each family are compared in full, once.
    """
    placed = _buckets(_labelled(sets, labels)).select(F.col("bucket").alias("group"), "id", "label", F.lit(1).alias("size"))
    signatures = sets.select("id", F.col("signature").alias("data"))
    likely = links_across(materialize(placed), signatures, alike_by_signature, BLOCK_ROWS, 4 * BLOCK_ROWS)
    if likely.isEmpty():
        return None
    ends = materialize(likely.select(F.col("src").alias("id")).union(likely.select("dst")).distinct())
    # Documents with a common label are of one family, too.
    known = _labelled(ends, labels).where("id != label").select(F.col("id").alias("src"), F.col("label").alias("dst"))
    families = components(materialize(likely.union(known))).withColumnRenamed("label", "group")
    rows = _labelled(ends, labels).join(families, "id").join(sets.select("id", F.col("n_shingles").alias("size")), "id")
    wanted = _texts_of(texts, ends).withColumnRenamed("text", "data")
    full = alike_in_full(width, percent)
    return links_across(materialize(rows.select("group", "id", "label", "size")), wanted, full, BLOCK_SHINGLES, BLOCK_SHINGLES)


def near_copies(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(<id_col>, n_shingles, component_id)`` for every row of ``docs``.

    Documents are linked if at least ``percent`` of the distinct ``width``-word shingles that
    either has are in both. ``component_id`` is the smallest id that links lead to. Null texts
    and texts without words have no shingles and are linked with nothing. Rows with the same id
    are one document; rows without one have no ``component_id``. Other columns have no influence,
    and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    signed = texts.select("id", _signed(F.col("text"), width).alias("s"))
    rows = materialize(signed.select("id", "s.n_shingles", "s.same", "s.signature"))
    sets = rows.where("same is not null and id is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("n"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
    )
    sets = materialize(sets)
    edges = materialize(star_edges(_buckets(sets)))
    ends = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct()
    links = confirmed_links(edges, materialize(_texts_of(texts, ends)), width, percent)
    labels = components(links)
    more = unseen_links(sets, labels, texts, width, percent)
    if more is not None and not more.isEmpty():
        labels = components(links.union(more))

    copies = sets.join(labels, "id", "left").select("same", "n", F.coalesce("label", "id").alias("component_id"))
    alone = rows.where("same is null or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    found = join_counted(rows.where("id is not null"), copies, ["same"], rows.count())
    return found.select("id", "n_shingles", "component_id").union(alone).withColumnRenamed("id", id_col)


def documents_with_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document (80 % of two-word shingles), and whether it is the one to keep."""
    docs = spark.read.parquet(join_path(root, "documents.parquet"))
    found = near_copies(docs)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
