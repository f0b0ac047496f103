"""Near-duplicate documents by SimHash, compared exactly.

A fingerprint has 64 bits, one per bit of its shingles' hashes: 1 where more than half of the
hashes have a 1. Two documents are linked if their fingerprints differ in at most ``radius``
bits, and a group holds everything that links reach.

No pair within the radius is missed and few others are compared. The ones in each quarter of
a fingerprint are counted; fingerprints ``radius`` bits apart have counts that differ by
``radius`` at most, added over the quarters. Equal counts make a tile, and only tiles whose
counts are that close are compared, by exclusive-or and bit counts over numpy arrays. A tile
task passes on a spanning forest of the links it finds, so a group of thousands of
near copies never turns into all of its pairs.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.operators.similarity import connected_components
from lakemarts.session import join_path, materialize

SEED = 42
QUARTERS = 4
QUARTER_BITS = 64 // QUARTERS
# Fingerprints a tile task holds from each of its blocks; larger tiles are cut into blocks.
BLOCK_ROWS = 8_192
# Fingerprint pairs compared at once.
PAIRS_AT_ONCE = 1 << 22


def simhash(data: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text; 0 for a text without words and for None.

    Words are separated by ASCII white space, A-Z count as a-z, and shingles count as often
    as they occur. A text with fewer words than a shingle is one shingle.
    """
    words = (data or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=total)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, 65_536):
        block = hashes[start : start + 65_536]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """The fingerprint of a text column as a bigint holding the 64 bits."""

    @F.arrow_udf("long")
    def _simhash(texts: pa.Array) -> pa.Array:
        bits = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(bits.view(np.int64))

    column = F.col(text) if isinstance(text, str) else text
    return _simhash(column.cast("binary"))


def _near_tiles(radius: int) -> list[int]:
    """Steps from a tile's number to the later tiles whose counts differ by ``radius`` or less."""
    base = QUARTER_BITS + 1 + radius
    steps = {(0, 0)}
    for quarter in range(QUARTERS):
        steps = {
            (step + d * base**quarter, spent + abs(d))
            for step, spent in steps
            for d in range(spent - radius, radius - spent + 1)
        }
    return sorted({step for step, _ in steps if step > 0})


def _tile(bits: Column, radius: int) -> Column:
    """The counts of ones per quarter, written as one number. Its digits leave room for
    ``radius`` more, so that a step never leads to the number of an unrelated tile."""
    base = QUARTER_BITS + 1 + radius
    number = F.lit(0).cast("long")
    for quarter in range(QUARTERS):
        part = F.shiftrightunsigned(bits, quarter * QUARTER_BITS).bitwiseAND(F.lit((1 << QUARTER_BITS) - 1))
        number = number + F.bit_count(part).cast("long") * F.lit(base**quarter)
    return number


def _tile_tasks(prints: DataFrame, radius: int) -> DataFrame:
    """``(tile, block_a, block_b, bits, at_home)``: what each tile task compares.

    A fingerprint is at home in its own tile and visits the later tiles near it. Tiles of more
    than BLOCK_ROWS rows are cut into blocks, and there is one task for each two blocks.
    """
    steps = F.array(*[F.lit(s).cast("long") for s in [0, *_near_tiles(radius)]])
    placed = prints.select("bits", _tile(F.col("bits"), radius).alias("own"), F.explode(steps).alias("step")).select(
        (F.col("own") + F.col("step")).alias("tile"), "bits", (F.col("step") == 0).alias("at_home")
    )
    # At most (QUARTER_BITS + 1) ** QUARTERS = 83,521 tiles have a fingerprint at home.
    sizes = (
        placed.groupBy("tile")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("at_home").alias("used"))
        .where("used")
        .select("tile", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("sequence(0, blocks - 1)"))
    return (
        placed.join(F.broadcast(sizes), "tile")
        .select("tile", "bits", "at_home", "blocks", own.alias("own"), other.alias("other"))
        .where((F.col("blocks") == 1) | (F.col("own") != F.col("other")))
        .select("tile", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"), "bits", "at_home")
    )


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]``; ``root`` keeps each element's smallest member."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def forest(bits: np.ndarray, at_home: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of the first one it is linked with, directly or through
    others. Every link with a fingerprint at home counts."""
    root = np.arange(len(bits))
    home = np.flatnonzero(at_home)
    rows = max(1, PAIRS_AT_ONCE // max(1, len(bits)))
    for start in range(0, len(home), rows):
        some = home[start : start + rows]
        near = np.bitwise_count(bits[some, None] ^ bits[None, :]) <= radius
        a, b = np.nonzero(near)
        _join_roots(root, some[a], b)
    return root


def _links_of_tasks(radius: int):
    """Compare the rows of each task; tasks arrive one after the other, each in one run."""
    names = ["tile", "block_a", "block_b"]

    def links(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        bits = rows["bits"].to_numpy().view(np.uint64)
        root = forest(bits, rows["at_home"].to_numpy(), radius)
        led = np.flatnonzero(root != np.arange(len(root)))
        signed = bits.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(signed[led]), pa.array(signed[root[led]])], ["src", "dst"])

    def run(batches):
        held, task = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch[n].to_numpy(zero_copy_only=False) for n in names], axis=1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), batch.num_rows]
            for start, end in zip(starts, starts[1:]):
                if held and task != tuple(keys[start]):
                    yield links(held)
                    held = []
                task = tuple(keys[start])
                held.append(batch.slice(start, end - start))
        if held:
            yield links(held)

    return run


def links(prints: DataFrame, radius: int) -> DataFrame:
    """``(src, dst)`` links that connect every group of the distinct fingerprints ``bits``."""
    order = ["tile", "block_a", "block_b"]
    tasks = _tile_tasks(prints, radius).repartition(*order).sortWithinPartitions(*order)
    return tasks.mapInArrow(_links_of_tasks(radius), "src long, dst long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(<id_col>, bits, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own included. Null and
    empty texts have fingerprint 0 and are linked like any other. Rows without an id get the
    smallest id of their group (null if it has none). Repeated rows and other columns have no
    influence. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select(F.col(id_col).alias("_id"), fingerprint(text_col, shingle_words).alias("bits")))
    prints = materialize(rows.groupBy("bits").agg(F.min("_id").alias("first_id")))
    edges = materialize(links(prints.select("bits"), radius).distinct())
    linked = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    labels = connected_components(spark, linked, edges).withColumnRenamed("id", "bits")
    groups = prints.join(labels, "bits").groupBy("label").agg(F.min("first_id").alias("group_id"))
    leaders = labels.join(groups, "label").select("bits", "group_id")
    components = prints.join(leaders, "bits", "left").select(
        "bits", F.coalesce("group_id", "first_id").alias("component_id")
    )
    return rows.join(components, "bits").select(F.col("_id").alias(id_col), "bits", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with the document of smallest ``doc_id`` left of each near-duplicate group.

    Rows with the same ``doc_id`` are one document; rows without one are kept.
    """
    found = near_duplicates(docs, shingle_words, radius)
    copies = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 2 differing bits."""
    docs = spark.read.parquet(join_path(root, "documents.parquet"))
    return near_duplicates(docs, shingle_words=3, radius=2).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
