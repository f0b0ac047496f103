"""Vectors compressed to short codes by product quantisation, learnt with ball k-means.

A vector of whole numbers is cut into equal parts, and each part is replaced by the number of
the nearest entry in the codebook of its position. The codebooks are learnt in rounds: assign
every part, then move each entry to the mean of its parts.

Few distances are computed for that. The parts that an entry had in the last round form a ball
around it. Another entry can only win a part whose distance from the ball's centre is at least
half the distance between the two entries. So the ball's radius tells which entries are
neighbours at all, the parts in the ball's core stay without further work, and those in the
rings around it are compared with the neighbours that reach their ring. All arithmetic is on
whole numbers, so the codes equal those of comparing every part with every entry.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemarts.llm.hot_keys import join_totals
from lakemarts.session import join_path, materialize

SCALE = 4096
# Scaled components beyond this count as this, so that squared distances fit 64 bits for
# vectors of up to 4,096 components.
LARGEST = 1 << 24


def _valid(vector: Column) -> Column:
    """Whether a vector has only finite components, and any."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~odd


def scaled(values: np.ndarray) -> np.ndarray:
    """Components as whole numbers: 4096 times the value, rounded down."""
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


@F.arrow_udf(T.BinaryType())
def _packed(vectors: pa.Array) -> pa.Array:
    """Each vector's whole numbers as 32-bit integers in one value."""
    if not len(vectors):
        return pa.array([], pa.binary())
    flat = scaled(vectors.flatten().to_numpy(zero_copy_only=False)).astype("<i4")
    return pa.array([row.tobytes() for row in flat.reshape(len(vectors), -1)], pa.binary())


def _unpacked(vectors: pa.Array, parts: int) -> np.ndarray:
    """``(vectors, parts, components of a part)``."""
    flat = np.frombuffer(b"".join(vectors.to_pylist()), dtype="<i4").astype(np.int64)
    return flat.reshape(len(vectors), parts, -1)


def nearest_entries(points: np.ndarray, held_by: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entry nearest to each point, the lower one of equals, and its squared distance.

    ``held_by`` gives the entry in whose ball each point lies at first; any choice leads to the
    same result, a near one sooner.
    """
    between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    own = ((points - entries[held_by]) ** 2).sum(axis=1)
    # Balls one after the other, each from its rim inwards.
    order = np.lexsort((-own, held_by))
    points, own = points[order], own[order]
    best, chosen = own.copy(), held_by[order].copy()
    bounds = np.searchsorted(chosen, np.arange(len(entries) + 1))
    for ball in range(len(entries)):
        start, end = bounds[ball], bounds[ball + 1]
        if start == end:
            continue
        reach = 4 * own[start:end]  # falls from the rim, where it is the squared diameter
        near = np.flatnonzero(between[ball] <= reach[0])
        near = near[near != ball]
        # How many points, counted from the rim, lie in rings that each neighbour reaches.
        rings = np.searchsorted(-reach, -between[ball, near], side="right")
        for entry, count in zip(near, rings):
            ring = slice(start, start + count)
            away = ((points[ring] - entries[entry]) ** 2).sum(axis=1)
            wins = (away < best[ring]) | (away == best[ring]) & (entry < chosen[ring])
            best[ring][wins] = away[wins]
            chosen[ring][wins] = entry
    codes, errors = np.empty_like(chosen), np.empty_like(best)
    codes[order], errors[order] = chosen, best
    return codes, errors


def _assigned(codebooks: np.ndarray):
    """A function of packed vectors and their last codes: the codes now, and the error."""

    @F.arrow_udf("code binary, error long")
    def assign(vectors: pa.Array, codes: pa.Array) -> pa.Array:
        rows, parts = len(vectors), len(codebooks)
        if not rows:
            return pa.array([], pa.struct([("code", pa.binary()), ("error", pa.int64())]))
        cut = _unpacked(vectors, parts)
        held = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(rows, parts).astype(np.int64)
        found = np.empty((rows, parts), np.uint8)
        error = np.zeros(rows, np.int64)
        for part in range(parts):
            found[:, part], away = nearest_entries(cut[:, part], held[:, part], codebooks[part])
            error += away
        packed = pa.array([row.tobytes() for row in found], pa.binary())
        return pa.StructArray.from_arrays([packed, pa.array(error)], ["code", "error"])

    return assign


def _sums(parts: int, entries: int):
    """Per task, one row for each entry that has parts: their number and componentwise sums."""

    def run(batches):
        sums = counts = None
        for batch in batches:
            if not batch.num_rows:
                continue
            cut = _unpacked(batch["vector"], parts)
            code = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
            if sums is None:
                sums = np.zeros((parts, entries, cut.shape[2]), np.int64)
                counts = np.zeros((parts, entries), np.int64)
            for part in range(parts):
                counts[part] += np.bincount(code[:, part], minlength=entries)
                np.add.at(sums[part], code[:, part], cut[:, part])
        if sums is not None:
            part, entry = np.nonzero(counts)
            width = sums.shape[2]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(part * entries + entry, width + 1)),
                    pa.array(np.tile(np.arange(width + 1), len(part))),
                    pa.array(np.concatenate([sums, counts[:, :, None]], axis=2)[part, entry].reshape(-1)),
                ],
                ["slot", "place", "amount"],
            )

    return run


def _moved(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of its parts, rounded down."""
    parts, entries, width = codebooks.shape
    sums = rows.select("vector", "code").mapInArrow(_sums(parts, entries), "slot long, place long, amount long")
    total = np.zeros((parts * entries, width + 1), np.int64)
    # As many rows as the codebooks have numbers, whatever the table's size.
    for r in sums.groupBy("slot", "place").agg(F.sum("amount").alias("amount")).collect():
        total[r.slot, r.place] = r.amount
    used = total[:, -1] > 0
    moved = codebooks.reshape(parts * entries, width).copy()
    moved[used] = total[used, :-1] // total[used, -1:]
    return moved.reshape(codebooks.shape)


def compress(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` (a byte per part) and ``error`` in place of the vector, and the codebooks.

    Rows are left out if the vector is null, empty, holds a null or non-finite component, or has
    another length than that of the smallest id. That length must be a multiple of ``parts``.
    The codebooks (part, entry, component) start from the vectors of smallest ids; with fewer
    rows than ``entries`` they have as many entries as there are rows, and none for an empty
    table. Repeated rows count each time; null ids come last. Other columns are kept.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")
    kept = vectors.where(_valid(F.col(vector_col)))
    first = kept.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = first.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    others = [c for c in vectors.columns if c != vector_col]
    if not first:
        none = kept.select(*others, F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
        return none.limit(0), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0].vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = np.stack([scaled(np.array(r.vector)) for r in first if len(r.vector) == length])
    codebooks = np.ascontiguousarray(start.reshape(len(start), parts, -1).swapaxes(0, 1))

    # At first every part lies in the ball of entry 0. Each round's rows are kept on the
    # executors until the next round has replaced them; lost ones are computed again.
    rest = F.struct(*others).alias("row")
    rows = kept.where(F.size(vector_col) == length).select(
        rest, _packed(vector_col).alias("vector"), F.lit(bytes(parts)).alias("code"), F.lit(0).cast("long").alias("error")
    )
    held = []
    for _ in range(rounds + 1):
        rows = rows.select("row", "vector", _assigned(codebooks)("vector", "code").alias("now"))
        rows = rows.select("row", "vector", "now.code", "now.error").persist()
        held.append(rows)
        if len(held) <= rounds:
            codebooks = _moved(rows, codebooks)
        else:
            done = materialize(rows.select("row.*", "code", "error"))
        if len(held) > 1:
            held[-2].unpersist()
    held[-1].unpersist()
    return done, codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Code and squared error of every embedding, the error of its whole label, and the codebooks' digest.

    Eight parts, codebooks of 16 entries, six rounds. Embeddings that are null or have a null or
    non-finite component are left out. Rows without a label count as one label.
    """
    table = spark.read.parquet(join_path(root, "embeddings.parquet")).select("vec_id", "label", "embedding")
    rows, codebooks = compress(table)
    totals = rows.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    return join_totals(rows, totals, ["label"], "vec_id").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"),
    )
