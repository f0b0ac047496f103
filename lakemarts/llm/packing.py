"""Documents packed into as few training sequences of a fixed length as possible.

A document becomes its token ids and a closing id. Longer ones than a sequence are cut; all
pieces are then packed whole. Only lengths matter for packing, so the plan is made from the
number of pieces per length, a table of at most ``capacity`` rows whatever the corpus holds:

1. Martello-Toth reduction. For many pieces, one or two partners can be proved at least as good
   as any other way to fill their sequence (see :func:`_dominating`). Such sets are fixed for
   good, for all equal lengths at once, and the instance shrinks.
2. Best fit, longest first, packs what the reduction leaves.

The plan says which ranks of each length go to which sequences. Spark numbers the pieces of
each length and joins them to the plan; no piece passes through the driver.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemarts.llm.tokenizing import pack_ids, spaceless_encoder, tokenizer_path
from lakemarts.session import join_path, materialize

END_ID = 0
PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


def token_pieces(text: Column, definition: str, capacity: int, end_id: int = END_ID) -> Column:
    """The pieces of each text: its ids and ``end_id``, cut every ``capacity`` ids.

    ``definition`` is the JSON text of a tokenizer. Null counts as an empty text.
    """
    fields = ["piece", "start", "length", "ids_crc32"]

    @F.arrow_udf(PIECES)
    def _pieces(texts: pa.Array) -> pa.Array:
        encoder = spaceless_encoder(definition)
        end, width = pack_ids([end_id]), 4 * capacity
        offsets, rows = [0], []
        for text in texts:
            ids = encoder.encode(text.as_py() or b"") + end
            for piece, at in enumerate(range(0, len(ids), width)):
                part = ids[at : at + width]
                rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            offsets.append(len(rows))
        columns = zip(*rows) if rows else [[]] * 4
        values = [pa.array(c, pa.int32() if f == "piece" else pa.int64()) for f, c in zip(fields, columns)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(values, fields))

    return _pieces(text.cast("binary"))


class _Lengths:
    """The lengths still to pack, with their counts, in order."""

    def __init__(self, counts: dict[int, int]):
        self.counts = Counter({length: n for length, n in counts.items() if n > 0})
        self.order = sorted(self.counts)

    def take(self, lengths: tuple[int, ...], times: int) -> None:
        for length in lengths:
            self.counts[length] -= times
            if not self.counts[length]:
                del self.counts[length]
                self.order.remove(length)

    def longest(self, room: int, without: tuple[int, ...] = ()) -> int | None:
        """The longest length of at most ``room`` that is left besides ``without``."""
        at = bisect_right(self.order, room)
        while at:
            at -= 1
            if self.counts[self.order[at]] > without.count(self.order[at]):
                return self.order[at]
        return None

    def shortest(self, n: int, without: tuple[int, ...]) -> list[int]:
        """The ``n`` shortest pieces left besides ``without``; fewer if there are no more."""
        found = []
        for length in self.order:
            found += [length] * min(n - len(found), self.counts[length] - without.count(length))
            if len(found) == n:
                break
        return found


def _dominating(left: _Lengths, piece: int, capacity: int) -> tuple[int, ...] | None:
    """A set with ``piece`` that dominates every other sequence it can be in.

    One set dominates another if the pieces of the other fit into the places of its own, so
    some best packing contains it. ``None`` if no such set of up to three pieces is found.
    """
    room = capacity - piece
    one = left.longest(room, (piece,))
    if one is None:
        return (piece,)
    if one == room:
        return piece, one  # whatever else fits beside the piece fits into this place
    small = left.shortest(3, (piece,))
    if len(small) < 2 or small[0] + small[1] > room:
        return piece, one  # no two others fit beside it, so the longest one does best
    if len(small) == 3 and sum(small) <= room:
        return None
    # Two others fit at most. Over all pairs (a, b) that do, with a >= b:
    pairs = []
    for a in left.order:
        if a + small[0] > room:
            break
        if a == piece and left.counts[a] == 1:
            continue
        b = left.longest(min(a, room - a), (piece, a))
        if b is not None:
            pairs.append((a, b))
    if max(a + b for a, b in pairs) <= one:
        return piece, one
    longer, shorter = max(a for a, _ in pairs), max(b for _, b in pairs)
    if (longer, shorter) in pairs and longer >= one:
        return piece, longer, shorter
    return None


def reduce_instance(left: _Lengths, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix dominating sets until there are none for any length; takes them out of ``left``."""
    plan = []
    for piece in reversed(list(left.order)):
        while left.counts[piece] and (chosen := _dominating(left, piece, capacity)):
            # It can be repeated while its lengths last: with fewer other pieces, there are
            # only fewer sets for it to dominate.
            times = min(left.counts[length] // chosen.count(length) for length in chosen)
            plan.append((chosen, times))
            left.take(chosen, times)
    return plan


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, times)``: what to put together into a sequence, and how often.

    ``counts`` has the number of pieces per length (1 to ``capacity``).
    """
    if counts and not 0 < min(counts) <= max(counts) <= capacity:
        raise ValueError("every piece must have from 1 to capacity tokens")
    left = _Lengths(counts)
    return reduce_instance(left, capacity) + _best_fit(left, capacity)


def _best_fit(left: _Lengths, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first. Sequences filled alike are handled together."""
    alike: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(lengths: tuple[int, ...], times: int) -> None:
        room = capacity - sum(lengths)
        if room not in alike:
            alike[room] = []
            insort(rooms, room)
        alike[room].append((lengths, times))

    for length in reversed(left.order):
        n = left.counts[length]
        while n:
            at = bisect_right(rooms, length - 1)
            if at == len(rooms):  # no open sequence has room: open new ones, each as full as it gets
                each = min(capacity // length, n)
                put((length,) * each, n // each)
                n -= n // each * each
                continue
            room = rooms[at]
            lengths, times = alike[room].pop()
            if not alike[room]:
                del alike[room], rooms[at]
            each = min(room // length, n)
            used = min(times, n // each)
            if used < times:
                put(lengths, times - used)
            put(lengths + (length,) * each, used)
            n -= used * each
    return [filled for room in rooms for filled in alike[room]]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """``(length, first_rank, ranks, first_sequence, offset)`` for each place of the plan."""
    rows, used, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return rows


def _ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, numbering the pieces of each length from 0.

    A length is numbered in many shares at the same time: within each share first, and then
    by what the shares before it hold. So a length with most of all pieces is no bottleneck.
    """
    shares = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("key", "piece"), F.lit(shares)).cast("int"))
    sizes = shared.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "share").orderBy("key", "piece", "ids_crc32")
    return (
        shared.withColumn("nth", F.row_number().over(within))
        .join(starts, ["length", "share"])
        .withColumn("rank", F.col("first") + F.col("nth") - 1)
        .drop("share", "nth", "first")
    )


def pack_documents(
    docs: DataFrame, definition: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: ``<id_col>, piece, start, length, ids_crc32, sequence_id, offset``.

    ``start`` counts the document's ids before the piece, ``offset`` those before it in its
    sequence. A null or empty text is one piece with the closing id alone. Rows with equal or
    null ids are packed each on their own. Other columns have no influence, and an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    cut = docs.select(F.col(id_col).alias("key"), F.explode(token_pieces(F.col(text_col), definition, capacity)).alias("p"))
    pieces = materialize(cut.select("key", "p.*"))
    # At most ``capacity`` rows, one per length.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = spark.createDataFrame(
        _places(plan_sequences(counts, capacity)),
        "length long, first_rank long, ranks long, first_sequence long, offset long",
    )
    # A length's places as one array in the order of ranks; the lengths bound its size.
    by_length = places.groupBy("length").agg(
        F.array_sort(F.collect_list(F.struct("first_rank", "ranks", "first_sequence", "offset"))).alias("places")
    )
    place = F.filter("places", lambda p: (p["first_rank"] <= F.col("rank")) & (F.col("rank") < p["first_rank"] + p["ranks"]))[0]
    return (
        _ranked(pieces)
        .join(F.broadcast(by_length), "length")
        .withColumn("place", place)
        .select(
            F.col("key").alias(id_col),
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("place.first_sequence") + F.col("rank") - F.col("place.first_rank")).alias("sequence_id"),
            F.col("place.offset").alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = spark.read.parquet(join_path(root, "documents.parquet"))
    return pack_documents(docs, read_definition(tokenizer_dir), capacity=2048)


def read_definition(tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON text of a tokenizer file in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    with open(os.fspath(tokenizer_path(name, tokenizer_dir)), encoding="utf-8") as file:
        return file.read()
