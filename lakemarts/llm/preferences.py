"""Chosen and rejected conversations formatted for preference training.

Both conversations of a pair usually begin with the same turns. The longest common beginning is
written once, as the prompt; what follows in each is written as its completion, with the
places that a model learns from (the assistant's words) given as a mask.

Everything is built-in Spark functions. A conversation may have any number of turns: common
turns are found per turn, not per conversation, and the text of long ones comes in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemarts.session import materialize

TRAINED_ROLE = "assistant"
# Turns in one part of a formatted text.
PART_TURNS = 256


def _written(role: Column, text: Column) -> tuple[Column, Column]:
    """What comes before the words of a turn, and the turn from there on."""
    opening = F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("")), F.lit("\n"))
    return opening, F.concat(F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n"))


def _joined(turns: Column) -> Column:
    """The text of ordered turns."""
    return F.array_join(F.transform(turns, lambda t: F.concat(t["opening"], t["rest"])), "")


def _mask(turns: Column) -> Column:
    """``[start, end)`` of what is learnt from in the text of ordered turns, in characters."""
    spans = "array<struct<start:int,end:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        words = done["at"] + F.char_length(turn["opening"])
        end = words + F.char_length(turn["rest"])
        span = F.array(F.struct(words.alias("start"), (end - 1).alias("end")))  # without the last line break
        learnt = F.when(turn["trained"], F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), learnt.alias("spans"))

    return F.aggregate(turns, start, step, lambda done: done["spans"])


def _in_parts(turns: DataFrame) -> DataFrame:
    """``turns`` with ``part``: every PART_TURNS turns of each text are one part, from 0.

    Turns are numbered by how many there are before them, whatever their turn numbers. All of
    them are sorted into shares first. Each share is numbered on its own, and then by what the
    shares before it hold, so a pair with most of all turns is no bottleneck.
    """
    prompt, of_chosen, of_rejected = F.lit(0), F.lit(1), F.lit(2)
    texts = (
        F.when(F.col("common"), F.array(prompt))
        .when(F.col("in_chosen") & F.col("in_rejected"), F.array(of_chosen, of_rejected))
        .when(F.col("in_chosen"), F.array(of_chosen))
        .otherwise(F.array(of_rejected))
    )
    each = turns.withColumn("which", F.explode(texts))
    # Kept, because the borders of the shares are drawn anew whenever they are computed.
    shared = materialize(
        each.repartitionByRange("pair_id", "which", "written").withColumn("share", F.spark_partition_id())
    )
    sizes = shared.groupBy("pair_id", "which", "share").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("pair_id", "which").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col("pair_id").alias("pair"),
        F.col("which").alias("text"),
        F.col("share").alias("of_share"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
    )
    within = Window.partitionBy("pair_id", "which", "share").orderBy("written")
    same = (
        F.col("pair_id").eqNullSafe(F.col("pair")) & (F.col("which") == F.col("text")) & (F.col("share") == F.col("of_share"))
    )
    return (
        shared.withColumn("nth", F.row_number().over(within))
        .join(starts, same)
        .select(
            "pair_id",
            F.floor((F.col("start") + F.col("nth") - 1) / PART_TURNS).alias("part"),
            "common",
            (F.col("which") == 1).alias("in_chosen"),
            (F.col("which") == 2).alias("in_rejected"),
            "written",
        )
    )


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``pair_id, part, prompt, chosen, rejected, chosen_mask, rejected_mask``.

    ``chosen`` and ``rejected`` hold one row per turn: ``pair_id, turn, role, text``. The prompt
    is everything before the first turn in which they differ. Nearly every pair is one row, part 0.
    Texts of more than PART_TURNS turns go on in further rows; each column is read in the order
    of ``part``, and a mask counts from the start of its own part.

    * Repeated rows count once. Different rows with the same turn number follow each other by
      role and text. A null turn number comes first.
    * A null role or text is written as an empty one. A null ``pair_id`` is a pair like any other.
    * If both conversations are equal, all is prompt. If one is missing, the other has no prompt.
    * Other columns have no influence; without rows there is no result.
    """
    columns = ["pair_id", "turn", "role", "text"]
    both = chosen.select(*columns, F.lit(True).alias("of_chosen")).unionByName(
        rejected.select(*columns, F.lit(False).alias("of_chosen"))
    )
    turns = both.groupBy(*columns).agg(
        F.bool_or("of_chosen").alias("in_chosen"), F.bool_or(~F.col("of_chosen")).alias("in_rejected")
    )
    turns = turns.withColumn("turn", F.coalesce("turn", F.lit(-1)))
    differs = F.when(F.col("in_chosen") != F.col("in_rejected"), F.col("turn"))
    pairs = turns.groupBy(F.col("pair_id").alias("pair")).agg(
        F.count(F.lit(1)).alias("turns"), F.min(differs).alias("split")
    )

    opening, rest = _written(F.col("role"), F.col("text"))
    common = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    fields = [
        "pair_id",
        common.alias("common"),
        "in_chosen",
        "in_rejected",
        F.struct(
            "turn",
            opening.alias("opening"),
            rest.alias("rest"),
            F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False)).alias("trained"),
        ).alias("written"),
    ]

    def of(some: DataFrame) -> DataFrame:
        return turns.join(some, F.col("pair_id").eqNullSafe(F.col("pair"))).select(*fields)

    short = of(pairs.where(F.col("turns") <= PART_TURNS)).withColumn("part", F.lit(0).cast("long"))
    placed = short.unionByName(_in_parts(of(pairs.where(F.col("turns") > PART_TURNS))))

    def gathered(which: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(which, F.col("written"))))

    # Dealt out by part as well, so that the parts of a long conversation go to different tasks.
    parts = (
        placed.repartition("pair_id", "part")
        .groupBy("pair_id", "part")
        .agg(
            gathered(F.col("common")).alias("prompt"),
            gathered(~F.col("common") & F.col("in_chosen")).alias("chosen"),
            gathered(~F.col("common") & F.col("in_rejected")).alias("rejected"),
        )
    )
    return parts.select(
        "pair_id",
        "part",
        _joined(F.col("prompt")).alias("prompt"),
        _joined(F.col("chosen")).alias("chosen"),
        _joined(F.col("rejected")).alias("rejected"),
        _mask(F.col("chosen")).alias("chosen_mask"),
        _mask(F.col("rejected")).alias("rejected_mask"),
    )
