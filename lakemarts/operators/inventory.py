"""Pharmacy stock: stock status, inventory status and branch reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemarts.functions import rules


def with_stock_status(medicines: DataFrame, threshold: int = rules.STOCK_THRESHOLD) -> DataFrame:
    """Every medicines row, unchanged, plus ``stock_status`` (LOW STOCK / SUFFICIENT)."""
    return medicines.withColumn("stock_status", rules.stock_status("stock_quantity", threshold))


def stock_summary(labelled: DataFrame) -> DataFrame:
    """Rows per stock status; counts add up to the input rows."""
    return labelled.groupBy("stock_status").agg(F.count(F.lit(1)).alias("count"))


def stock_by_branch(labelled: DataFrame) -> DataFrame:
    """Rows per (branch, stock_status), branch exact as stored, ordered by branch (nulls first)."""
    return (
        labelled.groupBy("branch", "stock_status")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("branch").asc_nulls_first(), F.col("stock_status").asc_nulls_first())
    )


def inventory_status(medicines: DataFrame, as_of=rules.INVENTORY_AS_OF) -> DataFrame:
    """Each medicines row labelled Expired / Low Stock / In Stock as of ``as_of``."""
    return medicines.select(
        "medicine_id",
        "branch",
        "stock_quantity",
        "expiry_date",
        rules.inventory_status("stock_quantity", "expiry_date", as_of).alias("inventory_status"),
    )


def inventory_status_by_branch(medicines: DataFrame, as_of=rules.INVENTORY_AS_OF) -> DataFrame:
    """Rows per (branch, inventory_status); null branch is its own group."""
    return (
        medicines.select(
            "branch",
            rules.inventory_status("stock_quantity", "expiry_date", as_of).alias(
                "inventory_status"
            ),
        )
        .groupBy("branch", "inventory_status")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def inventory_value_by_branch(medicines: DataFrame, as_of=rules.INVENTORY_AS_OF) -> DataFrame:
    """Per branch: distinct stock lines, units on hand, stock value and value already expired.

    Rows sharing a ``medicine_id`` are copies and count once. The copies are collapsed by a
    hash aggregation on ``medicine_id`` (partial aggregation removes co-located copies before
    the shuffle), and the branch totals are a second, tiny aggregation.
    """
    lines = medicines.groupBy("medicine_id").agg(
        F.first("branch", ignorenulls=False).alias("branch"),
        F.first("stock_quantity").alias("stock_quantity"),
        F.first("unit_price").alias("unit_price"),
        F.first("expiry_date").alias("expiry_date"),
    )
    value = F.col("stock_quantity").cast("double") * F.col("unit_price")
    expired = F.col("expiry_date") < rules._date(as_of)
    return lines.groupBy("branch").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("stock_quantity").cast("long")).alias("units"),
        F.sum(value).alias("stock_value"),
        F.coalesce(F.sum(F.when(expired, value)), F.lit(0.0)).alias("expired_value"),
    )


def expiring_stock_by_branch(medicines: DataFrame, as_of=rules.INVENTORY_AS_OF, days: int = 90) -> DataFrame:
    """Per branch: distinct stock lines expiring after ``as_of`` and within ``days`` of it,
    their units and their value (quantity x unit price where both are known)."""
    start = rules._date(as_of)
    window = (F.col("expiry_date") >= start) & (F.col("expiry_date") < F.date_add(start, days))
    lines = medicines.where(window).groupBy("medicine_id").agg(
        F.first("branch").alias("branch"),
        F.first("stock_quantity").alias("stock_quantity"),
        F.first("unit_price").alias("unit_price"),
    )
    return lines.groupBy("branch").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("stock_quantity").cast("long")).alias("units"),
        F.sum(F.col("stock_quantity").cast("double") * F.col("unit_price")).alias("value"),
    )


def branch_name_variants(medicines: DataFrame) -> DataFrame:
    """Branch spellings that differ only in case or outer spaces.

    One row per stored branch value whose canonical form (trimmed, lower-cased) has more
    than one spelling: canonical, branch as stored, and its rows.
    """
    per_value = medicines.where(F.col("branch").isNotNull()).groupBy("branch").agg(
        F.count(F.lit(1)).alias("rows")
    )
    keyed = per_value.withColumn("canonical", F.lower(F.trim("branch")))
    spellings = keyed.groupBy("canonical").agg(F.count(F.lit(1)).alias("_spellings"))
    return (
        keyed.join(spellings.where(F.col("_spellings") > 1), "canonical")
        .select("canonical", "branch", "rows")
    )


def stock_transfer_plan(
    medicines: DataFrame, as_of=rules.INVENTORY_AS_OF, threshold: int = rules.STOCK_THRESHOLD
) -> DataFrame:
    """Units of each medicine that branches above ``threshold`` send to branches below it.

    Spare and lacking units of a medicine are each numbered through the branches in name order,
    and unit i goes to unit i. Expired stock and rows without a medicine, branch or quantity are
    left out.

    A branch takes up a range of numbers. The ends of all ranges cut them into stretches with one
    sender and one receiver each, which one pass over the sorted ends finds: branches are never
    paired, and a medicine has at most one row per branch.
    """
    known = (
        F.col("medicine_name").isNotNull()
        & F.col("branch").isNotNull()
        & F.col("stock_quantity").isNotNull()
        & ~F.coalesce(F.col("expiry_date") < rules._date(as_of), F.lit(False))
    )
    surplus = (
        medicines.where(known)
        .dropDuplicates(["medicine_id"])
        .groupBy("medicine_name", F.lower(F.trim("branch")).alias("branch"))
        .agg((F.sum(F.col("stock_quantity").cast("long")) - threshold).alias("surplus"))
        .where(F.col("surplus") != 0)
    )
    in_name_order = Window.partitionBy("medicine_name", F.col("surplus") > 0).orderBy("branch")
    ends = (
        surplus.withColumn("end", F.sum(F.abs("surplus")).over(in_name_order))
        .groupBy("medicine_name", "end")
        .agg(
            F.max(F.when(F.col("surplus") > 0, F.col("branch"))).alias("from_branch"),
            F.max(F.when(F.col("surplus") < 0, F.col("branch"))).alias("to_branch"),
        )
    )
    from_last = Window.partitionBy("medicine_name").orderBy(F.col("end").desc())
    so_far = from_last.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ends.select(
        "medicine_name",
        F.last("from_branch", ignorenulls=True).over(so_far).alias("from_branch"),
        F.last("to_branch", ignorenulls=True).over(so_far).alias("to_branch"),
        (F.col("end") - F.lead("end", 1, 0).over(from_last)).alias("units"),
    ).where(F.col("from_branch").isNotNull() & F.col("to_branch").isNotNull())
