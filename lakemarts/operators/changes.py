"""What differs between two copies of a table.

Both copies are first cut into parts of which only digests are compared. Most parts of a daily
snapshot or of a freshly published table are equal, and their rows aren't looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.functions.digests import row_digest, rows_digest
from lakemarts.operators.records import union_all
from lakemarts.session import materialize, run_concurrently

# Parts that a table is cut into, which bounds what is collected about them.
PARTS = 4_096

INSERTED, DELETED, CHANGED = "INSERTED", "DELETED", "CHANGED"


def _unequal_parts(left: DataFrame, right: DataFrame, part: Column) -> DataFrame:
    """``_part`` numbers whose rows differ; both sides carry row digests."""
    digests = [
        side.groupBy(part.alias("_part")).agg(*rows_digest()).withColumn("_side", F.lit(n)) for n, side in enumerate((left, right))
    ]
    both = digests[0].unionByName(digests[1])
    sums = [c for c in both.columns if c not in ("_part", "_side")]
    same = both.groupBy("_part", *sums).agg(F.count(F.lit(1)).alias("_sides"))
    return same.where("_sides = 1").select("_part").distinct()


def changed_records(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``(record_id, change, changed_columns)`` for every record that differs.

    A record is the set of distinct rows with one value of the whole-number ``key``; null is a
    value, too. ``changed_columns`` names, in table order, the columns whose distinct values
    differ; it is null for inserted and deleted records, and empty where only the combinations
    of values changed.

    The ids are cut into PARTS ranges of equal width, and only ranges with different digests are
    compared. Since changes tend to lie near each other, whole files are skipped by their ids.
    """
    columns = before.columns
    after = after.select(*columns)
    ends = before.select(key).union(after.select(key)).agg(F.min(key), F.max(key)).first()
    low, high = ends[0] or 0, ends[1] or 0
    width = (high - low) // PARTS + 1
    part = F.coalesce(F.floor((F.col(key) - low) / width).cast("int"), F.lit(-1))
    sides = [df.select(key, *row_digest(columns)) for df in (before, after)]
    unequal = [r[0] for r in _unequal_parts(*sides, part).collect()]
    ranges = before.sparkSession.createDataFrame([(p,) for p in unequal], "_part int")
    first, last = min(unequal, default=0), max(unequal, default=-2)
    near = F.col(key).between(low + first * width, low + (last + 1) * width - 1) | (F.col(key).isNull() if first < 0 else F.lit(False))

    def marked(df: DataFrame, is_before: bool) -> DataFrame:
        some = df.where(near).withColumn("_part", part).join(F.broadcast(ranges), "_part", "left_semi")
        return some.select(*columns, F.lit(is_before).alias("_before"), F.lit(not is_before).alias("_after"))

    sides = [F.max("_before").alias("_before"), F.max("_after").alias("_after")]
    rows = materialize(marked(before, True).unionByName(marked(after, False)).groupBy(*columns).agg(*sides))
    records = rows.groupBy(key).agg(*sides, F.max(F.col("_before") != F.col("_after")).alias("_differs")).where("_differs")
    records = materialize(records.select(F.col(key).alias("record_id"), "_before", "_after"))

    both = records.where("_before and _after").select("record_id")
    kinds = dict(rows.dtypes)
    # Minus zero equals zero, but is written differently.
    text = lambda c: (F.col(c) + F.lit(0.0) if kinds[c] in ("double", "float") else F.col(c)).cast("string")
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), text(c).alias("value")) for i, c in enumerate(columns)]))
    values = rows.join(both, rows[key].eqNullSafe(both["record_id"])).select("record_id", "_before", "_after", cells.alias("cell"))
    differing = values.groupBy("record_id", "cell").agg(*sides).where("_before != _after")
    names = F.array(*map(F.lit, columns))
    listed = F.transform(F.array_sort(F.collect_set("cell.at")), lambda i: F.element_at(names, i + 1))
    differing = differing.groupBy(F.col("record_id").alias("_id")).agg(listed.alias("changed_columns"))
    change = F.when(~F.col("_before"), INSERTED).when(~F.col("_after"), DELETED).otherwise(CHANGED)
    none = F.when(F.col("_before") & F.col("_after"), F.array().cast("array<string>"))
    return records.join(differing, records["record_id"].eqNullSafe(differing["_id"]), "left").select(
        "record_id", change.alias("change"), F.coalesce("changed_columns", none).alias("changed_columns")
    )


def snapshot_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """:func:`changed_records` of every table, by its first column, with ``table_name``."""

    def one(name: str) -> DataFrame:
        found = changed_records(before[name], after[name], before[name].columns[0])
        return found.select(F.lit(name).alias("table_name"), F.col("record_id").cast("long").alias("record_id"), "change", "changed_columns")

    return union_all(run_concurrently([lambda n=n: one(n) for n in before]))


def reconcile(expected: DataFrame, found: DataFrame) -> DataFrame:
    """One row: ``expected_rows``, ``found_rows``, ``missing_rows``, ``surplus_rows`` and ``matches``.

    Both tables are multisets: a row expected three times and found once is missing twice. Each
    row is reduced to a digest once; only parts whose digests differ are shuffled.
    """
    columns = expected.columns
    if sorted(columns) != sorted(found.columns):
        raise ValueError(f"columns differ: {columns} expected, {found.columns} found")
    left, right = (materialize(df.select(*columns).select(*row_digest(columns))) for df in (expected, found))
    part = F.pmod("_h1", F.lit(PARTS)).cast("int")
    unequal = materialize(_unequal_parts(left, right, part))
    signed = left.withColumn("_n", F.lit(1)).unionByName(right.withColumn("_n", F.lit(-1)))
    rest = signed.withColumn("_part", part).join(F.broadcast(unequal), "_part", "left_semi")
    over = rest.groupBy("_h1", "_h2").agg(F.sum("_n").alias("_n"))

    def figure(rows: DataFrame, name: str, amount: Column) -> DataFrame:
        return rows.agg(F.coalesce(F.sum(amount), F.lit(0)).alias("amount")).select(F.lit(name).alias("name"), "amount")

    figures = union_all(
        [
            figure(left, "expected_rows", F.lit(1)),
            figure(right, "found_rows", F.lit(1)),
            figure(over, "missing_rows", F.greatest("_n", F.lit(0))),
            figure(over, "surplus_rows", F.greatest(-F.col("_n"), F.lit(0))),
        ]
    )
    names = ["expected_rows", "found_rows", "missing_rows", "surplus_rows"]
    total = figures.agg(*[F.sum(F.when(F.col("name") == n, F.col("amount"))).alias(n) for n in names])
    return total.withColumn("matches", (F.col("missing_rows") == 0) & (F.col("surplus_rows") == 0))
