"""Read a relational table over JDBC in parallel slices of a numeric key.

Spark splits ``[lower, upper)`` into ``slices`` ranges, one task each; the first slice also
takes keys below ``lower`` and null keys, the last also takes keys at or above ``upper``, so
bounds only divide the work and never filter rows. Rows go from the database straight to the
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_extract(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    slices: int,
    properties: dict | None = None,
) -> DataFrame:
    """The whole table ``table`` as a DataFrame read in ``slices`` parallel key ranges."""
    return spark.read.jdbc(
        url=url,
        table=table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=slices,
        properties=properties or {},
    )
