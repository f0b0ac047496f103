"""Copies of person records in which tokens stand for the names."""

from __future__ import annotations

import hmac
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.session import join_path, run_concurrently

# Table -> its record id and the column with a person's name.
PERSON_COLUMNS = {
    "hospital_bills": ("bill_id", "patient_name"),
    "loan_applicants": ("applicant_id", "applicant_name"),
    "social_posts": ("post_id", "user_name"),
}


def person_token(name: str, table: str, key: bytes) -> Column:
    """A token for the name in column ``name``: its HMAC-SHA-256 under a key of the table's own.

    Case, outer spaces and repeated inner spaces make no difference; null stays null. The same
    name has unrelated tokens in different tables.

    The digest is made in Python, one Arrow batch at a time. With Spark's own functions, the
    key would be a literal of the query, which plans and event logs show.
    """
    own_key = hmac.digest(key, table.encode(), "sha256")

    @F.pandas_udf("string")
    def token(names: pd.Series) -> pd.Series:
        return names.map(lambda n: hmac.digest(own_key, n.encode(), "sha256").hex(), na_action="ignore")

    return token(F.regexp_replace(F.trim(F.lower(name)), " +", " "))


def pseudonymised_copy(spark: SparkSession, tables: dict[str, DataFrame], key: bytes, out_dir: str) -> DataFrame:
    """Copy ``tables`` to ``<out_dir>/<table>`` with a token in place of each person's name.

    All rows and other columns stay as they are. Returns ``(table_name, record_id,
    person_token)`` per copied row. Keep ``key`` secret: who has it can test names.
    """
    if not key:
        raise ValueError("an empty key protects no name")

    def copy(table: str) -> DataFrame:
        record_id, name = PERSON_COLUMNS[table]
        path = join_path(out_dir, table)
        tables[table].withColumn(name, person_token(name, table, key)).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).select(
            F.lit(table).alias("table_name"), F.col(record_id).alias("record_id"), F.col(name).alias("person_token")
        )

    copies = run_concurrently([lambda t=t: copy(t) for t in tables])
    return reduce(DataFrame.unionByName, copies)
