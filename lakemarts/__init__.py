"""lakemarts: batch analytics over a four-domain data lake, built on Spark DataFrames.

The library snapshots relational source tables into a raw zone, labels pharmacy stock,
hospital bills, loans and social posts with fixed business rules, publishes the results as
catalog tables, and generates reproducible synthetic records. Every operator is a
``DataFrame -> DataFrame`` function; every job in :mod:`lakemarts.plans` takes a
``SparkSession`` and the folder holding the source tables.
"""

__version__ = "0.1.0"
