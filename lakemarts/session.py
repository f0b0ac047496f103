"""Session settings and shared working folders.

The library never sets the master or starts a session; the caller owns it. Jobs that write
intermediate or result data without an explicit path put it under the shared folder named by
``spark.checkpoint.dir``, which on a cluster must be storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts from real sizes and splits skewed join partitions; streaming state (one
# entry per post or claim id) lives in RocksDB on local disk instead of the JVM heap. The
# state store setting applies to streaming queries started with a new checkpoint.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Also split a hot key where that costs another shuffle, as for a hot applicant in the loan joins.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # A few large files are still read in enough pieces for post scoring to use many cores.
    "spark.sql.files.minPartitionNum": "64",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_SQL_CONF` to ``spark`` and return it."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and working data.

    Read from the session (``SparkContext.getCheckpointDir`` or ``spark.checkpoint.dir``).
    Only a local-mode session without one gets a fresh folder of its own; on a cluster an
    unset checkpoint folder is an error, because a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="lakemarts-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`shared_dir` for one run of job ``name``."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/lakemarts/{name}-{uuid.uuid4().hex[:12]}"


def join_path(*parts: str) -> str:
    """Join path segments with ``/`` (works for URIs as well as local paths)."""
    head, *rest = parts
    out = head.rstrip("/")
    for part in rest:
        out = f"{out}/{part.strip('/')}"
    return out


__all__ = [
    "RECOMMENDED_SQL_CONF",
    "tune",
    "shared_dir",
    "work_dir",
    "join_path",
    "run_concurrently",
    "materialize",
]


def run_concurrently(tasks, max_workers: int = 8) -> list:
    """Run independent Spark actions from a few driver threads and return their results.

    Spark schedules jobs submitted from different threads side by side, so several small
    per-table jobs share the cluster instead of running one after another. The first
    failure is raised once every task has finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        results, errors = [], []
        for f in futures:
            try:
                results.append(f.result())
            except Exception as exc:
                errors.append(exc)
                results.append(None)
    if errors:
        raise errors[0]
    return results


def materialize(df):
    """Reliably checkpoint ``df`` into the shared checkpoint folder, computing it once.

    A reliable checkpoint of an uncached plan evaluates the plan twice (once to count, once
    to write the files), so the rows are cached for the write and released afterwards. The
    result reads from the checkpoint files, with the lineage cut.
    """
    shared_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
