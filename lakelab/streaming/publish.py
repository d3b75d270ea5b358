"""Publishing streaming results as versioned tables.

A job writes its complete current result after each micro-batch into
``<target>/epoch=<batch id>``. Writing the same batch id again overwrites the
same folder, so a batch replayed after a failure publishes the same result,
and a reader always takes the newest epoch whose write committed (the one
with a ``_SUCCESS`` marker).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` (local, HDFS, object store), its Path and the JVM view."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_epochs(spark: SparkSession, target: str, prefix: str = "epoch") -> list[int]:
    """Numbers N of the ``<prefix>=N`` folders under ``target`` whose write committed."""
    fs, root, jvm = hadoop_fs(spark, target)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest(spark: SparkSession, target: str, schema: str | None = None) -> DataFrame | None:
    """The newest committed version of a published table, or None before the first batch."""
    epochs = committed_epochs(spark, target)
    if not epochs:
        return None if schema is None else spark.createDataFrame([], schema)
    return spark.read.parquet(f"{target}/epoch={epochs[-1]}")


def publish(df: DataFrame, target: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{target}/epoch={epoch}")


def merge_by_keys(spark: SparkSession, updates: DataFrame, target: str, epoch: int, keys: Sequence[str]) -> None:
    """Publish the previous version with the rows of every key in ``updates`` replaced.

    Keys are matched null-safely, so a NULL key is a key like any other.
    Replaying the same batch gives the same table.
    """
    previous = [e for e in committed_epochs(spark, target) if e < epoch]
    if previous:
        prev = spark.read.parquet(f"{target}/epoch={previous[-1]}")
        upd_keys = updates.select(*[F.col(k).alias(f"__k_{k}") for k in keys]).distinct()
        cond = F.lit(True)
        for k in keys:
            cond = cond & prev[k].eqNullSafe(upd_keys[f"__k_{k}"])
        kept = prev.join(upd_keys, cond, "left_anti")
        merged = kept.unionByName(updates.select(*prev.columns))
    else:
        merged = updates
    publish(merged, target, epoch)


def run_until_idle(query) -> None:
    """Process every file available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
