"""Loading the Parquet tables the jobs read.

Paths are always arguments: ``base_dir`` is a folder holding one
``<name>.parquet`` per table. Column pruning and filter pushdown reach the
Parquet scan because every job selects and filters declaratively after this
call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from lakelab.session import prepare


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; zone-less timestamps are taken as UTC instants."""
    prepare(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if ntz:
        df = df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})
    return df


def stream_glob(base_dir: str, name: str) -> str:
    """A glob naming one table's file(s), usable as a file-stream source path."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"
