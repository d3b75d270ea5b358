"""File scans and sinks for the text formats the jobs exchange.

Readers always take a declared schema (inference is an extra pass over the
data and lets odd values change column types); writers always overwrite and
let Spark write one file per partition, in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelab.session import prepare


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines (plain or gzip, by file extension) with a declared schema."""
    prepare(spark)
    return spark.read.schema(schema).json(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False,
             sep: str = ",", quoted: bool = True) -> DataFrame:
    """Delimited text with a declared schema; with or without a header row.

    Without ``quoted``, quotes and backslashes are ordinary characters.
    """
    prepare(spark)
    reader = spark.read.schema(schema).option("header", header).option("sep", sep).option("mode", "PERMISSIVE")
    if not quoted:
        reader = reader.option("quote", "").option("escape", "\u0000")
    return reader.csv(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``; only a line feed ends a line, a carriage return stays."""
    prepare(spark)
    return spark.read.option("lineSep", "\n").text(path)


def with_source_file(df: DataFrame, name: str = "file_name") -> DataFrame:
    """Tag each row with the path of the file it was read from."""
    return df.withColumn(name, F.col("_metadata.file_path"))


def write_csv(df: DataFrame, path: str, header: bool = True, compression: str | None = None) -> None:
    w = df.write.mode("overwrite").option("header", header)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def write_json(df: DataFrame, path: str, compression: str | None = None) -> None:
    w = df.write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    w.json(path)


def write_sorted(df: DataFrame, keys: Sequence[Column | str], path: str, fmt: str = "csv",
                 files: int | None = None, **options) -> None:
    """Write ``df`` globally sorted by ``keys``: part files in key order, rows sorted inside.

    ``files`` caps the number of output files: the rows are range-partitioned
    into that many partitions (a sampled, parallel sort) rather than funnelled
    through one task.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if files:
        out = df.repartitionByRange(files, *cols).sortWithinPartitions(*cols)
    else:
        out = df.orderBy(*cols)
    w = out.write.mode("overwrite")
    for k, v in options.items():
        w = w.option(k, v)
    w.format(fmt).save(path)
