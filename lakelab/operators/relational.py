"""Grouping, ranking and binning operators.

All of them are written so that a hot group (one key holding a large share of
the rows) never has to sit in a single task: aggregates combine map-side
before the shuffle, top-per-group rows are limited in every task before they
are exchanged, and positions are computed
inside bounded chunks plus prefix counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelab.session import checkpoint_root


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a NULL key matches a NULL key (a NULL key is a group).

    The right side's key columns are dropped. Spark picks the strategy; with
    adaptive execution a small aggregated side becomes a broadcast join at run
    time, and a skewed key is split by the skew-join handling.
    """
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    r = right.select([F.col(k).alias(f"__r_{k}") for k in keys] +
                     [F.col(c) for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"__r_{k}"])
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def top_rows_per_group(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals its group's maximum; ties all kept.

    NULL values never match; a NULL key forms its own group. Spark applies the
    rank limit before the shuffle, so each task sends only its own top rows.
    """
    best = Window.partitionBy(*by).orderBy(F.col(value).desc())
    return df.where(F.col(value).isNotNull()).withColumn("__place", F.rank().over(best)).where(
        F.col("__place") == 1).drop("__place")


def ordered_index(df: DataFrame, order: Sequence[Column], chunks: Sequence[tuple[str, Column, bool]],
                  by: Sequence[str] = (), name: str = "seq") -> DataFrame:
    """Zero-based position of each row within ``by`` when ordered by ``order``.

    ``chunks`` are (name, expression, ascending) triples whose values are
    monotone in the ordering (for example the day of a timestamp, or the
    value itself for a descending sort). Rows are numbered inside each
    (by, chunk) with a window, and each chunk's offset is the running count of
    the earlier chunks, so no task ever holds a whole group.
    """
    by = list(by)
    chunk_names = [c[0] for c in chunks]
    with_chunks = df.withColumns({n: e for n, e, _ in chunks})
    local = with_chunks.withColumn(
        "__local", F.row_number().over(Window.partitionBy(*by, *chunk_names).orderBy(*order)) - 1)
    # Counted from the windowed rows, so both branches share one shuffle of the input.
    counts = local.groupBy(*by, *chunk_names).agg(F.count(F.lit(1)).alias("__n"))
    chunk_order = [F.col(n).asc_nulls_first() if asc else F.col(n).desc_nulls_last() for n, _, asc in chunks]
    w = Window.partitionBy(*by).orderBy(*chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    out = join_on_keys(local, offsets, by + chunk_names)
    return out.withColumn(name, (F.col("__local") + F.col("__off")).cast("long")).drop(
        "__local", "__off", *chunk_names)


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins spanning the smallest to the largest value.

    Bin i covers [lo + i*w, lo + (i+1)*w); the maximum lands in the last bin.
    Every bin is present (empty ones count 0). When all values are equal the
    result is one row, bin 0, holding every row. NULL and NaN values are
    ignored. The range is one small aggregate read back as two numbers; the
    counting is a partial/final aggregate over the bins.
    """
    spark = df.sparkSession
    vals = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    schema = "bin int, bin_low double, bin_high double, count long"
    if lo is None:
        return spark.createDataFrame([], schema)
    w = (hi - lo) / bins
    if w > 0:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")
        n_bins = bins
    else:
        b = F.lit(0)
        n_bins = 1
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_low"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w) if w > 0 else F.lit(hi)).cast("double").alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def shared_histogram(df: DataFrame, by: Sequence[str], value: str, bins: int, cohorts: dict[str, Column]) -> DataFrame:
    """Histograms of several cohorts over the same equal-width bins, for every ``by`` group at once.

    ``value`` is an integer column and ``cohorts`` maps the name of a count column to the
    condition of its rows. The bins of a group span its smallest to its largest value, all
    cohorts together; every bin is present. Places are computed in whole numbers, so no value
    moves across an edge, and the largest value lies in the last bin. A group with one
    distinct value has one bin, 0. NULL values are left out.
    """
    x = F.col(value).cast("decimal(19,0)")
    clean = df.where(x.isNotNull())
    span = clean.groupBy(*by).agg(F.min(x).alias("__lo"), F.max(x).alias("__hi"))
    place = F.expr(f"({bins} * (CAST(`{value}` AS DECIMAL(19,0)) - __lo)) div nullif(__hi - __lo, 0)")
    place = F.least(F.coalesce(place, F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = join_on_keys(clean, span, by).groupBy(*by, place.alias("bin")).agg(
        *[F.count_if(condition).alias(name) for name, condition in cohorts.items()])
    last = F.when(F.col("__hi") > F.col("__lo"), bins - 1).otherwise(0)
    grid = span.withColumn("bin", F.explode(F.sequence(F.lit(0), last)))
    low, high = (F.col(c).cast("double") for c in ("__lo", "__hi"))
    return join_on_keys(grid, counts, [*by, "bin"], "left").select(
        *by, "bin", (low + F.col("bin") * (high - low) / bins).alias("bin_low"),
        (low + (F.col("bin") + 1) * (high - low) / bins).alias("bin_high"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in cohorts])


def pearson_r(x: str, y: str) -> Column:
    """Pearson correlation as an aggregate; NULL when either variable is constant or n < 2."""
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.when((sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))


def describe(value: str, prefix: str) -> list[Column]:
    """Mean, sample standard deviation, minimum and maximum of ``value`` as aggregate columns."""
    v = F.col(value)
    return [
        F.avg(v).alias(f"mean_{prefix}"),
        F.stddev_samp(v).alias(f"std_{prefix}"),
        F.min(v).alias(f"min_{prefix}"),
        F.max(v).alias(f"max_{prefix}"),
    ]


def running_sum_before(df: DataFrame, by: Sequence[str], order: str, value: str, out: str,
                       partitions: int | None = None) -> DataFrame:
    """Sum of ``value`` over the rows of the same ``by`` group that come strictly before each row by ``order``.

    ``order`` must be unique within a group (for example a distinct value
    after aggregation). The rows are range-partitioned on (by, order) and
    written once to the checkpoint folder, so partition numbers are fixed;
    each partition then sums locally, and the partitions' totals, a table of
    at most (partitions x groups) rows, give every partition its offset. No
    task holds more than one range partition of a group.
    """
    by = list(by)
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(b) for b in by], F.col(order)) \
        .withColumn("__part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("__part", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    totals = ranged.groupBy("__part", *by).agg(F.sum(value).alias("__t"))
    before = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__t").over(before), F.lit(0))).drop("__t")
    joined = join_on_keys(local, offsets, ["__part"] + by)
    return joined.withColumn(out, F.col("__local") + F.col("__off")).drop("__part", "__local", "__off")
