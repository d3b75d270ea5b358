"""Model building blocks on MLlib: splits, scalers, classifiers, k-nearest neighbours, PCA, k-means.

Fitting happens in MLlib's distributed estimators; only model parameters
(a handful of numbers per feature or class) reach the driver. Features are
plain double columns; ``assemble`` turns them into the vector MLlib wants.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, NaiveBayes,
                                       OneVsRest, RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, PCA, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelab.session import checkpoint_root, ship_library

SPLIT_SEED = 42
VALID_FRACTION = 0.25
_SPLIT_BUCKETS = 1_000_000
# One-vs-rest fits this many binary models at the same time (each is itself distributed).
OVR_PARALLELISM = 8


def seeded_split(df: DataFrame, key: str, seed: int = SPLIT_SEED, valid_fraction: float = VALID_FRACTION,
                 out: str = "split") -> DataFrame:
    """'train' or 'valid' from a hash of (seed, key): the same on every run, partitioning and scale."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_SPLIT_BUCKETS))
    return df.withColumn(out, F.when(h < F.lit(int(valid_fraction * _SPLIT_BUCKETS)), F.lit("valid"))
                         .otherwise(F.lit("train")))


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def standard_scale(fit_on: DataFrame, apply_to: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - mean) / population deviation, with statistics from ``fit_on``; a constant column becomes 0.

    The statistics are two numbers per column, computed by one aggregate.
    """
    stats = fit_on.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                       *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    scaled = {}
    for i, c in enumerate(cols):
        m, s = stats[f"m{i}"] or 0.0, stats[f"s{i}"]
        scaled[c] = (F.col(c) - F.lit(m)) / F.lit(s if s and s > 0 else 1.0)
    return apply_to.withColumns(scaled)


def minmax_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min) over ``df``; a constant column becomes 0."""
    stats = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                   *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    scaled = {}
    for i, c in enumerate(cols):
        lo, hi = stats[f"lo{i}"], stats[f"hi{i}"]
        if lo is not None and hi > lo:
            scaled[c] = (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
        else:
            scaled[c] = F.lit(0.0)
    return df.withColumns(scaled)


def assemble(cols: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol=out)


def _classifier(name: str, seed: int):
    if name == "bayes":
        return NaiveBayes(modelType="gaussian")
    if name.startswith("forest"):
        depth, leaf = {"forest3": (3, 10), "forest5": (5, 20)}[name]
        return RandomForestClassifier(numTrees=100, maxDepth=depth, minInstancesPerNode=leaf, seed=seed)
    if name == "tree":
        return DecisionTreeClassifier(maxDepth=15, seed=seed)
    if name == "boosted":
        return OneVsRest(classifier=GBTClassifier(maxIter=10, maxDepth=2, minWeightFractionPerNode=0.1, seed=seed),
                         parallelism=OVR_PARALLELISM)
    raise ValueError(name)


def fit_classifier(train: DataFrame, features: Sequence[str], label: str, model: str, seed: int = SPLIT_SEED):
    """A pipeline that indexes the string label, assembles features, fits ``model`` and maps the
    prediction back to the label text (column ``predicted``).

    Models: 'bayes' (Gaussian naive Bayes), 'forest3' (100 trees, depth 3,
    leaves of 10+), 'forest5' (100 trees, depth 5, leaves of 20+), 'tree'
    (depth 15), 'boosted' (one-vs-rest boosted trees, 10 rounds of depth 2,
    leaves of at least 10% of rows) and 'svm' (one-vs-rest linear SVM with C = 1).
    """
    if model == "svm":
        return fit_linear_svm(train, features, label)
    indexer = StringIndexer(inputCol=label, outputCol="__label_idx", stringOrderType="alphabetAsc")
    clf = _classifier(model, seed)
    clf.setFeaturesCol("__features").setLabelCol("__label_idx").setPredictionCol("__prediction")
    if not isinstance(clf, OneVsRest):
        if hasattr(clf, "setRawPredictionCol"):
            clf.setRawPredictionCol("__raw")
        if hasattr(clf, "setProbabilityCol"):
            clf.setProbabilityCol("__prob")
    pipe = Pipeline(stages=[indexer, assemble(features, "__features"), clf])
    fitted = pipe.fit(train)
    labels = fitted.stages[0].labels
    back = IndexToString(inputCol="__prediction", outputCol="predicted", labels=labels)
    return _Predictor(fitted, back)


class _Predictor:
    def __init__(self, fitted, back):
        self.fitted = fitted
        self.back = back

    def predict(self, df: DataFrame) -> DataFrame:
        out = self.back.transform(self.fitted.transform(df.drop("__label_idx")))
        return out.drop("__features", "__label_idx", "__prediction", "__raw", "__prob", "rawPrediction")


class _LinearMachines:
    """One hyperplane for each label; a row gets the label whose hyperplane it lies farthest above."""

    def __init__(self, labels: list[str], features: Sequence[str], weights: np.ndarray):
        self.labels, self.features, self.weights = labels, list(features), weights

    def predict(self, df: DataFrame) -> DataFrame:
        names, weights = np.array(self.labels, object), self.weights

        @F.pandas_udf("string")
        def label_of(x: pd.Series) -> pd.Series:
            rows = np.stack(x.to_numpy()) if len(x) else np.zeros((0, weights.shape[1] - 1))
            return pd.Series(names[(rows @ weights[:, :-1].T + weights[:, -1]).argmax(axis=1)], dtype=object)

        return df.withColumn("predicted", label_of(F.array(*[F.col(c).cast("double") for c in self.features])))


def fit_linear_svm(train: DataFrame, features: Sequence[str], label: str, c: float = 1.0) -> _LinearMachines:
    """Linear support-vector machines of every label against all others, fitted together.

    Each minimises half its squared weights plus ``c`` times its hinge losses (the intercept is
    free). The hinge's corner is rounded, first widely and then ever less, so that a few Newton steps
    suffice; one pass over the rows serves the machines of all labels. Only sums over
    rows, of a size that features and labels fix, reach the driver.
    """
    ship_library(train.sparkSession)
    train = train.where(F.col(label).isNotNull())
    labels = sorted(r[0] for r in train.select(label).distinct().collect())
    if not labels:
        raise ValueError("there are no labelled rows to learn from")
    width, classes = len(features) + 1, np.arange(len(labels))
    code = F.array_position(F.array(*map(F.lit, labels)), F.col(label)) - 1

    def matrices(batches):
        for batch in batches:
            y, *x = (column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns)
            yield pa.RecordBatch.from_arrays([pa.array([np.column_stack([*x, np.ones(len(y)), y]).tobytes()])], ["rows"])

    parts = train.sparkSession.sparkContext.defaultParallelism
    blocks = train.select(code.alias("__y"), *[F.col(f).cast("double") for f in features]).repartition(parts).mapInArrow(
        matrices, "rows binary").rdd.map(lambda r: np.frombuffer(r.rows).reshape(-1, width + 1)).cache()

    def summed(work):
        return blocks.map(lambda b: work(b[:, :-1], np.where(b[:, -1:] == classes, 1.0, -1.0))).reduce(
            lambda one, other: tuple(a + b for a, b in zip(one, other)))

    free = np.append(np.ones(width - 1), 0.0)  # the intercept costs nothing
    weights = np.zeros((len(labels), width))
    scales = np.append(0.0, 2.0 ** np.arange(1, -12, -1))
    for corner in (2.0, 0.6, 0.2, 0.06, 0.02):
        for _ in range(12):
            def slopes(x, sign, weights=weights, corner=corner):
                short = 1 - sign * (x @ weights.T)
                push = np.clip((short + corner) / (2 * corner), 0, 1)
                bent = np.abs(short) < corner
                return -(push * sign).T @ x, np.stack([x[b].T @ x[b] for b in bent.T]) / (2 * corner)

            gradient, curve = summed(slopes)
            curve = c * curve + np.eye(width)
            move = -np.linalg.solve(curve, (c * gradient + free * weights)[:, :, None])[:, :, 0]

            def losses(x, sign, weights=weights, move=move, corner=corner):
                short, gain = 1 - sign * (x @ weights.T), sign * (x @ move.T)
                tried = (short - s * gain for s in scales)
                return (np.stack([np.where(t >= corner, t, np.maximum(t + corner, 0) ** 2 / (4 * corner)).sum(axis=0)
                                  for t in tried]),)

            cost = c * summed(losses)[0] + [(free * (weights + s * move) ** 2).sum(axis=1) / 2 for s in scales]
            best = cost.argmin(axis=0)
            weights = weights + scales[best][:, None] * move
            if (cost[0] - cost.min(axis=0) <= 1e-3 * cost[0]).all():
                break
    blocks.unpersist()
    return _LinearMachines(labels, features, weights)


def accuracy(pred: DataFrame, label: str, predicted: str = "predicted") -> DataFrame:
    """Rows and share of rows whose prediction equals the label."""
    return pred.agg(F.count(F.lit(1)).alias("n_valid"),
                    F.avg((F.col(label) == F.col(predicted)).cast("double")).alias("accuracy"))


def _nearest(q: np.ndarray, t: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of ``q``, row of ``t``, distance) of the k nearest rows of ``t``; ties go to the earlier row of ``t``.

    A matrix product gives all distances up to rounding; those that may be among the k least
    are then computed from differences, so equal distances stay equal.
    """
    k = min(k, len(t))
    squares = (t * t).sum(1)
    groups = len(t) // max(1, len(t) // (16 * k))  # at least 16 k groups of rows, or one row in each
    size = len(t) // groups
    found = []
    for at in range(0, len(q), 256):
        part = q[at:at + 256]
        own = (part * part).sum(1)
        d2 = own[:, None] + squares - 2 * part @ t.T
        # k groups hold a row at most this far away, so the k nearest rows are no farther
        least = d2[:, :groups * size].reshape(len(part), size, groups).min(axis=1)
        bound = np.partition(least, k - 1, axis=1)[:, k - 1] + 1e-12 * (own + squares.max())
        rows, cols = np.nonzero(d2 <= bound[:, None])
        d = np.sqrt(sum((part[rows, i] - t[cols, i]) ** 2 for i in range(t.shape[1])))
        order = np.lexsort((cols, d, rows))
        first = np.searchsorted(rows, np.arange(len(part)))
        order = order[np.arange(len(rows)) - first[rows] < k]
        found.append((rows[order] + at, cols[order], d[order]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _few_copies(train: DataFrame, features: Sequence[str], label: str, k: int, key: str) -> DataFrame:
    """(__tk, __label, __f) of training rows; of rows alike in features and label only the k smallest keys can matter."""
    tr = train.select(F.col(key).alias("__tk"), F.col(label).alias("__label"),
                      F.array(*[F.col(c).cast("double") for c in features]).alias("__f"))
    rank = F.row_number().over(Window.partitionBy("__f", "__label").orderBy("__tk"))
    return tr.withColumn("__rn", rank).where(F.col("__rn") <= k).drop("__rn")


def knn_predict(train: DataFrame, test: DataFrame, features: Sequence[str], label: str, k: int,
                train_key: str, test_key: str, block_rows: int = 4096) -> DataFrame:
    """Exact k-nearest-neighbour majority vote (Euclidean), as (test_key, predicted).

    Test rows are cut into blocks of about ``block_rows``, training rows into blocks of eight
    times as many; each (test block, training block) pair meets in one task, which keeps only the
    k nearest candidates per test row, and a second pass keeps the overall k
    nearest of those. No task holds more than two blocks and no pair of rows
    is ever materialised. Distance ties go to the smaller training key; a
    tied vote goes to the smallest label.
    """
    ship_library(train.sparkSession)
    checkpoint_root(train.sparkSession)
    return _blocked_vote(_few_copies(train, features, label, k, train_key).checkpoint(), test.select(
        F.col(test_key).alias("__qk"), F.array(*[F.col(c).cast("double") for c in features]).alias("__f")),
        len(features), k, block_rows).withColumnRenamed("__qk", test_key)


def _blocked_vote(tr: DataFrame, te: DataFrame, width: int, k: int, block_rows: int) -> DataFrame:
    """(__qk, predicted) from training rows (__tk, __label, __f) and test rows (__qk, __f)."""
    tb = max(1, math.ceil(tr.count() / (8 * block_rows)))
    qb = max(1, math.ceil(te.count() / block_rows))
    schema = T.StructType([T.StructField("__qk", te.schema["__qk"].dataType),
                           T.StructField("__tk", tr.schema["__tk"].dataType),
                           T.StructField("__label", T.StringType()), T.StructField("__d", T.DoubleType())])
    tr = tr.withColumn("__tb", F.pmod(F.xxhash64("__tk"), F.lit(tb))) \
        .withColumn("__qb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(qb - 1).cast("long"))))
    te = te.withColumn("__qb", F.pmod(F.xxhash64("__qk"), F.lit(qb))) \
        .withColumn("__tb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tb - 1).cast("long"))))

    def local_top(q: pa.Table, t: pa.Table) -> pa.Table:
        if not q.num_rows or not t.num_rows:
            return pa.table({"__qk": q["__qk"][:0], "__tk": t["__tk"][:0], "__label": t["__label"][:0],
                             "__d": pa.array([], pa.float64())})
        t = t.sort_by("__tk")
        rows, cols, d = _nearest(_matrix(q["__f"], width), _matrix(t["__f"], width), k)
        return pa.table({"__qk": q["__qk"].take(pa.array(rows)), "__tk": t["__tk"].take(pa.array(cols)),
                         "__label": t["__label"].take(pa.array(cols)), "__d": d})

    cand = te.groupBy("__qb", "__tb").cogroup(tr.groupBy("__qb", "__tb")).applyInArrow(local_top, schema)
    w = Window.partitionBy("__qk").orderBy("__d", "__tk")
    top = cand.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k)
    votes = top.groupBy("__qk", "__label").agg(F.count(F.lit(1)).alias("__votes"))
    return votes.groupBy("__qk").agg(F.min_by("__label", F.struct(-F.col("__votes"), F.col("__label")))
                                     .alias("predicted"))


def pca_2d(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, list[list[float]]]:
    """Projections of the centred columns on the first two principal axes (pc1, pc2).

    MLlib fits the axes from the distributed covariance; each axis is signed so
    that its largest-magnitude loading is positive, and the projections are
    plain column expressions.
    """
    means = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    centred = df.withColumns({f"__c_{i}": F.col(c) - F.lit(means[f"m{i}"] or 0.0) for i, c in enumerate(cols)})
    ccols = [f"__c_{i}" for i in range(len(cols))]
    if df.limit(2).count() < 2:
        # One row (or none) has no spread: every projection is 0.
        return centred.drop(*ccols).withColumns({"pc1": F.lit(0.0), "pc2": F.lit(0.0)}), []
    vec = assemble(ccols, "__v").transform(centred)
    model = PCA(k=2, inputCol="__v", outputCol="__pcs").fit(vec.select("__v"))
    pc = model.pc.toArray()
    axes = []
    for j in range(pc.shape[1]):
        v = pc[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        axes.append([float(x) for x in v])
    out = centred
    for j, name in enumerate(["pc1", "pc2"]):
        out = out.withColumn(name, sum((F.col(c) * F.lit(w) for c, w in zip(ccols, axes[j])), F.lit(0.0)))
    return out.drop(*ccols), axes


def kmeans_clusters(df: DataFrame, cols: Sequence[str], k: int = 9, seed: int = SPLIT_SEED,
                    max_iter: int = 1000) -> DataFrame:
    """k-means assignment (column ``cluster``), run until no centre moves.

    With a tolerance of 0, MLlib stops only when the assignment is stable,
    so every row is at least as close to its own cluster's mean as to any
    other cluster's mean.
    """
    n = df.limit(k).count()
    if n < 2:
        # Fewer than two rows form at most one cluster.
        return df.withColumn("cluster", F.lit(0))
    vec = assemble(cols, "__v").transform(df)
    model = KMeans(k=min(k, n), seed=seed, maxIter=max_iter, tol=0.0, featuresCol="__v",
                   predictionCol="cluster").fit(vec)
    return model.transform(vec).drop("__v").withColumn("cluster", F.col("cluster").cast("int"))


def knn_predict_grid(train: DataFrame, test: DataFrame, features: Sequence[str], label: str, k: int,
                     train_key: str, test_key: str, growth: float = 3.0, few: int = 4096) -> DataFrame:
    """Exact k-nearest-neighbour vote for low-dimensional features (up to three), via a grid.

    Equal test points share one search, and of identical training points with the same label
    only the k smallest keys take part. Space is cut into cubic cells. A cell's task gets the
    test points inside it and all training rows within a reach r of it, and votes at once for every test
    point whose k-th neighbour lies within r, because every other row is farther away. So no
    pair of rows leaves a task. The other points retry with a larger reach, until at most ``few``
    are left, which are compared with blocks of all training rows.
    """
    feats = list(features)
    dims = len(feats)
    if dims > 3:
        raise ValueError("the grid search is meant for at most three features")
    spark = train.sparkSession
    ship_library(spark)
    checkpoint_root(spark)
    tr = _few_copies(train, feats, label, k, train_key).checkpoint()
    te = test.select(F.col(test_key).alias("__key"), F.array(*[F.col(c).cast("double") for c in feats]).alias("__f"))
    points = te.select("__f").distinct().checkpoint()
    box = tr.select("__f").union(points).agg(*[f(F.col("__f")[i]) for i in range(dims) for f in (F.min, F.max)]).first()
    n = tr.count()
    if not n:
        return spark.createDataFrame([], T.StructType([test.schema[test_key],
                                                       T.StructField("predicted", T.StringType())]))
    sides = [box[2 * i + 1] - box[2 * i] for i in range(dims)]
    extent = max(*sides, 1e-9)
    # A cube with this side holds about 2^dims * k training rows, so most test points settle in the first round.
    reach = max(2.0 * (math.prod(max(s, extent * 1e-3) for s in sides) * k / n) ** (1.0 / dims), extent * 1e-6)
    voted = []

    def vote(q: pa.Table, t: pa.Table) -> pa.Table:
        chosen = np.full(q.num_rows, None, object)
        if q.num_rows and t.num_rows:
            t = t.sort_by("__tk")
            names, codes = np.unique(np.array(t["__label"].to_pylist(), str), return_inverse=True)
            rows, cols, d = _nearest(_matrix(q["__f"], dims), _matrix(t["__f"], dims), k)
            near = np.bincount(rows, d <= reach, minlength=q.num_rows) >= min(k, n)
            counts = np.zeros((q.num_rows, len(names)), np.int32)
            np.add.at(counts, (rows, codes[cols]), 1)
            chosen[near] = names[counts.argmax(axis=1)][near]
        return pa.table({"__f": q["__f"], "predicted": pa.array(chosen, pa.string())})

    while points.count() > few:
        side = 4 * reach

        def cell(i: int, shift: float = 0.0):
            return F.floor((F.col("__f")[i] + F.lit(shift)) / F.lit(side)).cast("long")

        names = [f"__c{i}" for i in range(dims)]
        inside = points.withColumns({c: cell(i) for i, c in enumerate(names)})
        around = tr
        for i, c in enumerate(names):
            # a little more than the reach, so that rounding never leaves out a row at its very end
            around = around.withColumn(c, F.explode(F.sequence(cell(i, -1.001 * reach), cell(i, 1.001 * reach))))
        if voted:  # later rounds have few cells left
            around = around.join(inside.select(names).distinct(), names, "left_semi")
        found = inside.groupBy(names).cogroup(around.groupBy(names)).applyInArrow(
            vote, "__f array<double>, predicted string").checkpoint()
        voted.append(found.where("predicted IS NOT NULL"))
        points = found.where("predicted IS NULL").select("__f")
        reach *= growth
    rest = points.withColumn("__qk", F.col("__f"))
    voted.append(_blocked_vote(tr, rest, dims, k, 4096).withColumnRenamed("__qk", "__f"))
    best = voted[0]
    for v in voted[1:]:
        best = best.unionByName(v)
    return te.join(best, "__f").select(F.col("__key").alias(test_key), "predicted")
