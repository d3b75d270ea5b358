"""City climate jobs: classify cities from yearly climate features, project and cluster them.

Each record is one city-year with sixty monthly means (max and min
temperature, precipitation, snowfall, snow depth). Records with a NULL city
are the unlabelled ones to predict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelab.operators import ml
from lakelab.session import checkpoint_root
from lakelab.sources.tables import read_table

ELEMENTS = ["tmax", "tmin", "prcp", "snow", "snwd"]
FEATURES = [f"{e}_{m:02d}" for e in ELEMENTS for m in range(1, 13)]
CLUSTERS = 9
NEIGHBOURS = 20


def _weather(spark, base_dir):
    return read_table(spark, base_dir, "city_weather")


def labelled_rows(records: DataFrame) -> DataFrame:
    return ml.complete_rows(records.where(F.col("city").isNotNull()), FEATURES)


def _split(records: DataFrame):
    rows = ml.seeded_split(labelled_rows(records), "record_id")
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "valid")


def city_classifier(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scaled linear SVM fitted on 75% of labelled rows: (predictions for unlabelled rows, accuracy)."""
    train, valid = _split(records)
    unlabelled = ml.complete_rows(records.where(F.col("city").isNull()), FEATURES)
    model = ml.fit_classifier(ml.standard_scale(train, train, FEATURES), FEATURES, "city", "svm")
    acc = ml.accuracy(model.predict(ml.standard_scale(train, valid, FEATURES)), "city")
    pred = model.predict(ml.standard_scale(train, unlabelled, FEATURES))
    return pred.select("record_id", "year", "predicted"), acc


def city_classifier_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_classifier(_weather(spark, base_dir))[0]


def city_classifier_job(spark: SparkSession, labelled_path: str, unlabelled_path: str, output_dir: str) -> DataFrame:
    """Read labelled and unlabelled CSV, print validation accuracy, write predictions as CSV."""
    reader = spark.read.option("header", True).schema(
        "record_id bigint, city string, year int, " + ", ".join(f"{c} double" for c in FEATURES))
    records = reader.csv(labelled_path).unionByName(reader.csv(unlabelled_path).withColumn("city", F.lit(None)))
    pred, acc = city_classifier(records)
    print(f"validation accuracy: {acc.first()['accuracy']}")
    pred.write.mode("overwrite").option("header", True).csv(output_dir)
    return pred


MODELS = [("bayes", "bayes", False), ("bayes_scaled", "bayes", True), ("knn", "knn", False),
          ("knn_scaled", "knn", True), ("forest", "forest5", False), ("forest_scaled", "forest5", True),
          ("tree_scaled", "tree", True), ("boosted_scaled", "boosted", True), ("svm_scaled", "svm", True)]


def city_model_accuracy(records: DataFrame) -> DataFrame:
    """Validation accuracy of nine classifiers, raw and standard-scaled."""
    train, valid = _split(records)
    # Nine models read the same four frames: write them once to the shared checkpoint folder.
    checkpoint_root(records.sparkSession)
    train, valid = train.checkpoint(), valid.checkpoint()
    strain = ml.standard_scale(train, train, FEATURES).checkpoint()
    svalid = ml.standard_scale(train, valid, FEATURES).checkpoint()
    out = None
    for name, model, scaled in MODELS:
        tr, va = (strain, svalid) if scaled else (train, valid)
        if model == "knn":
            knn = ml.knn_predict(tr, va, FEATURES, "city", NEIGHBOURS, "record_id", "record_id")
            pred = va.select("record_id", "city").join(knn, "record_id", "left")
        else:
            pred = ml.fit_classifier(tr, FEATURES, "city", model).predict(va)
        acc = ml.accuracy(pred, "city").select(F.lit(name).alias("model"), "n_valid", "accuracy")
        out = acc if out is None else out.unionByName(acc)
    return out


def city_model_accuracy_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_model_accuracy(_weather(spark, base_dir))


def scaled_features(records: DataFrame) -> DataFrame:
    """Labelled complete rows with every feature min-max scaled to [0, 1]."""
    return ml.minmax_scale(labelled_rows(records), FEATURES)


def city_weather_pca(records: DataFrame) -> DataFrame:
    """First two principal components of the min-max scaled features."""
    proj, _ = ml.pca_2d(scaled_features(records), FEATURES)
    return proj.select("record_id", "city", "pc1", "pc2")


def city_weather_pca_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_weather_pca(_weather(spark, base_dir))


def city_weather_kmeans(records: DataFrame) -> DataFrame:
    """Nine k-means clusters of the min-max scaled features."""
    return ml.kmeans_clusters(scaled_features(records), FEATURES, CLUSTERS).select("record_id", "city", "cluster")


def city_weather_kmeans_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return city_weather_kmeans(_weather(spark, base_dir)).select("record_id", "cluster")


def cluster_profile(records: DataFrame) -> DataFrame:
    """Rows of each city in each cluster, zero-filled over every (city, cluster)."""
    km = city_weather_kmeans(records)
    counts = km.groupBy("city", "cluster").agg(F.count(F.lit(1)).alias("count"))
    # Every labelled city appears, even one whose rows all lack a feature (it then counts 0 everywhere).
    grid = records.where(F.col("city").isNotNull()).select("city").distinct().select(
        "city", F.explode(F.sequence(F.lit(0), F.lit(CLUSTERS - 1))).alias("cluster"))
    return grid.join(counts, ["city", "cluster"], "left").select(
        "city", "cluster", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def cluster_profile_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return cluster_profile(_weather(spark, base_dir))


def cluster_profile_job(spark: SparkSession, base_dir: str, output_dir: str) -> DataFrame:
    """Write the PCA coordinates with cluster ids for plotting, and return the city x cluster counts."""
    records = _weather(spark, base_dir)
    pcs = city_weather_pca(records)
    km = city_weather_kmeans(records).select("record_id", "cluster")
    pcs.join(km, "record_id").write.mode("overwrite").option("header", True).csv(f"{output_dir}/coordinates")
    return cluster_profile(records)
