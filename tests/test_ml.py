import numpy as np
import pytest
from pyspark.sql import functions as F

from lakelab.functions.colour import lab_to_rgb, rgb_to_lab
from lakelab.operators import ml
from lakelab.plans import climate as CL
from lakelab.plans import colours as CO
from lakelab.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def large():
    return data_dir("sf0.1")


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_lab_features_match_sql(spark, request, scale):
    base = request.getfixturevalue(scale)
    assert_same(CO.colour_lab_features_tables(spark, base), base, CO.COLOUR_LAB_FEATURES_SQL)


def test_lab_known_answer_and_round_trip(spark):
    df = spark.createDataFrame([(255, 0, 0), (10, 200, 30), (0, 0, 0), (255, 255, 255), (3, 4, 5)],
                               "R int, G int, B int")
    l, a, b = rgb_to_lab("R", "G", "B")
    lab = df.select("R", "G", "B", l.alias("L"), a.alias("la"), b.alias("lb"))
    r, g, bb = lab_to_rgb("L", "la", "lb")
    rows = lab.select("*", r.alias("r2"), g.alias("g2"), bb.alias("b2")).collect()
    assert rows[0].L == pytest.approx(53.24, abs=0.01)
    assert rows[0].la == pytest.approx(80.09, abs=0.01)
    assert rows[0].lb == pytest.approx(67.20, abs=0.01)
    for row in rows:
        assert row.r2 * 255 == pytest.approx(row.R, abs=1e-6)
        assert row.g2 * 255 == pytest.approx(row.G, abs=1e-6)
        assert row.b2 * 255 == pytest.approx(row.B, abs=1e-6)


def test_split_is_stable_and_sized(spark, large):
    a = CO.colour_train_valid_split_tables(spark, large)
    b = CO.colour_train_valid_split(read_table(spark, large, "colour_samples").repartition(7))
    pa, pb = a.toPandas().sort_values("sample_id"), b.toPandas().sort_values("sample_id")
    assert list(pa.split) == list(pb.split)
    assert pa.sample_id.is_unique
    share = (pa.split == "valid").mean()
    assert abs(share - 0.25) <= 0.02


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    tr = rng.normal(size=(300, 3))
    te = rng.normal(size=(120, 3))
    labels = np.where(tr[:, 0] > 0, "p", "q")
    train = spark.createDataFrame([(i, str(labels[i]), *map(float, tr[i])) for i in range(len(tr))],
                                  "tid long, lab string, x double, y double, z double")
    test = spark.createDataFrame([(i, *map(float, te[i])) for i in range(len(te))], "qid long, x double, y double, z double")
    got = {r.qid: r.predicted for r in ml.knn_predict(train, test, ["x", "y", "z"], "lab", 5, "tid", "qid",
                                                        block_rows=64).collect()}
    for i, q in enumerate(te):
        d = np.sqrt(((tr - q) ** 2).sum(1))
        idx = np.lexsort((np.arange(len(tr)), d))[:5]
        vals, counts = np.unique(labels[idx], return_counts=True)
        best = sorted(zip(-counts, vals))[0][1]
        assert got[i] == best


def test_grid_knn_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    tr = np.round(rng.uniform(0, 1, size=(400, 3)), 2)
    tr[:60] = tr[0]  # a block of identical training points
    te = np.round(rng.uniform(-0.1, 1.1, size=(150, 3)), 2)
    labels = np.where(tr[:, 0] + tr[:, 1] > 1, "p", np.where(tr[:, 2] > 0.5, "q", "r"))
    train = spark.createDataFrame([(i, str(labels[i]), *map(float, tr[i])) for i in range(len(tr))],
                                  "tid long, lab string, x double, y double, z double")
    test = spark.createDataFrame([(i, *map(float, te[i])) for i in range(len(te))],
                                 "qid long, x double, y double, z double")
    for k in (1, 5, 20):
        got = {r.qid: r.predicted for r in ml.knn_predict_grid(train, test, ["x", "y", "z"], "lab", k, "tid",
                                                                 "qid").collect()}
        assert len(got) == len(te)
        for i, q in enumerate(te):
            d = np.sqrt(((tr - q) ** 2).sum(1))
            idx = np.lexsort((np.arange(len(tr)), d))[:k]
            vals, counts = np.unique(labels[idx], return_counts=True)
            assert got[i] == sorted(zip(-counts, vals))[0][1], (k, i)


def test_grid_knn_keeps_pairs_inside_tasks(spark):
    rng = np.random.default_rng(3)
    tr, te = rng.integers(0, 40, size=(3000, 3)) / 40.0, rng.integers(-5, 45, size=(900, 3)) / 40.0
    labels = np.where(tr[:, 0] > tr[:, 1], "p", np.where(tr[:, 2] > 0.5, "q", "r"))
    kind = "id long, lab string, x double, y double, z double"
    train = spark.createDataFrame([(i, str(labels[i]), *map(float, tr[i])) for i in range(len(tr))], kind)
    test = spark.createDataFrame([(i, None, *map(float, te[i])) for i in range(len(te))], kind)
    found = ml.knn_predict_grid(train, test, ["x", "y", "z"], "lab", 5, "id", "id", few=0)
    got = {r.id: r.predicted for r in found.collect()}
    assert len(got) == len(te)
    for i, q in enumerate(te):
        d = np.sqrt(((tr - q) ** 2).sum(1))
        vals, counts = np.unique(labels[np.lexsort((np.arange(len(tr)), d))[:5]], return_counts=True)
        assert got[i] == sorted(zip(-counts, vals))[0][1], i


def test_linear_svm_reaches_the_least_hinge_loss_in_few_passes(spark):
    rng = np.random.default_rng(6)
    x = np.round(rng.normal(size=(240, 2)), 3)
    names = np.array(["north", "south", "west"])[np.where(x[:, 0] + rng.normal(size=240) < -0.5, 2, x[:, 1] > 0)]
    train = spark.createDataFrame([(*map(float, r), str(n)) for r, n in zip(x, names)], "x double, y double, name string")
    before = spark.sparkContext.statusTracker().getJobIdsForGroup(None)
    model = ml.fit_linear_svm(train, ["x", "y"], "name")
    jobs = len(set(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - set(before))
    assert jobs < 150
    sign = np.where(names[:, None] == np.array(model.labels), 1, -1)

    def cost(w):
        return np.maximum(0, 1 - sign * (x @ w[:, :2].T + w[:, 2])).sum(axis=0) + (w[:, :2] ** 2).sum(axis=1) / 2

    least = cost(model.weights)
    for _ in range(2000):  # no nearby hyperplane is better
        assert (cost(model.weights + rng.normal(size=(3, 3)) * rng.choice([0.3, 0.1, 0.03])) >= 0.995 * least).all()


def test_colour_models_beat_chance(spark, large):
    rows = CO.colour_model_comparison_tables(spark, large).collect()
    assert {(r.model, r.features) for r in rows} == {(m, f) for m in ("bayes", "knn", "forest")
                                                     for f in ("rgb", "lab")}
    assert len({r.n_valid for r in rows}) == 1
    for r in rows:
        assert r.accuracy > 0.3, r


def test_colour_grid(spark, medium, tmp_out):
    grid = CO.colour_grid_map_tables(spark, medium)
    assert grid.count() == 90000
    labels = {r.Label for r in read_table(spark, medium, "colour_samples").where(F.col("Label").isNotNull())
              .select("Label").distinct().collect()}
    assert {r.predicted for r in grid.select("predicted").distinct().collect()} <= labels
    import os
    CO.render_grid_png(grid, os.path.join(tmp_out, "grid.png"))
    assert open(os.path.join(tmp_out, "grid.png"), "rb").read(8) == b"\x89PNG\r\n\x1a\n"


def test_city_models(spark, large):
    rows = CL.city_model_accuracy_tables(spark, large).collect()
    assert {r.model for r in rows} == {m for m, _, _ in CL.MODELS}
    assert len({r.n_valid for r in rows}) == 1
    for r in rows:
        assert r.accuracy > 0.2, r


def test_city_classifier(spark, large):
    pred, acc = CL.city_classifier(read_table(spark, large, "city_weather"))
    assert acc.first().accuracy >= 0.5
    cities = {r.city for r in read_table(spark, large, "city_weather").select("city").distinct().collect()} - {None}
    got = pred.collect()
    assert got and {r.predicted for r in got} <= cities


def test_pca_matches_svd(spark, medium):
    got = CL.city_weather_pca_tables(spark, medium).toPandas().sort_values("record_id")
    x = CL.scaled_features(read_table(spark, medium, "city_weather")).toPandas().sort_values("record_id")
    m = x[CL.FEATURES].to_numpy()
    m = m - m.mean(0)
    _, _, vt = np.linalg.svd(m, full_matrices=False)
    for j, name in enumerate(["pc1", "pc2"]):
        v = vt[j]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(got[name].to_numpy(), m @ v, atol=1e-6)


def test_kmeans_is_a_local_optimum(spark, large):
    km = CL.city_weather_kmeans(read_table(spark, large, "city_weather")).toPandas()
    x = CL.scaled_features(read_table(spark, large, "city_weather")).toPandas()
    d = x.merge(km[["record_id", "cluster"]], on="record_id")
    feats = d[CL.FEATURES].to_numpy()
    means = {c: feats[d.cluster.to_numpy() == c].mean(0) for c in sorted(d.cluster.unique())}
    assert len(means) <= 9
    for row, c in zip(feats, d.cluster):
        own = ((row - means[c]) ** 2).sum()
        best = min(((row - m) ** 2).sum() for m in means.values())
        assert own <= best * (1 + 1e-9) + 1e-12


def test_cluster_profile_zero_filled(spark, medium):
    prof = CL.cluster_profile_tables(spark, medium).toPandas()
    assert set(prof.cluster) == set(range(9))
    labelled = CL.labelled_rows(read_table(spark, medium, "city_weather")).groupBy("city").count().toPandas()
    totals = prof.groupby("city")["count"].sum()
    for r in labelled.itertuples():
        assert totals[r.city] == r[2]
