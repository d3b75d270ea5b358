"""Vector links against the cosines of all pairs."""

import numpy as np

from lakelab.llm.vector_links import link_vectors


def expected(rows, threshold=0.9):
    ids = [i for i, _ in rows]
    x = np.array([np.zeros(16) if v is None or None in v or len(v) != 16 or not np.isfinite(v).all() else v
                  for _, v in rows], float)
    norm = np.linalg.norm(x, axis=1)
    x = x / np.where(norm, norm, 1)[:, None]
    near = x @ x.T >= threshold
    np.fill_diagonal(near, False)
    label = np.array(ids)
    for _ in ids:
        new = np.minimum(label, np.where(near, label[None, :], 10**9).min(axis=1))
        if (new == label).all():
            break
        label = new
    return {i: (int(n), int(c), int(c) == i) for i, n, c in zip(ids, near.sum(axis=1), label)}


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(1)
    rows = []
    for size, noise in [(150, 0.05), (30, 0.08), (12, 0.02), (2, 0.01), (2, 0.01)]:
        center = rng.standard_normal(16)
        rows += [center + noise * rng.standard_normal(16) for _ in range(size)]
    rows += [rng.standard_normal(16) for _ in range(300)]
    rows += [rows[3]] * 4 + [3 * rows[400]]
    values = [[float(np.float32(c)) for c in v] for v in rows]
    values += [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    order = rng.permutation(len(values))
    rows = [(int(i), v) for i, v in zip(order, values)]
    got = link_vectors(spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, u string"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()}
    want = expected(rows)
    assert len(got) == len(rows)
    assert sum(got[i] == want[i] for i in got) >= 0.99 * len(rows)
    assert all(got[i][0] <= want[i][0] for i in got)


def test_links_between_dense_clumps_are_found(spark):
    """Each vector has more near neighbours in its own clump than a list holds, and all links to the next clump."""
    rng = np.random.default_rng(5)
    rows = []
    for angle in np.arange(5) * np.arccos(0.93):
        center = np.zeros(16)
        center[:2] = np.cos(angle), np.sin(angle)
        rows += [center + 0.002 * rng.standard_normal(16) for _ in range(20)]
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(rows)]
    want = expected(rows)
    assert want[0] == (39, 0, True) and want[99] == (39, 0, False)
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == want


def test_no_rows_and_rows_without_id(spark):
    rows = spark.createDataFrame([(None, [1.0]), (2, [1.0]), (None, None)], "vec_id long, embedding array<float>")
    got = sorted((str(r.vec_id), r.n_links, str(r.component_id), r.kept) for r in link_vectors(rows).collect())
    assert got == [("2", 0, "2", True), ("None", 0, "None", False), ("None", 0, "None", False)]
    assert link_vectors(rows.where("vec_id = 0")).count() == 0
