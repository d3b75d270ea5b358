"""Near-duplicate vectors through NN-descent.

Random hyperplanes give every vector first neighbours. Then rounds of neighbour joins
refine the lists: two neighbours of one vector, in either direction, are compared and
enter each other's list if they are closer than its last entry. A list of links only is
saturated: more links may exist than it holds. Vectors with such lists search again for
neighbours outside their own group, which joins groups whose links were crowded out,
until no list is saturated. Links within a group are then counted by comparing the whole
group in blocks, and never written out as pairs. An audit compares a few hundred vectors
and first vectors of groups with all others. If links are missing, the search starts again
with longer lists, and in the end fails rather than return too few links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakelab.llm.components import connected_components, stored
from lakelab.session import prepare
from lakelab.sources.tables import read_table

THRESHOLD = 0.9
LIST = 8
TABLES = 4
CELL = 128
GROUP_BLOCK = 1024
AUDITED = 256
RECALL = 0.97
STARTS = 8
EDGES = "u long, v long, s double"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def closest(u: np.ndarray, v: np.ndarray, s: np.ndarray, k: int) -> pa.Table:
    """The ``k`` closest different partners of every ``u``."""
    order = np.lexsort((v, -s, u))
    u, v, s = u[order], v[order], s[order]
    new = np.append(True, (u[1:] != u[:-1]) | (v[1:] != v[:-1])) if len(u) else np.zeros(0, bool)
    u, v, s = u[new], v[new], s[new]
    place = np.arange(len(u)) - np.searchsorted(u, u)
    kept = place < k
    return pa.table({"u": pa.array(u[kept], pa.int64()), "v": pa.array(v[kept], pa.int64()),
                     "s": pa.array(s[kept], pa.float64())})


def _merged(edges: DataFrame, parts: int, k: int) -> DataFrame:
    def merge(rows: pa.Table) -> pa.Table:
        return closest(*(rows[c].to_numpy() for c in "uvs"), k)
    return edges.groupBy(F.pmod(F.xxhash64("u"), F.lit(parts))).applyInArrow(merge, EDGES)


def _first_lists(vectors: DataFrame, n: int, seed: int, k: int) -> DataFrame:
    """Closest vectors of other components within cells that random hyperplanes cut.

    Crowded cells are dealt into several.
    """
    bits = max(1, (n // CELL).bit_length())

    def coded(batches):
        for batch in batches:
            x = _matrix(pa.chunked_array([batch.column("vector")])) if batch.num_rows else np.zeros((0, 1))
            for t in range(TABLES):
                planes = np.random.default_rng([seed, t, x.shape[1]]).standard_normal((x.shape[1], bits))
                codes = (x @ planes > 0) @ (1 << np.arange(bits))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("vector"), batch.column("component"),
                     pa.array(np.full(len(x), t), pa.int64()), pa.array(codes, pa.int64())],
                    ["id", "vector", "component", "t", "code"])

    def compared(rows: pa.Table) -> pa.Table:
        ids, x, component = rows["id"].to_numpy(), _matrix(rows["vector"]), rows["component"].to_numpy()
        s = x @ x.T
        s[component[:, None] == component] = -2
        near = np.argpartition(-s, min(k, len(ids)) - 1, axis=1)[:, :k] if len(ids) > 1 else np.zeros((len(ids), 0), int)
        rank = np.repeat(np.arange(len(ids)), near.shape[1])
        real = s[rank, near.ravel()] > -2
        return closest(ids[rank][real], ids[near.ravel()][real], s[rank, near.ravel()][real], k)

    cells = stored(vectors.select("id", "vector", "component").mapInArrow(
        coded, "id long, vector binary, component long, t long, code long"), "cells")
    crowd = cells.groupBy("t", "code").agg(F.ceil(F.count("*") / (4 * CELL)).alias("deals"))
    return cells.join(crowd, ["t", "code"]).groupBy(
        "t", "code", F.pmod(F.xxhash64("id"), "deals")).applyInArrow(compared, EDGES)


def _refined(edges: DataFrame, paths: DataFrame, vectors: DataFrame, parts: int, k: int) -> DataFrame:
    """New pairs of different components among the neighbours by ``paths``, in both directions, of every vector."""
    back = paths.select(F.col("v").alias("center"), F.col("u").alias("member"))
    many = back.groupBy("center").agg(F.ceil(F.count("*") / (2 * k)).alias("deals"))
    ahead = paths.select(F.col("u").alias("center"), F.col("v").alias("member"))
    met = back.join(many, "center").select("center", "member", F.pmod(F.xxhash64("member"), "deals").alias("deal"))
    met = met.union(ahead.join(many, "center", "left").select(
        "center", "member", F.explode(F.expr("sequence(0L, coalesce(deals, 1L) - 1L)")).alias("deal"))).distinct()
    worst = edges.groupBy(F.col("u").alias("id")).agg(F.min("s").alias("worst"), F.count("*").alias("n"))
    known = vectors.join(worst, "id", "left").select(
        F.col("id").alias("member"), "vector", "component", F.when(F.col("n") >= k, F.col("worst")).otherwise(-1.0).alias("worst"))

    def local(rows: pa.Table) -> pa.Table:
        ids, row, member = np.unique(rows["member"].to_numpy(), return_index=True, return_inverse=True)
        x, worst = _matrix(rows["vector"].take(pa.array(row))), rows["worst"].to_numpy()[row]
        component = rows["component"].to_numpy()[row]
        group = np.unique(np.stack([rows["center"].to_numpy(), rows["deal"].to_numpy()]), axis=1, return_inverse=True)[1]
        order = np.argsort(group.ravel(), kind="stable")
        member, cuts = member[order], np.append(0, np.cumsum(np.bincount(group.ravel())))
        us, vs, ss = [], [], []
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = member[a:b]
            s = x[own] @ x[own].T
            i, j = np.nonzero(s > worst[own][:, None])
            real = component[own[i]] != component[own[j]]
            us.append(own[i][real])
            vs.append(own[j][real])
            ss.append(s[i, j][real])
        return closest(ids[np.concatenate(us)], ids[np.concatenate(vs)], np.concatenate(ss), k)

    return met.join(known, "member").groupBy(F.pmod(F.xxhash64("center"), F.lit(parts))).applyInArrow(local, EDGES)


def _neighbours(vectors: DataFrame, seed: int, k: int, edges: DataFrame | None = None,
                inner: DataFrame | None = None) -> DataFrame:
    """(u, v, s): for each of ``vectors`` (id, vector, component) the ``k`` closest of other components.

    The search goes on from the lists ``edges`` and also walks along the pairs of ``inner``.
    """
    n = vectors.count()
    parts = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), n * k // 50_000)
    before = -np.inf if edges is None else edges.agg(F.sum("s")).first()[0] or 0.0
    start = _first_lists(vectors, n, seed, k)
    edges = stored(_merged(start if edges is None else edges.union(start), parts, k), "neighbours")
    for _ in range(6):
        total = edges.agg(F.sum("s")).first()[0]
        if total is None or total - before <= 0.002 * abs(total):
            break
        before = total
        paths = edges if inner is None else edges.union(inner)
        edges = stored(_merged(edges.union(_refined(edges, paths, vectors, parts, k)), parts, k), "neighbours")
    return edges


def _counted_links(groups: DataFrame, threshold: float) -> DataFrame:
    """(id, links): links of each vector within its group. ``groups``: id, vector, copies, component."""
    size = groups.groupBy("component").agg(F.ceil(F.count("*") / GROUP_BLOCK).alias("blocks"))
    rows = groups.join(size, "component").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    # Block i meets block j once; small groups share tasks
    rows = rows.select("component", "id", "vector", "copies", "own", F.explode(F.expr(
        "transform(sequence(0L, blocks - 1), b -> struct(least(b, own) AS i, greatest(b, own) AS j))")).alias("pair"))

    def count(rows: pa.Table) -> pa.Table:
        component, out = rows["component"].to_numpy(), []
        ids, x, copies = rows["id"].to_numpy(), _matrix(rows["vector"]), rows["copies"].to_numpy()
        own, pairs = rows["own"].to_numpy(), rows["pair"].combine_chunks()
        i, j = (pairs.field(k).to_numpy() for k in range(2))
        order = np.lexsort((j, i, component))
        keys = np.stack([component, i, j])[:, order]
        cuts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        for a, b in zip(cuts, np.append(cuts[1:], len(order))):
            at = order[a:b]
            near = x[at] @ x[at].T >= threshold
            np.fill_diagonal(near, False)
            if i[at[0]] != j[at[0]]:  # pairs within one block are counted where the block meets itself
                near &= own[at][:, None] != own[at][None, :]
            out.append(pa.table({"id": ids[at], "links": near @ copies[at]}))
        return pa.concat_tables(out)

    tasks = max(64, int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.groupBy(F.pmod(F.xxhash64("component", "pair"), F.lit(tasks))).applyInArrow(
        count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def _recall(found: DataFrame, threshold: float) -> float:
    """The share of its links that a vector has in ``found`` (id, vector, copies, component, links), on average.

    Some hundred vectors and some hundred first vectors of groups, chosen by hash, are compared
    with all; the lower average counts. Each vector weighs the same, however many links it has.
    """
    first = F.col("id") == F.col("component")
    sizes = found.agg(F.count("*"), F.count_if(first)).first()
    samples = []
    for rows, n in zip((found, found.where(first)), sizes):
        rows = rows.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(max(1, n // AUDITED))) == 0).limit(4 * AUDITED)
        samples.append({r.id: r for r in rows.select("id", "vector", "copies", "links").collect()})
    chosen = {q: r for sample in samples for q, r in sample.items()}
    if not chosen:
        return 1.0
    ids, wanted = list(chosen), np.stack([np.frombuffer(r.vector, np.float64) for r in chosen.values()], axis=1)

    def compare(batches):
        for batch in batches:
            if batch.num_rows:
                x, copies = _matrix(pa.chunked_array([batch.column("vector")])), batch.column("copies").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(
                    copies @ (x @ wanted >= threshold), pa.int64())], ["id", "links"])

    true = dict(map(tuple, found.select("vector", "copies").mapInArrow(compare, "id long, links long").groupBy(
        "id").agg(F.sum("links")).collect()))
    true = {q: links - chosen[q].copies for q, links in true.items()}
    shares = [[min(r.links, true[q]) / true[q] for q, r in sample.items() if true[q] > 0] for sample in samples]
    return float(min(np.mean(x) if x else 1.0 for x in shares))


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, k: int = LIST) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, ...).

    Two vectors link if their cosine, in double precision, is at least ``threshold``.
    ``component_id`` is the smallest id that links lead to, and ``kept`` tells whether it is
    the row's own. Equal vectors are compared once and count as linked. Null, empty and zero
    vectors, vectors with a null or non-finite component, vectors of another length than most and
    rows without an id link with nothing. Rows that repeat an id count as vectors of one node.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))

    def normal(batches):
        for batch in batches:
            out = []
            for values in batch.column("embedding").to_pylist():
                x = np.array([] if values is None or None in values else values, np.float64)
                top = np.abs(x).max(initial=0)
                x = x / top if 0 < top < np.inf else x[:0]
                out.append((x / np.linalg.norm(x)).tobytes() if len(x) else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(out, pa.binary())], ["vec_id", "vector"])

    rows = stored(rows.mapInArrow(normal, "vec_id long, vector binary"), "vectors")
    common = rows.groupBy(F.length("vector").alias("size")).count().where("size > 0").orderBy(
        F.desc("count"), "size").first()
    rows = rows.withColumn("vector", F.expr(f"IF(length(vector) = {common.size if common else 0}, vector, NULL)"))
    unique = stored(rows.where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "unique")
    alone, edges = unique.withColumn("component", F.col("id")), None
    groups = alone.select("id", "component")
    for start in range(STARTS):
        size = k * (start + 1)
        lists = edges = _neighbours(alone, start, size, edges)
        while True:
            near = lists.where(F.col("s") >= threshold)
            groups = stored(connected_components(near.select("u", "v").union(groups), "u", "v").withColumnRenamed(
                "node", "id"), "groups")
            full = near.groupBy(F.col("u").alias("id")).count().where(F.col("count") >= size).select("id")
            saturated = stored(unique.join(full, "id").join(groups, "id"), "saturated")
            if saturated.select("component").distinct().limit(2).count() < 2:
                break
            lists = _neighbours(saturated, start, size, inner=edges)
        linked = groups.join(groups.groupBy("component").count().where("count > 1").select("component"), "component")
        links = _counted_links(unique.join(linked, "id"), threshold)
        named = stored(unique.join(groups, "id").join(links, "id", "left").fillna(0, ["links"]), "links")
        recall = _recall(named, threshold)
        if recall >= RECALL:
            break
    else:
        raise RuntimeError(f"Only {recall:.1%} of the audited vectors' links were found, {RECALL:.0%} are needed")
    out = rows.join(named.select("vector", "links", "copies", "component"), "vector", "left")
    own = F.col("vec_id").isNotNull() & F.col("copies").isNotNull()
    return out.select("vec_id", F.when(own, F.col("links") + F.col("copies") - 1).otherwise(0)
                      .cast("long").alias("n_links"), F.when(own, F.col("component")).otherwise(F.col("vec_id"))
                      .alias("component_id")).withColumn("kept", F.coalesce(F.expr("vec_id = component_id"), F.lit(False)))


def link_vectors_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the first vector of its group."""
    prepare(spark)
    return link_vectors(read_table(spark, folder, "embeddings"))
