"""Exact nearest-site search on the sphere without comparing every pair.

Points and sites are mapped to unit vectors and hashed into cubic grid cells
of side h. Each point probes its own cell and the 26 around it; any site
outside that block is more than h away in straight-line (chord) distance, so
a best candidate at chord distance <= h is the true nearest site. Points not
settled in a round move to the next round with a coarser grid (h times
``growth``); once h >= 2 the block covers the whole sphere and every point is
settled. There is no special case for the poles or the date line, because the
grid lives in 3-D.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelab.functions.geo import haversine_m
from lakelab.session import checkpoint_root

_OFFSETS = [list(o) for o in itertools.product((-1, 0, 1), repeat=3)]


def _unit_vector(df: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    phi, lmb = F.radians(F.col(lat)), F.radians(F.col(lon))
    return df.withColumns({f"{prefix}x": F.cos(phi) * F.cos(lmb), f"{prefix}y": F.cos(phi) * F.sin(lmb),
                           f"{prefix}z": F.sin(phi)})


def _cell(c: str, h: float):
    return F.floor(F.col(c) / F.lit(h)).cast("long")


def nearest_site(points: DataFrame, sites: DataFrame, point_key: str, site_key: str,
                 point_lat: str = "latitude", point_lon: str = "longitude",
                 site_lat: str = "latitude", site_lon: str = "longitude",
                 first_cell: float | None = None, growth: float = 3.0) -> DataFrame:
    """For each point, the nearest site by great-circle distance; ties go to the smallest site key.

    Returns (point_key, site_key, distance_m). Points or sites with a NULL
    coordinate take no part. Sites are compared within a bounded block of grid
    cells per point, so the work grows with points x sites-per-block, not
    points x sites. Without ``first_cell`` the first grid is sized from the
    number of sites so that a cell holds about one site on average, which
    settles most points in the first round.
    """
    pts = _unit_vector(points.select(point_key, F.col(point_lat).alias("__plat"), F.col(point_lon).alias("__plon"))
                       .where(F.col("__plat").isNotNull() & F.col("__plon").isNotNull()), "__plat", "__plon", "p")
    sts = _unit_vector(sites.select(F.col(site_key).alias("__site"), F.col(site_lat).alias("__slat"),
                                    F.col(site_lon).alias("__slon"))
                       .where(F.col("__slat").isNotNull() & F.col("__slon").isNotNull()), "__slat", "__slon", "s")
    # The sites are read once per round and the points once per round; a
    # checkpoint in the shared folder keeps later rounds from recomputing
    # their inputs and earlier rounds.
    checkpoint_root(points.sparkSession)
    sts = sts.checkpoint()
    if first_cell is None:
        n_sites = max(1, sts.count())
        first_cell = min(2.0, max(1e-4, 2.0 * math.sqrt(4 * math.pi / n_sites)))
    remaining = pts
    settled = []
    h = first_cell
    while True:
        final = h >= 2.0
        cells = sts.withColumns({"__cx": _cell("sx", h), "__cy": _cell("sy", h), "__cz": _cell("sz", h)})
        probes = remaining.withColumn("__o", F.explode(F.array(*[F.array(*[F.lit(v) for v in o])
                                                                 for o in _OFFSETS])))
        probes = probes.select("*", (_cell("px", h) + F.col("__o")[0]).alias("__cx"),
                               (_cell("py", h) + F.col("__o")[1]).alias("__cy"),
                               (_cell("pz", h) + F.col("__o")[2]).alias("__cz")).drop("__o")
        cand = probes.join(cells, ["__cx", "__cy", "__cz"])
        cand = cand.withColumn("__d", haversine_m("__plat", "__plon", "__slat", "__slon")).withColumn(
            "__chord", F.sqrt(F.pow(F.col("px") - F.col("sx"), 2) + F.pow(F.col("py") - F.col("sy"), 2)
                              + F.pow(F.col("pz") - F.col("sz"), 2)))
        best = cand.groupBy(point_key).agg(
            F.min_by(F.struct("__site", "__d", "__chord"), F.struct("__d", "__site")).alias("__b"))
        best = best.select(point_key, F.col("__b.__site").alias(site_key), F.col("__b.__d").alias("distance_m"),
                           F.col("__b.__chord").alias("__chord"))
        best = best.checkpoint()
        done = best if final else best.where(F.col("__chord") <= F.lit(h))
        settled.append(done.drop("__chord"))
        if final:
            break
        remaining = remaining.join(done.select(point_key), point_key, "left_anti")
        h *= growth
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out
