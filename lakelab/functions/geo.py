"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance, in metres.
EARTH_RADIUS_M = 6_371_000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in metres; NULL if any input is NULL.

    The haversine term is clamped to 1 with ``when`` (``least`` would turn a
    NULL into 1 and add half the Earth's circumference).
    """
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(h))
