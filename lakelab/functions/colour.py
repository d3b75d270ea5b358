"""sRGB <-> CIELAB conversions as column expressions, and the display palette."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# sRGB (linear) to CIE XYZ, D65.
RGB_TO_XYZ = (
    (0.412453, 0.357580, 0.180423),
    (0.212671, 0.715160, 0.072169),
    (0.019334, 0.119193, 0.950227),
)
# D65 reference white.
WHITE_D65 = (0.95047, 1.0, 1.08883)
# Inverse matrix, derived from the forward one so the round trip is exact.
XYZ_TO_RGB = tuple(tuple(float(v) for v in row) for row in np.linalg.inv(np.array(RGB_TO_XYZ)))

# Representative colour of each label, as 0-255 sRGB, for drawing predictions.
PALETTE_RGB = {
    "red": (255, 0, 0),
    "orange": (255, 112, 0),
    "yellow": (255, 255, 0),
    "green": (0, 231, 0),
    "blue": (0, 0, 255),
    "purple": (185, 0, 185),
    "brown": (117, 60, 0),
    "pink": (255, 184, 184),
    "black": (0, 0, 0),
    "grey": (150, 150, 150),
    "white": (255, 255, 255),
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _linearise(c: Column) -> Column:
    return F.when(c > 0.04045, F.pow((c + 0.055) / 1.055, 2.4)).otherwise(c / 12.92)


def _delinearise(c: Column) -> Column:
    return F.when(c > 0.0031308, F.pow(c, 1 / 2.4) * 1.055 - 0.055).otherwise(c * 12.92)


def _f(t: Column) -> Column:
    return F.when(t > 0.008856, F.cbrt(t)).otherwise(t * 7.787 + 16.0 / 116.0)


def _finv(f: Column) -> Column:
    return F.when(F.pow(f, 3) > 0.008856, F.pow(f, 3)).otherwise((f - 16.0 / 116.0) / 7.787)


def _clip01(c: Column) -> Column:
    return F.when(c < 0, 0.0).when(c > 1, 1.0).otherwise(c)


def rgb_to_lab(r, g, b, scale: float = 255.0) -> tuple[Column, Column, Column]:
    """(L, a, b) of sRGB channels given on a 0..``scale`` range."""
    lin = [_linearise(_col(c) / F.lit(scale)) for c in (r, g, b)]
    xyz = [sum((lin[j] * F.lit(RGB_TO_XYZ[i][j]) for j in range(3)), F.lit(0.0)) / F.lit(WHITE_D65[i])
           for i in range(3)]
    fx, fy, fz = (_f(c) for c in xyz)
    return fy * 116 - 16, (fx - fy) * 500, (fy - fz) * 200


def lab_to_rgb(l, a, b) -> tuple[Column, Column, Column]:
    """sRGB channels in [0, 1] (clipped) of a CIELAB colour; the inverse of ``rgb_to_lab``."""
    fy = (_col(l) + 16) / 116
    fx = fy + _col(a) / 500
    fz = fy - _col(b) / 200
    xyz = [_finv(fx) * WHITE_D65[0], _finv(fy) * WHITE_D65[1], _finv(fz) * WHITE_D65[2]]
    lin = [sum((xyz[j] * F.lit(XYZ_TO_RGB[i][j]) for j in range(3)), F.lit(0.0)) for i in range(3)]
    return tuple(_clip01(_delinearise(c)) for c in lin)
