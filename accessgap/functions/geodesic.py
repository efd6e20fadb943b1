"""Distances on the WGS84 ellipsoid as Spark column expressions.

Two tools: Earth-centred (ECEF) coordinates, whose straight-line chord orders
nearby points and feeds the grid of the nearest-site search, and the geodesic
distance itself by Vincenty's inverse formula (1975), vectorised with NumPy over
Arrow batches. Vincenty agrees with Karney's algorithm to well under a millimetre
for any pair that is not nearly antipodal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# WGS84 defining constants: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)

# The longitude difference is settled when it changes by less than this (radians; under 0.01 mm).
VINCENTY_TOLERANCE = 1e-12
VINCENTY_ITERATIONS = 1000


def ecef(lng: Column, lat: Column) -> Column:
    """Earth-centred coordinates struct<ex, ey, ez> in metres, at zero height."""
    phi = F.radians(lat)
    lam = F.radians(lng)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * F.sin(phi) * F.sin(phi))
    return F.struct((n * F.cos(phi) * F.cos(lam)).alias("ex"),
                    (n * F.cos(phi) * F.sin(lam)).alias("ey"),
                    (n * F.lit(1 - WGS84_E2) * F.sin(phi)).alias("ez"))


def chord(a: Column, b: Column) -> Column:
    """Straight-line distance in metres between two ECEF structs."""
    dx = a["ex"] - b["ex"]
    dy = a["ey"] - b["ey"]
    dz = a["ez"] - b["ez"]
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def _vincenty(lng1: np.ndarray, lat1: np.ndarray, lng2: np.ndarray, lat2: np.ndarray) -> np.ndarray:
    """Vincenty's inverse formula on arrays of degrees; metres.

    Raises an error for points so close to opposite each other that the iteration does not settle.
    """
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    u1 = np.arctan((1 - f) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - f) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    big_l = np.radians(lng2) - np.radians(lng1)
    lam = big_l.copy()
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(VINCENTY_ITERATIONS):
            before = lam
            sl, cl = np.sin(lam), np.cos(lam)
            sin_s = np.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
            cos_s = su1 * su2 + cu1 * cu2 * cl
            sigma = np.arctan2(sin_s, cos_s)
            sin_a = np.where(sin_s != 0, cu1 * cu2 * sl / sin_s, 0.0)
            cos2_a = 1 - sin_a * sin_a
            cos_2sm = np.where(cos2_a != 0, cos_s - 2 * su1 * su2 / cos2_a, 0.0)
            c = f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a))
            lam = big_l + (1 - c) * f * sin_a * (
                sigma + c * sin_s * (cos_2sm + c * cos_s * (2 * cos_2sm * cos_2sm - 1)))
            moved = np.abs(lam - before)
            if not np.any(moved > VINCENTY_TOLERANCE):
                break
        else:
            raise ArithmeticError(f"no geodesic distance for {np.sum(moved > VINCENTY_TOLERANCE)} nearly opposite pairs of points")
        sl, cl = np.sin(lam), np.cos(lam)
        sin_s = np.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        cos_s = su1 * su2 + cu1 * cu2 * cl
        sigma = np.arctan2(sin_s, cos_s)
        sin_a = np.where(sin_s != 0, cu1 * cu2 * sl / sin_s, 0.0)
        cos2_a = 1 - sin_a * sin_a
        cos_2sm = np.where(cos2_a != 0, cos_s - 2 * su1 * su2 / cos2_a, 0.0)
        u_sq = cos2_a * (a * a - b * b) / (b * b)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        d_sigma = big_b * sin_s * (cos_2sm + big_b / 4 * (
            cos_s * (2 * cos_2sm * cos_2sm - 1)
            - big_b / 6 * cos_2sm * (4 * sin_s * sin_s - 3) * (4 * cos_2sm * cos_2sm - 3)))
        return np.where(sin_s == 0, 0.0, b * big_a * (sigma - d_sigma))


def surface_distance(a: Column, b: Column, lng1: Column, lat1: Column, lng2: Column, lat2: Column) -> Column:
    """Distance in metres along the surface, from the chord and the Earth's curvature in its direction.

    Within 0.1 mm of the geodesic distance up to 100 km. Ranks sites that the chord alone would put in the wrong order.
    """
    mid = F.radians((lat1 + lat2) / 2)
    w = F.lit(1.0) - F.lit(WGS84_E2) * F.sin(mid) * F.sin(mid)
    across, along = F.lit(WGS84_A) / F.sqrt(w), F.lit(WGS84_A * (1 - WGS84_E2)) / (w * F.sqrt(w))
    turn = F.radians(lng2 - lng1)
    east = across * F.cos(mid) * F.atan2(F.sin(turn), F.cos(turn))
    north = along * F.radians(lat2 - lat1)
    square = east * east + north * north
    curvature = F.when(square == 0, F.lit(1 / WGS84_A)).otherwise((north * north / along + east * east / across) / square)
    half = F.least(chord(a, b) * curvature / 2, F.lit(1.0))
    return F.lit(2.0) * F.asin(half) / curvature


@F.pandas_udf(DoubleType())
def _geodesic_udf(lng1: pd.Series, lat1: pd.Series, lng2: pd.Series, lat2: pd.Series) -> pd.Series:
    out = _vincenty(lng1.to_numpy(dtype="float64"), lat1.to_numpy(dtype="float64"),
                    lng2.to_numpy(dtype="float64"), lat2.to_numpy(dtype="float64"))
    return pd.Series(out).where(~(lng1.isna() | lat1.isna() | lng2.isna() | lat2.isna()))


def geodesic_distance(lng1: Column, lat1: Column, lng2: Column, lat2: Column) -> Column:
    """Geodesic distance in metres between two longitude/latitude points (Vincenty).

    Evaluated in Arrow batches with NumPy: the iteration has no closed form in
    Spark's built-in functions, and it runs only on the final chosen pairs.
    """
    return _geodesic_udf(lng1.cast("double"), lat1.cast("double"), lng2.cast("double"), lat2.cast("double"))


# Wider than any chord between two points on the Earth, in metres.
EARTH_DIAMETER_M = 2 * WGS84_A + 1.0
