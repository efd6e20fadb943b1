"""A plain pandas/NumPy model of the layer builds, written independently of the
Spark code, used as a brute-force check on small tables: every point is tested
against every tract and every origin against every site."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd

from accessgap.functions.geodesic import _vincenty
from accessgap.functions.taxonomy import DEFAULT_REGION, FACILITY_TAXONOMY, GROCERY_CATEGORIES, RETAILER_BOX

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MISSING = {"", "NULL", "NA", "N/A", "NaN", "None"}


def num(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    s = str(v).strip()
    if s in MISSING or not DECIMAL.match(s):
        return None
    return float(s)


def edges_of(geometry):
    out = []
    for part in geometry:
        for ring in part:
            for a, b in zip(ring[:-1], ring[1:]):
                out.append((a[0], a[1], b[0], b[1]))
    return np.array(out, dtype="float64")


def strictly_inside(e: np.ndarray, px: float, py: float) -> bool:
    ax, ay, bx, by = e[:, 0], e[:, 1], e[:, 2], e[:, 3]
    cross = (bx - ax) * (py - ay) - (px - ax) * (by - ay)
    on = (cross == 0) & (px >= np.minimum(ax, bx)) & (px <= np.maximum(ax, bx)) & \
         (py >= np.minimum(ay, by)) & (py <= np.maximum(ay, by))
    if on.any():
        return False
    straddle = (ay > py) != (by > py)
    right = np.where(by > ay, cross > 0, cross < 0)
    return bool((straddle & right).sum() % 2 == 1)


def centroid(geometry):
    ox, oy = geometry[0][0][0]
    a2 = mx = my = 0.0
    for part in geometry:
        for i, ring in enumerate(part):
            ra = rmx = rmy = 0.0
            for (x0, y0), (x1, y1) in zip(ring[:-1], ring[1:]):
                c = (x0 - ox) * (y1 - oy) - (x1 - ox) * (y0 - oy)
                ra += c
                rmx += (x0 + x1 - 2 * ox) * c
                rmy += (y0 + y1 - 2 * oy) * c
            k = (1 if ra >= 0 else -1) * (1 if i == 0 else -1)
            a2 += ra * k
            mx += rmx * k
            my += rmy * k
    return ox + mx / (3 * a2), oy + my / (3 * a2)


def tracts(shapes: pd.DataFrame, atlas: pd.DataFrame, region=DEFAULT_REGION) -> pd.DataFrame:
    s = shapes[(shapes.statefp10 + shapes.countyfp10).isin(region)].copy()
    a = atlas.copy()
    a["key"] = a.censustract.map(lambda k: k.zfill(11) if k is not None and len(k) < 11 else k)
    rows = {}
    for _, r in a.iterrows():
        ohu = num(r.ohu2010)

        def share(v):
            n = num(v)
            return None if n is None or ohu is None or ohu <= 0 else min(100.0, n / ohu * 100)
        pop = num(r.pop2010)
        rows[r.key] = dict(population=int(pop) if pop is not None else None,
                           pct_without_vehicle=share(r.tracthunv), pct_snap=share(r.tractsnap),
                           is_low_access=num(r.latracts1) == 1.0, is_low_income=num(r.lowincometracts) == 1.0,
                           is_food_desert=num(r.lilatracts_1and10) == 1.0)
    out = []
    for _, r in s.iterrows():
        attrs = rows.get(r.geoid10)
        base = dict(census_tract_id=r.geoid10, county_fips=r.countyfp10, geometry=r.geometry,
                    edges=edges_of(r.geometry), centroid=centroid(r.geometry))
        base.update(attrs or dict(population=None, pct_without_vehicle=None, pct_snap=None,
                                  is_low_access=None, is_low_income=None, is_food_desert=None))
        out.append(base)
    return pd.DataFrame(out)


def tag(points, tr: pd.DataFrame):
    keys = []
    for px, py in points:
        hit = None
        for _, t in tr.iterrows():
            if strictly_inside(t.edges, px, py):
                hit = t.census_tract_id
                break
        keys.append(hit)
    return keys


def facilities(listing: pd.DataFrame, tr: pd.DataFrame, region=DEFAULT_REGION) -> pd.DataFrame:
    f = listing[listing.fips_county_code.isin(region)]
    f = f[f.fac_status_type_code.fillna("").str.upper() == "OPEN"]
    f = f[f.latitude.fillna("").str.strip().ne("") & f.longitude.fillna("").str.strip().ne("")].copy()
    f["lat"] = f.latitude.map(num)
    f["lng"] = f.longitude.map(num)
    assert f.lat.notna().all() and f.lng.notna().all()
    f["type"] = f.fac_fdr.map(lambda v: FACILITY_TAXONOMY.get(str(v).strip().upper(), "other") if v is not None else "other")
    f["census_tract"] = tag(zip(f.lng, f.lat), tr)
    return f[f.census_tract.notna()]


def stores(listing: pd.DataFrame, tr: pd.DataFrame, box=RETAILER_BOX) -> pd.DataFrame:
    r = listing.copy()
    r["lat"] = r.latitude.map(num)
    r["lng"] = r.longitude.map(num)
    r = r[r.lat.notna() & r.lng.notna()]
    xmin, ymin, xmax, ymax = box
    r = r[(r.lng >= xmin) & (r.lng <= xmax) & (r.lat >= ymin) & (r.lat <= ymax)]
    r = r[r.store_type.fillna("").str.strip().isin(GROCERY_CATEGORIES)]
    keys = ["store_name", "store_street_address", "city", "zip_code"]
    r = r.sort_values("record_id").drop_duplicates(subset=keys, keep="first")
    r = r[r.store_name.fillna("").str.strip().ne("")].copy()
    r["census_tract"] = tag(zip(r.lng, r.lat), tr)
    return r[r.census_tract.notna()]


def nearest(tr: pd.DataFrame, sites: pd.DataFrame) -> list:
    out = []
    for _, t in tr.iterrows():
        if len(sites) == 0:
            out.append(None)
            continue
        cx, cy = t.centroid
        d = _vincenty(np.full(len(sites), cx), np.full(len(sites), cy), sites.lng.to_numpy(), sites.lat.to_numpy())
        out.append(float(d.min()))
    return out


def zones(tr: pd.DataFrame, fac: pd.DataFrame, sto: pd.DataFrame) -> pd.DataFrame:
    z = tr[["census_tract_id", "population", "is_low_access", "is_low_income", "is_food_desert",
            "pct_without_vehicle", "pct_snap"]].copy()
    z["grocery_m"] = nearest(tr, sto)
    z["hospital_m"] = nearest(tr, fac[fac.type == "hospital"])
    z["clinic_m"] = nearest(tr, fac[fac.type == "clinic"])

    def food_sev(r):
        if r.is_food_desert is True:
            return "critical"
        if r.is_low_access is True:
            return "high"
        if r.is_low_income is True:
            return "medium"
        return "low"

    def care_sev(d):
        if d is None or (isinstance(d, float) and math.isnan(d)) or d > 10000:
            return "critical"
        return "high" if d > 5000 else "medium" if d > 2000 else "low"
    z["food_severity"] = z.apply(food_sev, axis=1)
    z["care_severity"] = z.hospital_m.map(care_sev)
    return z
