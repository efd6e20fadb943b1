"""Access scores, severity bands and affected population, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Food score deductions: points off for each flag, and the weight of each
# household share (a 0-100 percentage scaled to these many points).
FOOD_WEIGHTS = {"low_access": 40.0, "low_income": 30.0, "no_vehicle": 20.0, "snap": 10.0}
# Distance at which the healthcare score reaches 0, in metres.
CARE_SCORE_MAX_M = 20000.0
# Healthcare severity thresholds in metres (strictly over): critical, high, medium.
CARE_BANDS_M = (10000.0, 5000.0, 2000.0)
# Distance beyond which a tract's people count as affected, in metres.
CARE_AFFECTED_OVER_M = 5000.0


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def clamp(c: Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    return F.greatest(F.lit(lo), F.least(F.lit(hi), c))


def food_score(low_access: Column, low_income: Column, pct_without_vehicle: Column, pct_snap: Column,
               weights: dict = FOOD_WEIGHTS) -> Column:
    """100 less flag deductions and weighted household shares, clamped to 0-100.

    NULL flags count as false and NULL shares as 0.
    """
    score = (F.lit(100.0)
             - F.when(_flag(low_access), F.lit(weights["low_access"])).otherwise(F.lit(0.0))
             - F.when(_flag(low_income), F.lit(weights["low_income"])).otherwise(F.lit(0.0))
             - F.coalesce(pct_without_vehicle, F.lit(0.0)) / 100 * weights["no_vehicle"]
             - F.coalesce(pct_snap, F.lit(0.0)) / 100 * weights["snap"])
    return clamp(score)


def food_severity(food_desert: Column, low_access: Column, low_income: Column) -> Column:
    """critical for a food desert, high for low access, medium for low income, else low."""
    return (F.when(_flag(food_desert), F.lit("critical"))
            .when(_flag(low_access), F.lit("high"))
            .when(_flag(low_income), F.lit("medium"))
            .otherwise(F.lit("low")))


def food_affected(population: Column, food_desert: Column, low_access: Column) -> Column:
    """Population (NULL stays NULL) for a food desert or low-access tract, else 0."""
    return F.when(_flag(food_desert) | _flag(low_access), population).otherwise(F.lit(0)).cast("int")


def distance_score(d: Column, max_m: float = CARE_SCORE_MAX_M) -> Column:
    """100 at the site falling linearly to 0 at `max_m`; NULL distance scores 0."""
    return clamp(F.lit(100.0) - F.coalesce(d, F.lit(max_m)) / max_m * 100)


def distance_severity(d: Column, bands: tuple = CARE_BANDS_M) -> Column:
    """critical when NULL or over the first band, then high, medium, else low (strict)."""
    critical, high, medium = bands
    return (F.when(d.isNull() | (d > critical), F.lit("critical"))
            .when(d > high, F.lit("high"))
            .when(d > medium, F.lit("medium"))
            .otherwise(F.lit("low")))


def distance_affected(d: Column, population: Column, over_m: float = CARE_AFFECTED_OVER_M) -> Column:
    """Population when the distance is over `over_m`, else 0 (NULL distance gives 0)."""
    return F.when(F.coalesce(d > over_m, F.lit(False)), population).otherwise(F.lit(0)).cast("int")
