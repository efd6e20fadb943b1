"""Fixed vocabularies: region, facility taxonomy, site types, severity bands, palettes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine Bay Area counties of California, as 5-digit state + county codes.
DEFAULT_REGION = ["06001", "06013", "06041", "06055", "06075", "06081", "06085", "06095", "06097"]

# Retailer prefilter box (longitude and latitude, inclusive).
RETAILER_BOX = (-123.6, 36.9, -121.2, 38.9)
# Plausibility box for facility coordinates (min lng, min lat, max lng, max lat).
FACILITY_AUDIT_BOX = (-123.5, 36.0, -121.0, 39.0)

# Retailer store types kept as grocery stores (case-sensitive).
GROCERY_CATEGORIES = ["Supermarket", "Super Store", "Grocery Store"]

# Licence category label (upper case) -> care type.
FACILITY_TAXONOMY = {
    "GENERAL ACUTE CARE HOSPITAL": "hospital",
    "ACUTE PSYCHIATRIC HOSPITAL": "hospital",
    "CHEMICAL DEPENDENCY RECOVERY HOSPITAL": "hospital",
    "PRIMARY CARE CLINIC": "clinic",
    "SURGICAL CLINIC": "clinic",
    "REHABILITATION CLINIC": "clinic",
    "ALTERNATIVE BIRTHING CENTER": "clinic",
    "PSYCHOLOGY CLINIC": "mental_health",
    "CHRONIC DIALYSIS CLINIC": "dialysis",
    "SKILLED NURSING FACILITY": "long_term_care",
    "INTERMEDIATE CARE FACILITY": "long_term_care",
    "INTERMEDIATE CARE FACILITY-DD/H/N/CN/IID": "long_term_care",
    "CONGREGATE LIVING HEALTH FACILITY": "long_term_care",
    "PEDIATRIC DAY HEALTH & RESPITE CARE FACILITY": "long_term_care",
    "ADULT DAY HEALTH CARE": "long_term_care",
    "HOME HEALTH AGENCY": "hospice_home_health",
    "HOSPICE": "hospice_home_health",
    "HOSPICE FACILITY": "hospice_home_health",
    "CORRECTIONAL TREATMENT CENTER": "other",
    "REFERRAL AGENCY": "other",
    "OTHER": "other",
}

# Care types of the facility layer, and the types that count as care destinations.
FACILITY_TYPES = ["hospital", "clinic", "mental_health", "dialysis", "long_term_care", "hospice_home_health", "other"]
DESTINATION_CARE = ["hospital", "clinic", "dialysis", "mental_health"]
# Food point types of the food layer; only grocery stores are loaded.
FOOD_POINT_TYPES = ["grocery_store", "farmers_market", "food_pantry", "community_garden"]
# Site types of the per-tract reports: every care type, then grocery stores.
SITE_TYPES = ["hospital", "clinic", "dialysis", "mental_health", "long_term_care", "hospice_home_health",
              "other", "grocery_store"]

# Severity bands, worst first, and the two that count as severe.
SEVERITIES = ["critical", "high", "medium", "low"]
SEVERE = ["high", "critical"]

# Map layers a view can request.
LAYERS = ["food_deserts", "food_access", "healthcare", "double_burden"]

# Colours the map draws, [r, g, b] by category.
SEVERITY_COLORS = {"critical": [220, 20, 60], "high": [255, 69, 0], "medium": [255, 165, 0],
                   "low": [144, 238, 144]}
SEVERITY_FALLBACK = [128, 128, 128]
FOOD_TYPE_COLORS = {"grocery_store": [236, 72, 153], "farmers_market": [168, 85, 247],
                    "food_pantry": [240, 171, 252], "community_garden": [124, 58, 237]}
FOOD_TYPE_FALLBACK = [0, 128, 255]
CARE_TYPE_COLORS = {"hospital": [0, 51, 204], "clinic": [102, 178, 255], "dialysis": [255, 102, 0],
                    "mental_health": [204, 102, 255], "long_term_care": [255, 204, 0],
                    "hospice_home_health": [20, 184, 166], "other": [150, 150, 150]}
CARE_TYPE_FALLBACK = [0, 100, 200]


def literal_map(mapping: dict) -> Column:
    """A map literal column from a small fixed dictionary."""
    items = []
    for k, v in mapping.items():
        items.append(F.lit(k))
        items.append(F.array(*[F.lit(x) for x in v]) if isinstance(v, list) else F.lit(v))
    return F.create_map(*items)


def map_label(label: Column, mapping: dict = FACILITY_TAXONOMY, default: str = "other") -> Column:
    """Look up a normalised label; unknown or NULL gives the default."""
    return F.coalesce(F.try_element_at(literal_map(mapping), label), F.lit(default))


def severity_rank(severity: Column) -> Column:
    """1 for critical through 4 for low; 5 for anything else."""
    return F.coalesce(F.try_element_at(literal_map({s: i + 1 for i, s in enumerate(SEVERITIES)}), severity),
                      F.lit(5))
