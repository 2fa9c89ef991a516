"""SQL expressions that recode vendor and census values into model features."""

from __future__ import annotations

from collections.abc import Mapping

# Placeholder for missing values in categorical features.
MISSING_CATEGORY = "nan"
# Rural-urban commuting area (RUCA) code for an unclassified tract.
UNKNOWN_COMMUTING_CODE = 99

# Vendor values mapped to short names. Matching is exact, so the one trailing space is deliberate.
SHORT_NAMES = {
    "basmnttype_cat": {
        "Improved Basement": "Improved",
        "Unspecified Basement": "Unspecified",
        "Unfinished Basement": "Unfinished",
        "No Basement": "No",
        "Partial Basement": "Partial",
        "Full Basement": "Full",
        "Daylight, Full": "FullDaylight",
        "Daylight, Partial": "PartialDaylight",
    },
    "extcover_cat": {
        "Siding (Alum/Vinyl)": "Siding",
        "Siding Not (aluminum, vinyl, etc.) ": "SidingOthers",
        "Tilt-up (pre-cast concrete)": "Tilt_up",
        "Shingle (Not Wood)": "Shingle",
    },
    "heattype_cat": {
        "Forced air unit": "ForcedAirUnit",
        "Wood Burning": "WoodBurning",
    },
}


def replace_values_sql(column: str, replacements: Mapping[str, str]) -> str:
    """Build a CASE expression that applies ``replacements`` and leaves other values unchanged."""
    cases = " ".join(f"WHEN {old!r} THEN {new!r}" for old, new in replacements.items())
    return f"CASE {column} {cases} ELSE {column} END"


def urbanicity(commuting_code: str, otherwise: str = "NULL") -> str:
    """Map primary RUCA codes to Urban, Suburban or Rural; others (1.1, 99) to ``otherwise``."""
    return f"""CASE
        WHEN {commuting_code} = 1 THEN 'Urban'
        WHEN {commuting_code} IN (2, 3) THEN 'Suburban'
        WHEN {commuting_code} IN (4, 5, 6, 7, 8, 9, 10) THEN 'Rural'
        ELSE {otherwise} END"""


def recode_column_sql(column: str) -> str:
    """Build SQL that recodes a wide-table column for modelling, leaving missing values null."""
    if column == "ruca2010":
        return urbanicity(column)
    if column == "med_yr_built":
        # The census encodes an unknown median year as 0 or less.
        return f"if({column} > 0, {column}, NULL)"
    return (
        replace_values_sql(column, SHORT_NAMES[column])
        if column in SHORT_NAMES
        else column
    )
