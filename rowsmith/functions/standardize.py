"""Spelling tables for vehicle colours and registration states, and the lookup expression.

The tables are data that the cleaned ticket table depends on; each standard value is listed
with the spellings that map to it, and every standard value also maps to itself.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from .strings import col_of, strip

# Standard vehicle colour -> spellings found in ticket data.
COLOR_SPELLINGS: dict[str, tuple[str, ...]] = {
    "BEIGE": ("BG",),
    "BLACK": ("BK", "BKWH", "BLK"),
    "BLUE": ("BL", "BLU", "BLW"),
    "BROWN": ("BR", "BRN", "LTBR"),
    "GOLD": ("GLD",),
    "GRAY": ("BLGY", "DKGY", "GR", "GREY", "GRGY", "GRY", "GY", "LTGY"),
    "GREEN": ("DKG", "GL", "GN", "GRN"),
    "MAROON": ("MR",),
    "ORANGE": ("OR", "ORANG", "ORG"),
    "OTHER": (),
    "PINK": ("PK",),
    "PURPLE": ("PR",),
    "RED": ("R", "RD"),
    "SILVER": ("SIL", "SILV", "SILVE", "SLV"),
    "TAN": ("TN",),
    "UNKNOWN": ("UNK", "UNKNO"),
    "WHITE": ("WH", "WHBK", "WHI", "WHT", "WT"),
    "YELLOW": ("YEL", "YELL", "YELLO", "YL", "YW"),
}

# Standard state code -> full names (and other spellings) under the full rule set.
STATE_SPELLINGS: dict[str, tuple[str, ...]] = {
    "AZ": ("ARIZONA",),
    "CA": ("CALIFORNIA",),
    "CO": ("COLORADO",),
    "CT": ("CONNECTICUT",),
    "DC": ("DISTRICT OF COLUMBIA",),
    "DE": ("DELAWARE",),
    "FL": ("FLORIDA",),
    "GA": ("GEORGIA",),
    "IL": ("ILLINOIS",),
    "MA": ("MASSACHUSETTS",),
    "MD": ("MARYLAND",),
    "ME": ("MAINE",),
    "MI": ("MICHIGAN",),
    "NC": ("NORTH CAROLINA",),
    "NH": ("NEW HAMPSHIRE",),
    "NJ": ("NEW JERSEY",),
    "NY": ("NEW YORK", "N Y"),
    "OH": ("OHIO",),
    "PA": ("PENNSYLVANIA",),
    "RI": ("RHODE ISLAND",),
    "SC": ("SOUTH CAROLINA",),
    "TX": ("TEXAS",),
    "VA": ("VIRGINIA",),
    "VT": ("VERMONT",),
    "WA": ("WASHINGTON",),
}

# The short state list of the DataFrame rule set.
STATE_CODES_DATAFRAME_RULES = ("NY", "NJ", "PA", "CT", "MA", "FL", "CA", "TX", "VA", "MD", "DC")


def flatten(spellings: dict[str, tuple[str, ...]]) -> dict[str, str]:
    """Spelling -> standard value, with each standard value mapping to itself."""
    out: dict[str, str] = {}
    for standard, variants in spellings.items():
        out[standard] = standard
        for v in variants:
            out[v] = standard
    return out


COLOR_MAP = flatten(COLOR_SPELLINGS)
STATE_MAP = flatten(STATE_SPELLINGS)
# Colour rule set in which ``R`` stays ``R``.
COLOR_MAP_KEEP_R = {k: v for k, v in COLOR_MAP.items() if k != "R"}
STATE_MAP_DATAFRAME_RULES = flatten({c: STATE_SPELLINGS[c] for c in STATE_CODES_DATAFRAME_RULES})


def standardize(c: Column | str, mapping: dict[str, str]) -> Column:
    """Strip and upper-case, then map known spellings; unknown values stay upper-cased.

    Blank or null gives null. The mapping becomes a literal map, so the lookup runs inside
    generated code with no join.
    """
    key = F.upper(strip(col_of(c)))
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(mapping.items()))])
    return (
        F.when(key.isNull() | (key == ""), F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.try_element_at(lookup, key), key))
    )


def raw_key(c: Column | str) -> Column:
    """Stripped and upper-cased value, null when blank; the basis for "changed" counters."""
    key = F.upper(strip(col_of(c)))
    return F.when(key == "", F.lit(None).cast("string")).otherwise(key)
