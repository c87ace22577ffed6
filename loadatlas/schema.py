"""Column names, code lists and thresholds shared by the jobs.

The values here fix what the jobs compute: hour column names of a daily
load profile, the American Community Survey (ACS) variables the census jobs
keep, the legal place types and the size thresholds.
"""

from __future__ import annotations

# Hour columns of a daily load profile: h00 ... h23 (load in kW for that hour).
HOURS: list[str] = [f"h{h:02d}" for h in range(24)]
# The same hours as delivered load files and the roll-up's published result name them.
NUMBERED_HOURS: list[str] = [str(h) for h in range(24)]

# Load-curve columns every roll-up needs besides the hours.
LOAD_KEYS: list[str] = ["geoid", "charge_category", "scenario", "year"]
LOAD_REQUIRED: list[str] = LOAD_KEYS + ["ports"] + HOURS

# Crosswalk columns that every roll-up needs besides its target column.
CROSSWALK_REQUIRED: list[str] = ["destination_bgrp", "charger_type", "weight"]

# Keys of the roll-up besides the target (place, utility, state ...).
ROLLUP_KEYS: list[str] = ["charge_category", "scenario", "year"]

# ACS 5-year variables kept by the census jobs, as (estimate code, readable name),
# in the order the output tables list them.
ACS_VARIABLES: list[tuple[str, str]] = [
    ("B01003_001E", "total_pop"),
    ("B23025_005E", "unemployed"),
    ("B23025_003E", "civilian_labor"),
    ("B19001_002E", "income_less_10k"),
    ("B19001_003E", "income_10k_15k"),
    ("B19001_004E", "income_15k_20k"),
    ("B19001_005E", "income_20k_25k"),
    ("B19001_006E", "income_25k_30k"),
    ("B19001_007E", "income_30k_35k"),
    ("B19001_008E", "income_35k_40k"),
    ("B19001_009E", "income_40k_45k"),
    ("B19001_010E", "income_45k_50k"),
    ("B19001_011E", "income_50k_60k"),
    ("B19001_012E", "income_60k_75k"),
    ("B19001_013E", "income_75k_100k"),
    ("B19001_014E", "income_100k_125k"),
    ("B19001_015E", "income_125k_150k"),
    ("B19001_016E", "income_150k_200k"),
    ("B19001_017E", "income_more_200k"),
    ("B15003_022E", "bachelors"),
    ("B15003_023E", "masters"),
    ("B15003_025E", "doctorate"),
    ("B15003_001E", "pop_above_25"),
]
ACS_CODES: list[str] = [code for code, _ in ACS_VARIABLES]
ACS_NAMES: list[str] = [name for _, name in ACS_VARIABLES]
INCOME_NAMES: list[str] = [name for name in ACS_NAMES if name.startswith("income_")]

# Census legal/statistical area codes (LSAD) of the place types the census job keeps.
PLACE_LSAD_CODES: tuple[str, ...] = ("25", "48", "70", "57", "43", "06", "28")

# Places need strictly more residents than this.
POPULATION_THRESHOLD = 10000
# Minimum land area in square metres (about three H3 resolution-8 cells).
AREA_THRESHOLD_M2 = 2_220_000

# Numeric values below this are ACS sentinels (-666666666, -555555555, -222222222 ...).
ACS_SENTINEL_BELOW = -100_000_000

# Coordinate systems the boundary jobs accept.
WGS84 = 4326
NAD83 = 4269
