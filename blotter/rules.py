"""Business rules of the incident analytics, as plain configuration.

Every table here is data, not logic: the functions in ``blotter.functions``
turn them into Spark ``Column`` expressions, so the rules run inside
whole-stage codegen and never as Python code per row.
"""

from __future__ import annotations

# Severity score of each final offense label (exact, case-sensitive match).
# Labels not listed score DEFAULT_SEVERITY.
SEVERITY_BY_TYPE: dict[str, int] = {
    "Homicide": 10,
    "Criminal Sexual Assault": 10,
    "Robbery": 8,
    "Aggravated Assault": 8,
    "Assault": 7,
    "Aggravated Battery": 7,
    "Weapons Violation": 7,
    "Battery": 6,
    "Burglary": 6,
    "Motor Vehicle Theft": 6,
    "Theft": 5,
    "Narcotics": 5,
    "Criminal Damage": 4,
    "Deceptive Practice": 4,
}
DEFAULT_SEVERITY = 3
HIGH_SEVERITY_MIN = 7

# Types with fewer rows than this are folded into RARE_TYPE_LABEL.
RARE_TYPE_MIN_COUNT = 100
RARE_TYPE_LABEL = "Other Crimes"

# Place-description keywords, first matching category wins; matching is a
# case-insensitive substring test, so WAREHOUSE falls under Residence.
LOCATION_CATEGORIES: list[tuple[str, tuple[str, ...]]] = [
    ("Street", ("STREET", "SIDEWALK", "ALLEY")),
    ("Residence", ("RESIDENCE", "APARTMENT", "HOUSE", "DRIVEWAY")),
    ("Commercial", ("RESTAURANT", "STORE", "BANK", "BAR", "GAS STATION", "COMMERCIAL")),
    ("Transport", ("CTA", "VEHICLE", "PARKING", "AIRPORT")),
    ("Public", ("SCHOOL", "PARK", "HOSPITAL", "CHURCH")),
]
OTHER_LOCATION = "Other"
UNKNOWN_LOCATION_DESCRIPTION = "Unknown"

# Offense category by case-sensitive substring of the label, first match wins.
OFFENSE_CATEGORIES: list[tuple[str, tuple[str, ...]]] = [
    ("Violent", ("Homicide", "Criminal Sexual Assault", "Robbery", "Assault", "Battery")),
    ("Property", ("Burglary", "Theft", "Motor Vehicle Theft", "Criminal Damage")),
]
OTHER_OFFENSE = "Other"

# Hour bands (inclusive ranges); hours outside every band are Night.
TIME_OF_DAY_BANDS: list[tuple[str, int, int]] = [
    ("Morning", 6, 11),
    ("Afternoon", 12, 17),
    ("Evening", 18, 21),
]
NIGHT = "Night"
TIME_OF_DAY_ORDER = ["Morning", "Afternoon", "Evening", "Night"]

# Patrol shifts (inclusive hour ranges); other hours are the Night shift.
SHIFT_BANDS: list[tuple[str, int, int]] = [
    ("Day", 7, 14),
    ("Evening", 15, 22),
]

WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# City bounding box for plausible coordinates (bounds included).
CITY_BBOX = {"lat_min": 41.6, "lat_max": 42.1, "lon_min": -87.95, "lon_max": -87.5}

# Load window of the warehouse.
LOAD_START = "2021-01-01 00:00:00"
DEFAULT_AS_OF = "2026-12-31 00:00:00"

# District tiers and actions.
TIER_CRITICAL = "Critical - Immediate Action"
TIER_HIGH = "High Priority"
TIER_STANDARD = "Standard"
ACTION_WEAK = "Increase detective resources"
ACTION_BUSY = "Increase patrol presence"
ACTION_SEVERE = "Deploy specialized units"
ACTION_DEFAULT = "Maintain current levels"

# Patrol size: (min incidents exclusive, min severity exclusive, label).
PATROL_LARGE = "4-5 officers"
PATROL_MEDIUM = "2-3 officers"
PATROL_SMALL = "1-2 officers"

# Prevention strategies: (type substring, location category or None, advice);
# type substrings match ignoring case, first rule wins.
PREVENTION_RULES: list[tuple[str, str | None, str]] = [
    ("theft", "Street", "Install security cameras and increase bike/pedestrian patrols"),
    ("theft", "Commercial", "Business outreach program and alarm system subsidies"),
    ("battery", "Residence", "Domestic violence intervention and community mediation programs"),
    ("burglary", None, "Neighborhood watch activation and property marking campaigns"),
    ("vehicle", None, "Anti-theft device education and parking lot security audits"),
    ("robbery", None, "Enhanced lighting in high-risk areas and targeted patrols"),
]
PREVENTION_DEFAULT = "Community engagement and visibility patrols"
ENFORCEMENT_LOW_RATE = 20
ENFORCEMENT_LOW = "Focus on investigation and evidence collection training"
ENFORCEMENT_OK = "Maintain current enforcement approach"

# Resource reallocation thresholds in percentage points.
REALLOCATION_BAND = 2
REALLOCATE_UP = "Increase resources"
REALLOCATE_DOWN = "Reduce resources"
REALLOCATE_KEEP = "Maintain current"

# Completeness grades of critical raw fields.
CRITICAL_FIELDS = ["date", "primary_type", "latitude", "longitude", "district"]
COMPLETENESS_OK = 95
COMPLETENESS_WARN = 80

# Hotspot risk levels (percentiles of the risk score).
RISK_HIGH_PERCENTILE = 0.90
RISK_MEDIUM_PERCENTILE = 0.75
