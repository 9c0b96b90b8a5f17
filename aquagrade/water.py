"""Schema, CSV headers, detection limits and quality classes for water-monitoring records."""

from aquagrade.functions.rules import Limit, Rule

SAMPLE_KEY = ("sample_id",)
READING_KEY = ("reading_id",)
LABEL = "water_quality"

# Quality classes, best to worst: A is drinkable, C is drinkable after conventional treatment.
DRINKABLE, TREATABLE, OTHER = 2, 1, 0
CLASS_NAMES = {DRINKABLE: "A", TREATABLE: "C", OTHER: "Other"}
CLASSES = tuple(sorted(CLASS_NAMES))

# Regulatory limits for classes A and C. All bounds are inclusive.
DRINKABLE_RULE = Rule(
    DRINKABLE,
    (
        Limit("ph_min", lower=6.5),
        Limit("ph_max", upper=8.5),
        Limit("do_min", lower=6),
        Limit("bod_max", upper=2),
        Limit("coliform_max", upper=50),
    ),
)
TREATABLE_RULE = Rule(
    TREATABLE,
    (
        Limit("ph_min", lower=6),
        Limit("ph_max", upper=9),
        Limit("do_min", lower=4),
        Limit("bod_max", upper=3),
        Limit("coliform_max", upper=5000),
    ),
)
QUALITY_RULES = (DRINKABLE_RULE, TREATABLE_RULE)
LABEL_INPUTS = tuple(limit.column for limit in DRINKABLE_RULE.limits)

# Sentinel that laboratories use for "below detection limit", and the detection limits in mg/L.
BELOW_DETECTION = "BDL"
DETECTION_LIMITS = {"do_min": 0.3, "bod_max": 1.0}

# Model features: values that a field kit can report without laboratory analysis.
MEASUREMENTS = ("temp_min", "temp_max", "do_min", "ph_min", "ph_max")
CATEGORIES = ("water_body", "state_name")
STUDY_COLUMNS = tuple(dict.fromkeys(CATEGORIES + MEASUREMENTS + LABEL_INPUTS))

# Features compared with each other in exploratory analysis.
KEY_FEATURES = ("do_min", "temp_max", "ph_min", "ph_max")

# Headers in the source CSV files. Each quantity has a "<header> - Min" and a "<header> - Max" column.
# The conductivity header also appears with a mis-encoded micro sign.
DESCRIPTIVE_HEADERS = {
    "STN code": "stn_code",
    "Monitoring Location": "monitoring_location",
    "Year": "sample_year",
    "Type Water Body": "water_body",
    "State Name": "state_name",
}
QUANTITY_HEADERS = {
    "Temperature (C)": "temp",
    "Dissolved": "do",
    "pH": "ph",
    "Conductivity (µmho/cm)": "conductivity",
    "Conductivity (¬µmho/cm)": "conductivity",
    "BOD (mg/L)": "bod",
    "NitrateN (mg/L)": "nitrate",
    "Fecal Coliform (MPN/100ml)": "fecal_coliform",
    "Total Coliform (MPN/100ml)": "coliform",
    "Fecal": "fecal",
}
MEASURED_HEADERS = {
    f"{header} - {suffix}": f"{prefix}_{suffix.lower()}"
    for header, prefix in QUANTITY_HEADERS.items()
    for suffix in ("Min", "Max")
}
CSV_HEADERS = DESCRIPTIVE_HEADERS | MEASURED_HEADERS

DESCRIPTIVE_COLUMNS = tuple(DESCRIPTIVE_HEADERS.values())
MEASURED_COLUMNS = tuple(dict.fromkeys(MEASURED_HEADERS.values()))
RECORD_COLUMNS = DESCRIPTIVE_COLUMNS + MEASURED_COLUMNS

# Raw record column types. Laboratory values remain strings because they can contain sentinels and free text.
RECORD_TYPES = (
    dict.fromkeys(RECORD_COLUMNS, "string")
    | {"sample_year": "int"}
    | dict.fromkeys(("temp_min", "temp_max", "ph_min", "ph_max"), "double")
)
TEXT_MEASUREMENTS = tuple(
    name for name in MEASURED_COLUMNS if RECORD_TYPES[name] == "string"
)
