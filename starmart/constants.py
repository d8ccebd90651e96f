"""Road-crash domain constants, kept in one place.

Everything else in the package takes these as default arguments, so a caller with
other labels or windows passes its own.
"""

# Australian states and territories, in the order used for "first state in a label" lookups.
STATES = ["NSW", "Vic", "Qld", "SA", "WA", "Tas", "NT", "ACT"]

# Jurisdiction digit (fifth digit of a crash id) to upper-case state code; other digits map to null.
STATE_BY_ID_DIGIT = {1: "NSW", 2: "VIC", 3: "QLD", 4: "SA", 5: "WA", 6: "TAS", 7: "NT", 8: "ACT"}

# Remoteness categories, in report order; a full label reads "<category> Australia (<state>)".
REMOTENESS_CATEGORIES = ["Major Cities", "Inner Regional", "Outer Regional", "Remote", "Very Remote"]

# Inclusive window of crash years the warehouse keeps.
FIRST_YEAR = 2001
LAST_YEAR = 2023

# Values that count as "missing" labels besides SQL NULL.
UNKNOWN_LABELS = ["Unknown", "-9"]

# Text values that mark a vehicle flag as true.
TRUTHY_FLAGS = ["Yes", "1"]

# Vehicle flags in priority order with the label each one gives.
VEHICLE_PRIORITY = [
    ("articulated_truck_involvement", "Articulated Truck"),
    ("heavy_rigid_truck_involvement", "Heavy Rigid Truck"),
    ("bus_involvement", "Bus"),
]

# Vehicle groups of the by-vehicle report: (label, flag column).
VEHICLE_GROUPS = [
    ("Bus", "bus_involvement"),
    ("Heavy Rigid Truck", "heavy_rigid_truck_involvement"),
    ("Articulated Truck", "articulated_truck_involvement"),
]

# Month sets of the season calendar.
SEASON_MONTHS = {
    "Summer": [12, 1, 2],
    "Autumn": [3, 4, 5],
    "Winter": [6, 7, 8],
    "Spring": [9, 10, 11],
}
HOLIDAY_SEASON_MONTHS = [11, 12, 1]
SCHOOL_HOLIDAY_MONTHS = [1, 4, 7, 9, 10]
TOURISM_PEAK_MONTHS = [12, 1, 2]
TOURISM_SECONDARY_PEAK_MONTHS = [6, 7]

# Column names of the crash extract, in table order.
CRASH_COLUMNS = [
    "crash_id", "state", "month", "year", "dayweek", "time", "crash_type", "number_fatalities",
    "bus_involvement", "heavy_rigid_truck_involvement", "articulated_truck_involvement",
    "speed_limit", "road_type", "christmas_period", "easter_period", "remoteness_area",
    "sa4_name", "lga_name", "day_of_week", "time_of_day",
]
CRASH_TYPES = {
    "crash_id": "bigint", "month": "int", "number_fatalities": "int",
}

# Column names of the person extract, in table order.
PERSON_COLUMNS = ["crash_id", "state", "year", "month", "road_user", "gender", "age", "age_group", "lga_name"]
PERSON_TYPES = {"crash_id": "bigint", "month": "int", "age": "double"}

# Alternative source header spellings (after normalisation) and the column each one fills.
HEADER_ALIASES = {
    "national_road_type": "road_type",
    "national_remoteness_areas": "remoteness_area",
    "sa4_name_2021": "sa4_name",
    "national_lga_name_2021": "lga_name",
    "remoteness_area": "remoteness_area",
}

# File names of the two population reports.
LGA_REPORT_FILE = "lga_population_2021.csv"
REMOTENESS_REPORT_FILE = "remoteness_population_2021.csv"

# Header markers of the LGA report.
LGA_HEADER_MARKERS = ["LGA", "Code", "Name"]
