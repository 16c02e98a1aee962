"""Schemas and key columns for the ping feed and the files derived from it."""

# The 15 fields of a position report, in feed order.
FIELD_TYPES = {
    "ts": "timestamp",
    "line_id": "bigint",
    "direction": "int",
    "journey_pattern_id": "string",
    "timeframe": "string",
    "vehicle_journey_id": "bigint",
    "operator": "string",
    "congestion": "int",
    "lon": "double",
    "lat": "double",
    "delay": "int",
    "block_id": "bigint",
    "vehicle_id": "bigint",
    "stop_id": "bigint",
    "at_stop": "int",
}
FIELDS = tuple(FIELD_TYPES)
TEXT_FIELDS = tuple(name for name, dtype in FIELD_TYPES.items() if dtype == "string")
NUMERIC_FIELDS = tuple(name for name in FIELDS if name not in TEXT_FIELDS)
# Fields required to compute daily delays and per-stop ping sequences, respectively.
DELAY_FIELDS = ("ts", "line_id", "delay")
STOP_FIELDS = (*DELAY_FIELDS, "stop_id", "vehicle_id", "at_stop")

# Sentinel the feed uses for a missing value.
NULL_MARKER = "null"

LINE_DAY_KEYS = ("line_id", "service_date")
LINE_STOP_DAY_KEYS = ("line_id", "stop_id", "service_date")
# Sort order of the pings at a stop. The columns after the timestamp are only tie-breakers.
STOP_SORT_COLUMNS = ("ts", "vehicle_id", "at_stop", "delay")
VEHICLE_DAY_KEYS = ("vehicle_id", "service_date")
# Journey ids are reused every operating day, so identifying a journey requires this composite key.
JOURNEY_KEYS = ("timeframe", "line_id", "vehicle_id", "vehicle_journey_id")

RAW_PINGS_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)
TYPED_PINGS_SCHEMA = (
    ", ".join(f"{name} {dtype}" for name, dtype in FIELD_TYPES.items())
    + ", service_date date"
)
STOP_LOCATIONS_SCHEMA = "line_id bigint, stop_id bigint, lon double, lat double"
DAILY_DELAYS_SCHEMA = (
    "line_id bigint, service_date date, avg_delay double, first_seen string"
)
DELAY_SERIES_SCHEMA = "line_id bigint, avg_delay double, first_seen string"
LINE_FEATURES_SCHEMA = "line_id bigint, congestions bigint, stops bigint, avg_delay double, first_seen string"


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, such as those above."""
    return [column.split()[0] for column in schema.split(",")]
