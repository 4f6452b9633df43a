"""Schemas for the trip record and the input tables."""

# The 18 trip fields, in the order they appear in a line of text.
TRIP_FIELDS = {
    "vendor_id": "int",
    "pickup_ts": "timestamp",
    "dropoff_ts": "timestamp",
    "passenger_count": "int",
    "trip_distance": "float",
    "rate_code_id": "int",
    "store_and_fwd_flag": "string",
    "pickup_location_id": "int",
    "dropoff_location_id": "int",
    "payment_type": "int",
    "fare_amount": "float",
    "extra": "float",
    "mta_tax": "float",
    "tip_amount": "float",
    "tolls_amount": "float",
    "improvement_surcharge": "float",
    "total_amount": "float",
    "congestion_surcharge": "float",
}

TRIP_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TRIP_FIELDS.items()
)

TABLE_SCHEMAS = {
    "trips": f"trip_id bigint, {TRIP_SCHEMA}",
    "trip_feed": f"message_id bigint, received_ts timestamp, {TRIP_SCHEMA}",
    "unchecked_feed": f"message_id bigint, received_ts timestamp, {TRIP_SCHEMA}",
    "trip_amendments": f"amendment_id bigint, trip_id bigint, issued_ts timestamp, change_kind string, {TRIP_SCHEMA}",
    "trip_lines": "line_id bigint, file_name string, line_text string",
    "city_zones": (
        "location_id bigint, zone_name string, district string, zone_kind string, east_miles double, north_miles double"
    ),
}

# The only fields that the two reports read.
REPORT_FIELDS = (
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "rate_code_id",
)

# Maximum cab capacity. A higher count is a data entry error.
MAX_PASSENGERS = 9

ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")
VENDOR_WINDOW_KEY = ("vendor_id", "window_start")
ARRIVAL_ORDER = ("received_ts", "message_id")


def get_fields_by_type(*data_types: str) -> list[str]:
    """Return the names of the trip fields with any of the given data types, in schema order."""
    return [name for name, data_type in TRIP_FIELDS.items() if data_type in data_types]


def parse_column_types(schema: str) -> dict[str, str]:
    """Map column names to data types for a flat DDL schema such as "vendor_id int, pickup_ts timestamp"."""
    return dict(column.split() for column in schema.split(", "))


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema, in order."""
    return list(parse_column_types(schema))
