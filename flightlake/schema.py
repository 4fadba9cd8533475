"""Column names and types of the input tables."""

from collections.abc import Mapping

FLIGHT_TYPES = {
    "year": "int",
    "month": "int",
    "day": "int",
    "day_of_week": "int",
    "airline": "string",
    "flight_number": "bigint",
    "tail_number": "string",
    "origin_airport": "string",
    "destination_airport": "string",
    "scheduled_departure": "int",
    "departure_time": "int",
    "departure_delay": "int",
    "taxi_out": "int",
    "wheels_off": "int",
    "scheduled_time": "int",
    "elapsed_time": "int",
    "air_time": "int",
    "distance": "int",
    "wheels_on": "int",
    "taxi_in": "int",
    "scheduled_arrival": "int",
    "arrival_time": "int",
    "arrival_delay": "int",
    "diverted": "int",
    "cancelled": "int",
    "cancellation_reason": "string",
    "air_system_delay": "int",
    "security_delay": "int",
    "airline_delay": "int",
    "late_aircraft_delay": "int",
    "weather_delay": "int",
}

AIRLINE_TYPES = {"iata_code": "string", "airline": "string"}

AIRPORT_TYPES = {
    "iata_code": "string",
    "airport": "string",
    "city": "string",
    "state": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
}

LINE_TYPES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

MESSAGE_TYPES = {
    "update_id": "bigint",
    "issued_at": "timestamp_ntz",
    "change_type": "string",
}

UPDATE_TYPES = MESSAGE_TYPES | FLIGHT_TYPES

FLIGHT_COLUMNS = tuple(FLIGHT_TYPES)

# Natural key of a flight leg. It is not enforced, so the data may contain duplicates or nulls.
FLIGHT_KEY = ("year", "month", "day", "airline", "flight_number", "origin_airport")

ROUTE = ("origin_airport", "destination_airport")

# Delay minutes for each cause are stored in the column `<cause>_delay`.
DELAY_CAUSES = ("air_system", "security", "airline", "late_aircraft", "weather")


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )
