"""Select the flights that form the edges of the route network."""

from pyspark.sql import DataFrame

from flightlake.functions.status import is_flown


def filter_network_flights(flights: DataFrame) -> DataFrame:
    """Keep flown flights between distinct non-null codes, even if not in the airports table."""
    return flights.filter(is_flown()).filter("origin_airport <> destination_airport")
