"""Airport coordinates and great-circle distances."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

EARTH_RADIUS_MILES = 3958.8


def get_airport_coordinates(airports_df: DataFrame) -> DataFrame:
    """Return the minimum valid `position` (`lat` and `lon` in radians) for each `iata_code`."""
    return (
        airports_df.filter(
            "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
        )
        .groupBy("iata_code")
        .agg(
            expr(
                "min(struct(radians(latitude) AS lat, radians(longitude) AS lon)) AS position"
            )
        )
    )


def great_circle_miles(origin: str, dest: str) -> Column:
    """Return the haversine distance in miles between two position columns; null if either is null."""
    haversine = f"""pow(sin(({dest}.lat - {origin}.lat) / 2), 2)
        + cos({origin}.lat) * cos({dest}.lat) * pow(sin(({dest}.lon - {origin}.lon) / 2), 2)"""
    miles = f"{2 * EARTH_RADIUS_MILES} * asin(sqrt(least(1, {haversine})))"
    return expr(f"if({origin} IS NULL OR {dest} IS NULL, NULL, {miles})")
