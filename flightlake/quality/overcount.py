"""Measure how duplicate flights and duplicate dimension keys distort the Gold airline table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flightlake.operators.cleaning import clean_flights
from flightlake.operators.enrichment import silver_flights, with_airline
from flightlake.operators.kpis import compute_airline_metrics
from flightlake.quality.deduplication import deduplicate_flights


def gold_overcount(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Compare each airline's published flight count and delay rate with deduplicated values.

    For the deduplicated metrics, a code with several airline names maps to the minimum name.
    """
    published = compute_airline_metrics(silver_flights(flights, airlines, airports))
    unique_airlines = airlines.groupBy("iata_code").agg(expr("min(airline) AS airline"))
    deduplicated = compute_airline_metrics(
        with_airline(clean_flights(deduplicate_flights(flights)), unique_airlines)
    )
    join_condition = expr("published.airline_name <=> once.airline_name")
    return (
        published.alias("published")
        .join(deduplicated.alias("once"), join_condition, "left")
        .selectExpr(
            "published.airline_name",
            "published.total_flights",
            "coalesce(once.total_flights, 0) AS distinct_flights",
            "published.delay_rate",
            "once.delay_rate AS distinct_delay_rate",
        )
    )
