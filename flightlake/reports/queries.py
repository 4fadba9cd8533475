"""Entry points that run each report on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators import kpis
from flightlake.operators.queries import silver_flights
from flightlake.reports import airlines, airports, cube, rankings, routes, summaries
from flightlake.sources.parquet import publish, read_airports, read_flights
from flightlake.sources.scratch import make_scratch_path


def airline_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by January mean arrival delay, including departure delay and cancellations."""
    return rankings.airline_delay_profile(silver_flights(spark, data_dir))


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January flight, cancellation and delay metrics per airline, worst first."""
    return rankings.airline_scorecard(silver_flights(spark, data_dir))


def cancellation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by January cancellation rate."""
    return rankings.cancellation_ranking(silver_flights(spark, data_dir))


def disrupted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days in January by number of delayed flights."""
    return rankings.disrupted_days(silver_flights(spark, data_dir))


def first_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five days of the Gold daily summary."""
    return rankings.first_days(kpis.daily_summary(silver_flights(spark, data_dir)))


def worst_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five airlines with the highest mean arrival delay in January."""
    return rankings.worst_airlines(
        kpis.airline_performance(silver_flights(spark, data_dir))
    )


def top_delayed_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the ten airlines with the highest mean arrival delay in January."""
    return rankings.top_delayed_airlines(
        kpis.airline_performance(silver_flights(spark, data_dir))
    )


def airline_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's monthly delay rate and rank with the previous month and year."""
    return airlines.compute_monthly_trend(read_flights(spark, data_dir))


def rolling_airline_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's daily punctuality over a rolling window of seven calendar days."""
    return airlines.compute_rolling_punctuality(read_flights(spark, data_dir))


def route_adjusted_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's arrival delay with its competitors' on the same routes and months."""
    return airlines.compute_route_adjusted_delay(read_flights(spark, data_dir))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's delay minutes by reported cause."""
    return airlines.delay_cause_breakdown(read_flights(spark, data_dir))


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airline's monthly cancellations by reason."""
    return airlines.cancellation_reasons(read_flights(spark, data_dir))


def airport_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punctuality and cancellations per airport, for both departures and arrivals."""
    flights = read_flights(spark, data_dir)
    return airports.airport_performance(flights, read_airports(spark, data_dir))


def state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, miles and delays by origin and destination state."""
    return airports.state_flows(
        read_flights(spark, data_dir), read_airports(spark, data_dir)
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each airport's departure delays by weekday and hour."""
    return airports.weekday_hour_profile(read_flights(spark, data_dir))


def worst_flights_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most delayed flights per origin airport and month."""
    return airports.find_most_delayed_flights(read_flights(spark, data_dir))


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which an airport's departures were disrupted."""
    return airports.find_disruption_streaks(read_flights(spark, data_dir))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status counts, long delays, and median and p90 arrival delay per route."""
    return routes.route_performance(read_flights(spark, data_dir))


def chronically_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled services that were disrupted on most of their service days in a month."""
    return routes.find_chronically_delayed_services(read_flights(spark, data_dir))


def punctuality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Gold cube by airline, origin and month, and register it as a temporary view."""
    path = f"{make_scratch_path(spark, 'lake')}/gold/punctuality_cube"
    return cube.publish_cube(read_flights(spark, data_dir), path)


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 arrival delay per airline, monthly and overall."""
    return summaries.compute_delay_percentiles(read_flights(spark, data_dir))


def approx_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft per airport, monthly and overall, from stored monthly sketches."""
    sketches = summaries.aircraft_sketches(read_flights(spark, data_dir))
    return summaries.estimate_active_aircraft(
        publish(sketches, make_scratch_path(spark, "aircraft-sketches"))
    )


def approx_frequent_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which airline routes have the most delayed flights, using bounded memory."""
    return summaries.estimate_frequent_delayed_routes(read_flights(spark, data_dir))
