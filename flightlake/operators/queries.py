"""Standalone queries that run each transformation on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from flightlake.functions import dates, measures, status
from flightlake.operators import cleaning, enrichment, kpis, ranking
from flightlake.schema import FLIGHT_KEY, ROUTE
from flightlake.sources.deliveries import Deliveries
from flightlake.sources.parquet import (
    read_airlines,
    read_airports,
    read_flight_lines,
    read_flights,
)


def month_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January flights from any year, matching the default Bronze filter."""
    return cleaning.filter_by_month(read_flights(spark, data_dir))


def airline_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the airline dimension to the code and name used for Silver enrichment."""
    airline_lookup = enrichment.build_airline_lookup(read_airlines(spark, data_dir))
    return airline_lookup.withColumnRenamed("lookup_code", "airline_code")


def dimension_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both dimension tables under their Silver column names, labelled by `dimension`."""
    airlines = enrichment.build_airline_lookup(read_airlines(spark, data_dir))
    airports = enrichment.build_airport_lookup(read_airports(spark, data_dir), "origin")
    return airlines.selectExpr("'airlines' AS dimension", "*").unionByName(
        airports.selectExpr("'airports' AS dimension", "*"), allowMissingColumns=True
    )


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the delays, flags and distance of each delivered CSV record from string to integer."""
    records = Deliveries(read_flight_lines(spark, data_dir)).records(
        cleaning.INTEGER_COLUMNS
    )
    return cleaning.cast_integers(records).select(
        "file_name", "line_no", *cleaning.INTEGER_COLUMNS
    )


def flight_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's key and calendar date."""
    return cleaning.with_flight_date(read_flights(spark, data_dir).select(*FLIGHT_KEY))


def flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's key and status."""
    flights = read_flights(spark, data_dir)
    return flights.select(*FLIGHT_KEY, status.flight_status().alias("flight_status"))


def long_delay_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's key and whether it arrived more than an hour late."""
    flights = read_flights(spark, data_dir)
    return flights.select(*FLIGHT_KEY, status.is_long_delay().alias("is_long_delay"))


def delayed_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's key and the 0/1 indicator used to count delayed flights."""
    flights = read_flights(spark, data_dir)
    return flights.select(*FLIGHT_KEY, status.is_delayed().cast("int").alias("delayed"))


def date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's key and its date parts concatenated into a string."""
    return read_flights(spark, data_dir).select(
        *FLIGHT_KEY, dates.date_text().alias("date_text")
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string with its flight count and parsed date."""
    date_counts = (
        date_text(spark, data_dir).groupBy("date_text").agg(measures.total_flights())
    )
    return date_counts.withColumn("flight_date", dates.parse_date(col("date_text")))


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights with integer casts, a flight date, a status and a long-delay flag."""
    return cleaning.clean_flights(read_flights(spark, data_dir))


def join_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights with their airline name."""
    return enrichment.with_airline(
        read_flights(spark, data_dir), read_airlines(spark, data_dir)
    )


def join_origin_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights with the name, city and state of their origin airport."""
    return enrichment.with_origin(
        read_flights(spark, data_dir), read_airports(spark, data_dir)
    )


def join_destination_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights with the name, city and state of their destination airport."""
    flights = read_flights(spark, data_dir)
    return enrichment.with_destination(flights, read_airports(spark, data_dir))


def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights with their airline, origin and destination details."""
    return enrichment.enrich_flights(
        read_flights(spark, data_dir),
        read_airlines(spark, data_dir),
        read_airports(spark, data_dir),
    )


def silver_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Silver rows directly from the input tables, without writing any layer."""
    return enrichment.silver_flights(
        month_filter(spark, data_dir),
        read_airlines(spark, data_dir),
        read_airports(spark, data_dir),
    )


def airline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January delay and cancellation metrics per airline, highest mean delay first."""
    performance = kpis.airline_performance(silver_flights(spark, data_dir))
    return ranking.sort_by_metric(performance, "avg_arrival_delay", "airline_name")


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January's daily flight count, cancellations and mean departure delay in date order."""
    return kpis.daily_summary(silver_flights(spark, data_dir)).orderBy("flight_date")


def sort_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's key and arrival delay, sorted by delay descending."""
    delays = read_flights(spark, data_dir).select(*FLIGHT_KEY, "arrival_delay")
    return ranking.sort_by_metric(delays, "arrival_delay", *FLIGHT_KEY)


def percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded cancellation rate per route."""
    rate = measures.percentage(F.sum("cancelled"), count("*"))
    return (
        read_flights(spark, data_dir)
        .groupBy(*ROUTE)
        .agg(rate.alias("cancellation_rate"))
    )


def round_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay per route, rounded to reporting precision."""
    mean = measures.round_metric(avg("arrival_delay"))
    return (
        read_flights(spark, data_dir)
        .groupBy(*ROUTE)
        .agg(mean.alias("avg_arrival_delay"))
    )
