"""Star schema for SQL analysts: a flight fact table with airline, airport and date dimensions.

Surrogate keys are 64-bit hashes of the natural keys, so they are stable across loads and can be
assigned without a join that could drop or duplicate fact rows. `check` detects hash collisions.
"""

import uuid
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, xxhash64

from flightlake.concurrency import run_concurrently
from flightlake.operators.cleaning import clean_flights
from flightlake.schema import quoted
from flightlake.sources import files
from flightlake.sources.parquet import read_parquet, write_parquet
from flightlake.sources.scratch import store
from flightlake.sources.versioned import VersionedTable

DIMENSIONS = ("airline", "airport", "date")

# Maps each fact table foreign key to its dimension and the natural key column it replaces.
_FOREIGN_KEYS = {
    "airline_key": ("airline", "airline"),
    "origin_key": ("airport", "origin_airport"),
    "destination_key": ("airport", "destination_airport"),
    "date_key": ("date", "flight_date"),
}


class StarSchema:
    """Fact and dimension tables under `root`. A null code marks a dimension's unknown member."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.fact_path = f"{root}/fact_flight"
        self.dimensions = {
            name: VersionedTable(spark, f"{root}/dim_{name}", lit(0))
            for name in DIMENSIONS
        }

    def load(
        self, load_id: int, flights: DataFrame, airlines: DataFrame, airports: DataFrame
    ) -> None:
        """Upsert dimension members from the reference tables and flights, then append the facts.

        Idempotent per `load_id`. Dimensions are written first, so a failed load leaves no orphan
        facts and can be retried.
        """
        partition_path = f"{self.fact_path}/load_id={load_id:d}"
        if files.exists(self.spark, partition_path):
            return
        flights = clean_flights(flights)
        stack_args = ", ".join(
            f"'{name}', string({code})" for name, code in _FOREIGN_KEYS.values()
        )
        used_codes = flights.selectExpr(
            f"stack({len(_FOREIGN_KEYS)}, {stack_args}) AS (dimension, member_code)"
        )
        incoming = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            [
                store(used_codes.distinct(), "used-codes").rows,
                self.spark.range(1).select(
                    explode(lit(list(DIMENSIONS))).alias("dimension")
                ),
                _select_dimension_members(airlines, "airline"),
                _select_dimension_members(airports, "airport"),
            ],
        )
        run_concurrently(
            self.spark, *(partial(self._extend, name, incoming) for name in DIMENSIONS)
        )

        key_cols = (
            _surrogate_key(code).alias(key) for key, (_, code) in _FOREIGN_KEYS.items()
        )
        facts = flights.select(*key_cols, "*").drop(
            *(code for _, code in _FOREIGN_KEYS.values())
        )
        staging_path = f"{self.fact_path}/_drafts/{uuid.uuid4().hex}"
        write_parquet(facts, staging_path)
        files.rename(self.spark, staging_path, partition_path)

    def facts(self) -> DataFrame:
        """Read the fact table, which has one row per loaded flight."""
        return read_parquet(self.spark, self.fact_path)

    def check(self) -> DataFrame:
        """Validate referential integrity and return each member with its `fact_references` count.

        Raises `RuntimeError` unless every key matches exactly one dimension member.
        """
        stack_args = ", ".join(
            f"'{name}', {key}" for key, (name, _) in _FOREIGN_KEYS.items()
        )
        reference_counts = (
            self.facts()
            .selectExpr(
                f"stack({len(_FOREIGN_KEYS)}, {stack_args}) AS (dimension, member_key)"
            )
            .groupBy("dimension", "member_key")
            .count()
        )
        members = (
            table.read().selectExpr(f"'{name}' AS dimension", "*", "true AS is_member")
            for name, table in self.dimensions.items()
        )
        match_count_sql = (
            "count(is_member) OVER (PARTITION BY dimension, member_key) AS matches"
        )
        audit = store(
            reduce(DataFrame.unionByName, members)
            .join(reference_counts, ["dimension", "member_key"], "full")
            .selectExpr("*", "nvl(count, 0) AS fact_references", match_count_sql),
            "member-references",
            faulty="count_if(matches <> 1)",
        )
        if audit.metrics["faulty"]:
            raise RuntimeError(
                f"{audit.metrics['faulty']} keys do not name exactly one member"
            )
        return audit.rows.select(
            "dimension", "member_code", "member_key", "member_name", "fact_references"
        )

    def publish(self, database: str) -> None:
        """Create or replace the `fact_flight` and `dim_<name>` views in a catalog database."""
        view_paths = {"fact_flight": self.fact_path}
        for name, table in self.dimensions.items():
            view_paths[f"dim_{name}"] = (
                f"{table.path}/{table.existing_version().folders[0]}"
            )
        location = f"{self.fact_path}/_catalog"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION ?", [location]
        )
        for view, path in view_paths.items():
            source = f"parquet.{quoted(files.qualify_path(self.spark, path))}"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quoted(database)}.{view} AS FROM {source}"
            )

    def _extend(self, name: str, incoming: DataFrame) -> None:
        table = self.dimensions[name]
        members = incoming.filter(col("dimension") == name).select(
            _surrogate_key("member_code").alias("member_key"),
            "member_code",
            "member_name",
        )
        combined = table.read_like(members, [0]).unionByName(members)
        table.overwrite(
            combined.groupBy("member_key", "member_code").agg(
                expr("min(member_name) AS member_name")
            )
        )


def _surrogate_key(code_col: str) -> Column:
    return xxhash64(col(code_col).cast("string"))


def _select_dimension_members(reference_table: DataFrame, name: str) -> DataFrame:
    return reference_table.filter("iata_code IS NOT NULL").selectExpr(
        f"'{name}' AS dimension",
        "string(iata_code) AS member_code",
        f"{name} AS member_name",
    )
