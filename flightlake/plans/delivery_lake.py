"""A data lake that ingests delivered CSV files incrementally, skipping files already loaded.

Each run writes one directory with its new Bronze and Silver rows, a ledger of the files it loaded,
and both Gold tables, built by merging its totals with the previous run's. The directory is
committed with a single rename, so a failed run changes no table and is safe to retry.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flightlake.concurrency import run_concurrently
from flightlake.operators import kpis
from flightlake.operators.enrichment import silver_flights
from flightlake.plans.gold import sort_gold_tables, union_gold_tables
from flightlake.plans.lake import AIRLINE_PERFORMANCE, DAILY_SUMMARY
from flightlake.schema import FLIGHT_COLUMNS
from flightlake.sources import files
from flightlake.sources.deliveries import Deliveries, load_permissive, read_lines
from flightlake.sources.parquet import publish, read_parquet, write_parquet
from flightlake.sources.scratch import store

_LEDGER_SCHEMA = "file_name string, records bigint"


class DeliveryLake:
    """An incremental lake at `root` that enriches Silver rows from `airlines` and `airports`."""

    def __init__(
        self, spark: SparkSession, root: str, airlines: DataFrame, airports: DataFrame
    ):
        self.spark = spark
        self.root = root
        self._lists = airlines, airports

    def runs(self) -> int:
        """Return the number of committed runs, including the initial load."""
        return len(files.list_matching_names(self.spark, f"{self.root}/runs/*"))

    def start(self, flights: DataFrame) -> None:
        """Initialize the lake with the historical flights that precede all deliveries."""
        if self.runs():
            raise FileExistsError(f"there already is a lake at {self.root}")
        empty_file_names = (
            self.spark.read.schema(_LEDGER_SCHEMA).parquet().select("file_name")
        )
        self._run(
            0,
            flights.selectExpr("string(NULL) AS file_name", *FLIGHT_COLUMNS),
            empty_file_names,
        )

    def load(self, lines: DataFrame) -> int:
        """Ingest the files in `lines` whose names are not yet loaded and return the file count."""
        file_names = lines.select("file_name").distinct()
        new_files = store(
            file_names.join(self.loaded_files(), "file_name", "left_anti"), "new-files"
        )
        if new_files.row_count:
            deliveries = Deliveries(
                lines.join(new_files.lookup, "file_name", "left_semi")
            )
            records = load_permissive(deliveries, FLIGHT_COLUMNS).drop("line_no")
            self._run(self.runs(), records, new_files.rows)
        return new_files.row_count

    def load_folder(self, directory: str) -> int:
        """Like `load`, for the files in a directory. Files already loaded are not opened."""
        source_files = self.spark.read.load(directory, "binaryFile")
        file_listing = source_files.selectExpr(
            "path", "_metadata.file_path AS file_name"
        )
        new_files = file_listing.join(
            self.loaded_files(), "file_name", "left_anti"
        ).collect()
        paths = files.escape_glob_paths(row.path for row in new_files)
        return self.load(read_lines(self.spark, paths)) if paths else 0

    def loaded_files(self) -> DataFrame:
        """Return each loaded `file_name` with its row count in `records`."""
        return read_parquet(
            self.spark, f"{self.root}/runs/*/loaded_files", _LEDGER_SCHEMA
        )

    def read(self, layer: str) -> DataFrame:
        """Read all rows of the "bronze" or "silver" layer, including their source `file_name`."""
        return read_parquet(self.spark, f"{self.root}/runs/*/{layer}")

    def gold(self) -> DataFrame:
        """Return the union of both Gold tables as of the latest run."""
        latest_run_dir = self._folder(self.runs() - 1)
        tables = (AIRLINE_PERFORMANCE, DAILY_SUMMARY)
        return union_gold_tables(
            *(
                read_parquet(self.spark, f"{latest_run_dir}/{table.name}")
                for table in tables
            )
        )

    def _folder(self, run_number: int) -> str:
        return f"{self.root}/runs/{run_number:09d}"

    def _run(self, run_number: int, flights: DataFrame, file_names: DataFrame) -> None:
        staging_dir = f"{self.root}/_drafts/{uuid.uuid4().hex}"
        bronze = publish(flights, f"{staging_dir}/bronze")
        totals = kpis.compute_gold_totals(
            publish(silver_flights(bronze, *self._lists), f"{staging_dir}/silver")
        )
        if run_number:
            previous_totals = read_parquet(
                self.spark, f"{self._folder(run_number - 1)}/totals", totals.schema
            )
            totals = kpis.merge_gold_totals(previous_totals, totals)
        gold = sort_gold_tables(
            *kpis.build_gold_from_totals(publish(totals, f"{staging_dir}/totals"))
        )
        record_counts = bronze.groupBy("file_name").agg(expr("count(*) AS records"))
        tables = {table.name: df for table, df in gold.items()}
        tables["loaded_files"] = file_names.join(
            record_counts, "file_name", "left"
        ).fillna({"records": 0})
        writes = (
            partial(write_parquet, df, f"{staging_dir}/{name}")
            for name, df in tables.items()
        )
        run_concurrently(self.spark, *writes)
        files.rename(self.spark, staging_dir, self._folder(run_number))
