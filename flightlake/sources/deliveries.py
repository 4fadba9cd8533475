"""Ingestion of CSV deliveries from raw text lines, where columns and their order vary by file.

Spark's CSV reader applies one schema to all files. This module instead joins each line to its
file's header, so one job can load any number of schemas, however the lines are partitioned.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, transform

from flightlake.concurrency import run_concurrently
from flightlake.functions.csv_text import (
    WIDENING_TYPES,
    infer_type_index,
    split_fields,
    try_cast_integer,
)
from flightlake.functions.dates import flight_date
from flightlake.functions.text import upper_case
from flightlake.schema import FLIGHT_COLUMNS, FLIGHT_TYPES
from flightlake.sources.parquet import write_counted
from flightlake.sources.scratch import store

log = logging.getLogger(__name__)

# Columns present in every delivery.
CORE_COLUMNS = (
    "year",
    "month",
    "day",
    "airline",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "departure_time",
    "departure_delay",
    "arrival_delay",
    "distance",
    "diverted",
    "cancelled",
)

# A record is rejected if one of these is neither empty nor a number.
VALIDATED_NUMERIC_COLUMNS = (
    "departure_delay",
    "arrival_delay",
    "distance",
    "diverted",
    "cancelled",
)

# Lines are joined to their header by file and block, so a large file does not skew the join.
LINES_PER_BLOCK = 1_000_000


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the files at `path` as lines numbered from 1, keeping large files splittable."""
    # The IDs increase within a split. Materialize them so both uses below see the same values.
    lines = store(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        ),
        "lines",
    ).rows
    cumulative_line_count = "sum(count(*)) OVER (PARTITION BY file_name ORDER BY split)"
    split_offsets = lines.groupBy("file_name", "split").agg(
        expr(f"{cumulative_line_count} - max(serial) AS shift")
    )
    return lines.join(
        store(split_offsets, "splits").lookup, ["file_name", "split"]
    ).selectExpr("file_name", "serial + shift AS line_no", "line_text")


class Deliveries:
    """Parser for raw CSV lines with the columns `file_name`, `line_no` and `line_text`.

    A file's lowest-numbered line is its header. Later lines that are empty or repeat the header
    are skipped, and all others are records.
    """

    def __init__(self, lines: DataFrame):
        self._lines = lines.selectExpr("*", f"line_no DIV {LINES_PER_BLOCK} AS block")
        blocks = self._lines.groupBy("file_name", "block").agg(
            expr("count(*) AS block_lines"),
            expr(
                "min(min(struct(line_no, line_text))) OVER (PARTITION BY file_name) AS first"
            ),
        )
        headers = blocks.selectExpr(
            "* EXCEPT (first)",
            "first.line_no AS header_no",
            "first.line_text AS header",
        )
        self._headers = store(
            headers.withColumn("names", split_fields("header")),
            "headers",
            lines="coalesce(sum(block_lines), 0)",
        )

    @property
    def line_count(self) -> int:
        """Total number of lines, including headers and skipped lines."""
        return self._headers.metrics["lines"]

    def columns(self) -> DataFrame:
        """Return the raw `column_name` and 1-based `column_position` of each file's columns."""
        file_headers = self._headers.rows.filter(
            f"block = header_no DIV {LINES_PER_BLOCK}"
        )
        return file_headers.selectExpr("file_name", "posexplode(names)").selectExpr(
            "file_name", "pos + 1 AS column_position", "col AS column_name"
        )

    def lines(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return every line with its `kind`, `fields` and `header_width`, and `columns` as strings.

        Each column resolves to the first field with that name (case-insensitive), and is null if
        the field is missing or empty.
        """
        normalized_names = transform("names", upper_case)
        column_positions = self._headers.lookup.withColumn(
            "names", normalized_names
        ).selectExpr(
            "* EXCEPT (names, block_lines)",
            "size(names) AS header_width",
            *(
                f"int(array_position(names, '{name.upper()}')) - 1 AS {name}"
                for name in columns
            ),
        )
        kind_expr = """CASE WHEN line_no = header_no THEN 'header'
                       WHEN line_text IN ('', header) THEN 'skipped' ELSE 'record' END"""
        lines_with_header = self._lines.join(column_positions, ["file_name", "block"])
        return lines_with_header.withColumn(
            "fields", split_fields("line_text")
        ).selectExpr(
            "file_name",
            "line_no",
            "line_text",
            f"{kind_expr} AS kind",
            "fields",
            "header_width",
            *(f"nullif(get(fields, {name}), '') AS {name}" for name in columns),
        )

    def records(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return `lines(columns)` without the headers and skipped lines."""
        return self.lines(columns).filter("kind = 'record'")


def infer_schemas(deliveries: Deliveries) -> DataFrame:
    """Infer the narrowest type for each column of each file and count its non-empty values."""
    values = (
        deliveries.records()
        .selectExpr("file_name", "posexplode(fields)")
        .filter("col <> ''")
    )
    column_stats = values.groupBy("file_name", expr("pos + 1 AS column_position")).agg(
        F.max(infer_type_index("col")).alias("widest"),
        expr("count(*) AS filled_values"),
    )
    type_names = ", ".join(f"'{name}'" for name in WIDENING_TYPES)
    return (
        deliveries.columns()
        .join(column_stats, ["file_name", "column_position"], "left")
        .selectExpr(
            "file_name",
            "column_position",
            "column_name",
            f"coalesce(elt(widest + 1, {type_names}), 'string') AS inferred_type",
            "coalesce(filled_values, 0) AS filled_values",
        )
    )


def _build_numeric_casts(columns: Sequence[str]) -> dict[str, Column]:
    numeric_columns = [name for name in columns if FLIGHT_TYPES[name] != "string"]
    return {
        name: try_cast_integer(name, FLIGHT_TYPES[name]) for name in numeric_columns
    }


def load_permissive(
    deliveries: Deliveries, columns: Sequence[str] = CORE_COLUMNS
) -> DataFrame:
    """Load all records as typed rows. Unparseable numbers become null, so no record is dropped."""
    typed_records = deliveries.records(columns).withColumns(
        _build_numeric_casts(columns)
    )
    return typed_records.select("file_name", "line_no", *columns)


@dataclass(frozen=True)
class LineCounts:
    """Number of delivered lines by load outcome."""

    accepted: int
    rejected: int
    skipped: int
    headers: int


def _with_rejection_reason(deliveries: Deliveries, columns: Sequence[str]) -> DataFrame:
    """Return all lines, typed, with `reason` set to the first failed check for invalid records."""
    not_null_flags = (
        f"{name} IS NOT NULL AS {name}_filled" for name in VALIDATED_NUMERIC_COLUMNS
    )
    typed_lines = (
        deliveries.lines(columns)
        .selectExpr("*", *not_null_flags)
        .withColumns(_build_numeric_casts(columns))
    )
    has_invalid_number = " OR ".join(
        f"{name}_filled AND {name} IS NULL" for name in VALIDATED_NUMERIC_COLUMNS
    )
    return typed_lines.withColumn("flight_date", flight_date()).selectExpr(
        "*",
        f"""CASE WHEN kind <> 'record' THEN NULL
                 WHEN size(fields) <> header_width THEN 'field_count'
                 WHEN {has_invalid_number} THEN 'bad_number'
                 WHEN flight_date IS NULL THEN 'bad_date' END AS reason""",
    )


def load_or_quarantine(
    deliveries: Deliveries,
    accepted_path: str,
    quarantine_path: str,
    columns: Sequence[str] = FLIGHT_COLUMNS,
) -> LineCounts:
    """Write valid records to a typed table and quarantine invalid lines with a rejection reason.

    Neither path may already exist, and `columns` must include the date parts and
    `VALIDATED_NUMERIC_COLUMNS`. Raises `RuntimeError` if the resulting counts do not reconcile
    with the number of delivered lines.
    """
    validated_lines = _with_rejection_reason(deliveries, columns)

    def write_filtered(
        condition: str, output_columns: Sequence[str], path: str
    ) -> tuple[int, dict[str, int]]:
        # Observing here also blocks predicate pushdown, which would duplicate the parsing
        # expressions in the filter.
        observation = Observation()
        observed_lines = validated_lines.observe(
            observation,
            expr("count_if(kind = 'skipped') AS skipped"),
            expr("count_if(kind = 'header') AS headers"),
        )
        output_df = observed_lines.filter(condition).select(
            "file_name", "line_no", *output_columns
        )
        return write_counted(output_df, path), observation.get

    (accepted_count, non_record_counts), (rejected_count, _) = run_concurrently(
        validated_lines.sparkSession,
        lambda: write_filtered(
            "kind = 'record' AND reason IS NULL", columns, accepted_path
        ),
        lambda: write_filtered(
            "reason IS NOT NULL", ["reason", "line_text"], quarantine_path
        ),
    )
    counts = LineCounts(accepted_count, rejected_count, **non_record_counts)
    if (
        accepted_count + rejected_count + counts.skipped + counts.headers
        != deliveries.line_count
    ):
        raise RuntimeError(
            f"{counts} do not add up to {deliveries.line_count} delivered lines"
        )
    log.info("Loaded deliveries: %s", counts)
    return counts
