"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`.

They outlive any executor, cut the lineage of iterative jobs and, unlike `checkpoint()`, reset the
optimizer's size estimates, which otherwise compound with every self-join.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from flightlake.schema import quoted
from flightlake.sources import files
from flightlake.sources.parquet import publish

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def _get_scratch_root(spark: SparkSession) -> str:
    root_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root_dir:
        return root_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new scratch subdirectory that is deleted on application exit."""
    return f"{files.make_temporary_folder(spark, _get_scratch_root(spark))}/{label}"


@dataclass(frozen=True)
class Stored:
    """A materialized intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    row_count: int
    size_bytes: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the observed size is within the broadcast limit."""
        return self.size_bytes <= BROADCAST_LIMIT_BYTES

    @property
    def lookup(self) -> DataFrame:
        """The rows with a join hint: broadcast if the table is small, otherwise sort-merge."""
        return self.as_lookup(self.rows)

    def as_lookup(self, derived_df: DataFrame) -> DataFrame:
        """Apply the `lookup` join hint to rows derived from this table and no larger than it."""
        return derived_df.hint("broadcast" if self.is_small else "merge")

    def union(self, other: "Stored") -> "Stored":
        """Union both tables by column name, discarding their custom metrics."""
        return Stored(
            self.rows.unionByName(other.rows),
            self.row_count + other.row_count,
            self.size_bytes + other.size_bytes,
            metrics={},
        )


def _row_size_sql(rows: DataFrame) -> str:
    size_terms = [f"{8 * (len(rows.columns) + 1)}L"]
    for name, dtype in rows.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            size_terms.append(f"coalesce(octet_length(string({quoted(name)})), 0)")
    return " + ".join(size_terms)


def store(rows: DataFrame, label: str, **metrics: str) -> Stored:
    """Materialize `rows` in the scratch directory. `metrics` are SQL aggregates to observe."""
    agg_exprs = {
        "row_count": "count(*)",
        "size_bytes": f"sum({_row_size_sql(rows)})",
        **metrics,
    }
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
    stored_df = publish(observed_df, make_scratch_path(rows.sparkSession, label))
    stats = observation.get
    return Stored(
        stored_df, stats.pop("row_count"), stats.pop("size_bytes") or 0, stats
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a `with` block. Spark recomputes any lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
