"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place loses the table if the job fails, and the job cannot read the table it
is writing. Instead, changed partitions are written to new directories, and a small manifest,
written last, lists the single directory for each period. The manifest also records the writer's
progress, so data and progress stay consistent after a restart. Concurrent writers are not
supported.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from flightlake.sources import files
from flightlake.sources.parquet import read_partitions, write_partitions

# The partition directory Spark uses for rows with a null period.
_NULL_PERIOD_PARTITION = "period=__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """The manifest of a table version. `folders` has one table-relative path per period."""

    number: int
    schema: dict
    folders: list[str]
    progress: int | None


@dataclass(frozen=True)
class StagedChange:
    """An uncommitted change. `folder` contains the retained rows and `held` the excluded rows."""

    folder: str
    held: DataFrame


def _generate_data_path() -> str:
    return f"data/{uuid.uuid4().hex}"


def _parse_period(partition_dir: str) -> int:
    return int(partition_dir.rpartition("=")[2])


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A table at `path`, partitioned by `period`, an integer expression for a calendar period.

    The first write determines the schema.
    """

    spark: SparkSession
    path: str
    period: Column

    def version(self, number: int | None = None) -> Version | None:
        """Return the given version (the latest by default), or None if it does not exist."""
        path = self._version_path(self._latest_number() if number is None else number)
        manifest = files.read_json(self.spark, path)
        return Version(**manifest) if manifest else None

    def existing_version(self, number: int | None = None) -> Version:
        """Like `version`, but raise FileNotFoundError if the version does not exist."""
        version = self.version(number)
        if version is None:
            raise FileNotFoundError(f"no such version of the table at {self.path}")
        return version

    def has_reached(self, progress: int) -> bool:
        """Return whether the committed progress marker is at least `progress`."""
        latest = self.version()
        return (
            latest is not None
            and latest.progress is not None
            and latest.progress >= progress
        )

    def periods_of(self, df: DataFrame) -> dict[int, int]:
        """Return the row count for each period in `df`."""
        return dict(df.groupBy(self.period).count().collect())

    def read(
        self, periods: Collection[int] | None = None, *, number: int | None = None
    ) -> DataFrame:
        """Read the given version (the latest by default), pruning partitions to `periods`."""
        version = self.existing_version(number)
        paths = {
            _parse_period(folder): f"{self.path}/{folder}" for folder in version.folders
        }
        selected_periods = sorted(paths if periods is None else paths.keys() & periods)
        schema = StructType.fromJson(version.schema)
        return read_partitions(
            self.spark, [paths[period] for period in selected_periods], schema
        )

    def read_like(self, template_df: DataFrame, periods: Collection[int]) -> DataFrame:
        """Read `periods`. Before the first write, return no rows with `template_df`'s schema."""
        if self.version() is None:
            return template_df.limit(0)
        return self.read(periods)

    def overwrite(self, df: DataFrame, progress: int | None = None) -> None:
        """Replace the entire table with `df`."""
        self._commit(self.version(), df, [], progress)

    def copy(self, existing_df: DataFrame, *, hold: str) -> StagedChange:
        """Stage a change by copying existing rows to new files in one pass, without a shuffle.

        `hold` names an extra boolean column. Rows where it is true are written to a separate
        directory that no version references.
        """
        staging_dir = _generate_data_path()
        df = existing_df.withColumn(
            "period", when(col(hold), None).otherwise(self.period)
        )
        write_partitions(
            df.drop(hold), f"{self.path}/{staging_dir}", "period", shuffle=False
        )
        held_path = f"{self.path}/{staging_dir}/{_NULL_PERIOD_PARTITION}"
        paths = [held_path] if files.exists(self.spark, held_path) else []
        return StagedChange(
            staging_dir,
            read_partitions(self.spark, paths, existing_df.drop(hold).schema),
        )

    def replace(
        self,
        periods: Collection[int],
        df: DataFrame,
        progress: int | None = None,
        *,
        copied: StagedChange | None = None,
    ) -> None:
        """Overwrite the partitions for `periods` with `df`, which may be derived from this table.

        `copied` is a change staged by `copy` for the same periods. Its rows are committed along
        with `df`, except for those in `copied.held`.
        """
        previous = self.version()
        replaced_periods = set(periods)
        retained_dirs = (
            [
                name
                for name in previous.folders
                if _parse_period(name) not in replaced_periods
            ]
            if previous
            else []
        )
        self._commit(previous, df, retained_dirs, progress, copied)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], progress: int | None = None
    ) -> None:
        """Upsert `df` on the non-null `keys`, rewriting only the partitions it touches.

        `df` is evaluated several times, so it should be cached.
        """
        periods = self.periods_of(df)
        unmatched_df = self.read_like(df, periods).join(df, list(keys), "left_anti")
        self.replace(periods, unmatched_df.unionByName(df), progress)

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"

    def _latest_number(self) -> int:
        """From the pointer, which a crash can leave behind the last commit or half-written."""
        try:
            number = (
                files.read_json(self.spark, f"{self.path}/versions/latest.json") or 0
            )
        except json.JSONDecodeError:
            number = 0
        while files.exists(self.spark, self._version_path(number + 1)):
            number += 1
        return number

    def _commit(
        self,
        previous: Version | None,
        df: DataFrame,
        retained_dirs: list[str],
        progress: int | None,
        copied: StagedChange | None = None,
    ) -> None:
        output_dir = copied.folder if copied else _generate_data_path()
        write_partitions(
            df.withColumn("period", self.period), f"{self.path}/{output_dir}", "period"
        )
        new_partitions = files.list_matching_names(
            self.spark, f"{self.path}/{output_dir}/period=*"
        )
        if copied:
            new_partitions = [
                name for name in new_partitions if name != _NULL_PERIOD_PARTITION
            ]

        previous = previous or Version(
            -1, df.schema.jsonValue(), folders=[], progress=None
        )
        version = Version(
            previous.number + 1,
            previous.schema,
            retained_dirs + [f"{output_dir}/{name}" for name in new_partitions],
            previous.progress if progress is None else progress,
        )
        temp_manifest_path = f"{self.path}/{output_dir}/_version.json"
        files.write_json(self.spark, temp_manifest_path, asdict(version))
        files.rename(self.spark, temp_manifest_path, self._version_path(version.number))
        files.write_json(
            self.spark, f"{self.path}/versions/latest.json", version.number
        )
