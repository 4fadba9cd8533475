"""Readers and writers for CSV files with a header row and RFC 4180 quoting."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr

from flightlake.schema import to_ddl
from flightlake.sources import files

# By default Spark escapes quotes with a backslash and trims values on write; both alter the text.
DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fail on a header or type mismatch instead of loading nulls.
STRICT_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST"}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    column_types: Mapping[str, str] | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory or list of files that share a header. Empty fields are null.

    With `column_types`, columns are matched by header name regardless of order and case, unknown
    columns remain strings, and the files are scanned once. Otherwise, Spark infers the schema in
    an extra pass and pads short rows. `multiline` allows line breaks in quoted fields, but makes
    the files non-splittable.
    """
    reader = spark.read.options(**DIALECT_OPTIONS, multiLine=multiline)
    if column_types is None:
        return reader.csv(path, inferSchema=True, enforceSchema=False)
    header = reader.csv(path).columns
    if not header:
        raise ValueError(f"{path} has no header line")
    schema = to_ddl({name: column_types.get(name.lower(), "string") for name in header})
    return reader.options(**STRICT_OPTIONS).schema(schema).csv(path)


def read_mixed_csv(
    spark: SparkSession,
    paths: list[str],
    column_types: Mapping[str, str],
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with different headers using `read_csv` and union them by column name.

    The result has the columns in `column_types` first, followed by any others.
    """
    headers = (
        spark.read.text(files.escape_glob_paths(paths))
        .filter("_metadata.file_block_start = 0 AND trim(value) <> ''")
        .selectExpr(
            "_metadata.file_path", "value", "monotonically_increasing_id() AS line"
        )
        .groupBy("file_path")
        .agg(expr("min_by(value, line) AS header"))
    )
    combined_df = spark.read.schema(to_ddl(column_types)).csv([])
    for _, group_paths in sorted(
        headers.groupBy("header").agg(collect_list("file_path")).collect()
    ):
        group_df = read_csv(
            spark,
            files.escape_glob_paths(map(unquote, group_paths)),
            column_types,
            multiline=multiline,
        )
        combined_df = combined_df.unionByName(group_df, allowMissingColumns=True)
    return combined_df.toDF(*(name.lower() for name in combined_df.columns))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files."""
    df.write.options(**DIALECT_OPTIONS).csv(path)
