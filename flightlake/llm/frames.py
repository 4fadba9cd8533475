"""DataFrame helpers shared by several operators."""

import json
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from flightlake.llm.text import null_to_empty
from flightlake.sources.scratch import Stored

NUM_SALTS = 1024


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer inlines a plain projection into the filters and array lambdas that reference it,
    which could re-split a text once per word. Wrapping the columns in a generator prevents this.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline(array(struct(*fields))))


def typed_literal(value: Any, data_type: str) -> Column:
    """Encode nested lists and dicts of any size as a single literal of SQL type `data_type`."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from literals, without needing Python workers on the executors."""
    return spark.range(0, 1, 1, 1).select(
        inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )


def document_key() -> Column:
    """Return a non-null join key that distinguishes documents with the same id but different text.

    The key sorts by `doc_id`, nulls last.
    """
    return struct(
        isnull("doc_id").alias("anonymous"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(null_to_empty()).alias("text_hash"),
    )


def compute_salt(*columns: Column | str) -> Column:
    """Return a salt in [0, `NUM_SALTS`) for spreading hot keys, deterministic across retries."""
    return pmod(xxhash64(*columns), lit(NUM_SALTS)).cast("smallint")


def join_salted(df: DataFrame, lookup_table: Stored, join_key: str) -> DataFrame:
    """Left-join `df`, which has a `salt` column, to a lookup table with one row per `join_key`.

    The table's `salts` column lists the salts that occur with each key. If the table is too large
    to broadcast, its rows are replicated per salt so that no task receives all rows of a hot key.
    """
    if lookup_table.is_small:
        return df.join(
            lookup_table.as_lookup(lookup_table.rows.drop("salts")), join_key, "left"
        ).drop("salt")
    replicated_df = lookup_table.rows.withColumn("salt", explode("salts")).drop("salts")
    return df.join(replicated_df.hint("merge"), [join_key, "salt"], "left").drop("salt")
