"""Diff and reconcile two versions of the flights table, independently of the update feed."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    get,
    lit,
    md5,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from flightlake.operators.screening import screen_by_hash
from flightlake.schema import FLIGHT_KEY, quoted
from flightlake.settings import estimate_row_count, limit_task_size
from flightlake.sources.parquet import publish
from flightlake.sources.scratch import store


def diff_versions(
    old_df: DataFrame, new_df: DataFrame, *, growth: Observation | None = None
) -> DataFrame:
    """Return one row per flight key whose rows differ. Comparison is null-safe and counts duplicates.

    `difference` is `added`, `removed` or `changed`. For a changed key, `changed_columns` lists the
    columns whose value sets differ. The versions are first compared by a 128-bit row digest, and
    only candidate keys are then compared column by column: row to row if neither version has
    duplicates of the key, and by value sets otherwise.

    `growth` records the row count of `new_df` minus that of `old_df` as `net`, with no extra scan.
    """
    columns = [name.lower() for name in old_df.columns]
    combined_df = old_df.selectExpr("*", "false AS is_new").unionByName(
        new_df.selectExpr("*", "true AS is_new")
    )
    with limit_task_size(combined_df.sparkSession, estimate_row_count(combined_df)):
        changed_hashes = _find_changed_keys(
            combined_df, xxhash64(*FLIGHT_KEY), columns
        ).toDF("key_hash")
        # Observe this in the shuffle-free pass, where task retries cannot cause double counting.
        row_delta = expr("count_if(is_new) - count_if(NOT is_new) AS net")
        observed_df = (
            combined_df if growth is None else combined_df.observe(growth, row_delta)
        )
        candidates, _ = screen_by_hash(
            observed_df, store(changed_hashes, "differing-hashes").rows, FLIGHT_KEY
        )
        keyed_df = store(candidates, "candidates").rows.withColumn(
            "flight_key", struct(*FLIGHT_KEY)
        )
        row_diffs = store(_diff_rows(keyed_df, columns), "paired-rows").rows
        has_duplicates = expr("old_rows > 1 OR new_rows > 1")
        duplicates_df = _filter_by_keys(
            keyed_df, row_diffs.filter(has_duplicates).select("flight_key")
        )
        changed_keys = (
            _find_changed_keys(duplicates_df, col("flight_key"), columns)
            .toDF("flight_key")
            .distinct()
        )
        set_diffs = store(
            _diff_value_sets(_filter_by_keys(keyed_df, changed_keys), columns),
            "repeated-keys",
        ).rows
    key_diffs = row_diffs.filter(~has_duplicates).unionByName(set_diffs)
    changed_columns = array_join(
        transform("places", lambda index: get(lit(columns), index)), ","
    )
    return key_diffs.withColumn("changed", changed_columns).selectExpr(
        "flight_key.*",
        "if(old_rows = 0, 'added', if(new_rows = 0, 'removed', 'changed')) AS difference",
        "old_rows",
        "new_rows",
        "if(difference = 'changed', changed, NULL) AS changed_columns",
    )


def _find_changed_keys(
    combined_df: DataFrame, key: Column, columns: list[str]
) -> DataFrame:
    """Return the `key` of each distinct row whose count differs between the two versions."""
    digest = unhex(md5(to_json(struct(*map(quoted, columns)))))
    return (
        combined_df.groupBy(key.alias("key"), digest)
        .agg(expr("sum(if(is_new, 1, -1)) AS gained"))
        .filter("gained <> 0")
        .select("key")
    )


def _filter_by_keys(combined_df: DataFrame, keys: DataFrame) -> DataFrame:
    return combined_df.join(
        store(keys, "flight-keys").lookup, "flight_key", "left_semi"
    )


def _diff_rows(combined_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each key's row counts and the indexes of its changed columns (`places`).

    `places` is only meaningful if neither version has duplicates of the key. Keys with a single
    identical row in both versions are excluded.
    """
    row_struct = f"struct({', '.join(map(quoted, columns))})"
    changed_indexes = ", ".join(
        f"if(before.{quoted(name)} <=> after.{quoted(name)}, NULL, {index})"
        for index, name in enumerate(columns)
    )
    return (
        combined_df.groupBy(xxhash64("flight_key"), "flight_key")
        .agg(
            expr("count_if(NOT is_new) AS old_rows"),
            expr("count_if(is_new) AS new_rows"),
            expr(f"first({row_struct}) FILTER (WHERE NOT is_new) AS before"),
            expr(f"first({row_struct}) FILTER (WHERE is_new) AS after"),
        )
        .withColumn("places", expr(f"array_compact(array({changed_indexes}))"))
        .select("flight_key", "old_rows", "new_rows", "places")
        .filter("old_rows <> 1 OR new_rows <> 1 OR size(places) > 0")
    )


def _diff_value_sets(combined_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each key's row counts and the indexes (`places`) of columns whose value sets differ."""
    stack_args = ", ".join(
        f"{index}, string({quoted(name)})" for index, name in enumerate(columns)
    )
    return (
        combined_df.selectExpr(
            "flight_key",
            "is_new",
            f"stack({len(columns)}, {stack_args}) AS (place, value)",
        )
        .groupBy("flight_key", "place", "value")
        .agg(expr("count_if(NOT is_new) AS before"), expr("count_if(is_new) AS after"))
        .groupBy("flight_key")
        .agg(
            expr("sum(if(place = 0, before, 0)) AS old_rows"),
            expr("sum(if(place = 0, after, 0)) AS new_rows"),
            expr(
                "sort_array(collect_set(if(before = 0 OR after = 0, place, NULL))) AS places"
            ),
        )
    )


def reconcile(old_df: DataFrame, new_df: DataFrame, path: str) -> DataFrame:
    """Write the `diff_versions` result to `path`; raise if it does not match the row count change."""
    growth = Observation()
    write_metrics = Observation()
    row_delta = expr("coalesce(sum(new_rows - old_rows), 0) AS net")
    diff_df = publish(
        diff_versions(old_df, new_df, growth=growth).observe(write_metrics, row_delta),
        path,
    )
    expected_delta = growth.get["net"]
    if write_metrics.get["net"] != expected_delta:
        raise RuntimeError(
            f"the differences add {write_metrics.get['net']} rows, not {expected_delta}"
        )
    return diff_df
