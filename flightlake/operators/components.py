"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from flightlake.sources.scratch import Stored, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's `leader`, given edges (`a`, `b`). Self-loops are ignored.

    Each iteration contracts every node into its lowest-hash neighbour, which shrinks even a path
    graph by a constant factor. Every iteration is materialized to truncate lineage and survive
    executor loss. The result has a broadcast hint if its measured size is small enough.
    """
    leader_mappings: list[Stored] = []
    remaining_edges = _materialize_distinct_edges(edges)
    while remaining_edges.row_count:
        leaders = store(
            _select_leaders(remaining_edges.rows, seed=len(leader_mappings)), "leaders"
        )
        leader_mappings.append(leaders)
        contracted_edges = _replace_with_leader(
            _replace_with_leader(remaining_edges.rows, "a", leaders.lookup),
            "b",
            leaders.lookup,
        )
        remaining_edges = _materialize_distinct_edges(contracted_edges)

    components = remaining_edges.as_lookup(remaining_edges.rows.toDF("node", "leader"))
    for leaders in reversed(leader_mappings):
        components = leaders.as_lookup(
            _replace_with_leader(leaders.rows, "leader", components)
        )
    return components.select("node", "leader")


def _materialize_distinct_edges(edges: DataFrame) -> Stored:
    normalized_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return store(normalized_edges.distinct(), "links")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    return (
        edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            expr(
                f"min(struct(xxhash64({seed}, neighbour), neighbour)).neighbour AS leader"
            )
        )
    )


def _replace_with_leader(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmatched nodes unchanged."""
    leader_lookup = leaders.select(
        col("node").alias(column), col("leader").alias("successor")
    )
    joined_df = df.join(leader_lookup, column, "left")
    return joined_df.withColumn(column, coalesce("successor", column)).drop("successor")
