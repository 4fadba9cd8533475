"""Connected components of each day's route network, after cancellations and diversions."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, expr, greatest, least

from flightlake.functions.status import is_flown
from flightlake.operators.cleaning import filter_dated_flights
from flightlake.schema import ROUTE
from flightlake.sources.scratch import store


def find_daily_components(flights: DataFrame) -> DataFrame:
    """Return each airport's daily `component`, labelled by its lowest airport code, and its size.

    All days are processed together by graph contraction: each node merges into its highest-degree
    neighbour and self-loops are dropped, until no edges remain. Spokes merge into their hub in the
    first iteration, and ties are broken by a new hash each time, so chains shrink geometrically.
    """
    airport_pairs = store(
        filter_dated_flights(flights, *ROUTE)
        .groupBy("flight_date", least(*ROUTE).alias("a"), greatest(*ROUTE).alias("b"))
        .agg(bool_or(is_flown()).alias("flown")),
        "daily-pairs",
    ).rows
    assignments = (
        airport_pairs.selectExpr("flight_date", "explode(array(a, b)) AS airport_code")
        .distinct()
        .selectExpr("*", "airport_code AS node")
    )
    edges = airport_pairs.filter("flown AND a <> b").drop("flown")
    for iteration in count():
        leaders = store(_select_leaders(edges, iteration), "leaders").lookup
        assignments = _replace_with_leader(assignments, "node", leaders)
        remaining_edges = store(
            _replace_with_leader(
                _replace_with_leader(edges, "a", leaders), "b", leaders
            )
            .filter("a <> b")
            .selectExpr("flight_date", "least(a, b) AS a", "greatest(a, b) AS b")
            .distinct(),
            "daily-links",
        )
        if remaining_edges.row_count == 0:
            break
        edges = remaining_edges.rows

    component_window = "OVER (PARTITION BY flight_date, node)"
    return assignments.selectExpr(
        "flight_date",
        "airport_code",
        f"min(airport_code) {component_window} AS component",
        f"int(count(*) {component_window}) AS component_size",
    )


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each `node` in `edges` to the highest-degree `leader` among itself and its neighbours."""
    candidates = edges.selectExpr(
        "flight_date", "stack(4, a, b, b, a, a, a, b, b) AS (node, leader)"
    )
    return (
        candidates.selectExpr(
            "*", "count(*) OVER (PARTITION BY flight_date, leader) AS degree"
        )
        .groupBy("flight_date", "node")
        .agg(
            expr(
                f"max(struct(degree, xxhash64({iteration}, leader), leader)).leader AS leader"
            )
        )
    )


def _replace_with_leader(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    return (
        df.join(
            leaders.withColumnRenamed("node", column), ["flight_date", column], "left"
        )
        .withColumn(column, coalesce("leader", column))
        .drop("leader")
    )
