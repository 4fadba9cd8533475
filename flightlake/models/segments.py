"""K-means clustering of airports by size, delay rate and cancellation rate."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, get, lit

from flightlake.functions.measures import total_flights
from flightlake.functions.status import is_cancelled, is_delayed
from flightlake.sources.scratch import store

_FEATURE_EXPRESSIONS = {
    "size": "ln(total_flights)",
    "delays": "delayed_share",
    "cancellations": "cancelled_share",
}

_AIRPORTS_PER_TASK = 100_000
_MAX_ITERATIONS = 1000
_MAX_SEEDS = 20


def cluster_airports(
    flights: DataFrame, num_clusters: int = 5, min_flights: int = 20
) -> DataFrame:
    """Assign a k-means `segment` to each origin airport with at least `min_flights` flights.

    Segments are numbered by ascending airport size. The three features are standardized so they
    carry equal weight. No cluster is empty unless there are fewer distinct feature vectors than
    clusters. The result is deterministic.
    """
    airports = store(
        flights.filter("origin_airport IS NOT NULL")
        .groupBy("origin_airport")
        .agg(
            total_flights(),
            avg(is_delayed().cast("int")).alias("delayed_share"),
            avg(is_cancelled().cast("int")).alias("cancelled_share"),
        )
        .filter(f"total_flights >= {min_flights:d}"),
        "airports",
        **{
            name: f"array(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), NULL))"
            for name, expr in _FEATURE_EXPRESSIONS.items()
        },
    )
    scaled_features = []
    for name, expr in _FEATURE_EXPRESSIONS.items():
        mean, stddev = airports.metrics[name]
        scaled_features.append(
            f"({expr} - {mean:.12e}) / {stddev:.12e}" if stddev else "0D"
        )
    # Seeded centroid initialization depends on row order, so partition and sort deterministically.
    points = (
        airports.rows.selectExpr("*", f"array({', '.join(scaled_features)}) AS point")
        .repartition(airports.row_count // _AIRPORTS_PER_TASK + 2, "origin_airport")
        .sortWithinPartitions("origin_airport")
        .withColumn("features", array_to_vector(col("point")))
    )
    num_clusters = min(num_clusters, points.select("point").distinct().count())
    if num_clusters < 2:
        return airports.rows.withColumn("segment", lit(0))

    model = _fit_kmeans(points, num_clusters)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(points).select(
        *airports.rows.columns, get(segment_ids, "prediction").alias("segment")
    )


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with new seeds until no cluster is empty."""
    kmeans = KMeans(k=num_clusters, tol=1e-9, maxIter=_MAX_ITERATIONS)
    for seed in range(_MAX_SEEDS):
        model = kmeans.setSeed(seed).setInitSteps(2 + seed).fit(points)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(
                f"the segments did not settle in {_MAX_ITERATIONS} passes"
            )
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(f"found no grouping that uses all {num_clusters} segments")
