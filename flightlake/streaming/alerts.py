"""Alerts for departures whose inbound aircraft arrives too late for an on-time turnaround."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter

from flightlake.functions.dates import epoch_minutes_to_timestamp
from flightlake.functions.periods import epoch_minutes_to_days
from flightlake.functions.status import is_delayed
from flightlake.operators.cleaning import filter_timed_flights
from flightlake.operators.screening import prefilter_by_keys
from flightlake.operators.time_blocks import in_time_blocks
from flightlake.schedule.rotations import MAX_GROUND_MINUTES
from flightlake.settings import limit_task_size
from flightlake.sources.scratch import cached
from flightlake.sources.versioned import VersionedTable
from flightlake.streaming.job import StreamJob, is_batch_committed
from flightlake.streaming.memory import RowStateStore

MIN_TURNAROUND_MINUTES = 30

_MOVEMENT_SCHEMA = (
    "tail_number string, airport_code string, minute bigint, off bigint, ready bigint"
)
_AIRCRAFT_AIRPORT_KEY = ["tail_number", "airport_code"]


def movements(flights_df: DataFrame) -> DataFrame:
    """Return a departure row for each flight, plus an arrival row if it was delayed.

    `minute` is the scheduled time in epoch minutes. Arrival rows also have `off`, the flight's
    scheduled departure time, and `ready`, the earliest time the aircraft can depart again.
    """
    timed_df = filter_timed_flights(flights_df, "tail_number").withColumn(
        "delayed", is_delayed()
    )
    return timed_df.selectExpr(
        "tail_number",
        f"""stack(2,
                origin_airport, minute, NULL, NULL,
                if(delayed AND scheduled_time > 0, destination_airport, NULL),
                minute + scheduled_time,
                minute,
                minute + scheduled_time + arrival_delay + {MIN_TURNAROUND_MINUTES}
            ) AS (airport_code, minute, off, ready)""",
    ).filter("airport_code IS NOT NULL")


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", epoch_minutes_to_days("minute"))


def _deduplicate_movements(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Deduplicate movements, flagging those that appeared in an earlier batch as `seen`."""
    union_df = batch_df.withColumn("seen", lit(False)).union(
        state_df.selectExpr("*", "true")
    )
    return union_df.groupBy(batch_df.columns).agg(expr("bool_or(seen) AS seen"))


def _find_short_turnarounds(movements_df: DataFrame) -> DataFrame:
    """Find departures scheduled before their inbound aircraft is ready.

    Pairs where both movements were `seen` in earlier batches are excluded. Movements are distinct
    and the join key includes a time block, which limits fan-out even when the data is skewed
    toward one tail number. Most departures do not follow a late arrival and are filtered out
    before the join.
    """
    width = MAX_GROUND_MINUTES
    join_keys = [*_AIRCRAFT_AIRPORT_KEY, "block"]
    arrivals_df = in_time_blocks(
        movements_df.filter("ready IS NOT NULL"), width=width, back=width
    )
    departures_df = movements_df.filter("ready IS NULL").withColumn(
        "block", expr(f"floor(minute / {width})")
    )
    candidates_df, _ = prefilter_by_keys(
        departures_df.select(*join_keys, "minute", "seen"), arrivals_df, join_keys
    )
    return (
        arrivals_df.selectExpr(
            *join_keys, "minute AS due", "off", "ready", "seen AS arrival_seen"
        )
        .join(candidates_df, join_keys)
        .filter(f"minute - due BETWEEN 0 AND {MAX_GROUND_MINUTES} AND ready > minute")
        .filter("NOT (seen AND arrival_seen)")
        .select(*_AIRCRAFT_AIRPORT_KEY, "minute", "off", "ready")
    )


class LateAircraftStream(StreamJob):
    """Joins late arrivals to the same aircraft's next departures and appends each alert once.

    The two sides can arrive in either order and arbitrarily far apart, so every distinct movement
    is kept in a state store partitioned by day.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.alerts = VersionedTable(
            spark, f"{path}/alerts", epoch_minutes_to_days("minute")
        )
        self.movements = RowStateStore(spark, f"{path}/movements", _MOVEMENT_SCHEMA)

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return movements(source_df).writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch: int) -> None:
        """Commit a micro-batch's alerts atomically, then add its new movements to the state store.

        A batch replayed after that commit only updates the state store.
        """
        already_committed = is_batch_committed(self.alerts, batch)
        bounds_sql = (
            f"array(minute - {MAX_GROUND_MINUTES}, minute + {MAX_GROUND_MINUTES})"
        )
        # Without caching, each use of the batch would reread the flights and recompute movements.
        with cached(batch_df):
            lookup_keys_df = _with_day(
                batch_df.selectExpr("tail_number", f"explode({bounds_sql}) AS minute")
            )
            day_counts = dict(lookup_keys_df.groupBy("day").count().collect())
            state_df = _with_day(self.movements.before(batch, day_counts))
            candidates_df, _ = prefilter_by_keys(
                state_df, lookup_keys_df, ["tail_number", "day"]
            )
            task_size_limit = limit_task_size(
                batch_df.sparkSession, sum(day_counts.values())
            )
            with task_size_limit, cached(
                _deduplicate_movements(batch_df, candidates_df.drop("day"))
            ) as movements_df:
                if not already_committed:
                    # Materialize the cache up front, or the join's three scans would each start
                    # populating it.
                    movements_df.count()
                    with cached(
                        _find_short_turnarounds(movements_df).distinct()
                    ) as alerts_df:
                        self.alerts.upsert(alerts_df, alerts_df.columns, batch)
                self.movements.add(
                    _with_day(movements_df.filter("NOT seen").drop("seen")), batch
                )

    def read(self) -> DataFrame:
        return self.alerts.read().select(
            *_AIRCRAFT_AIRPORT_KEY,
            epoch_minutes_to_timestamp("off").alias("inbound_departure"),
            epoch_minutes_to_timestamp("minute").alias("outbound_departure"),
            expr("ready - minute AS shortfall_minutes"),
        )
