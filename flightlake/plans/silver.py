"""Silver layer: cast types, derive dates, classify and enrich Bronze flights in a single pass."""

import logging
from functools import partial

from flightlake.concurrency import run_concurrently
from flightlake.operators.enrichment import silver_flights
from flightlake.plans.lake import AIRLINES, AIRPORTS, FLIGHTS, FLIGHTS_ENRICHED, Lake

log = logging.getLogger(__name__)


def build_silver(lake: Lake, *, strict: bool = False) -> int:
    """Rebuild the Silver table from Bronze and return its row count.

    A failed build leaves the existing table unchanged. With `strict`, an invalid date or
    unparseable number fails the build instead of becoming null.
    """
    bronze_build = lake.build_of("bronze")
    flights, airlines, airports = run_concurrently(
        lake.spark,
        *(partial(lake.read, table) for table in (FLIGHTS, AIRLINES, AIRPORTS))
    )
    silver = silver_flights(flights, airlines, airports, strict=strict)
    (row_count,) = lake.rebuild({FLIGHTS_ENRICHED: silver}, bronze_build, strict=strict)
    log.info("Silver holds %d rows", row_count)
    return row_count
