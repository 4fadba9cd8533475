"""End-to-end lake refresh, from the raw exports to Gold, in a single Spark application."""

import logging

from flightlake.operators.cleaning import DEFAULT_MONTH
from flightlake.plans.bronze import RawSource, describe_source, ingest_bronze
from flightlake.plans.gold import build_gold
from flightlake.plans.lake import LAYERS, TABLE_ERRORS, Lake, LayerError
from flightlake.plans.silver import build_silver

log = logging.getLogger(__name__)


def refresh(
    lake: Lake,
    raw: RawSource,
    month: int | None = DEFAULT_MONTH,
    *,
    strict: bool = False,
    resume: bool = False,
    until: str = "gold",
) -> list[str]:
    """Build the layers in order through `until` and return the names of those built.

    The first failure stops the run with a `LayerError` that names the layer. With `resume`, the
    run starts at the first layer that is missing, incomplete, older than its input, or was built
    in non-strict mode when this run is `strict`.
    """
    jobs = {
        "bronze": lambda: ingest_bronze(lake, raw, month),
        "silver": lambda: build_silver(lake, strict=strict),
        "gold": lambda: build_gold(lake),
    }
    built_layers = []
    for layer in LAYERS[: LAYERS.index(until) + 1]:
        if resume and _is_up_to_date(lake, layer, raw, month, strict):
            log.info("Keeping the finished %s layer", layer)
            continue
        try:
            jobs[layer]()
        except TABLE_ERRORS as error:
            log.error("The refresh stopped at the %s layer", layer)
            if isinstance(error, LayerError):
                raise
            raise LayerError(layer, str(error)) from error
        built_layers.append(layer)
    return built_layers


def _is_up_to_date(
    lake: Lake, layer: str, raw: RawSource, month: int | None, strict: bool
) -> bool:
    status = lake.status(layer)
    if status is None or lake.problem(layer):
        return False
    if layer == "silver":
        return status.strict or not strict
    return layer != "bronze" or status.source == describe_source(lake.spark, raw, month)
