"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from knockwatch.plans import (
    codecs,
    detections,
    estimates,
    feed_quality,
    links,
    lookups,
    reports,
    store,
    streams,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        codecs,
        streams,
        store,
        lookups,
        windows,
        feed_quality,
        reports,
        detections,
        links,
        estimates,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for the query ``name``, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
