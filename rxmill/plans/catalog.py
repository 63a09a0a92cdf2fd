"""Named query discovery for the CLI and tests."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rxmill.plans import (
    exploring,
    forecasting,
    ingestion,
    measures,
    reporting,
    streams,
    warehousing,
)

QUERY_MODULES = (
    ingestion,
    warehousing,
    streams,
    reporting,
    exploring,
    forecasting,
    measures,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if not name.startswith("_")
        and getattr(function, "__module__", None) == module.__name__
    }
