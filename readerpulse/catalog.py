"""Registry of the jobs exposed by the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from readerpulse import models, recipes, streaming
from readerpulse.plans import (
    attribution,
    audience,
    estimates,
    helper_tables,
    ingest,
    navigation,
    publish,
    quality,
    revenue,
    scorecard,
    weekly,
)

Job = Callable[..., DataFrame]

_PACKAGES = (
    publish,
    weekly,
    scorecard,
    attribution,
    helper_tables,
    ingest,
    quality,
    audience,
    revenue,
    navigation,
    estimates,
    models,
    streaming,
    recipes,
)

JOBS: dict[str, Job] = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}
