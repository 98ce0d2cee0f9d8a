"""Registry of the tables, reports and jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from subtally.eda import queries as eda
from subtally.layers import queries as layers
from subtally.layers.warehouse import Source
from subtally.metrics import queries as metrics
from subtally.models import queries as models
from subtally.plans import queries as plans
from subtally.quality import queries as quality

QUERIES: dict[str, Callable[[SparkSession, Source], DataFrame]] = {
    name: function
    for module in (layers, quality, eda, metrics, models, plans)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
