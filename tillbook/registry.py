"""Registry of all named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.analysis import queries as analysis
from tillbook.controls import queries as controls
from tillbook.feeds import queries as feeds
from tillbook.migration import queries as migration
from tillbook.models import queries as models
from tillbook.models.books import Source
from tillbook.plans import queries as plans
from tillbook.reports import queries as reports

QUERIES: dict[str, Callable[[SparkSession, Source], DataFrame]] = {
    name: function
    for module in (models, controls, reports, migration, feeds, analysis, plans)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}
