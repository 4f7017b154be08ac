"""Registry of predefined queries by name. Each takes a SparkSession and an input directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from potsync.analytics import queries as analytics
from potsync.jobs import queries as jobs
from potsync.models import queries as models
from potsync.operators import queries as operators
from potsync.plans import queries as plans
from potsync.quality import queries as quality
from potsync.streaming import queries as streaming

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (operators, plans, quality, analytics, models, jobs, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
