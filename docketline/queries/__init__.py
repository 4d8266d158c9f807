"""Every report, job, stream and model, exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a directory of tables (see ``tables.Tables``) and is never modified. All writes go
to isolated tables in scratch space, so these functions act as trial runs of the production jobs.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docketline.queries import jobs, models, reports, streams


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in (jobs, streams, reports, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
