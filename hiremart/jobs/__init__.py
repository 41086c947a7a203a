"""Built-in jobs. Each takes `(spark, data_dir)`, reads its input tables from `data_dir` and returns a DataFrame.

Jobs that write tables also take `warehouse_dir`, which defaults to a new folder under
`spark.checkpoint.dir`. The jobs in `folders` take landing folders or catalog names instead of a data folder.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hiremart.jobs import (
    checks,
    exports,
    history,
    ingest,
    learning,
    marts,
    reports,
    streams,
)

JOB_MODULES = (ingest, history, marts, reports, checks, exports, streams, learning)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `JOB_MODULES`, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
