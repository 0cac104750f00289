"""Ready-to-run jobs. Each takes a Spark session and a directory of tables, and returns a DataFrame.

`data_dir` is a store, a landing directory, an export with one `<table>.parquet` per table, or a list
of such directories; it is treated as read-only. Jobs that write also take a `store_dir`, which
defaults to a scratch directory under `spark.checkpoint.dir`. The `sql` package provides DuckDB
reference queries for most jobs.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tracklode.plans import (
    audits,
    discovery,
    estimates,
    loading,
    models,
    pages,
    reports,
    upkeep,
)

JOB_MODULES = (
    loading,
    pages,
    upkeep,
    reports,
    estimates,
    audits,
    discovery,
    models,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
