"""Job registry. Each job takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that write output accept ``out_dir``, which defaults to a new directory under the cluster's
shared directory. All other settings are keyword arguments with defaults.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from medley.plans import (
    blends,
    browsing,
    daily,
    engagement,
    evaluation,
    experiments,
    inputs,
    learning,
    lists,
    models,
    serving,
    snapshots,
    streams,
)

JOB_MODULES = (
    daily,
    inputs,
    blends,
    snapshots,
    serving,
    lists,
    experiments,
    engagement,
    models,
    evaluation,
    browsing,
    learning,
    streams,
)

# Every public function defined in a job module is registered as a job under its own name.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
