"""Job registry for the CLI, keyed by job name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from undertone.plans import (
    archives,
    cleaning,
    labelling,
    learning,
    quality,
    reports,
    streams,
    words,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: func
    for module in (
        cleaning,
        labelling,
        archives,
        quality,
        reports,
        words,
        learning,
        streams,
    )
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and not name.startswith("_")
}
