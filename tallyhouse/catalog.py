"""Registry of the jobs that can be run on an input folder, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyhouse.epidemic import extracts as epidemic_extracts
from tallyhouse.epidemic import queries as epidemic
from tallyhouse.plans import queries as plans
from tallyhouse.sales import extracts as sales_extracts
from tallyhouse.sales import queries as sales
from tallyhouse.streaming import queries as streaming
from tallyhouse.web import extracts as web_extracts
from tallyhouse.web import queries as web

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    plans,
    sales,
    web,
    epidemic,
    streaming,
    sales_extracts,
    web_extracts,
    epidemic_extracts,
)
