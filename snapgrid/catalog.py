"""Registry of jobs by name. Each takes a session and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from snapgrid.market import jobs as market
from snapgrid.models import jobs as models
from snapgrid.quality import jobs as quality
from snapgrid.reports import jobs as reports
from snapgrid.reports import steps
from snapgrid.store import jobs as store
from snapgrid.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (reports, store, quality, market, models, streaming, steps)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
