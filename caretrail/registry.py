"""Registry mapping job names to functions, used by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from caretrail.plans import (
    catalog,
    client_reports,
    clustering,
    devices,
    histories,
    page_views,
    personas,
    reach,
    restatement,
    roster,
    sessions,
    target_lists,
    traffic,
)
from caretrail.streaming import jobs as streams

_MODULES = (
    page_views,
    catalog,
    roster,
    sessions,
    personas,
    clustering,
    target_lists,
    devices,
    traffic,
    reach,
    histories,
    restatement,
    client_reports,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
