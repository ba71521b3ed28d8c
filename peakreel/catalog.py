"""Every job by name, for the command line and for tools that list what peakreel can run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from peakreel.plans import approx, daily, ingest, logs, moments, multiday, publish, recommend, render, timeline, viewing
from peakreel.streaming import jobs as streaming

_MODULES = (logs, daily, multiday, render, timeline, viewing, moments, publish, recommend, ingest, approx, streaming)


INPUT_PARAMETERS = ("root", "log_root", "manifest_path")


def _jobs() -> dict[str, Callable[..., DataFrame]]:
    """Public functions of the job modules that take a session and an input folder first."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[0] == "spark" and code.co_varnames[1] in INPUT_PARAMETERS):
                found[name] = fn
    return found


JOBS: dict[str, Callable[..., DataFrame]] = _jobs()
