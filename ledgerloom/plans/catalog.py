"""Index of the runnable jobs by name, with their default parameters."""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import jobs

Job = Callable[[SparkSession, str], DataFrame]


def _collect() -> dict[str, Job]:
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


JOBS: dict[str, Job] = _collect()


def parameters(name: str) -> dict[str, object]:
    """Default parameters of a job, formatted as SQL literals expect them."""
    out = {}
    for pname, p in inspect.signature(JOBS[name]).parameters.items():
        if p.default is inspect.Parameter.empty:
            continue
        value = p.default
        if isinstance(value, dt.datetime):
            value = value.isoformat(sep=" ")
        elif isinstance(value, dt.date):
            value = value.isoformat()
        out[pname] = value
    return out
