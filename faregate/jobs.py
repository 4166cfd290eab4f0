"""Job registry and the reference SQL that defines each job's result.

A job is a function ``(spark, data_dir, *, options) -> DataFrame`` decorated with :func:`job`. Jobs that
write data accept a ``warehouse`` directory option, which defaults to a new scratch directory.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from faregate.session import cleans_up

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("faregate.plans", "faregate.streaming")
_jobs: dict[str, Job] = {}


def job(job_fn: Job) -> Job:
    """Register a function as a CLI job under its own name and wrap it to clean up its intermediate files."""
    _jobs[job_fn.__name__] = cleans_up(job_fn)
    return _jobs[job_fn.__name__]


def get_all_jobs() -> dict[str, Job]:
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__):
            importlib.import_module(f"{package.__name__}.{module.name}")
    return dict(sorted(_jobs.items()))


def load_job_sql(job_fn: Job) -> str | None:
    """Load the DuckDB query that reproduces the job's result from the input tables with default options.

    The query is read from ``sql/<job>.sql`` next to the job's module and prefixed with the shared
    CTEs. Return ``None`` for jobs whose result cannot be expressed in SQL, such as estimates.
    """
    package = job_fn.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job_fn.__name__}.sql"
    return (
        with_common_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_common_ctes(query: str) -> str:
    ctes = (resources.files("faregate.plans") / "sql" / "common_terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{ctes}\nSELECT * FROM (\n{query})"
