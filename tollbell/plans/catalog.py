"""Job registry, and the reference SQL that defines the expected result of each exact job."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from tollbell.plans import (
    dashboard,
    detection,
    diagnosis,
    drilldown,
    estimates,
    examples,
    ingestion,
    learning,
    live,
    monitor,
    players,
    reporting,
    rolling,
    serving,
    tables,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    monitor,
    rolling,
    tables,
    serving,
    ingestion,
    dashboard,
    detection,
    drilldown,
    diagnosis,
    reporting,
    players,
    live,
    estimates,
    learning,
)

_SQL_FOLDER = resources.files("tollbell.plans") / "sql"


def get_jobs() -> dict[str, Job]:
    """Return the monitoring jobs by name."""
    return discover_jobs(*JOB_MODULES)


def get_deterministic_jobs() -> dict[str, Job]:
    """Return all jobs, with those that depend on the current time pinned to the example scenario."""
    return discover_jobs(*JOB_MODULES, examples)


def has_reference_sql(name: str) -> bool:
    """Return whether a job has a reference SQL query."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load the unoptimized DuckDB query that defines a job's expected result from the input tables.

    Each `{{other}}` placeholder in the file is expanded to the query of that name as a subquery.
    """
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_reference_sql(match[1])})", template
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Collect the public functions defined in `modules` by name. Later modules take precedence."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
