"""Registry of all jobs that run on an extract, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from milkrun.analytics import queries as analytics
from milkrun.incremental import queries as incremental
from milkrun.models import queries as models
from milkrun.plans import queries as plans
from milkrun.quality import queries as quality
from milkrun.streaming import queries as streaming
from milkrun.synthetic import queries as synthetic

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (plans, quality, analytics, incremental, streaming, models, synthetic)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_reference_sql(job: Job) -> str | None:
    """Return a job's equivalent DuckDB query over the source tables, or None if it has none.

    Reference queries are stored in each package's `sql` folder. They favour clarity over speed, and
    the tests validate job output against them.
    """
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
