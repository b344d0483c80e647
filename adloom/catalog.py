"""Job discovery, and portable reference SQL for validating job results."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from adloom.models import jobs as model_jobs
from adloom.plans import delivery, ingestion, loads, serving, unify
from adloom.quality import jobs as quality_jobs
from adloom.reports import jobs as report_jobs
from adloom.streaming import jobs as streaming_jobs

JOB_MODULES = (
    ingestion,
    unify,
    loads,
    delivery,
    serving,
    quality_jobs,
    report_jobs,
    model_jobs,
    streaming_jobs,
)

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions in the job modules whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def has_sql(name: str) -> bool:
    """Return whether :func:`duckdb_sql` has a reference query for the job."""
    return name in _SQL_FILES


def duckdb_sql(name: str) -> str:
    """Build the DuckDB query over the input tables that the job's Spark result is validated against.

    A file's ``-- uses:`` line lists the files it depends on, which are included as CTEs. An entry
    ``a as b`` substitutes file ``a`` for ``b``, so shared logic can run on a different input.
    """
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, alias: str | None = None) -> None:
        sql = _SQL_FILES[file_stem].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(*dependency.split(" as "))
        ctes.setdefault(alias or file_stem, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
