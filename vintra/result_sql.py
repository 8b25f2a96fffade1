"""SQL statements of the results of jobs that plain SQL can express.

Each ``<job>.sql`` file sits beside the module that computes the job and
reads the input tables as views of the same names.  The SQL is portable
(DuckDB runs it unchanged) and is what the test suite compares the Spark
jobs against: it states the result directly, with whole-table windows and
no concern for scale.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("vintra.operators", "vintra.plans", "vintra.streaming", "vintra.sources")


def sql_for(name: str) -> str:
    """Text of ``<name>.sql`` from whichever package folder holds it."""
    for package in _PACKAGES:
        candidate = resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate.read_text(encoding="utf-8")
    raise KeyError(f"no result SQL named {name!r}")
