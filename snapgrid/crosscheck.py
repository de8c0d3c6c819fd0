"""DuckDB statements that recompute a job's result independently of Spark.

Each statement is stored as ``sql/<job name>.sql`` in the job's package and reads the input tables
through views of the same name. A ``{{name}}`` placeholder expands to the shared table expressions
in ``snapgrid/sql/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

PACKAGES = (
    "snapgrid.reports",
    "snapgrid.store",
    "snapgrid.quality",
    "snapgrid.market",
    "snapgrid.streaming",
)


def load_sql_statements(*packages: str) -> dict[str, str]:
    """Return the expanded SQL statements from the given packages, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): _expand_sql_template(file)
        for package in packages
        for file in sorted(files(package).joinpath("sql").iterdir(), key=str)
    }


def _expand_sql_template(file: Traversable) -> str:
    def expand_placeholder(placeholder: re.Match[str]) -> str:
        return _expand_sql_template(
            files(__package__).joinpath("sql", f"{placeholder[1]}.sql")
        )

    return re.sub(
        r"\{\{(\w+)\}\}", expand_placeholder, file.read_text("utf-8").rstrip()
    )
