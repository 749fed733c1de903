"""Jobs: each takes (spark, tables_dir) and returns a lazy DataFrame.

Beside the job modules lie check statements in plain SQL (``<name>.sql``)
that state what some jobs return over the same tables, registered as views
under their table names. They are written for DuckDB and serve as
independent checks of the Spark plans.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def check_sql_names() -> list[str]:
    """Names of the jobs that have a check statement."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def check_sql(name: str) -> str:
    """The check statement of job ``name``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
