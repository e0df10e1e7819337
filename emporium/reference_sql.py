"""Reference SQL for cross-checking the DataFrame jobs.

Each ``{query}.sql`` file beside a query's code states its result in DuckDB
SQL over the raw tables, registered as views under their source names.  The
staging and model tables are shared definitions (``warehouse_views.sql``)
placed in front of every query.
"""

from __future__ import annotations

import re
from importlib import resources

PACKAGES = ("emporium.sources", "emporium.operators", "emporium.plans", "emporium.streaming")
SHARED = "warehouse_views.sql"


def _shared_views() -> str:
    return resources.files("emporium.plans").joinpath(SHARED).read_text()


def compose(query_sql: str) -> str:
    """The query with the shared staging and model definitions in front."""
    body = query_sql.strip()
    match = re.match(r"(?is)^with\s+", body)
    views = _shared_views().strip()
    if match:
        return f"WITH {views},\n{body[match.end():]}"
    return f"WITH {views}\n{body}"


def reference_sql(name: str) -> str:
    """Composed reference SQL of one query."""
    for package in PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return compose(path.read_text())
    raise KeyError(name)


def all_reference_sql() -> dict[str, str]:
    """Query name -> composed reference SQL, for every query that has one."""
    out = {}
    for package in PACKAGES:
        for path in sorted(resources.files(package).iterdir()):
            if path.name.endswith(".sql") and path.name != SHARED:
                out[path.name[:-4]] = compose(path.read_text())
    return out
