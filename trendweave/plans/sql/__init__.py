"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<job name>.sql`` runs over views named after the input tables. A
file may name another job's SQL as ``{{job name}}``; it is inserted as a
subquery, so a report built from the chart states only its own step.
Files starting with ``_`` hold shared steps that are only included.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def load(name: str) -> str:
    """The reference SQL of one job."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: load(m.group(1)), text)
