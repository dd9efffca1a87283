"""Reference SQL statements (DuckDB dialect) kept beside the plans as ``sql/<name>.sql``.

Each states, over the named tables, what one table-level query returns; the
tests run both and compare them.  ``({name})`` in a statement stands for another one.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    text = resources.files("clickflow.plans").joinpath("sql", f"{name}.sql").read_text()
    return re.sub(r"\(\{(\w+)\}\)", lambda m: f"(\n{reference_sql(m[1])})", text)


def reference_names() -> list[str]:
    folder = resources.files("clickflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
