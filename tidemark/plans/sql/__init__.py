"""Reference DuckDB SQL queries over the input tables, used by the tests to verify the plans' results.

``<name>.sql`` is the query for the plan of that name. The files in ``shared`` are CTEs that it may reference.
"""

from __future__ import annotations

import re
from importlib.resources import files

# Shared CTEs in dependency order: each is listed after the ones it references.
_SHARED_VIEWS = (
    "repaired_reports",
    "judged_reports",
    "valid_reports",
    "judged_inspections",
    "address_keys",
)


def names() -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return a plan's SQL as one self-contained statement, including any shared CTEs it depends on."""
    query = files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    ctes = []
    for cte_name in reversed(_SHARED_VIEWS):
        if re.search(rf"\b{cte_name}\b", " ".join([query, *ctes])):
            ctes.insert(
                0,
                f"{cte_name} AS (\n{files(__name__).joinpath('shared', f'{cte_name}.sql').read_text('utf-8')})",
            )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
