"""Reference SQL implementations of the jobs, written for DuckDB.

Each package stores its queries in its ``sql`` directory, one file per output. They are written for
clarity and share no code with the jobs, which are tested against them. A query may reference other
queries as tables by declaring them in a ``-- needs: first, second`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _texts() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_texts())


def build_query(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_texts()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive dependencies, deduplicated and in topological order."""
    deps = re.findall(
        r"\w+", " ".join(re.findall(r"^-- needs:(.*)$", _texts()[name], re.M))
    )
    return list(
        dict.fromkeys(
            [*(cte for dep in deps for cte in _resolve_dependencies(dep)), name]
        )
    )
