"""Reference SQL for the jobs, in DuckDB's dialect.

Each query is stored next to its job as ``<name>.sql``. The queries serve as documentation and for
verifying results on a single machine; no job runs them.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE.rglob("*.sql"))}


def sql_text(name: str) -> str:
    """Load the named query, recursively expanding each ``{{other}}`` include into a subquery."""
    text = sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{sql_text(match[1])})", text)
