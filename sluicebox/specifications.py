"""Reference queries in DuckDB SQL that independently define each job's expected result for tests."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).parent / "operators" / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def specification(job: Callable) -> str | None:
    """Load the query in ``<job>.sql`` next to the job's module, or return None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return prepend_views(path.read_text()) if path.exists() else None


def prepend_views(statement: str) -> str:
    """Prepend the shared views listed in the statement's ``-- uses:`` line as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_views(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_views(statement: str) -> dict[str, str]:
    views: dict[str, str] = {}
    for names in _USES_PATTERN.findall(statement):
        for name in names.split(", "):
            body = (_VIEWS_DIR / f"{name}.sql").read_text()
            views |= _resolve_views(body) | {name: body}
    return views
