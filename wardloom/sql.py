"""Reference SQL queries equivalent to the jobs.

A job whose result can be expressed exactly in SQL has a ``<job name>.sql`` file next to its module, in DuckDB's
dialect. The queries are written for clarity rather than speed, and the tests compare each job against its query.
``{{name}}`` expands to the query in ``name.sql``, relative to the same folder.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_equivalent_sql(job: Callable) -> str | None:
    """Return the SQL that produces the same rows as ``job`` with its default parameters, or None if there is none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return _read(path) if path.is_file() else None


def _read(path: Path) -> str:
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(.+?)\}\}", lambda match: _read(path.parent / f"{match[1]}.sql"), template
    )
