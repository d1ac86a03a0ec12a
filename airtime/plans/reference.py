"""Reference SQL: what queries return, said once more in DuckDB's SQL over the raw tables."""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).resolve().parent / "sql"


def names() -> list[str]:
    """The queries that have reference SQL."""
    return sorted(p.stem for p in FOLDER.glob("*.sql"))


def sql(name: str) -> str:
    """The SQL of query ``name``."""
    return expanded((FOLDER / f"{name}.sql").read_text())


def expanded(text: str) -> str:
    """``text`` with the SQL of query ``other`` in place of each ``{{other}}``."""
    return re.sub(r"\{\{(\w+)\}\}", lambda other: f"(\n{sql(other[1])})", text)
