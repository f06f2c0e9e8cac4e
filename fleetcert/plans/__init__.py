"""The reports: short compositions of operators over a ``Tables`` bundle.

Some reports have a DuckDB statement beside their module (``<report>.sql``)
that states independently what the report returns; ``reference_sql`` loads it
so tests can compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The independent SQL statement of report ``name``, or None if it has none."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reports_with_sql() -> list[str]:
    """Names of the reports that ship an independent SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
