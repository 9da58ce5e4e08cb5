"""Reference SQL for DuckDB, one ``sql/<query>.sql`` file per query.

Each file states what a query returns over the stored tables (registered as
views under their table names). Tests run both and compare; queries whose
output is approximate or model-dependent have no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name → DuckDB SQL text."""
    folder = resources.files("gridworks.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in sorted(folder.iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
