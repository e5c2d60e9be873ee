"""DuckDB statements that state the expected result of the deterministic jobs.

Each statement lives in its own ``.sql`` file next to the operators it
checks (``blotter/operators/sql``) and runs over the incident tables
registered as DuckDB views under their table names.
"""

from __future__ import annotations

from blotter.operators.sql import load_all


def all_sql() -> dict[str, str]:
    return load_all()
