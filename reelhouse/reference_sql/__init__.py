"""Reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file beside this module computes what the query of the
same name returns, in DuckDB's dialect over the input tables registered as
views under their own names. Tests compare each query with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
