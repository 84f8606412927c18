"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the tables as views named after them. The
tests run it beside the Spark query and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
