"""DuckDB SQL stating what some jobs return.

Each ``<job>.sql`` file in this folder is a DuckDB query over the raw tables
(registered as views under their table names) that computes the same result
as the job of that name, written independently of the Spark plan. Tests run
both and compare them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every ``.sql`` file shipped here."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
