"""DuckDB reference SQL for the jobs, one ``.sql`` file per query beside the plans.

Each file computes what the job of the same name returns, over the tables
registered as views under their table names.  Tests compare the jobs with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    folder = resources.files("stockroom.plans") / "sql"
    return {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}
