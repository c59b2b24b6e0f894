"""Reference SQL for the jobs, one file per job, for DuckDB over the raw tables.

Each file states in plain SQL what its job returns, reading the raw tables as
views named after them. Tests run both and compare; the Spark jobs do not
use these files.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
