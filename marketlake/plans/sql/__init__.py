"""DuckDB reference SQL for jobs whose result SQL can state, one file per job.

Each file reads the landed tables as views named after them and computes what
its job returns; tests compare the two."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
