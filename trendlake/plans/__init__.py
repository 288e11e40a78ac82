"""End-to-end jobs: each ``build_*`` function reads the landed tables under a folder and returns its result.

Some jobs have reference SQL beside their code, one ``<job>.sql`` file each: DuckDB SQL
over the landed tables (registered as views under their names) that states the same
result independently, used by the tests to check the Spark plans.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql() -> dict[str, str]:
    """Reference SQL of the batch and streaming jobs that have it, keyed by job name."""
    here = Path(__file__).parent
    folders = (here, here.parent / "streaming")
    return {p.stem: p.read_text() for folder in folders for p in sorted(folder.glob("*.sql"))}
