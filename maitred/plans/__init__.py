"""The jobs: one function per report or batch job, taking (spark, root, ...).

``root`` is the folder holding the raw tables as ``<name>.parquet``.  Jobs
return lazy DataFrames; the caller chooses the action.  Jobs that also write
tables do so under the session's shared work folder (see
``maitred.session.work_root``) through a versioned ``TableStore``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns, used to test
    the job over the same tables registered as views under their names."""
    return (_HERE / f"{name}.sql").read_text()


def statement_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
