"""Feature pipelines composed from the operators.

Some pipelines ship a plain-SQL statement of what they compute, as a ``.sql``
file beside the module (for example ``worker_history.sql``). The statements
are written for DuckDB over the source tables registered as views and serve
as independent checks of the Spark jobs; :func:`sql_statement` reads them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_statement(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` beside the pipelines."""
    return (_HERE / f"{name}.sql").read_text()


def sql_statement_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
