"""Reference SQL that defines the expected result of each query.

Each package has a ``sql`` folder with files named after its queries. The SQL targets DuckDB and favors simplicity
over scalability, so that tests can check the Spark jobs against an independent implementation.
"""

from collections.abc import Callable
from importlib import resources


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none, as with estimates and models."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
