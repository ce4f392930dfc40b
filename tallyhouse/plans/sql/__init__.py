"""DuckDB SQL for named queries, used to cross-check the Spark jobs against another engine.

Each statement may use the common table expressions in ``shared``.
"""

from importlib.resources import files

_SHARED_SQL_FILES = ("shared/stored_facts", "shared/sound_events")


def duckdb_sql(query_name: str) -> str:
    """Return the SQL for a named query. It expects views with the same names as the input tables."""
    shared_ctes = ",\n".join(_read_sql(sql_file) for sql_file in _SHARED_SQL_FILES)
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{_read_sql(query_name)}\n)"


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text("utf-8").strip()
