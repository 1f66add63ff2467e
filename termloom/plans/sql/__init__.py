"""Reference DuckDB SQL for the named queries.

The statements favour readability over scalability. Tests compare each query with its reference SQL.
"""

from importlib.resources import files


def equivalent_sql(name: str) -> str:
    """Return the reference SQL for a named query. It expects views named after the tables."""
    shared_sql, query_sql = (
        files(__name__).joinpath(f"{stem}.sql").read_text("utf-8")
        for stem in ("_shared", name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    file_names = (
        file.name for file in files(__name__).iterdir() if not file.name.startswith("_")
    )
    return sorted(name.removesuffix(".sql") for name in file_names)
