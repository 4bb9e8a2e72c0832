"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark jobs."""

from importlib.resources import files


def build_statement(query_name: str) -> str:
    """Load the SQL statement for the named query, which reads from views of the input tables."""
    return (files(__name__) / f"{query_name}.sql").read_text()
