"""DuckDB SQL reference implementations of the queries, used to validate the Spark jobs.

``<query>.sql`` computes a query's result from the input tables. It can reference the files in
``steps`` by name, and steps can reference each other in the same way.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    file_names = (file.name for file in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def build_statement(query_name: str) -> str:
    """Build a self-contained SQL statement that includes the query's required steps as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        for name in _TABLE_NAME_PATTERN.findall(sql):
            step_file = _SQL_DIR / "steps" / f"{name}.sql"
            if name not in ctes and step_file.is_file():
                ctes[name] = resolve_dependencies(step_file.read_text())
        return sql

    ctes["result"] = resolve_dependencies((_SQL_DIR / f"{query_name}.sql").read_text())
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM result"
