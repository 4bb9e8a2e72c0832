"""Pivot a target's string cells into a wide table with typed columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dimweave.operators.cells import pivot_cells


@dataclass(frozen=True)
class TextType:
    """A Spark SQL type and the regex that a string must fully match to be cast to it."""

    sql: str
    pattern: str | None = None
    suffix: str = ""

    def read(self, text_expr: str) -> str:
        """Build SQL that casts a string without trimming or rounding; invalid input yields null."""
        if self.pattern is None:
            return f"nullif({text_expr}, '')"
        validated_expr = (
            rf"IF({text_expr} RLIKE r'\A(?:{self.pattern})\z', {text_expr}, NULL)"
        )
        return f"try_cast(concat({validated_expr}, '{self.suffix}') AS {self.sql})"


TEXT = TextType("string")
BIGINT = TextType("bigint", "[0-9]{1,18}")
DECIMAL = TextType("decimal(20,2)", r"-?[0-9]{1,18}(\.[0-9]{1,2})?")
BOOLEAN = TextType("boolean", "true|false")
UTC_TIMESTAMP = TextType(
    "timestamp",
    "(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    suffix="Z",
)


@dataclass(frozen=True)
class TypedColumn:
    """An output column read from qualifier ``name`` in ``family`` and cast to ``type``."""

    name: str
    family: str
    type: TextType = TEXT


def to_typed_rows(cells: DataFrame, columns: Sequence[TypedColumn]) -> DataFrame:
    """Pivot one target's cells into a typed row per row key. Missing or empty cells become null.

    Values that are invalid for their type also become null, and ``bad_fields`` lists their columns.
    """
    pivot_columns = {
        f"{column.name}_text": (column.family, column.name) for column in columns
    }
    cast_exprs = {
        column.name: column.type.read(f"`{column.name}_text`") for column in columns
    }
    bad_field_exprs = ", ".join(
        f"IF(`{name}_text` != '' AND {cast_expr} IS NULL, '{name}', NULL)"
        for name, cast_expr in sorted(cast_exprs.items())
    )
    return pivot_cells(cells, pivot_columns).selectExpr(
        "row_key",
        *(f"{cast_expr} AS `{name}`" for name, cast_expr in cast_exprs.items()),
        f"array_compact(array({bad_field_exprs})) AS bad_fields",
    )


def build_typed_schema(columns: Sequence[TypedColumn]) -> str:
    """Return the output schema of :func:`to_typed_rows` as a DDL string."""
    typed_fields = (f"`{column.name}` {column.type.sql}" for column in columns)
    return ", ".join(["row_key string", *typed_fields, "bad_fields array<string>"])
