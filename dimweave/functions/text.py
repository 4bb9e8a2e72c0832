"""Helpers for comma-separated lists, table names and UTF-8. Columns are passed as names or SQL."""

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

_IDENTIFIER_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"
# Names that are safe as folder names on any file system, including case-insensitive ones.
_FOLDER_SAFE_NAME = "[a-z][a-z0-9_]{0,99}"


def split_comma_list(text: str) -> Column:
    """Split on commas and drop trailing empty items, without trimming whitespace.

    Items are deduplicated, keeping the first occurrence.
    """
    stripped = f"trim(TRAILING ',' FROM {text})"
    return expr(f"IF({stripped} = '', array(), array_distinct(split({stripped}, ',')))")


def is_identifier_column(name: str) -> Column:
    """Check whether a value is an identifier, and so safe in a path or statement. Never null."""
    return expr(rf"coalesce({name} RLIKE r'\A{_IDENTIFIER_PATTERN}\z', false)")


def is_identifier(name: str) -> bool:
    """Check whether a Python string is an identifier, matching :func:`is_identifier_column`."""
    return re.fullmatch(_IDENTIFIER_PATTERN, name) is not None


def require_identifier(name: str) -> str:
    """Return ``name`` if it is an identifier, and raise ``ValueError`` otherwise."""
    if not is_identifier(name):
        raise ValueError(f"not a plain name: {name!r}")
    return name


def folder_column(name: str) -> Column:
    """Return a table's folder name: the table name if it is path-safe, otherwise a hash of it."""
    return expr(rf"""IF({name} RLIKE r'\A{_FOLDER_SAFE_NAME}\z', {name},
                concat('x-', coalesce(sha2({name}, 224), 'null')))""")


def folder_name(name: str) -> str:
    """Return the folder name for a Python string, matching :func:`folder_column`."""
    if re.fullmatch(_FOLDER_SAFE_NAME, name):
        return name
    return "x-" + hashlib.sha224(name.encode()).hexdigest()


def decode_utf8(binary_col: str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return expr(f"make_valid_utf8(CAST({binary_col} AS string))")


def has_invalid_utf8(binary_col: str) -> Column:
    """Check for invalid UTF-8 sequences, which :func:`decode_utf8` would replace."""
    return expr(f"NOT is_valid_utf8(CAST({binary_col} AS string))")
